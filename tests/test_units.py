"""Small hand-made inputs for the building blocks, odd rows included."""

import itertools

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sommelier.functions.patterns import glob_to_regex
from sommelier.functions.text import parse_decimal, repair_name, sanitize, split_fields, unquote
from sommelier.operators.stump import gini_stump_split


def test_sanitize_is_idempotent_and_drops_only_quotes(spark):
    # Made-up notes with quotes, tabs, non-breaking spaces and accents.
    notes = ['a "b" c', "  x\ty ", "Château  ; ok", None, '""', "\r\n"]
    df = spark.createDataFrame([(n,) for n in notes], "t string")
    rows = df.select("t", sanitize("t").alias("c"), sanitize(sanitize("t")).alias("cc")).collect()
    for r in rows:
        assert r["c"] == r["cc"]
        if r["t"] is None:
            assert r["c"] is None
        else:
            assert r["c"] == r["t"].replace('"', "").replace(" ", "_")
            assert len(r["c"]) == len(r["t"]) - r["t"].count('"')


def test_header_repair_styles_agree(spark):
    names = ["fixed acidity", "pH", "quality"]
    styles = [
        '"""' + '"""";""""'.join(names) + '"""""',
        ";".join(names),
        ";".join(f'"{n}"' for n in names),
        "﻿" + ";".join(n.replace(" ", "_") for n in names),
    ]
    df = spark.createDataFrame([(s,) for s in styles], "h string")
    out = df.select(F.transform(F.split("h", ";", -1), repair_name).alias("r")).collect()
    for r in out:
        assert r["r"] == ["fixed_acidity", "pH", "quality"]


def test_split_fields_honours_quotes(spark):
    cases = {
        "1;2;3": ["1", "2", "3"],
        "1;;": ["1", "", ""],
        '"p;q";5': ['"p;q"', "5"],
        '"S-1\nrecheck";8.4': ['"S-1\nrecheck"', "8.4"],
        '"a ""b""";x': ['"a ""b"""', "x"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    for r in df.select("t", split_fields("t").alias("f")).collect():
        assert r["f"] == cases[r["t"]]
    unq = spark.createDataFrame([('"a ""b"""',), ('"p;q"',), ("plain",), ('"',)], "v string")
    got = [r["u"] for r in unq.select(unquote("v").alias("u")).collect()]
    assert got == ['a "b"', "p;q", "plain", '"']


def test_parse_decimal(spark):
    vals = ["0", "-0", " 7.4 ", "0.99622", "n/a", "0,73", "", "1e3", ".5", "5.", "abc", "+3"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = {r["v"]: r["d"] for r in df.select("v", parse_decimal("v").alias("d")).collect()}
    assert got["0"] == 0.0 and got["-0"] == 0.0 and got[" 7.4 "] == 7.4
    assert got["n/a"] is None and got["0,73"] is None and got[""] is None and got["abc"] is None
    assert got["1e3"] == 1000.0 and got[".5"] == 0.5 and got["5."] == 5.0 and got["+3"] == 3.0


def test_glob_to_regex():
    import re

    rx = re.compile(glob_to_regex("inbox/*/20{19,20}-*/*.csv"))
    assert rx.match("inbox/a-lab/2019-05-01/x.csv")
    assert not rx.match("inbox/a-lab/2021-05-01/x.csv")
    assert not rx.match("inbox/a/b/2019-05-01/x.csv")
    other = re.compile(glob_to_regex("lab-[!ab].csv"))
    assert other.match("lab-c.csv") and other.match("lab-!.csv") and not other.match("lab-a.csv")
    assert re.compile(glob_to_regex("inbox/**")).match("inbox/a/b/c.csv")
    with pytest.raises(ValueError):
        glob_to_regex("a{b")


def _brute_force_stump(xs, labels):
    df = pd.DataFrame({"x": xs, "label": labels})
    values = sorted(df.x.unique())
    best = None
    for a, b in itertools.pairwise(values):
        t = (a + b) / 2
        score = 0.0
        for side in (df[df.x <= t], df[df.x > t]):
            score += (side.label.value_counts() ** 2).sum() / len(side)
        if best is None or score > best[0] + 1e-12:
            best = (score, t)
    if best is None:
        return {}
    t = best[1]
    df["is_left"] = df.x <= t
    return {(t, bool(k[0]), int(k[1])): int(v) for k, v in df.groupby(["is_left", "label"]).size().items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_gini_stump_matches_brute_force(spark, seed):
    import random

    rnd = random.Random(seed)
    xs = [float(rnd.randint(8, 14)) for _ in range(300)]
    labels = [int(min(9, max(3, round((x - 8) / 1.5 + rnd.gauss(4.5, 1))))) for x in xs]
    df = spark.createDataFrame(list(zip(xs, labels)), "x double, label int")
    got = {
        (r["threshold"], r["is_left"], r["label"]): r["n"]
        for r in gini_stump_split(df, "x", "label").collect()
    }
    assert got == _brute_force_stump(xs, labels)


def test_gini_stump_single_value_has_no_rows(spark):
    df = spark.createDataFrame([(10.0, 5), (10.0, 6)], "x double, label int")
    assert gini_stump_split(df, "x", "label").count() == 0


def test_split_fields_agrees_with_csv_reader(spark):
    import csv
    import io

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    plain = st.text(alphabet=st.characters(blacklist_characters=';"\n\r'), max_size=6)
    quoted = st.text(max_size=6).map(lambda t: '"' + t.replace('"', '""') + '"')
    record = st.lists(st.one_of(plain, quoted), min_size=1, max_size=6).map(";".join)

    samples = []

    @settings(max_examples=200, suppress_health_check=list(HealthCheck), deadline=None)
    @given(record)
    def collect(r):
        samples.append(r.encode("utf-8", "replace").decode())  # as a string column stores lone surrogates

    collect()
    df = spark.createDataFrame([(r,) for r in samples], "t string")
    got = {r["t"]: r["f"] for r in df.select("t", F.transform(split_fields("t"), unquote).alias("f")).collect()}
    for r in samples:
        want = next(csv.reader(io.StringIO(r, newline=""), delimiter=";", quotechar='"'), [""])
        assert got[r] == want, r


def test_monthly_metrics_use_utc_months(spark, small_dir):
    from oracle import assert_same

    from sommelier.plans import prediction_reports as pr

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = pr.eval_metrics_by_month(spark, small_dir)
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert rows
    assert_same(spark.createDataFrame(rows, df.schema), small_dir, pr.EVAL_METRICS_BY_MONTH_SQL)
