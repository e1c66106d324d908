"""Records of random made-up files agree with a parser that reads them
character by character, whatever quotes stand where."""

import random

import pytest
from pyspark.sql import functions as F

from sommelier.functions.text import split_fields, unquote
from sommelier.plans import intake_reports
from sommelier.sources import intake

PARTS = ["a", "b c", '5" tall', 'x"', '"quoted"', '"a;b"', '"say ""hi"""', '""', "", '"two\nlines"', '"p\n\nq;r"', '"one\n"', '"\nnext"']


def _closing(text: str, at: int) -> int | None:
    """End of the quoted field whose content starts at ``at``; None if a
    delimiter or the end of a line never follows its closing quote."""
    while (at := text.find('"', at)) >= 0:
        if text[at + 1 : at + 2] == '"':
            at += 2
        elif text[at + 1 : at + 2] in ("", ";", "\n"):
            return at + 1
        else:
            return None
    return None


def _parsed(text: str) -> list[tuple[int, list[str]]]:
    """First line and fields of every record."""
    records, fields, at, line, first, start = [], [], 0, 2, 2, 0
    while at <= len(text):
        end = _closing(text, at + 1) if text[at : at + 1] == '"' else None
        if end is None:
            end = min((text + ";\n").find(mark, at) for mark in ";\n")
            fields.append(text[at:end])
        else:
            fields.append(text[at + 1 : end - 1].replace('""', '"'))
            line += text[at:end].count("\n")
        if text[end : end + 1] != ";":
            if end > start:
                records.append((first, fields))
            line += 1
            fields, first, start = [], line, end + 1
        at = end + 1
    return records


@pytest.mark.parametrize("chunk", [3, 1 << 16])
def test_records_match_a_plain_parser(spark, monkeypatch, chunk):
    monkeypatch.setattr(intake, "LINE_CHUNK", chunk)
    rng = random.Random(11)
    files = {}
    for k in range(300):
        files[f"f{k}"] = "\n".join(";".join(rng.choices(PARTS, k=rng.randint(1, 4))) for _ in range(rng.randint(1, 12)))
    # A quote that opens a field and never closes is text.
    files["open"] = '"never closed;1\nx;2\n"two\nlines";3\ny;4\n"last;5'
    rows = [(f, n, line) for f, text in files.items() for n, line in enumerate(["h", *text.split("\n")], 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    fields = F.transform(split_fields("text"), unquote).alias("fields")
    got: dict = {}
    for r in intake.records(lines).select("file_name", "line_no", fields).collect():
        got.setdefault(r["file_name"], []).append((r["line_no"], r["fields"]))
    assert sorted(got.pop("open")) == [
        (2, ['"never closed', "1"]), (3, ["x", "2"]), (4, ["two\nlines", "3"]), (6, ["y", "4"]), (7, ['"last', "5"]),
    ]
    del files["open"]
    for name, text in files.items():
        assert sorted(got.get(name, [])) == _parsed(text), text


def test_stray_quotes_lose_no_records(spark):
    header = "sample ref;fixed acidity;volatile acidity;citric acid;residual sugar;chlorides;" \
             "free sulfur dioxide;total sulfur dioxide;density;pH;sulphates;alcohol;quality;remark"
    values = "6.1;0.31;0.2;2.2;0.05;14;51;0.9951;3.3;0.6;10.4;6"
    texts = [f'S-{n};{values};{remark}' for n, remark in enumerate(['glass 5"', "", '7" or 8"', 'x', '"fine"', '3"', "end"])]
    lines = spark.createDataFrame([("a.csv", n, t) for n, t in enumerate([header, *texts], 1)], "file_name string, line_no int, line string")
    assert sorted(r["line_no"] for r in intake_reports.prepare_files(lines).collect()) == list(range(2, 9))
