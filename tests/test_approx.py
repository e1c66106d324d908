"""Approximate profiles stay within their stated error bounds, checked
against exact values computed with pandas."""

import math
import os

import numpy as np
import pytest

from sommelier.plans import sample_reports as sr
from sommelier.schema import FEATURES, MEASUREMENTS
from sommelier.sources.tables import read_table


def _distinct_samples(spark, data_dir):
    return read_table(spark, data_dir, "wine_samples").toPandas().drop_duplicates("sample_id")


def _rank_ok(values: np.ndarray, v: float, target: float, slack: float) -> bool:
    """Some occurrence of ``v`` has a 1-based ascending rank within slack."""
    s = np.sort(values)
    lo = np.searchsorted(s, v, side="left") + 1
    hi = np.searchsorted(s, v, side="right")
    if lo > hi:
        return False
    return lo - slack <= target <= hi + slack or min(abs(lo - target), abs(hi - target)) <= slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_quantiles_within_rank_error(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pdf = _distinct_samples(spark, d)
    out = sr.feature_quantiles_approx(spark, d).collect()
    assert len(out) == len(MEASUREMENTS) * len(sr.QUANTILE_PROBS)
    by_col = {}
    for r in out:
        vals = pdf[r["column"]].astype(float).to_numpy()
        vals = vals[~np.isnan(vals)]
        n = len(vals)
        if n == 0:
            assert r["value"] is None
            continue
        assert _rank_ok(vals, r["value"], r["p"] * n, 0.001 * n + 1)
        by_col.setdefault(r["column"], []).append((r["p"], r["value"]))
    for pairs in by_col.values():
        vs = [v for _, v in sorted(pairs)]
        assert vs == sorted(vs)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_medians_by_grade_within_rank_error(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pdf = _distinct_samples(spark, d)
    ok = pdf[list(MEASUREMENTS)].notna().all(axis=1) & pdf.quality.between(0, 99)
    for c in MEASUREMENTS:
        if pdf[c].dtype.kind == "f":
            ok &= ~np.isnan(pdf[c].astype(float))
    eligible = pdf[ok]
    out = sr.feature_medians_by_grade_approx(spark, d).collect()
    assert len(out) == eligible.quality.nunique() * len(MEASUREMENTS)
    for r in out:
        vals = eligible[eligible.quality == r["quality"]][r["column"]].astype(float).to_numpy()
        n = len(vals)
        assert r["n"] == n
        assert _rank_ok(vals, r["median"], 0.5 * n, max(1, 0.001 * n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_samples_within_five_percent(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pdf = read_table(spark, d, "wine_samples").select("source_file", "sample_id").toPandas()
    exact = pdf.groupby("source_file").sample_id.nunique().to_dict()
    total = pdf.sample_id.nunique()
    out = sr.distinct_samples_approx(spark, d).collect()
    assert len(out) == len(exact) + 1
    for r in out:
        want = total if r["source_file"] is None else exact[r["source_file"]]
        assert math.isclose(r["approx_samples"], want, rel_tol=0.05)
        assert r["approx_samples"] <= total * 1.05


def test_features_order_is_vector_order():
    assert FEATURES[0] == "alcohol" and FEATURES[-1] == "fixed_acidity" and len(FEATURES) == 11
