"""Corrected confidences and prediction sets, against SQL and by law."""

import os

import numpy as np
import pandas as pd
import pytest

from oracle import assert_same

from sommelier.plans import confidence
from sommelier.plans.confidence import pooled

CASES = [
    (confidence.recalibrated_confidence, confidence.RECALIBRATED_CONFIDENCE_SQL),
    (confidence.prediction_sets, confidence.PREDICTION_SETS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, query, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_pooling_parts_first_changes_nothing():
    rng = np.random.default_rng(3)
    for _ in range(200):
        size = int(rng.integers(1, 30))
        n = rng.integers(1, 5, size)
        blocks = pd.DataFrame({"low": np.arange(size), "high": np.arange(size), "n": n, "hits": rng.integers(0, n + 1)})
        cut = int(rng.integers(0, size + 1))
        parts = pd.concat([pooled(blocks[:cut]), pooled(blocks[cut:])])
        whole = pooled(blocks)
        pd.testing.assert_frame_equal(pooled(parts), whole, check_dtype=False)
        assert (np.diff(whole["hits"] / whole["n"]) > 0).all()


def test_reports_on_scores_not_used_for_fitting(spark, mid_dir, scratch_dir):
    confidence.recalibrated_confidence(spark, mid_dir, f"{scratch_dir}/corrected")
    errors = spark.read.parquet(f"{scratch_dir}/corrected/errors").selectExpr(
        "sum(scores) n", "sum(scores * stated_error) stated", "sum(scores * corrected_error) corrected"
    ).first()
    assert errors["n"] > 500 and errors["corrected"] < errors["stated"] * 1.05
    confidence.prediction_sets(spark, mid_dir, out_dir=f"{scratch_dir}/sets")
    held = spark.read.parquet(f"{scratch_dir}/sets/coverage").selectExpr("sum(scores * share) / sum(scores) held").first()["held"]
    assert abs(held - 0.9) < 0.05


def test_more_coverage_never_removes_a_grade(spark, small_dir):
    narrow, wide = (
        {(r["model_id"], r["sample_id"]): set(r["grades"]) for r in confidence.prediction_sets(spark, small_dir, c).collect()}
        for c in ("1/2", "0.95")
    )
    assert narrow.keys() == wide.keys() and all(narrow[k] <= wide[k] for k in narrow)
    with pytest.raises(ValueError):
        confidence.prediction_sets(spark, small_dir, "1")
