"""Curated samples, correlations and suspect grades, against SQL and by hand."""

import os

import pytest

from oracle import assert_same

from sommelier.plans import curation, training
from sommelier.schema import MEASUREMENTS
from sommelier.sources.tables import read_table

CASES = [
    (curation.curate_samples, curation.CURATE_SAMPLES_SQL),
    (curation.measurement_correlations, curation.MEASUREMENT_CORRELATIONS_SQL),
    (curation.suspect_grades, curation.SUSPECT_GRADES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, query, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_curated_values_by_hand(spark):
    # Made-up readings: grams per litre, an impossible alcohol, an infinite pH, no grade.
    reading = dict.fromkeys(MEASUREMENTS, 1.0) | {
        "sample_id": 1, "density": 997.0, "alcohol": 0.0, "pH": float("inf"), "chlorides": None, "quality": -1,
    }
    schema = "sample_id bigint, " + ", ".join(f"{c} double" for c in MEASUREMENTS) + ", quality int"
    row = curation.curated(spark.createDataFrame([reading, reading], schema)).collect()
    assert len(row) == 1
    assert (row[0]["density"], row[0]["alcohol"], row[0]["pH"], row[0]["quality"]) == (0.997, None, None, None)
    assert row[0]["changes"] == ["density", "pH", "alcohol", "quality"]


def test_ties_share_their_average_rank(spark):
    rows = spark.createDataFrame([("a", v) for v in (5.0, 1.0, 5.0, 9.0)] + [("b", 2.0)], "column string, value double")
    got = {(r["column"], r["value"]): r["rank"] for r in curation.average_ranks(rows).collect()}
    assert got == {("a", 1.0): 1.0, ("a", 5.0): 2.5, ("a", 9.0): 4.0, ("b", 2.0): 1.0}


def test_only_a_better_model_is_promoted(spark, small_dir, scratch_dir):
    first = {r["model"]: r for r in training.retrain_and_promote(spark, small_dir).collect()}
    late = "loaded_at >= timestamp'2024-01-01 00:00:00Z'"
    labels = read_table(spark, small_dir, "wine_samples").where(late).select("sample_id").distinct().count()
    assert 0 < first["current"]["test_rows"] == first["challenger"]["test_rows"] <= labels
    assert first["current"]["train_rows"] < first["challenger"]["train_rows"]
    assert first["challenger"]["promoted"] == (first["challenger"]["weighted_f1"] > first["current"]["weighted_f1"])
    # A model never replaces its equal.
    model_dir = os.path.join(scratch_dir, "model")
    training.train_on_samples(spark, small_dir, model_dir)
    again = {r["model"]: r for r in training.retrain_and_promote(spark, small_dir, model_dir).collect()}
    assert again["current"]["train_rows"] is None and not again["current"]["promoted"]
    with pytest.raises(ValueError):
        training.retrain_and_promote(spark, small_dir, model_dir, test_from="2999-01-01")
