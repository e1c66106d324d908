"""Drift, delivery gaps and models in force, against SQL and by hand."""

import datetime as dt
import os

import pytest

from oracle import assert_same

from sommelier.plans import monitoring

CASES = [
    (monitoring.feature_drift_by_model, monitoring.FEATURE_DRIFT_SQL),
    (monitoring.delivery_gaps, monitoring.DELIVERY_GAPS_SQL),
    (monitoring.model_in_force, monitoring.MODEL_IN_FORCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, query, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, data_dir), data_dir, sql)


def _day(day: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def test_gaps_by_hand(spark, scratch_dir):
    # Made-up deliveries: a gap of exactly a week is none, a silent lab has an open one.
    rows = [("a/1", 0), ("a/2", 7), ("a/2", 7), ("a/3", 14.5), ("b", 1), ("a/4", 20)]
    rows = [(name, _day(day)) for name, day in rows]
    spark.createDataFrame(rows, "source_file string, loaded_at timestamp").write.parquet(f"{scratch_dir}/wine_samples.parquet")
    got = {(r["lab"], r["first_after"] is None, r["days"]) for r in monitoring.delivery_gaps(spark, scratch_dir).collect()}
    assert got == {("a", False, 7.5), ("b", True, 19.0)}
    assert monitoring.delivery_gaps(spark, scratch_dir, days=19).count() == 0


def test_newest_before_excludes_the_same_moment(spark):
    events = spark.createDataFrame([(_day(1), "x"), (_day(3.5), "y")], "at timestamp, name string")
    rows = spark.createDataFrame([(i, _day(d)) for i, d in enumerate([0, 1, 1.25, 3.5, 3.75, 90])] + [(6, None)], "id int, t timestamp")
    got = {r["id"]: r["name"] for r in monitoring.newest_before(rows, "t", events, "at").collect()}
    assert got == {0: None, 1: None, 2: "x", 3: "x", 4: "y", 5: "y", 6: None}
