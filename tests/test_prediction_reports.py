"""Prediction reports against figures worked out by hand, on made-up rows."""

import datetime as dt

import pytest

from sommelier.plans import prediction_reports
from sommelier.streaming.metrics_stream import PREDICTION_SCHEMA

TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def stored(spark, scratch_dir):
    scores = [
        (1, 1, TIME, 1.0, [0.25, 0.75]),
        (1, 1, TIME, 1.0, [0.25, 0.75]),  # a copy
        (1, 2, TIME, 0.0, [0.25, 0.75]),  # not the most probable grade
        (1, 3, TIME, 1.0, []),
        (1, 4, TIME, None, None),
        (2, 1, TIME, 1.0, None),
        (2, 2, TIME, 1.0, [0.0, 1.0]),
        (2, 9, TIME, 1.0, [0.5, 0.6]),  # an unknown sample
    ]
    tables = {
        "predictions": (scores, PREDICTION_SCHEMA),
        "wine_samples": ([(1, 1), (2, 1), (3, 1), (4, 0)], "sample_id bigint, quality int"),
        "model_registry": ([(1, 2)], "model_id bigint, num_classes int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_calibration_leaves_out_empty_vectors(spark, stored):
    got = {tuple(r) for r in prediction_reports.calibration_table(spark, stored).collect()}
    assert got == {(1, 7, 2, 0.75, 0.5), (2, 9, 1, 1.0, 1.0)}


def test_agreement_of_two_models(spark, stored):
    assert [tuple(r) for r in prediction_reports.model_agreement(spark, stored).collect()] == [(1, 2, 2, 1, 0.5)]


def test_consistency_counts_every_row_of_unregistered_models(spark, stored):
    names = ["rows", "copy_rows", "null_prediction", "null_probability", "wrong_length", "not_argmax", "unknown_sample"]
    got = {r["model_id"]: [r[n] for n in names] for r in prediction_reports.prediction_consistency(spark, stored).collect()}
    assert got == {1: [5, 1, 1, 1, 1, 1, 0], 2: [3, 0, 0, 1, 3, 0, 1]}
