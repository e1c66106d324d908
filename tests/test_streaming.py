"""Streaming jobs keep exactly-once results across restarts and late
copies.  Arrivals are made up for the tests and written in waves; each wave
is followed by a restart of the stream from its checkpoint."""

import datetime as dt
import os

import pytest

from sommelier.plans.training import train_on_samples
from sommelier.streaming.metrics_stream import PREDICTION_SCHEMA, latest_metrics, start_metrics_stream


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_metrics_stream_ignores_repeats(spark, scratch_dir):
    samples = spark.createDataFrame(
        [(1, 5), (2, 6), (3, 7), (4, None)], "sample_id bigint, quality int"
    )
    source, metrics, ckpt = (os.path.join(scratch_dir, n) for n in ("source", "metrics", "ckpt"))
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    wave1 = [(10, 1, ts, 5.0, None), (10, 2, ts, 5.0, None), (10, 4, ts, 6.0, None)]
    # A rewritten copy and a later repeat score of the same samples.
    wave2 = [(10, 1, ts, 5.0, None), (10, 2, ts + dt.timedelta(days=3), 5.0, None), (10, 3, ts, 7.0, None)]
    for wave in (wave1, wave2):
        spark.createDataFrame(wave, PREDICTION_SCHEMA).write.mode("append").parquet(source)
        _run(start_metrics_stream(spark, source, samples, metrics, ckpt))
    (row,) = latest_metrics(spark, metrics).collect()
    assert row["model_id"] == 10 and row["rows"] == 3
    assert row["accuracy"] == pytest.approx(2 / 3)
    # Grade 5: support 1, predicted 2, correct 1; grade 6: support 1, correct 0;
    # grade 7: support 1, predicted 1, correct 1.
    assert row["weighted_f1"] == pytest.approx((2 / 3 + 0 + 1) / 3)
