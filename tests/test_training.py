"""Training and scoring jobs: their results are recomputed independently
from the saved models, MLlib's evaluator or plain pandas."""

import math
import os

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F
from sommelier.operators.metrics import evaluate
from sommelier.operators.samples import eligible_samples
from sommelier.plans import intake_reports as ir
from sommelier.plans import training as tr
from sommelier.sources.tables import read_table


def _mllib_metrics(df):
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    return ev.setMetricName("accuracy").evaluate(df), ev.setMetricName("f1").evaluate(df)


def test_metrics_hand_example(spark):
    # Class 3 is never predicted, class 8 is predicted but never true.
    pairs = [(5, 5), (5, 5), (5, 5), (5, 6), (6, 6), (6, 5), (6, 5), (7, 7), (7, 8), (3, 5)]
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "label double, prediction double")
    row = evaluate(df).first()
    assert row["rows"] == 10
    assert row["accuracy"] == pytest.approx(0.5)
    assert row["weighted_f1"] == pytest.approx(37 / 75)
    acc, f1 = _mllib_metrics(df)
    assert row["accuracy"] == pytest.approx(acc)
    assert row["weighted_f1"] == pytest.approx(f1)


def test_metrics_empty_input_gives_nulls(spark):
    df = spark.createDataFrame([], "label double, prediction double")
    row = evaluate(df).first()
    assert row["rows"] == 0 and row["accuracy"] is None and row["weighted_f1"] is None


def test_train_job_rejects_empty_input(spark, small_dir, scratch_dir):
    with pytest.raises(ValueError):
        tr.train_job(spark, small_dir, pattern="no-such-file", model_dir=os.path.join(scratch_dir, "m"))


def test_holdout_evaluation(spark, mid_dir):
    out = {r["split"]: r for r in tr.holdout_evaluation(spark, mid_dir).collect()}
    labelled = eligible_samples(read_table(spark, mid_dir, "wine_samples")).toPandas()
    train = labelled[labelled.sample_id % 5 != 0]
    hold = labelled[labelled.sample_id % 5 == 0]
    counts = train.label.value_counts()
    majority = min(g for g, n in counts.items() if n == counts.max())
    assert out["train"]["rows"] == len(train) and out["holdout"]["rows"] == len(hold)
    assert out["holdout"]["majority_accuracy"] == pytest.approx((hold.label == majority).mean())
    assert out["train"]["majority_accuracy"] == pytest.approx((train.label == majority).mean())
    assert out["holdout"]["accuracy"] > out["holdout"]["majority_accuracy"]


def test_model_roundtrip(spark, small_dir, scratch_dir):
    out = tr.model_roundtrip(spark, small_dir, model_dir=os.path.join(scratch_dir, "m"))
    eligible = eligible_samples(read_table(spark, small_dir, "wine_samples")).select("sample_id")
    assert out.select("sample_id").exceptAll(eligible).count() == 0
    assert eligible.exceptAll(out.select("sample_id")).count() == 0
    assert out.where(~F.col("same_output")).count() == 0


def test_repeatable_training(spark, small_dir):
    rows = tr.repeatable_training(spark, small_dir).collect()
    assert len(rows) == 2 and all(r["same_as_first"] for r in rows)
    assert rows[0]["input_partitions"] is None and rows[1]["input_partitions"] == 7


def test_score_intake_files(spark, small_dir, scratch_dir):
    out = tr.score_intake_files(spark, small_dir, out_dir=os.path.join(scratch_dir, "o"))
    assert out.select("file_name", "line_no").distinct().count() == out.count()
    prepared = ir.prepare_dataset(spark, small_dir).select("file_name", "line_no")
    # Every labelled record is scorable.
    assert prepared.exceptAll(out.select("file_name", "line_no")).count() == 0


def test_train_and_validate(spark, mid_dir, scratch_dir):
    out = {r["split"]: r for r in tr.train_and_validate(spark, mid_dir, model_dir=os.path.join(scratch_dir, "m")).collect()}
    prepared = ir.prepare_dataset(spark, mid_dir)
    total = prepared.count()
    assert out["training"]["rows"] + out["validation"]["rows"] == total
    with pytest.raises(ValueError):
        tr.train_and_validate(spark, mid_dir, "inbox/**", "inbox/coast-lab/**")
