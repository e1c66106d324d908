"""Identities that hold between reports over the same tables."""

import os

import pytest
from pyspark.sql import functions as F

from sommelier.plans import prediction_reports as pr
from sommelier.plans import sample_reports as sr
from sommelier.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_eligibility_matches_assembled_samples(spark, folder):
    eligible = sr.training_eligibility(spark, folder).where("eligible").select("sample_id")
    assembled = sr.assemble_features(spark, folder).select("sample_id")
    assert eligible.exceptAll(assembled).count() == 0 and assembled.exceptAll(eligible).count() == 0


def test_grade_counts_cover_every_sample(spark, folder):
    total = read_table(spark, folder, "wine_samples").select("sample_id").distinct().count()
    assert sr.label_distribution(spark, folder).agg(F.sum("samples")).first()[0] == total


def test_copies_add_up_to_rows(spark, folder):
    samples = read_table(spark, folder, "wine_samples")
    copies = sr.redelivered_samples(spark, folder)
    singles = samples.groupBy("sample_id").count().where("count = 1").count()
    assert (copies.agg(F.sum("copies")).first()[0] or 0) + singles == samples.count()


def test_confusion_counts_match_evaluated_rows(spark, folder):
    per_model = pr.confusion_matrix_by_model(spark, folder).groupBy("model_id").agg(F.sum("n").alias("n"))
    rows = pr.eval_metrics_by_model(spark, folder).select("model_id", "rows")
    joined = per_model.join(rows, "model_id", "full")
    assert joined.where(F.col("n").isNull() | F.col("rows").isNull() | (F.col("n") != F.col("rows"))).count() == 0


def test_latest_predictions_is_idempotent(spark, folder, scratch_dir):
    once = pr.latest_predictions(spark, folder)
    again_dir = os.path.join(scratch_dir, "tables")
    once.write.parquet(os.path.join(again_dir, "predictions.parquet"))
    twice = pr.latest_predictions(spark, again_dir)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_clean_notes_lose_only_quotes(spark, folder):
    notes = read_table(spark, folder, "wine_samples").select("sample_id", "taster_note").dropDuplicates(["sample_id"])
    joined = sr.sanitize_notes(spark, folder).join(notes, "sample_id")
    bad = joined.where(
        F.length("note_clean") != F.length("taster_note") - (F.length("taster_note") - F.length(F.replace("taster_note", F.lit('"'), F.lit(""))))
    )
    assert bad.count() == 0
    assert joined.where(F.col("taster_note").isNull() != F.col("note_clean").isNull()).count() == 0


def test_header_repair_is_idempotent(spark, folder):
    from sommelier.functions.text import repair_name
    from sommelier.plans import intake_reports as ir

    repaired = ir.header_repair(spark, folder)
    assert repaired.where(repair_name("repaired") != F.col("repaired")).count() == 0
