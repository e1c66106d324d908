"""The intake parser gives the same records whatever the chunk size of its
two-level search for quoted breaks."""

import os

from oracle import assert_same

from sommelier.plans import intake_reports as ir
from sommelier.sources import intake


def test_small_chunks_match_sql(spark, monkeypatch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    monkeypatch.setattr(intake, "LINE_CHUNK", 7)
    assert_same(ir.prepare_dataset(spark, data_dir), data_dir, ir.PREPARE_DATASET_SQL)
    assert_same(ir.file_intake_summary(spark, data_dir), data_dir, ir.FILE_INTAKE_SUMMARY_SQL)


def test_labelled_and_malformed_records_partition_all_records(spark):
    from pyspark.sql import functions as F

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labelled = ir.prepare_dataset(spark, data_dir).select("file_name", "line_no")
    malformed = ir.malformed_records(spark, data_dir).select("file_name", "line_no").distinct()
    assert labelled.join(malformed, ["file_name", "line_no"]).count() == 0
    summary = ir.file_intake_summary(spark, data_dir).where("accepted")
    totals = summary.agg(F.sum("records"), F.sum("labelled"), F.sum("quarantined")).first()
    assert totals[0] == labelled.count() + malformed.count()
    assert totals[1] == labelled.count() and totals[2] == malformed.count()
