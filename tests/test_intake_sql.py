"""Intake reports checked against a DuckDB restatement of record assembly."""

import os

import pytest

from oracle import assert_same

from sommelier.plans import intake_reports as ir

CASES = [
    (ir.header_repair, ir.HEADER_REPAIR_SQL),
    (ir.header_validation, ir.HEADER_VALIDATION_SQL),
    (ir.csv_infer_schema, ir.CSV_INFER_SCHEMA_SQL),
    (ir.prepare_dataset, ir.PREPARE_DATASET_SQL),
    (ir.malformed_records, ir.MALFORMED_RECORDS_SQL),
    (ir.file_intake_summary, ir.FILE_INTAKE_SUMMARY_SQL),
    (ir.preview_rows, ir.PREVIEW_ROWS_SQL),
    (ir.intake_load, ir.INTAKE_LOAD_SQL),
    (ir.sanitize_files_job, ir.SANITIZE_FILES_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_intake_report_matches_sql(spark, query, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, data_dir), data_dir, sql)
