"""Reports with an exact answer, checked against their DuckDB statements."""

import os

import pytest

from oracle import assert_same

from sommelier.plans import prediction_reports as pr
from sommelier.plans import sample_reports as sr

CASES = [
    (sr.assemble_features, sr.ASSEMBLE_FEATURES_SQL),
    (sr.cast_to_double, sr.CAST_TO_DOUBLE_SQL),
    (sr.training_eligibility, sr.TRAINING_ELIGIBILITY_SQL),
    (sr.label_distribution, sr.LABEL_DISTRIBUTION_SQL),
    (sr.feature_summary, sr.FEATURE_SUMMARY_SQL),
    (sr.redelivered_samples, sr.REDELIVERED_SAMPLES_SQL),
    (sr.repeated_measurements, sr.REPEATED_MEASUREMENTS_SQL),
    (sr.grade_mix_by_file, sr.GRADE_MIX_BY_FILE_SQL),
    (sr.late_loads_by_file, sr.LATE_LOADS_BY_FILE_SQL),
    (sr.sanitize_notes, sr.SANITIZE_NOTES_SQL),
    (sr.unscored_samples, sr.UNSCORED_SAMPLES_SQL),
    (sr.gini_stump, sr.GINI_STUMP_SQL),
    (pr.eval_metrics_by_model, pr.EVAL_METRICS_BY_MODEL_SQL),
    (pr.confusion_matrix_by_model, pr.CONFUSION_MATRIX_BY_MODEL_SQL),
    (pr.per_class_metrics, pr.PER_CLASS_METRICS_SQL),
    (pr.eval_metrics_by_month, pr.EVAL_METRICS_BY_MONTH_SQL),
    (pr.eval_metrics_by_lab, pr.EVAL_METRICS_BY_LAB_SQL),
    (pr.calibration_table, pr.CALIBRATION_TABLE_SQL),
    (pr.model_agreement, pr.MODEL_AGREEMENT_SQL),
    (pr.latest_predictions, pr.LATEST_PREDICTIONS_SQL),
    (pr.prediction_consistency, pr.PREDICTION_CONSISTENCY_SQL),
    (pr.model_feature_order_check, pr.MODEL_FEATURE_ORDER_CHECK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, query, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, data_dir), data_dir, sql)
