"""Reports over stored predictions and the model registry.

Each public function takes ``(spark, data_dir)`` and returns a lazy
DataFrame; ``<NAME>_SQL`` beside a report states the same result in DuckDB
SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sommelier.functions.vectors import argmax, array_total, utc_month
from sommelier.operators.metrics import (
    class_stats,
    confusion_counts,
    evaluate,
    per_class_metrics as class_metric_columns,
)
from sommelier.operators.scores import graded_scores, one_score_per
from sommelier.schema import FEATURES
from sommelier.sources.tables import read_table



def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "predictions"), read_table(spark, data_dir, "wine_samples")


# Stored scores of graded samples, one per model and sample, in DuckDB.
_SCORED_SQL = """
scored AS (
  SELECT p.model_id, p.sample_id, p.prediction, s.quality AS label
  FROM (SELECT model_id, sample_id, any_value(prediction) AS prediction
        FROM predictions WHERE prediction IS NOT NULL GROUP BY model_id, sample_id) p
  JOIN (SELECT DISTINCT sample_id, quality FROM wine_samples WHERE quality BETWEEN 0 AND 99) s
    USING (sample_id))"""

_METRICS_SQL = """
cells AS (SELECT {keys}, label, prediction, count(*) AS n FROM scored GROUP BY ALL),
a AS (SELECT {keys}, label AS grade, sum(n) AS support,
             sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS correct
      FROM cells GROUP BY ALL),
p AS (SELECT {keys}, prediction AS grade, sum(n) AS predicted FROM cells GROUP BY ALL)
SELECT {keys}, CAST(sum(support) AS BIGINT) AS rows, sum(correct) / sum(support) AS accuracy,
  sum(2.0 * correct * support / (support + coalesce(predicted, 0))) / sum(support) AS weighted_f1
FROM a LEFT JOIN p USING ({keys}, grade)
GROUP BY ALL"""


def eval_metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of each model's stored predictions against
    the graded samples."""
    predictions, samples = _tables(spark, data_dir)
    scored = graded_scores(predictions, samples)
    return evaluate(scored, ["model_id"])


EVAL_METRICS_BY_MODEL_SQL = "WITH" + _SCORED_SQL + "," + _METRICS_SQL.format(keys="model_id")


def confusion_matrix_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions per model, true grade and predicted grade."""
    predictions, samples = _tables(spark, data_dir)
    counts = confusion_counts(graded_scores(predictions, samples), ["model_id"])
    return counts.select(
        "model_id",
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("predicted"),
        "n",
    )


CONFUSION_MATRIX_BY_MODEL_SQL = (
    "WITH"
    + _SCORED_SQL
    + """
SELECT model_id, label, CAST(prediction AS INTEGER) AS predicted, count(*) AS n
FROM scored GROUP BY ALL"""
)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and grade: support, predicted and correct counts with
    precision, recall and F1."""
    predictions, samples = _tables(spark, data_dir)
    counts = confusion_counts(graded_scores(predictions, samples), ["model_id"])
    return class_metric_columns(class_stats(counts, ["model_id"]), ["model_id"])


PER_CLASS_METRICS_SQL = (
    "WITH"
    + _SCORED_SQL
    + """,
roles AS (
  SELECT model_id, label AS grade, 1 AS support, 0 AS predicted,
         CASE WHEN label = prediction THEN 1 ELSE 0 END AS correct FROM scored
  UNION ALL
  SELECT model_id, CAST(prediction AS INTEGER), 0, 1, 0 FROM scored),
g AS (SELECT model_id, grade, CAST(sum(support) AS BIGINT) AS support,
             CAST(sum(predicted) AS BIGINT) AS predicted,
             CAST(sum(correct) AS BIGINT) AS correct FROM roles GROUP BY ALL)
SELECT model_id, grade, support, predicted, correct,
  CASE WHEN predicted > 0 THEN correct / predicted END AS precision,
  CASE WHEN support > 0 THEN correct / support END AS recall,
  2.0 * correct / (support + predicted) AS f1
FROM g"""
)


def eval_metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 per model and UTC calendar month of scoring."""
    predictions, samples = _tables(spark, data_dir)
    p = predictions.withColumn("month", utc_month(spark, "scored_at"))
    scored = graded_scores(p, samples, keys=("model_id", "sample_id", "month"))
    return evaluate(scored, ["model_id", "month"])


EVAL_METRICS_BY_MONTH_SQL = (
    """WITH scored AS (
  SELECT p.model_id, p.month, p.sample_id, p.prediction, s.quality AS label
  FROM (SELECT model_id, sample_id,
               CAST(date_trunc('month', timezone('UTC', scored_at)) AS DATE) AS month,
               any_value(prediction) AS prediction
        FROM predictions WHERE prediction IS NOT NULL GROUP BY ALL) p
  JOIN (SELECT DISTINCT sample_id, quality FROM wine_samples WHERE quality BETWEEN 0 AND 99) s
    USING (sample_id)),"""
    + _METRICS_SQL.format(keys="model_id, month")
)


def eval_metrics_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of each model's stored predictions per lab,
    the first path segment of the scored sample's delivery file (the whole
    name when it has no folder), to find labs a model serves badly."""
    predictions, samples = _tables(spark, data_dir)
    lab = F.substring_index("source_file", "/", 1).alias("lab")
    scored = graded_scores(predictions, samples, sample_columns=[lab])
    return evaluate(scored, ["model_id", "lab"])


EVAL_METRICS_BY_LAB_SQL = (
    """WITH scored AS (
  SELECT p.model_id, split_part(s.source_file, '/', 1) AS lab, p.sample_id, p.prediction,
         s.quality AS label
  FROM (SELECT model_id, sample_id, any_value(prediction) AS prediction
        FROM predictions WHERE prediction IS NOT NULL GROUP BY ALL) p
  JOIN (SELECT DISTINCT sample_id, quality, source_file FROM wine_samples
        WHERE quality BETWEEN 0 AND 99) s USING (sample_id)),"""
    + _METRICS_SQL.format(keys="model_id, lab")
)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated confidence against observed accuracy, per model and tenth of
    the top class probability."""
    predictions, samples = _tables(spark, data_dir)
    scored = graded_scores(predictions, samples, with_confidence=True)
    conf = F.col("confidence")
    binned = scored.select(
        "model_id",
        F.least(F.floor(conf * 10), F.lit(9)).cast("int").alias("bin"),
        conf,
        (F.col("prediction") == F.col("label")).cast("double").alias("hit"),
    )
    return binned.groupBy("model_id", "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg("hit").alias("accuracy"),
    )


CALIBRATION_TABLE_SQL = """
WITH p AS (SELECT model_id, sample_id, any_value(prediction) AS prediction,
                  any_value(probability) AS probability
           FROM predictions WHERE prediction IS NOT NULL AND list_max(probability) IS NOT NULL
           GROUP BY ALL),
s AS (SELECT DISTINCT sample_id, quality FROM wine_samples WHERE quality BETWEEN 0 AND 99),
c AS (SELECT model_id, list_max(probability) AS confidence,
             CASE WHEN prediction = quality THEN 1.0 ELSE 0.0 END AS hit
      FROM p JOIN s USING (sample_id))
SELECT model_id, CAST(least(floor(confidence * 10), 9) AS INTEGER) AS bin, count(*) AS rows,
       avg(confidence) AS mean_confidence, avg(hit) AS accuracy
FROM c GROUP BY ALL
"""


def _pairs(models: str) -> F.Column:
    """All ``(a, b)`` with a < b from an ascending array of model ids."""
    return F.expr(
        f"flatten(transform(sequence(1, size({models})), i -> "
        f"transform(slice({models}, i + 1, size({models}) - i), "
        f"b -> named_struct('a', element_at({models}, i), 'b', b))))"
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of models: samples both scored and how often they agree.

    Samples are first reduced to the pattern of models that scored them (and,
    for agreement, to the models behind each predicted grade); pairs are only
    expanded from the distinct patterns, weighted by how many samples share
    each, so no per-sample pairing is produced.
    """
    predictions = read_table(spark, data_dir, "predictions")
    scores = one_score_per(predictions)
    per_sample = scores.groupBy("sample_id").agg(
        F.collect_list(F.struct("prediction", "model_id")).alias("votes")
    )
    models = F.sort_array(F.transform("votes", lambda v: v["model_id"]))
    by_grade = F.transform(
        F.array_distinct(F.transform("votes", lambda v: v["prediction"])),
        lambda g: F.sort_array(
            F.transform(F.filter("votes", lambda v: v["prediction"] == g), lambda v: v["model_id"])
        ),
    )
    # One pattern row for the models that scored the sample ("shared") and
    # one per predicted grade for the models that agreed on it ("agree").
    patterns = F.concat(
        F.array(F.struct(F.lit(True).alias("shared"), models.alias("models"))),
        F.transform(by_grade, lambda m: F.struct(F.lit(False).alias("shared"), m.alias("models"))),
    )
    weighted = (
        per_sample.select(F.explode(patterns).alias("p"))
        .select("p.shared", "p.models")
        .where(F.size("models") >= 2)
        .groupBy("shared", "models")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    pairs = weighted.select("shared", "w", F.explode(_pairs("models")).alias("pair")).groupBy(
        F.col("pair.a").alias("model_a"), F.col("pair.b").alias("model_b")
    ).agg(
        F.sum(F.when(F.col("shared"), F.col("w")).otherwise(0)).alias("shared"),
        F.sum(F.when(~F.col("shared"), F.col("w")).otherwise(0)).alias("agree"),
    )
    return pairs.select(
        "model_a", "model_b", "shared", "agree", (F.col("agree") / F.col("shared")).alias("agree_share")
    )


MODEL_AGREEMENT_SQL = """
WITH s AS (SELECT model_id, sample_id, any_value(prediction) AS prediction
           FROM predictions WHERE prediction IS NOT NULL GROUP BY ALL)
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS shared,
       count(*) FILTER (WHERE a.prediction = b.prediction) AS agree,
       count(*) FILTER (WHERE a.prediction = b.prediction) / count(*) AS agree_share
FROM s a JOIN s b ON a.sample_id = b.sample_id AND a.model_id < b.model_id
GROUP BY ALL
"""


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently scored row per model and sample."""
    predictions = read_table(spark, data_dir, "predictions")
    latest = predictions.groupBy("model_id", "sample_id").agg(
        F.max("scored_at").alias("scored_at"),
        F.max_by(F.struct("prediction", "probability"), "scored_at").alias("r"),
    )
    return latest.select("model_id", "sample_id", "scored_at", "r.prediction", "r.probability")


LATEST_PREDICTIONS_SQL = """
SELECT model_id, sample_id, scored_at, prediction, probability FROM predictions
QUALIFY row_number() OVER (PARTITION BY model_id, sample_id ORDER BY scored_at DESC) = 1
"""


def prediction_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of stored predictions per model: copies, nulls, vector lengths,
    predictions that are not the most probable grade, probability sums and
    unknown samples.  All counts include copies.

    Each row is first reduced to what is wrong with it.  Copies are then
    collapsed into distinct rows with a multiplicity, so that no probability
    vector is shuffled and a rewritten batch adds no rows to any later join.
    """
    predictions, samples = _tables(spark, data_dir)
    registry = read_table(spark, data_dir, "model_registry").select("model_id", "num_classes")
    prob, pred, k = F.col("probability"), F.col("prediction"), F.col("k")
    checked = predictions.select(
        "model_id",
        "sample_id",
        "scored_at",
        "prediction",
        F.when(prob.isNotNull(), F.size(prob)).alias("length"),
        (pred.isNotNull() & prob.isNotNull() & (pred != argmax(prob))).alias("not_argmax"),
        (prob.isNotNull() & (F.abs(array_total(prob) - 1.0) > 1e-5)).alias("sum_off"),
    )
    distinct_rows = checked.groupBy(*checked.columns).agg(F.count(F.lit(1)).alias("k"))
    flagged = distinct_rows.join(registry, "model_id", "left")

    def weighted(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, k).otherwise(F.lit(0)))

    # Every row of a model that is not registered counts, with or without probabilities.
    wrong_length = F.col("num_classes").isNull() | (F.col("length") != F.col("num_classes"))
    per_sample = flagged.groupBy("model_id", "sample_id").agg(
        F.sum(k).alias("rows"),
        F.sum(k - 1).alias("copy_rows"),
        weighted(pred.isNull()).alias("null_prediction"),
        weighted(F.col("length").isNull()).alias("null_probability"),
        weighted(wrong_length).alias("wrong_length"),
        weighted(F.col("not_argmax")).alias("not_argmax"),
        weighted(F.col("sum_off")).alias("sum_off"),
    )
    known = samples.select("sample_id").distinct().withColumn("known", F.lit(True))
    joined = per_sample.join(known, "sample_id", "left")
    counts = ["rows", "copy_rows", "null_prediction", "null_probability", "wrong_length", "not_argmax", "sum_off"]
    return joined.groupBy("model_id").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.sum(F.when(F.col("known").isNull(), F.col("rows")).otherwise(F.lit(0))).alias("unknown_sample"),
    )


PREDICTION_CONSISTENCY_SQL = """
WITH d AS (SELECT model_id, sample_id, scored_at, prediction, probability, count(*) AS k
           FROM predictions GROUP BY ALL),
j AS (SELECT d.*, r.num_classes,
             d.sample_id IN (SELECT sample_id FROM wine_samples) AS known
      FROM d LEFT JOIN model_registry r USING (model_id))
SELECT model_id, CAST(sum(k) AS BIGINT) AS rows, CAST(sum(k - 1) AS BIGINT) AS copy_rows,
  CAST(sum(CASE WHEN prediction IS NULL THEN k ELSE 0 END) AS BIGINT) AS null_prediction,
  CAST(sum(CASE WHEN probability IS NULL THEN k ELSE 0 END) AS BIGINT) AS null_probability,
  CAST(sum(CASE WHEN num_classes IS NULL OR (probability IS NOT NULL AND len(probability) <> num_classes)
           THEN k ELSE 0 END) AS BIGINT) AS wrong_length,
  CAST(sum(CASE WHEN prediction IS NOT NULL AND probability IS NOT NULL
            AND prediction <> list_position(probability, list_max(probability)) - 1
           THEN k ELSE 0 END) AS BIGINT) AS not_argmax,
  CAST(sum(CASE WHEN probability IS NOT NULL AND abs(list_sum(probability) - 1.0) > 1e-5
           THEN k ELSE 0 END) AS BIGINT) AS sum_off,
  CAST(sum(CASE WHEN NOT known THEN k ELSE 0 END) AS BIGINT) AS unknown_sample
FROM j GROUP BY model_id
"""


def model_feature_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered models whose feature list differs from the standard
    eleven names in vector order: missing and extra names, and whether
    only the order differs."""
    registry = read_table(spark, data_dir, "model_registry")
    standard = F.array(*[F.lit(c) for c in FEATURES])
    feats = F.col("features")
    missing = F.filter(standard, lambda x: ~F.array_contains(feats, x))
    extra = F.filter(feats, lambda x: ~F.array_contains(standard, x))
    return registry.select(
        "model_id",
        F.size(feats).alias("num_features"),
        (feats == standard).alias("standard"),
        ((F.size(missing) == 0) & (F.size(extra) == 0)).alias("same_set"),
        missing.alias("missing"),
        extra.alias("extra"),
    )


def _feature_check_sql() -> str:
    std = "[" + ", ".join(f"'{c}'" for c in FEATURES) + "]"
    return f"""
SELECT model_id, CAST(len(features) AS INTEGER) AS num_features, features = {std} AS standard,
  len(list_filter({std}, lambda x: NOT list_contains(features, x))) = 0
    AND len(list_filter(features, lambda x: NOT list_contains({std}, x))) = 0 AS same_set,
  list_filter({std}, lambda x: NOT list_contains(features, x)) AS missing,
  list_filter(features, lambda x: NOT list_contains({std}, x)) AS extra
FROM model_registry
"""


MODEL_FEATURE_ORDER_CHECK_SQL = _feature_check_sql()
