"""Reports over the stored sample table (``wine_samples``).

Each public function takes ``(spark, data_dir)`` and returns a lazy
DataFrame.  Where a report has an exact answer, a DuckDB statement of the
same result sits beside it as ``<NAME>_SQL``; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sommelier.functions.text import sanitize
from sommelier.operators.samples import (
    assemble,
    cast_measurements,
    eligibility_reasons,
    eligible,
    measurements_complete,
    valid_grade,
)
from sommelier.operators.stump import gini_stump_split
from sommelier.operators.profile import (
    approx_distinct_by,
    approx_medians_by,
    approx_quantiles,
    describe_columns,
)
from sommelier.schema import DOUBLE_MEASUREMENTS, MEASUREMENTS, TARGET
from sommelier.sources.tables import read_table

QUANTILE_PROBS = (0.01, 0.25, 0.5, 0.75, 0.99)
# percentile_approx accuracy: rank error at most n / 10000, well inside the
# stated bound of 0.001 * n.
QUANTILE_ACCURACY = 10000
# HLL sketch size for distinct counts: 2^14 registers, a relative standard
# error near 0.8%, so the 5% bound sits about six errors out.
DISTINCT_LG_K = 14


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_samples")


def _measure_cols() -> list[str]:
    return ["sample_id", *MEASUREMENTS, TARGET]


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and eleven-value feature vector of each eligible sample."""
    s = _samples(spark, data_dir).select(*_measure_cols()).where(eligible())
    return assemble(s.dropDuplicates(["sample_id"]))


ASSEMBLE_FEATURES_SQL = """
SELECT DISTINCT sample_id, CAST(quality AS DOUBLE) AS label,
  [CAST(alcohol AS DOUBLE), sulphates, pH, density,
   CAST(free_sulfur_dioxide AS DOUBLE), CAST(total_sulfur_dioxide AS DOUBLE),
   chlorides, residual_sugar, citric_acid, volatile_acidity, fixed_acidity] AS features
FROM wine_samples
WHERE fixed_acidity IS NOT NULL AND NOT isnan(fixed_acidity)
  AND volatile_acidity IS NOT NULL AND NOT isnan(volatile_acidity)
  AND citric_acid IS NOT NULL AND NOT isnan(citric_acid)
  AND residual_sugar IS NOT NULL AND NOT isnan(residual_sugar)
  AND chlorides IS NOT NULL AND NOT isnan(chlorides)
  AND free_sulfur_dioxide IS NOT NULL AND total_sulfur_dioxide IS NOT NULL
  AND density IS NOT NULL AND NOT isnan(density)
  AND pH IS NOT NULL AND NOT isnan(pH)
  AND sulphates IS NOT NULL AND NOT isnan(sulphates)
  AND alcohol IS NOT NULL AND NOT isnan(alcohol)
  AND quality BETWEEN 0 AND 99
"""


def cast_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with the measurements and grade cast to double."""
    return cast_measurements(_samples(spark, data_dir))


CAST_TO_DOUBLE_SQL = """
SELECT sample_id,
  CAST(fixed_acidity AS DOUBLE) AS fixed_acidity, CAST(volatile_acidity AS DOUBLE) AS volatile_acidity,
  CAST(citric_acid AS DOUBLE) AS citric_acid, CAST(residual_sugar AS DOUBLE) AS residual_sugar,
  CAST(chlorides AS DOUBLE) AS chlorides, CAST(free_sulfur_dioxide AS DOUBLE) AS free_sulfur_dioxide,
  CAST(total_sulfur_dioxide AS DOUBLE) AS total_sulfur_dioxide, CAST(density AS DOUBLE) AS density,
  CAST(pH AS DOUBLE) AS pH, CAST(sulphates AS DOUBLE) AS sulphates, CAST(alcohol AS DOUBLE) AS alcohol,
  CAST(quality AS DOUBLE) AS quality
FROM wine_samples
"""


def training_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct sample: usable for training or not, with each broken rule."""
    s = _samples(spark, data_dir).select(*_measure_cols()).dropDuplicates(["sample_id"])
    reasons = eligibility_reasons()
    return s.select(
        "sample_id",
        (F.size(reasons) == 0).alias("eligible"),
        reasons.alias("reasons"),
    )


def _eligibility_sql() -> str:
    any_null = " OR ".join(f"{c} IS NULL" for c in MEASUREMENTS)
    any_nan = " OR ".join(f"coalesce(isnan({c}), false)" for c in DOUBLE_MEASUREMENTS)
    return f"""
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM wine_samples),
r AS (
  SELECT sample_id, list_filter([
    CASE WHEN {any_null} THEN 'null_feature' END,
    CASE WHEN {any_nan} THEN 'nan_feature' END,
    CASE WHEN quality IS NULL THEN 'ungraded' END,
    CASE WHEN quality IS NOT NULL AND quality NOT BETWEEN 0 AND 99 THEN 'bad_label' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM s)
SELECT sample_id, len(reasons) = 0 AS eligible, reasons FROM r
"""


TRAINING_ELIGIBILITY_SQL = _eligibility_sql()


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct samples per grade (null included) and each valid grade's
    share of all graded samples."""
    s = _samples(spark, data_dir).select("sample_id", TARGET).dropDuplicates(["sample_id"])
    counts = s.groupBy(TARGET).agg(F.count(F.lit(1)).alias("samples"))
    # The window spans the per-grade table only: one row per distinct grade.
    graded = F.sum(F.when(valid_grade(), F.col("samples"))).over(Window.partitionBy())
    return counts.select(
        F.col(TARGET).cast("int").alias(TARGET),
        "samples",
        F.when(valid_grade(), F.col("samples") / graded).alias("share"),
    )


LABEL_DISTRIBUTION_SQL = """
WITH s AS (SELECT DISTINCT ON (sample_id) sample_id, quality FROM wine_samples),
c AS (SELECT quality, count(*) AS samples FROM s GROUP BY quality)
SELECT quality, samples,
  CASE WHEN quality BETWEEN 0 AND 99 THEN
    samples / (SELECT sum(samples) FROM c WHERE quality BETWEEN 0 AND 99) END AS share
FROM c
"""


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present, null and NaN counts, mean, sample standard deviation,
    minimum and maximum of each measurement over distinct samples."""
    s = _samples(spark, data_dir).select("sample_id", *MEASUREMENTS).dropDuplicates(["sample_id"])
    return describe_columns(s, MEASUREMENTS, DOUBLE_MEASUREMENTS)


def _summary_sql() -> str:
    parts = []
    for c in MEASUREMENTS:
        is_nan = f"isnan({c})" if c in DOUBLE_MEASUREMENTS else "false"
        ok = f"({c} IS NOT NULL AND NOT {is_nan})"
        parts.append(
            f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {ok}) AS present, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {is_nan}) AS nans, "
            f"avg(CAST({c} AS DOUBLE)) FILTER (WHERE {ok}) AS mean, "
            f"stddev_samp(CAST({c} AS DOUBLE)) FILTER (WHERE {ok}) AS stddev, "
            f"min(CAST({c} AS DOUBLE)) FILTER (WHERE {ok}) AS min, "
            f"max(CAST({c} AS DOUBLE)) FILTER (WHERE {ok}) AS max FROM s"
        )
    return (
        "WITH s AS (SELECT DISTINCT ON (sample_id) * FROM wine_samples)\n"
        + "\nUNION ALL\n".join(parts)
    )


FEATURE_SUMMARY_SQL = _summary_sql()


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of every
    measurement over distinct samples (rank error below n / 10000)."""
    s = _samples(spark, data_dir).select("sample_id", *MEASUREMENTS).dropDuplicates(["sample_id"])
    return approx_quantiles(s, MEASUREMENTS, QUANTILE_PROBS, QUANTILE_ACCURACY)


def feature_medians_by_grade_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of each measurement per grade over eligible
    samples (rank error below n / 10000)."""
    s = _samples(spark, data_dir).select(*_measure_cols()).where(eligible())
    s = s.dropDuplicates(["sample_id"])
    return approx_medians_by(s, TARGET, MEASUREMENTS, QUANTILE_ACCURACY)


def distinct_samples_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HLL sketch estimate of distinct samples per source file, plus one
    row (source_file null) for all files together."""
    s = _samples(spark, data_dir).select("source_file", "sample_id")
    return approx_distinct_by(s, "source_file", "sample_id", "approx_samples", DISTINCT_LG_K)


def redelivered_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples delivered more than once, with their number of copies."""
    s = _samples(spark, data_dir).select("sample_id", "source_file", "loaded_at")
    # Copies are equal in every column; text among the keys keeps the aggregate hashed.
    copies = s.groupBy("sample_id", "source_file", "loaded_at").agg(F.count(F.lit(1)).alias("copies"))
    return copies.where("copies > 1").select("sample_id", "copies", "source_file", "loaded_at")


REDELIVERED_SAMPLES_SQL = """
SELECT sample_id, count(*) AS copies, any_value(source_file) AS source_file,
       any_value(loaded_at) AS loaded_at
FROM wine_samples GROUP BY sample_id HAVING count(*) > 1
"""


def repeated_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more different samples with identical measurements
    and grade (nulls match nulls, NaN matches NaN).

    Groups are first counted (combined map-side); only groups of two or
    more are joined back, null-safely, to collect their ids, so singleton
    groups never build id lists.  Grouping and join keys are normalised by
    Spark, so NaN equals NaN and -0.0 equals 0.0.
    """
    keys = [*MEASUREMENTS, TARGET]
    s = _samples(spark, data_dir).select("sample_id", *keys).dropDuplicates(["sample_id"])
    repeated = (
        s.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("samples"))
        .where(F.col("samples") >= 2)
        .select(*[F.col(k).alias(f"_{k}") for k in keys])
    )
    match = None
    for k in keys:
        cond = s[k].eqNullSafe(repeated[f"_{k}"])
        match = cond if match is None else match & cond
    members = s.join(repeated, match, "left_semi")
    return (
        members.groupBy(*keys)
        .agg(
            F.min("sample_id").alias("first_sample"),
            F.count(F.lit(1)).alias("samples"),
            F.sort_array(F.collect_list("sample_id")).alias("sample_ids"),
        )
        .select("first_sample", "samples", "sample_ids")
    )


REPEATED_MEASUREMENTS_SQL = """
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM wine_samples)
SELECT min(sample_id) AS first_sample, count(*) AS samples, list_sort(list(sample_id)) AS sample_ids
FROM s
GROUP BY fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides,
  free_sulfur_dioxide, total_sulfur_dioxide, density, pH, sulphates, alcohol, quality
HAVING count(*) >= 2
"""


def grade_mix_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: distinct, graded and eligible samples and the
    mean grade.  The per-file aggregate is combined map-side, so a file
    holding a large share of all rows does not land on one task whole."""
    s = _samples(spark, data_dir).select("source_file", *_measure_cols()).distinct()
    return s.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(valid_grade(), F.lit(1))).alias("graded"),
        F.count(F.when(eligible(), F.lit(1))).alias("eligible"),
        F.avg(F.when(valid_grade(), F.col(TARGET))).alias("mean_grade"),
    )


def _complete_sql() -> str:
    conds = []
    for c in MEASUREMENTS:
        conds.append(f"{c} IS NOT NULL")
        if c in DOUBLE_MEASUREMENTS:
            conds.append(f"NOT isnan({c})")
    return " AND ".join(conds)


GRADE_MIX_BY_FILE_SQL = f"""
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM wine_samples)
SELECT source_file, count(*) AS samples,
  count(*) FILTER (WHERE quality BETWEEN 0 AND 99) AS graded,
  count(*) FILTER (WHERE quality BETWEEN 0 AND 99 AND coalesce({_complete_sql()}, false)) AS eligible,
  avg(quality) FILTER (WHERE quality BETWEEN 0 AND 99) AS mean_grade
FROM s GROUP BY source_file
"""


# A load is late when it comes more than this many days after sampling.
LATE_LOAD_DAYS = 30


def late_loads_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: distinct samples, those with a sampling time, those
    loaded more than 30 days after sampling, and the mean and largest lag in
    days, so late deliveries are seen before they shift a training window.

    Copies are collapsed first; the per-file aggregate is
    then combined map-side.
    """
    s = _samples(spark, data_dir).select("sample_id", "source_file", "sampled_at", "loaded_at").distinct()
    lag = (F.unix_micros("loaded_at") - F.unix_micros("sampled_at")) / F.lit(86_400_000_000.0)
    return s.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count("sampled_at").alias("with_sampled_at"),
        F.count(F.when(lag > LATE_LOAD_DAYS, F.lit(1))).alias("late"),
        F.avg(lag).alias("mean_lag_days"),
        F.max(lag).alias("max_lag_days"),
    )


LATE_LOADS_BY_FILE_SQL = f"""
WITH s AS (SELECT DISTINCT ON (sample_id) sample_id, source_file,
             (epoch_us(loaded_at) - epoch_us(sampled_at)) / 86400000000.0 AS lag
           FROM wine_samples)
SELECT source_file, count(*) AS samples, count(lag) AS with_sampled_at,
  count(*) FILTER (WHERE lag > {LATE_LOAD_DAYS}) AS late,
  avg(lag) AS mean_lag_days, max(lag) AS max_lag_days
FROM s GROUP BY source_file
"""


def sanitize_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taster notes with double quotes deleted and spaces turned into '_'."""
    s = _samples(spark, data_dir).select("sample_id", "taster_note").distinct()
    return s.select("sample_id", sanitize("taster_note").alias("note_clean"))


SANITIZE_NOTES_SQL = """
SELECT DISTINCT sample_id, replace(replace(taster_note, '"', ''), ' ', '_') AS note_clean
FROM wine_samples
"""


def unscored_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples with complete measurements that no model has scored yet.

    Copies and repeat scores are collapsed map-side before the anti join.
    """
    s = (
        _samples(spark, data_dir)
        .select("sample_id", "source_file", "loaded_at", *MEASUREMENTS)
        .where(measurements_complete())
        .select("sample_id", "source_file", "loaded_at")
        .distinct()
    )
    scored = (
        read_table(spark, data_dir, "predictions")
        .where(F.col("prediction").isNotNull())
        .select("sample_id")
        .distinct()
    )
    return s.join(scored, "sample_id", "left_anti")


UNSCORED_SAMPLES_SQL = f"""
SELECT DISTINCT sample_id, source_file, loaded_at FROM wine_samples
WHERE {_complete_sql()}
  AND sample_id NOT IN (SELECT sample_id FROM predictions WHERE prediction IS NOT NULL)
"""


def gini_stump(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-split tree on floor(alcohol) by Gini impurity: the chosen
    threshold and the grade counts on each side."""
    s = _samples(spark, data_dir).select(*_measure_cols()).where(eligible())
    s = s.dropDuplicates(["sample_id"])
    x = s.select(F.floor("alcohol").cast("double").alias("x"), F.col(TARGET).cast("int").alias("label"))
    out = gini_stump_split(x, "x", "label")
    return out.select("threshold", "is_left", F.col("label").alias("quality"), "n")


GINI_STUMP_SQL = f"""
WITH e AS (SELECT DISTINCT ON (sample_id) * FROM wine_samples
           WHERE {_complete_sql()} AND quality BETWEEN 0 AND 99),
t AS (SELECT CAST(floor(alcohol) AS DOUBLE) AS x, quality AS label FROM e),
d AS (SELECT DISTINCT x FROM t),
v AS (SELECT (x + lead(x) OVER (ORDER BY x)) / 2 AS threshold FROM d),
c AS (SELECT threshold, x <= threshold AS is_left, label, count(*) AS n
      FROM t CROSS JOIN v WHERE threshold IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT threshold, sum(n * n) / sum(n) AS purity FROM c GROUP BY threshold, is_left),
b AS (SELECT threshold FROM g GROUP BY threshold ORDER BY sum(purity) DESC, threshold LIMIT 1)
SELECT threshold, is_left, label AS quality, n FROM c JOIN b USING (threshold)
"""
