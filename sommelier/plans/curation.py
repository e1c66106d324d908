"""Curated samples and what they show: one clean table for analysis,
correlations between its columns, and grades that deserve another tasting.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sommelier.operators.samples import valid_grade
from sommelier.operators.scores import sample_grades
from sommelier.schema import DOUBLE_MEASUREMENTS, MAX_LABEL, MEASUREMENTS, MIN_LABEL, TARGET
from sommelier.session import job_dir
from sommelier.sources.tables import read_table

# A density above this was reported in g/L instead of g/cm3.
MAX_DENSITY = 100
COLUMNS = (*MEASUREMENTS, TARGET)
PAIRS = tuple(combinations(COLUMNS, 2))
# Value ranges that ranks are counted in, so that no task sorts a whole column.
RANK_RANGES = 256


def _impossible(name: str) -> Column:
    value = F.col(name)
    if name == TARGET:
        return ~valid_grade()
    bad = value < 0
    if name in DOUBLE_MEASUREMENTS:
        bad = bad | F.isnan(value) | (value == float("inf"))
    return bad | (value == 0) if name == "alcohol" else bad


def curated(samples: DataFrame) -> DataFrame:
    """One row per distinct sample with repaired units, impossible readings as
    null, and ``changes``: the names of the columns that this altered."""
    in_grams_per_litre = (F.col("density") > MAX_DENSITY) & ~F.isnan("density")
    values, changes = {}, []
    for name in COLUMNS:
        repaired = F.when(in_grams_per_litre, F.col(name) / 1000).otherwise(F.col(name)) if name == "density" else F.col(name)
        altered = _impossible(name) | in_grams_per_litre if name == "density" else _impossible(name)
        values[name] = F.when(~_impossible(name), repaired)
        changes.append(F.when(F.col(name).isNotNull() & altered, F.lit(name)))
    columns = [values[c].alias(c) if c in values else F.col(c) for c in samples.columns]
    return samples.distinct().select(*columns, F.array_compact(F.array(*changes)).alias("changes"))


def curate_samples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the :func:`curated` samples, replacing earlier output, and return
    the written table.  Nothing is imputed and no sample is dropped."""
    out = job_dir(spark, "curated_samples", out_dir)
    curated(read_table(spark, data_dir, "wine_samples")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _clean_sql() -> str:
    parts, changes = [], []
    for c in COLUMNS:
        bad = {TARGET: f"{c} NOT BETWEEN {MIN_LABEL} AND {MAX_LABEL}", "alcohol": f"{c} <= 0"}.get(c, f"{c} < 0")
        if c in DOUBLE_MEASUREMENTS:
            bad = f"({bad} OR isnan({c}) OR isinf({c}))"
        value = f"CASE WHEN {c} > {MAX_DENSITY} THEN {c} / 1000 ELSE {c} END" if c == "density" else c
        parts.append(f"CASE WHEN NOT {bad} THEN {value} END AS {c}")
        altered = f"({bad} OR {c} > {MAX_DENSITY})" if c == "density" else bad
        changes.append(f"CASE WHEN {altered} THEN '{c}' END")
    return f"""
SELECT sample_id, source_file, sampled_at, loaded_at, {', '.join(parts)}, taster_note,
  list_filter([{', '.join(changes)}], lambda x: x IS NOT NULL) AS changes
FROM (SELECT DISTINCT ON (sample_id) * FROM wine_samples)"""


CURATE_SAMPLES_SQL = _clean_sql()


def average_ranks(values: DataFrame) -> DataFrame:
    """``(column, value, rank)`` for the distinct values of each ``column`` in
    rows ``(column, value)``; equal values share their average rank.

    Values are counted first.  The counts are then summed within ranges of
    values and over the ranges, so the ranks are exact wherever the ranges lie.
    """
    counts = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    shares = [i / RANK_RANGES for i in range(1, RANK_RANGES)]
    cuts = counts.groupBy("column").agg(F.percentile_approx("value", shares).alias("cuts"))
    placed = counts.join(cuts, "column").select(
        "column", "value", "n", F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("range")
    )
    earlier = Window.partitionBy("column").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("column", "range")
        .agg(F.sum("n").alias("total"))
        .select("column", "range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("column", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    rank = F.col("offset") + F.sum("n").over(within) - (F.col("n") - 1) / 2
    return placed.join(offsets, ["column", "range"]).select("column", "value", rank.alias("rank"))


def pairwise_correlations(table: DataFrame, name: str) -> DataFrame:
    """``(column_a, column_b, rows, <name>)``: the linear correlation of every
    pair of columns, null when either has fewer than two distinct values.

    One pass finds the means, a second sums the products of deviations.
    """
    seen = table.agg(
        *[F.avg(c).alias(f"mean_{c}") for c in COLUMNS], *[(F.min(c) < F.max(c)).alias(f"varies_{c}") for c in COLUMNS]
    ).first()
    deviation = {c: F.col(c) - F.lit(seen[f"mean_{c}"]).cast("double") for c in COLUMNS}
    products = [*PAIRS, *((c, c) for c in COLUMNS)]
    one = table.agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(deviation[a] * deviation[b]).alias(f"{a}*{b}") for a, b in products]
    )
    found = []
    for a, b in PAIRS:
        r = F.lit(None).cast("double")
        if seen[f"varies_{a}"] and seen[f"varies_{b}"]:
            r = F.col(f"{a}*{b}") / F.sqrt(F.col(f"{a}*{a}")) / F.sqrt(F.col(f"{b}*{b}"))
            r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
        found.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), r.alias(name)))
    pairs = one.select("rows", F.explode(F.array(*found)).alias("p"))
    return pairs.select("p.column_a", "p.column_b", "rows", f"p.{name}")


def measurement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear and rank correlation of every pair of measurements, and of each
    measurement with the grade, over complete :func:`curated` samples.

    The samples and their ranks are written once, since both are read again."""
    clean = curate_samples(spark, data_dir)
    table = clean.select("sample_id", *[F.col(c).cast("double").alias(c) for c in COLUMNS]).dropna()
    values = table.unpivot("sample_id", list(COLUMNS), "column", "value")
    ranked = values.join(average_ranks(values), ["column", "value"])
    ranks = ranked.groupBy("sample_id").agg(*[F.max(F.when(F.col("column") == c, F.col("rank"))).alias(c) for c in COLUMNS])
    path = job_dir(spark, "sample_ranks")
    ranks.write.parquet(path)
    linear = pairwise_correlations(table, "pearson")
    monotone = pairwise_correlations(spark.read.parquet(path), "spearman")
    return linear.join(monotone.drop("rows"), ["column_a", "column_b"])


def _correlations_sql() -> str:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in COLUMNS)
    ranks = ", ".join(
        f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS rank_{c}" for c in COLUMNS
    )
    pairs = "\nUNION ALL ".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS rows, "
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS pearson, "
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr(rank_{a}, rank_{b}) END AS spearman FROM r"
        for a, b in PAIRS
    )
    return f"""WITH clean AS ({CURATE_SAMPLES_SQL}),
r AS MATERIALIZED (SELECT *, {ranks} FROM clean WHERE {complete})
{pairs}"""


MEASUREMENT_CORRELATIONS_SQL = _correlations_sql()


def suspect_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded samples that at least two models scored, all with one other grade.

    Votes are settled on predictions alone; probability vectors are read only
    for the samples found.
    """
    predictions = read_table(spark, data_dir, "predictions")
    votes = predictions.where("prediction IS NOT NULL").select("sample_id", "model_id", "prediction").distinct()
    agreed = (
        votes.groupBy("sample_id")
        .agg(F.min("prediction").alias("low"), F.max("prediction").alias("high"), F.count(F.lit(1)).alias("models"))
        .where("low = high AND models >= 2")
    )
    suspects = (
        agreed.join(sample_grades(read_table(spark, data_dir, "wine_samples")), "sample_id")
        .where(F.col("low") != F.col(TARGET))
        .select("sample_id", TARGET, F.col("low").cast("int").alias("predicted"), "models")
    )
    stated = F.get("probability", F.col("predicted")).alias("stated")
    per_model = (
        predictions.join(suspects, "sample_id")
        .select(*suspects.columns, "model_id", "prediction", stated)
        .groupBy(*suspects.columns, "model_id")
        .agg(F.max("prediction").alias("vote"), F.max("stated").alias("stated"))
    )
    return (
        per_model.where("vote IS NOT NULL")
        .groupBy(*suspects.columns)
        .agg(F.avg("stated").alias("mean_probability"))
    )


SUSPECT_GRADES_SQL = f"""
WITH v AS (SELECT sample_id, model_id, max(prediction) AS vote,
                  any_value(probability) AS probability
           FROM predictions GROUP BY ALL HAVING max(prediction) IS NOT NULL),
s AS (SELECT DISTINCT sample_id, quality FROM wine_samples WHERE quality BETWEEN {MIN_LABEL} AND {MAX_LABEL})
SELECT sample_id, quality, CAST(min(vote) AS INTEGER) AS predicted, count(*) AS models,
       avg(probability[CAST(vote AS INTEGER) + 1]) AS mean_probability
FROM v JOIN s USING (sample_id)
GROUP BY sample_id, quality
HAVING count(*) >= 2 AND min(vote) = max(vote) AND min(vote) <> quality"""
