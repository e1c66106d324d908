"""What changed since the models were trained, and which deliveries are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sommelier.operators.running import running_totals
from sommelier.schema import MEASUREMENTS
from sommelier.sources.tables import read_table

DAY_MICROS = 86_400_000_000
GAP_DAYS = 7


def feature_drift_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered model and measurement, how far the samples loaded after
    its training differ from the earlier ones.

    ``distance`` is the largest difference between the two cumulative
    distributions (0: equal, 1: apart), null when either side has no value.
    Null and NaN readings are left out; every model has a row per measurement.

    Values are counted once for all training dates, in a column per date, and
    the counts are summed in the order of values.  Samples never meet the
    models.  The dates are the only thing brought to the driver.
    """
    registry = read_table(spark, data_dir, "model_registry").select("model_id", F.unix_micros("trained_at").alias("trained"))
    dates = sorted(r["trained"] for r in registry.select("trained").distinct().collect()) or [0]
    samples = read_table(spark, data_dir, "wine_samples").dropDuplicates(["sample_id"])
    loaded = F.unix_micros("loaded_at").alias("loaded")
    values = samples.select(loaded, *[F.col(c).cast("double").alias(c) for c in MEASUREMENTS]).unpivot(
        "loaded", list(MEASUREMENTS), "column", "value"
    )
    before = {t: f"before_{t}" for t in dates}
    counts = (
        values.where("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("loaded") <= t).alias(name) for t, name in before.items()])
    )
    names = ["n", *before.values()]
    sums = counts.groupBy("column").agg(
        *[F.sum(c).alias(f"all_{c}") for c in names],
        *[F.sum(F.col("value") * F.col(c)).alias(f"sum_{c}") for c in before.values()],
        *[F.sum(F.col("value") * (F.col("n") - F.col(c))).alias(f"rest_{c}") for c in before.values()],
    )
    spread = running_totals(counts, ["column"], "value", names).join(sums, "column")
    found = []
    for t, name in before.items():
        earlier, later = F.col(f"all_{name}"), F.col("all_n") - F.col(f"all_{name}")
        share = F.try_divide(f"{name}_so_far", earlier)
        rest = F.try_divide(F.col("n_so_far") - F.col(f"{name}_so_far"), later)
        found.append(
            F.struct(
                F.lit(t).alias("trained"),
                F.first(earlier).alias("before"),
                F.first(later).alias("after"),
                F.first(F.try_divide(f"sum_{name}", earlier)).alias("mean_before"),
                F.first(F.try_divide(f"rest_{name}", later)).alias("mean_after"),
                F.max(F.abs(share - rest)).alias("distance"),
            )
        )
    every = registry.select("model_id", "trained", F.explode(F.array(*map(F.lit, MEASUREMENTS))).alias("column"))
    drift = spread.groupBy("column").agg(F.array(*found).alias("found")).select("column", F.inline("found"))
    none = F.lit(0).cast("long")
    return every.join(drift, ["trained", "column"], "left").select(
        "model_id",
        "column",
        F.coalesce("before", none).alias("before"),
        F.coalesce("after", none).alias("after"),
        "mean_before",
        "mean_after",
        "distance",
    )


_CASTS = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MEASUREMENTS)

FEATURE_DRIFT_SQL = f"""
WITH s AS (SELECT DISTINCT ON (sample_id) loaded_at, {_CASTS} FROM wine_samples),
v AS (UNPIVOT s ON {', '.join(MEASUREMENTS)} INTO NAME "column" VALUE v),
g AS (SELECT model_id, "column", v, count(*) FILTER (loaded_at <= trained_at) AS b,
             count(*) FILTER (loaded_at > trained_at) AS a
      FROM v CROSS JOIN model_registry WHERE NOT isnan(v) GROUP BY ALL),
w AS (SELECT *, sum(b) OVER up AS b_up, sum(a) OVER up AS a_up, sum(b) OVER al AS b_all, sum(a) OVER al AS a_all
      FROM g WINDOW up AS (PARTITION BY model_id, "column" ORDER BY v), al AS (PARTITION BY model_id, "column")),
d AS (SELECT model_id, "column", sum(b) AS before, sum(a) AS after, sum(b * v) / nullif(sum(b), 0) AS mean_before,
             sum(a * v) / nullif(sum(a), 0) AS mean_after,
             max(abs(b_up / nullif(b_all, 0) - a_up / nullif(a_all, 0))) AS distance FROM w GROUP BY ALL)
SELECT model_id, "column", coalesce(before, 0) AS before, coalesce(after, 0) AS after, mean_before, mean_after, distance
FROM (SELECT model_id, unnest({list(MEASUREMENTS)}) AS "column" FROM model_registry) LEFT JOIN d USING (model_id, "column")"""


def delivery_gaps(spark: SparkSession, data_dir: str, days: float = GAP_DAYS) -> DataFrame:
    """Periods of more than ``days`` in which a lab delivered nothing.

    A lab that has sent nothing for so long before the newest delivery of all
    also gets a row, with ``first_after`` null.

    Deliveries are first reduced to the first and last of every stretch of
    ``days``, within which no gap fits.  A lab then has few rows, however much it sends.
    """
    gap = round(days * DAY_MICROS)
    if gap < 1:
        raise ValueError("days must be positive")
    loaded = F.unix_micros("loaded_at")
    samples = read_table(spark, data_dir, "wine_samples")
    stretches = samples.groupBy(
        F.substring_index("source_file", "/", 1).alias("lab"), F.floor(loaded / gap).alias("stretch")
    ).agg(F.min(loaded).alias("first"), F.max(loaded).alias("last"))
    after = F.lead("first").over(Window.partitionBy("lab").orderBy("stretch")).alias("after")
    newest = samples.agg(F.max(loaded)).scalar()
    periods = stretches.select("lab", "last", after).withColumn("length", F.coalesce("after", newest) - F.col("last"))
    return periods.where(F.col("length") > gap).select(
        "lab",
        F.timestamp_micros("last").alias("last_before"),
        F.timestamp_micros("after").alias("first_after"),
        (F.col("length") / DAY_MICROS).alias("days"),
    )


DELIVERY_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT split_part(source_file, '/', 1) AS lab, loaded_at FROM wine_samples),
p AS (SELECT lab, loaded_at AS last_before, lead(loaded_at) OVER (PARTITION BY lab ORDER BY loaded_at) AS first_after FROM d),
l AS (SELECT *, epoch_us(coalesce(first_after, (SELECT max(loaded_at) FROM d))) - epoch_us(last_before) AS us FROM p)
SELECT lab, last_before, first_after, us / {DAY_MICROS}.0 AS days FROM l WHERE us > {GAP_DAYS * DAY_MICROS}"""


def newest_before(rows: DataFrame, time: str, events: DataFrame, event_time: str) -> DataFrame:
    """Join each of ``rows`` with the newest of ``events`` before (not at) its
    ``time``; rows without one keep nulls.

    ``events`` is a short list with distinct times.  Each event is listed under
    the days on which it is the newest, so that rows find it by their day.
    """
    def day(column: str) -> F.Column:
        return F.floor(F.unix_micros(column) / DAY_MICROS)

    last_day = rows.agg(F.max(day(time))).scalar()
    until = F.lead(event_time).over(Window.partitionBy(F.lit(0)).orderBy(event_time))
    spans = events.withColumn("_until", until)
    days = F.sequence(day(event_time), F.greatest(day(event_time), F.coalesce(day("_until"), last_day)))
    spans = spans.withColumn("_day", F.explode(days))
    inside = (F.col(event_time) < F.col(time)) & (F.col("_until").isNull() | (F.col(time) <= F.col("_until")))
    return rows.join(spans, (day(time) == F.col("_day")) & inside, "left").drop("_until", "_day")


def model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored sample, the newest model trained before it was loaded
    (the largest id of several trained at once), and whether it ever scored it."""
    samples = read_table(spark, data_dir, "wine_samples").select("sample_id", "loaded_at").dropDuplicates(["sample_id"])
    models = read_table(spark, data_dir, "model_registry").groupBy("trained_at").agg(F.max("model_id").alias("model_id"))
    scored = read_table(spark, data_dir, "predictions").where("prediction IS NOT NULL").select("sample_id", "model_id")
    scored = scored.distinct().withColumn("scored", F.lit(True))
    return (
        newest_before(samples, "loaded_at", models, "trained_at")
        .join(scored, ["sample_id", "model_id"], "left")
        .select("sample_id", "loaded_at", "model_id", F.coalesce("scored", F.lit(False)).alias("scored"))
    )


MODEL_IN_FORCE_SQL = """
WITH s AS (SELECT DISTINCT ON (sample_id) sample_id, loaded_at FROM wine_samples),
f AS (SELECT s.*, (SELECT max({'t': trained_at, 'm': model_id}).m FROM model_registry WHERE trained_at < loaded_at) AS model_id FROM s)
SELECT *, coalesce((sample_id, model_id) IN (SELECT (sample_id, model_id) FROM predictions WHERE prediction IS NOT NULL), false) AS scored
FROM f"""
