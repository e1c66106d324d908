"""Stated probabilities made honest: corrected confidences, and sets of grades
that hold the true one as often as promised.

Both are fitted on stored scores whose sample has a valid grade and an id that
is not a multiple of five, and judged on the others.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sommelier.operators.running import running_totals
from sommelier.operators.scores import sample_grades
from sommelier.schema import MAX_LABEL, MIN_LABEL, TARGET
from sommelier.session import job_dir
from sommelier.sources.tables import read_table, stored

# Equal ranges of confidence that curves are fitted and looked up in.
RANGES = 1024


def latest_scores(spark: SparkSession, data_dir: str, **values: Column) -> DataFrame:
    """``model_id, sample_id, prediction, values..., label`` of the latest score
    with a prediction and probabilities; ``label`` is null without a valid grade."""
    scores = read_table(spark, data_dir, "predictions").where("prediction IS NOT NULL AND size(probability) > 0")
    latest = F.max(F.struct("scored_at", "prediction", *[v.alias(n) for n, v in values.items()])).alias("s")
    latest = scores.groupBy("model_id", "sample_id").agg(latest).select("model_id", "sample_id", "s.*").drop("scored_at")
    grades = sample_grades(read_table(spark, data_dir, "wine_samples")).withColumnRenamed(TARGET, "label")
    return latest.join(grades, "sample_id", "left")


def _fitting() -> Column:
    return F.col("label").isNotNull() & (F.col("sample_id") % 5 != 0)


def _judging() -> Column:
    return F.col("label").isNotNull() & (F.col("sample_id") % 5 == 0)


def _range_of(value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.greatest(F.lit(0), F.least(F.floor(value * RANGES), F.lit(RANGES - 1))).cast("int")


def pooled(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbouring blocks ``(low, high, n, hits)`` until the share of hits
    rises from each to the next: the best rising fit by least squares.

    Pooling parts first and then their blocks gives the same result.
    """
    out: list[list] = []
    ordered = blocks.sort_values("low")
    for low, high, n, hits in zip(*(ordered[c].tolist() for c in ("low", "high", "n", "hits")), strict=True):
        while out and out[-1][3] * n >= hits * out[-1][2]:
            low, _, earlier_n, earlier_hits = out.pop()
            n, hits = n + earlier_n, hits + earlier_hits
        out.append([low, high, n, hits])
    return pd.DataFrame(out, columns=["low", "high", "n", "hits"])


def _pool_range(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
    return pooled(blocks).assign(model_id=key[0])


def _segments(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
    """The fitted curve as pieces ``start <= x < stop`` with the values at both
    ends: level within blocks and outside them, straight between them."""
    blocks = pooled(blocks)
    value = (blocks["hits"] / blocks["n"]).to_numpy()
    ends = np.c_[blocks["low"], blocks["high"]].ravel()
    start, stop = np.r_[-np.inf, ends], np.r_[ends, np.inf]
    at_ends = np.repeat(value, 2)
    curve = pd.DataFrame({"start": start, "stop": stop, "first": np.r_[value[0], at_ends], "last": np.r_[at_ends, value[-1]]})
    return curve[curve["start"] < curve["stop"]].assign(model_id=key[0])


def rising_curves(judged: DataFrame) -> DataFrame:
    """Per ``model_id``, the rising function of ``confidence`` closest to
    ``hit`` (0 or 1), as pieces ``(start, stop, first, last)``.

    Scores are counted by confidence, the counts pooled within ranges of
    confidence, and only the blocks that remain meet in one task per model.
    """
    counts = judged.groupBy("model_id", "confidence").agg(F.count(F.lit(1)).alias("n"), F.sum("hit").alias("hits"))
    counts = counts.select("model_id", F.col("confidence").alias("low"), F.col("confidence").alias("high"), "n", "hits")
    block = "model_id long, low double, high double, n long, hits long"
    blocks = counts.groupBy("model_id", _range_of("low")).applyInPandas(_pool_range, block)
    return blocks.groupBy("model_id").applyInPandas(_segments, "model_id long, start double, stop double, first double, last double")


def recalibrated_confidence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correct each model's stated confidence to how often it is right.

    The correction of a model is the rising function of confidence with the
    least squared error on its fitting scores; it is null for a model without
    any.  Writes ``scores``, which is returned, and ``errors``: per model, the
    mean squared error of stated and corrected confidence on the other graded
    scores.  Earlier output in ``out_dir`` is replaced.
    """
    out = job_dir(spark, "recalibrated", out_dir)
    scores = latest_scores(spark, data_dir, confidence=F.array_max("probability"))
    scores = stored(scores.withColumn("hit", (F.col("prediction") == F.col("label")).cast("int")), "scores")
    curves = rising_curves(scores.where(_fitting() & ~F.isnan("confidence")))
    places = F.explode(F.sequence(_range_of("start"), _range_of("stop"))).alias("range")
    curves = curves.select("*", places).withColumnRenamed("model_id", "model")
    here = (F.col("model_id") == F.col("model")) & (_range_of("confidence") == F.col("range"))
    here = here & (F.col("confidence") >= F.col("start")) & (F.col("confidence") < F.col("stop"))
    way = (F.col("confidence") - F.col("start")) / (F.col("stop") - F.col("start"))
    corrected = F.when(F.col("first") == F.col("last"), F.col("first")).otherwise(
        F.col("first") + (F.col("last") - F.col("first")) * way
    )
    found = scores.join(curves, here, "left").select(*scores.columns, corrected.alias("corrected"))
    found.write.mode("overwrite").parquet(f"{out}/scores")
    found = spark.read.parquet(f"{out}/scores")
    errors = found.where(_judging()).groupBy("model_id").agg(
        F.count(F.lit(1)).alias("scores"),
        F.avg((F.col("confidence") - F.col("hit")) ** 2).alias("stated_error"),
        F.avg((F.col("corrected") - F.col("hit")) ** 2).alias("corrected_error"),
    )
    errors.write.mode("overwrite").parquet(f"{out}/errors")
    return found.select("model_id", "sample_id", "confidence", "corrected")


def prediction_sets(spark: SparkSession, data_dir: str, coverage: str = "0.9", out_dir: str | None = None) -> DataFrame:
    """For every stored score, the grades that hold the true one in a share
    ``coverage`` (a decimal or fraction, as text) of cases.

    A grade is in the set when its probability reaches the model's threshold:
    of ``n`` fitting scores, the k-th largest probability of the true grade,
    where k is ``coverage * (n + 1)`` rounded up, or 0 when k exceeds n.

    Writes ``sets``, which is returned, and ``coverage``: per model, the share of
    the other graded scores whose set holds the true grade.
    """
    wanted = Fraction(coverage)
    if not 0 < wanted < 1:
        raise ValueError("coverage must lie between 0 and 1")
    out = job_dir(spark, "prediction_sets", out_dir)
    scores = stored(latest_scores(spark, data_dir, probability=F.col("probability")), "scores")
    true = F.coalesce(F.get("probability", F.col("label")), F.lit(0.0))
    counts = scores.where(_fitting()).groupBy("model_id", (-true).alias("below")).agg(F.count(F.lit(1)).alias("n"))
    place = F.expr(f"({wanted.numerator} * (all_n + 1) + {wanted.denominator - 1}) div {wanted.denominator}")
    totals = counts.groupBy("model_id").agg(F.sum("n").alias("all_n")).select("model_id", place.alias("place"))
    thresholds = (
        running_totals(counts, ["model_id"], "below", ["n"])
        .join(totals, "model_id")
        .where("n_so_far >= place")
        .groupBy("model_id")
        .agg((-F.min("below")).alias("threshold"))
    )
    threshold = F.coalesce("threshold", F.lit(0.0))
    found = scores.join(thresholds, "model_id", "left").withColumn("threshold", threshold)
    reached = F.transform("probability", lambda p, i: F.when(p >= F.col("threshold"), i))
    found = found.select("model_id", "sample_id", "label", "threshold", F.array_compact(reached).alias("grades"))
    found.write.mode("overwrite").parquet(f"{out}/sets")
    found = spark.read.parquet(f"{out}/sets")
    held = F.array_contains("grades", F.col("label")).cast("int")
    shares = found.where(_judging()).groupBy("model_id").agg(F.count(F.lit(1)).alias("scores"), F.avg(held).alias("share"))
    shares.write.mode("overwrite").parquet(f"{out}/coverage")
    return found.drop("label")


_SCORES_SQL = f"""
WITH l AS (SELECT model_id, sample_id, max({{'t': scored_at, 'p': prediction, 'q': probability}}) AS s FROM predictions
           WHERE prediction IS NOT NULL AND len(probability) > 0 GROUP BY ALL),
scores AS (SELECT model_id, sample_id, s.p AS prediction, s.q AS probability, list_max(s.q) AS confidence, quality
           FROM l LEFT JOIN (SELECT DISTINCT sample_id, quality FROM wine_samples
                             WHERE quality BETWEEN {MIN_LABEL} AND {MAX_LABEL}) USING (sample_id)),
fitting AS (SELECT * FROM scores WHERE quality IS NOT NULL AND sample_id % 5 <> 0)"""

# The fit at a confidence is the largest, over starts up to it, of the smallest
# mean over ends from it on.
RECALIBRATED_CONFIDENCE_SQL = f"""{_SCORES_SQL},
c AS (SELECT model_id, confidence AS x, count(*) AS n, count(*) FILTER (prediction = quality) AS h FROM fitting GROUP BY ALL),
u AS (SELECT *, sum(n) OVER w AS up_n, sum(h) OVER w AS up_h FROM c WINDOW w AS (PARTITION BY model_id ORDER BY x)),
m AS (SELECT a.model_id, a.x AS low, b.x, min((b.up_h - a.up_h + a.h) / (b.up_n - a.up_n + a.n))
             OVER (PARTITION BY a.model_id, a.x ORDER BY b.x DESC) AS least
      FROM u a JOIN u b ON a.model_id = b.model_id AND a.x <= b.x),
f AS (SELECT model_id, x, max(least) AS y FROM m GROUP BY ALL),
b AS (SELECT s.model_id, s.sample_id, s.confidence, f.x AS x0, f.y AS y0
      FROM scores s ASOF LEFT JOIN f ON s.model_id = f.model_id AND s.confidence >= f.x),
e AS (SELECT b.*, f.x AS x1, f.y AS y1 FROM b ASOF LEFT JOIN f ON b.model_id = f.model_id AND b.confidence <= f.x)
SELECT model_id, sample_id, confidence,
       CASE WHEN x0 IS NULL OR x0 = x1 THEN y1 WHEN x1 IS NULL THEN y0
            ELSE y0 + (y1 - y0) * (confidence - x0) / (x1 - x0) END AS corrected FROM e"""

PREDICTION_SETS_SQL = f"""{_SCORES_SQL},
t AS (SELECT model_id, coalesce(probability[quality + 1], 0) AS p, (9 * (count(*) OVER (PARTITION BY model_id) + 1) + 9) // 10 AS k,
             row_number() OVER (PARTITION BY model_id ORDER BY coalesce(probability[quality + 1], 0) DESC) AS place FROM fitting)
SELECT s.model_id, sample_id, coalesce(p, 0) AS threshold,
       list_filter(range(len(probability)), lambda i: probability[i + 1] >= coalesce(p, 0)) AS grades
FROM scores s LEFT JOIN (SELECT model_id, p FROM t WHERE place = k) USING (model_id)"""
