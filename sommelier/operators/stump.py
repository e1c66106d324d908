"""Exact one-split decision stump by Gini impurity.

The split search runs on the ``(x, label) -> n`` count table, whose size is
the number of distinct feature values times the number of grades, not the
number of rows.  Moving the threshold past a value ``x`` only changes the
counts of the grades seen at ``x``, so the sums of squared counts on both
sides are running sums of per-value deltas: windows over the small count
table, with no pairing of thresholds and rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gini_stump_split(df: DataFrame, feature: str, label: str) -> DataFrame:
    """``(threshold, is_left, label, n)`` of the best single split.

    Candidate thresholds are midpoints of consecutive distinct feature
    values; ``x <= threshold`` goes left.  The best split maximises
    ``sum_g L_g^2 / L + sum_g R_g^2 / R`` (least weighted Gini impurity),
    the smallest threshold on ties.  No rows when the feature has a single
    distinct value.
    """
    counts = df.groupBy(F.col(feature).alias("x"), F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n")
    )
    by_grade = Window.partitionBy("label").orderBy("x")
    before = F.coalesce(
        F.sum("n").over(by_grade.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    total = F.sum("n").over(Window.partitionBy("label"))
    c = counts.select("x", "label", "n", before.alias("b"), total.alias("t"))
    # Change of sum_g L_g^2 and sum_g R_g^2 when the threshold passes x.
    b, n, t = (F.col(k).cast("double") for k in ("b", "n", "t"))
    deltas = c.groupBy("x").agg(
        F.sum((b + n) * (b + n) - b * b).alias("dl"),
        F.sum((t - b - n) * (t - b - n) - (t - b) * (t - b)).alias("dr"),
        F.sum("n").alias("nx"),
    )
    # One row per distinct value; the single-partition window is bounded by
    # the number of distinct values, not by the data.
    order = Window.orderBy("x")
    everything = Window.partitionBy()
    running = Window.orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    scored = deltas.select(
        "x",
        ((F.col("x") + F.lead("x").over(order)) / 2).alias("threshold"),
        F.sum("dl").over(running).alias("sl"),
        (-F.sum("dr").over(everything) + F.sum("dr").over(running)).alias("sr"),
        F.sum("nx").over(running).alias("left"),
        F.sum("nx").over(everything).alias("total"),
    )
    right = F.col("total") - F.col("left")
    scored = scored.where(F.col("threshold").isNotNull()).select(
        "threshold", (F.col("sl") / F.col("left") + F.col("sr") / right).alias("score")
    )
    best = scored.select(
        F.max(F.struct(F.col("score"), (-F.col("threshold")).alias("neg"))).alias("b")
    ).select((-F.col("b.neg")).alias("threshold"))
    return _split_counts(counts, best)


def _split_counts(counts: DataFrame, best: DataFrame) -> DataFrame:
    """Sum the count table per side of the chosen threshold.

    ``best`` holds exactly one row; it is appended to every count row by a
    running window instead of a join so no pairing is produced.
    """
    label_type = counts.schema["label"].dataType
    tagged = counts.select("x", "label", "n", F.lit(None).cast("double").alias("threshold")).unionByName(
        best.select(
            F.lit(None).cast("double").alias("x"),
            F.lit(None).cast(label_type).alias("label"),
            F.lit(None).cast("long").alias("n"),
            F.col("threshold"),
        )
    )
    spread = F.max("threshold").over(Window.partitionBy())
    tagged = tagged.select("x", "label", "n", spread.alias("threshold")).where(
        F.col("x").isNotNull() & F.col("threshold").isNotNull()
    )
    return tagged.groupBy(
        "threshold", (F.col("x") <= F.col("threshold")).alias("is_left"), "label"
    ).agg(F.sum("n").alias("n"))
