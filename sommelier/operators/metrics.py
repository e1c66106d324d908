"""Classification metrics from scored rows.

Everything is derived from one grouped count of ``(keys, label,
prediction)``: the only shuffle over scored rows, with partial aggregation
before it.  Per-class figures come from exploding each count row into its
"true class" and "predicted class" roles and summing, which needs no join;
everything after the first aggregate works on a table of at most
``groups x classes^2`` rows.

Weighted F1 is the mean of per-class F1 weighted by true-class support,
with F1 = 2 * correct / (support + predicted).  A class that is never
predicted scores 0 and a class that is only predicted has weight 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(
    scored: DataFrame,
    keys: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """``(keys..., label, prediction, n)``: scored rows per cell."""
    return scored.groupBy(
        *keys,
        F.col(label).cast("double").alias("label"),
        F.col(prediction).cast("double").alias("prediction"),
    ).agg(F.count(F.lit(1)).alias("n"))


def class_stats(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., grade, support, predicted, correct)`` per class that occurs
    as a true or a predicted class."""
    zero = F.lit(0).cast("long")
    roles = F.explode(
        F.array(
            F.struct(
                F.col("label").alias("grade"),
                F.col("n").alias("support"),
                zero.alias("predicted"),
                F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(zero).alias("correct"),
            ),
            F.struct(
                F.col("prediction").alias("grade"),
                zero.alias("support"),
                F.col("n").alias("predicted"),
                zero.alias("correct"),
            ),
        )
    ).alias("r")
    return (
        counts.select(*keys, roles)
        .groupBy(*keys, F.col("r.grade").alias("grade"))
        .agg(
            F.sum("r.support").alias("support"),
            F.sum("r.predicted").alias("predicted"),
            F.sum("r.correct").alias("correct"),
        )
    )


def per_class_metrics(stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Precision, recall and F1 for each row of :func:`class_stats`."""
    sup, pred, cor = F.col("support"), F.col("predicted"), F.col("correct")
    return stats.select(
        *keys,
        F.col("grade").cast("int").alias("grade"),
        sup,
        pred,
        cor,
        F.when(pred > 0, cor / pred).alias("precision"),
        F.when(sup > 0, cor / sup).alias("recall"),
        (F.lit(2.0) * cor / (sup + pred)).alias("f1"),
    )


def summary_metrics(stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., rows, accuracy, weighted_f1)`` from :func:`class_stats`.

    Without keys the result is one row; empty input gives ``rows = 0`` and
    null metrics.
    """
    sup, pred, cor = F.col("support"), F.col("predicted"), F.col("correct")
    weighted = F.when(sup > 0, F.lit(2.0) * cor * sup / (sup + pred)).otherwise(F.lit(0.0))
    rows = F.sum(sup)
    out = stats.groupBy(*keys).agg(
        F.coalesce(rows, F.lit(0).cast("long")).alias("rows"),
        (F.sum(cor) / rows).alias("accuracy"),
        (F.sum(weighted) / rows).alias("weighted_f1"),
    )
    return out


def evaluate(
    scored: DataFrame,
    keys: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Accuracy and support-weighted F1 of scored rows, per ``keys``."""
    counts = confusion_counts(scored, keys, label, prediction)
    return summary_metrics(class_stats(counts, keys), keys)
