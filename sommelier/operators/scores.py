"""Operators over stored prediction rows.

Stored scores carry rewritten copies and repeat scores of one sample by one
model, which are equal by construction.  Every operator therefore collapses
them with an aggregate first: Spark combines duplicates map-side, so a hot
copy group never reaches a join or a reducer as many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.operators.samples import valid_grade
from sommelier.schema import TARGET


def sample_grades(samples: DataFrame, extra: Sequence[F.Column | str] = ()) -> DataFrame:
    """``(sample_id, quality, extra...)`` of distinct samples with a valid
    grade."""
    return (
        samples.select("sample_id", TARGET, *extra)
        .where(valid_grade())
        .distinct()
    )


def one_score_per(
    predictions: DataFrame,
    keys: Sequence[str] = ("model_id", "sample_id"),
    with_confidence: bool = False,
) -> DataFrame:
    """One non-null stored prediction per ``keys``.

    With ``with_confidence`` only rows that also carry class probabilities
    count, and the largest is kept as ``confidence``.  It is taken before the
    shuffle, so that no probability vector is moved.
    """
    rows = predictions.where(F.col("prediction").isNotNull())
    values = [F.first("prediction").alias("prediction")]
    if with_confidence:
        rows = rows.withColumn("confidence", F.array_max("probability")).where(F.col("confidence").isNotNull())
        values.append(F.first("confidence").alias("confidence"))
    return rows.groupBy(*keys).agg(*values)


def graded_scores(
    predictions: DataFrame,
    samples: DataFrame,
    keys: Sequence[str] = ("model_id", "sample_id"),
    with_confidence: bool = False,
    sample_columns: Sequence[F.Column | str] = (),
) -> DataFrame:
    """Stored scores matched with the true grade of their sample.

    Scores of unknown samples and of samples without a valid grade are left
    out.  Columns: ``keys..., prediction, [confidence,] label`` where label
    is the grade as int, plus any ``sample_columns`` of the sample.
    """
    scores = one_score_per(predictions, keys, with_confidence)
    grades = sample_grades(samples, sample_columns).withColumn("label", F.col(TARGET).cast("int")).drop(TARGET)
    return scores.join(grades, "sample_id")
