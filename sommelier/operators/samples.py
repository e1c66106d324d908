"""Operators over the stored sample table: de-duplication, eligibility,
casting and feature assembly.

Redelivered copies share a ``sample_id`` and are equal in every column, so
one row per id is the sample.  De-duplication is an aggregate keyed by
``sample_id``; Spark combines copies map-side before the shuffle, so even a
copy group holding a large share of all rows reaches its reducer as one row
per map task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sommelier.schema import (
    DOUBLE_MEASUREMENTS,
    FEATURES,
    MAX_LABEL,
    MEASUREMENTS,
    MIN_LABEL,
    TARGET,
)


def measurements_complete() -> Column:
    """True when all eleven measurements are present and none is NaN."""
    cond = F.lit(True)
    for c in MEASUREMENTS:
        cond = cond & F.col(c).isNotNull()
    for c in DOUBLE_MEASUREMENTS:
        cond = cond & ~F.isnan(F.col(c))
    return cond


def valid_grade(c: str | Column = TARGET) -> Column:
    """True when a grade is a whole class index in 0..99 (null is not)."""
    q = F.col(c) if isinstance(c, str) else c
    return q.isNotNull() & (q == F.floor(q)) & q.between(MIN_LABEL, MAX_LABEL)


def eligible() -> Column:
    """Usable for training: complete measurements and a valid grade."""
    return measurements_complete() & valid_grade()


def eligibility_reasons() -> Column:
    """The rules a sample breaks, in a fixed order, each at most once:
    null_feature, nan_feature, ungraded, bad_label."""
    any_null = F.lit(False)
    for c in MEASUREMENTS:
        any_null = any_null | F.col(c).isNull()
    any_nan = F.lit(False)
    for c in DOUBLE_MEASUREMENTS:
        any_nan = any_nan | F.coalesce(F.isnan(F.col(c)), F.lit(False))
    q = F.col(TARGET)
    return F.array_compact(
        F.array(
            F.when(any_null, F.lit("null_feature")),
            F.when(any_nan, F.lit("nan_feature")),
            F.when(q.isNull(), F.lit("ungraded")),
            F.when(q.isNotNull() & ~valid_grade(q), F.lit("bad_label")),
        )
    )


def feature_array(features: Iterable[str] = FEATURES) -> Column:
    """The measurements as an array of doubles in vector order."""
    return F.array(*[F.col(c).cast("double") for c in features])


def cast_measurements(samples: DataFrame, keys: Iterable[str] = ("sample_id",)) -> DataFrame:
    """Keys plus the eleven measurements and the grade, all as double.

    Null stays null and NaN stays NaN; no row is dropped.
    """
    return samples.select(
        *keys, *[F.col(c).cast("double").alias(c) for c in (*MEASUREMENTS, TARGET)]
    )


def assemble(samples: DataFrame, keys: Iterable[str] = ("sample_id",)) -> DataFrame:
    """Labelled rows ``(keys..., label, features)`` of eligible samples.

    ``features`` is an ``array<double>`` in vector order; out-of-range but
    numeric measurements are kept as they are.
    """
    return samples.where(eligible()).select(
        *keys,
        F.col(TARGET).cast("double").alias("label"),
        feature_array().alias("features"),
    )


def eligible_samples(samples: DataFrame) -> DataFrame:
    """Labelled rows of distinct eligible samples: ``sample_id, label,
    features``.  Filters run before the de-duplicating shuffle."""
    cols = ["sample_id", *MEASUREMENTS, TARGET]
    return assemble(samples.select(*cols).where(eligible()).dropDuplicates(["sample_id"]))
