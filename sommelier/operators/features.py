"""Labelled rows from a typed table whose columns carry repaired names.

For tables read with :func:`sommelier.sources.files.read_delimited` (or
any DataFrame with the measurement columns): designate the label, keep the
eleven features in vector order, cast them and pack them into one array.
Every step is a projection, so the whole preparation is one narrow stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.operators.forest import FeatureSpec


def rename_label(df: DataFrame, target: str = "quality") -> DataFrame:
    """Rename the target column to ``label``; a table that already has a
    ``label`` and no target is accepted as it is."""
    if target in df.columns:
        return df.withColumnRenamed(target, "label")
    if "label" not in df.columns:
        raise ValueError(f"table has neither {target!r} nor 'label'")
    return df


def select_features(df: DataFrame, spec: FeatureSpec = FeatureSpec(), keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, the features in vector order, then ``label``.

    Missing features are reported by name before any Spark job runs.
    """
    missing = [c for c in spec.features if c not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in (*keep, *spec.features, "label")])


def cast_to_double(df: DataFrame, columns: Sequence[str] | None = None, strict: bool = True) -> DataFrame:
    """Cast ``columns`` (default: all) to double in one projection.

    ``strict`` fails on text that is not a number; otherwise such values
    become null.
    """
    cols = set(df.columns if columns is None else columns)

    def cast(c: str) -> F.Column:
        col = F.col(f"`{c}`")
        return (col.cast("double") if strict else col.try_cast("double")).alias(c)

    return df.select(*[cast(c) if c in cols else F.col(f"`{c}`") for c in df.columns])


def project_labeled(df: DataFrame, spec: FeatureSpec = FeatureSpec(), keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, ``label`` (double) and ``features`` (array<double>
    in vector order); the scalar feature columns are dropped."""
    return df.select(
        *[F.col(f"`{c}`") for c in keep],
        F.col("label").cast("double").alias("label"),
        F.array(*[F.col(f"`{c}`").cast("double") for c in spec.features]).alias("features"),
    )


def prepare_frame(df: DataFrame, spec: FeatureSpec = FeatureSpec(), keep: Sequence[str] = ()) -> DataFrame:
    """Rename the label, select and cast the features, and pack them."""
    labelled = select_features(rename_label(df, spec.label_column), spec, keep)
    return project_labeled(cast_to_double(labelled, [*spec.features, "label"]), spec, keep)
