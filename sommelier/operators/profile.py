"""Column profiles: exact summaries and sketch-based approximations.

Each profile is a single aggregate whose partial results are merged after
the shuffle (``percentile_approx`` and HLL sketches merge), so a
hot group is reduced map-side.  Wide results are turned into long
``(column, ...)`` rows only after aggregation, on a table of a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _present(c: str, may_be_nan: bool) -> Column:
    """The value when non-null and not NaN, else null."""
    col = F.col(c).cast("double")
    return F.when(~F.isnan(col), col) if may_be_nan else col


def _long_rows(wide: DataFrame, keys: Sequence[str], structs: list[Column]) -> DataFrame:
    return wide.select(*keys, F.explode(F.array(*structs)).alias("r")).select(*keys, "r.*")


def describe_columns(df: DataFrame, columns: Sequence[str], nan_columns: Sequence[str]) -> DataFrame:
    """``(column, present, nulls, nans, mean, stddev, min, max)`` per column.

    Statistics cover present values only (non-null, non-NaN); stddev uses
    the n - 1 denominator and is null below two present values.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = _present(c, c in nan_columns)
        nan = F.isnan(F.col(c)) if c in nan_columns else F.lit(False)
        aggs += [
            F.count(v).alias(f"present_{i}"),
            F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"nulls_{i}"),
            F.count(F.when(F.col(c).isNotNull() & nan, F.lit(1))).alias(f"nans_{i}"),
            F.avg(v).alias(f"mean_{i}"),
            F.stddev_samp(v).alias(f"stddev_{i}"),
            F.min(v).alias(f"min_{i}"),
            F.max(v).alias(f"max_{i}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"present_{i}").alias("present"),
            F.col(f"nulls_{i}").alias("nulls"),
            F.col(f"nans_{i}").alias("nans"),
            F.col(f"mean_{i}").alias("mean"),
            F.col(f"stddev_{i}").alias("stddev"),
            F.col(f"min_{i}").alias("min"),
            F.col(f"max_{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return _long_rows(wide, [], structs)


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int
) -> DataFrame:
    """``(column, p, value)``: approximate percentiles of present values.

    ``value`` is an observed value whose rank is within ``n / accuracy`` of
    ``p * n``; it is null for a column with no present value.
    """
    ps = F.array(*[F.lit(float(p)) for p in probs])
    wide = df.agg(
        *[
            F.percentile_approx(_present(c, True), ps, accuracy).alias(f"q_{i}")
            for i, c in enumerate(columns)
        ]
    )
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(float(p)).alias("p"),
            F.col(f"q_{i}")[j].alias("value"),
        )
        for i, c in enumerate(columns)
        for j, p in enumerate(probs)
    ]
    return _long_rows(wide, [], structs)


def approx_medians_by(df: DataFrame, key: str, columns: Sequence[str], accuracy: int) -> DataFrame:
    """``(key, column, n, median)``: approximate median per group and column."""
    wide = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        *[
            F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"m_{i}")
            for i, c in enumerate(columns)
        ],
    )
    structs = [
        F.struct(F.lit(c).alias("column"), F.col("n").alias("n"), F.col(f"m_{i}").alias("median"))
        for i, c in enumerate(columns)
    ]
    out = _long_rows(wide, [key], structs)
    return out.select(F.col(key).cast("int").alias(key), "column", "n", "median")


def approx_distinct_by(df: DataFrame, key: str, value: str, alias: str, lg_config_k: int) -> DataFrame:
    """Approximate distinct ``value`` count per ``key`` plus a total row
    (``key`` null).

    Uses DataSketches HLL sketches: small groups are kept as exact hash
    lists, large ones as 2^lg_config_k registers (relative standard error
    about 1.04 / sqrt(2^lg_config_k)).  Sketches merge map-side, so a hot
    key costs one sketch per task, not its rows.
    """
    sketch = F.hll_sketch_agg(F.col(value), lg_config_k)
    return df.rollup(key).agg(F.hll_sketch_estimate(sketch).alias(alias))
