"""Running totals and ranks over a whole table, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hash ranges that random ranks are counted in.
HASH_RANGES = 1 << 16


def running_totals(
    table: DataFrame, group: Sequence[str], order: str, totals: Sequence[str], ranges: int = 256
) -> DataFrame:
    """Add ``<name>_so_far`` for every column of ``totals``: its sum over the
    rows of the same ``group`` up to this one in rising ``order``.

    ``order`` must not repeat within a group.  Sums are taken within ranges of
    ``order`` first and then over the ranges, so no task holds a whole group.
    Approximate percentiles place the ranges; the sums are exact wherever they lie.
    """
    shares = [i / ranges for i in range(1, ranges)]
    cuts = table.groupBy(*group).agg(F.percentile_approx(order, shares).alias("_cuts"))
    place = F.size(F.filter("_cuts", lambda c: c < F.col(order))).alias("_range")
    placed = table.join(cuts, list(group)).select(*table.columns, place)
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*group, "_range").agg(*[F.sum(c).alias(c) for c in totals])
    offsets = offsets.select(*group, "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in totals])
    within = Window.partitionBy(*group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    sums = [(F.col(f"_{c}") + F.sum(c).over(within)).alias(f"{c}_so_far") for c in totals]
    return placed.join(offsets, [*group, "_range"]).select(*table.columns, *sums)


def random_ranks(table: DataFrame, key: str, salt: str) -> DataFrame:
    """Add ``rank``: the place (from 1) of each row in an order drawn by hashing
    ``key``, which must not repeat, with ``salt``.

    The same keys and salt give the same ranks in any partitioning.  Rows are
    ranked within ranges of the hash, whose sizes are then summed.
    """
    hashed = table.withColumn("_hash", F.xxhash64(F.lit(salt), key))
    hashed = hashed.withColumn("_range", F.pmod("_hash", F.lit(HASH_RANGES)))
    earlier = Window.partitionBy(F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = hashed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy("_hash", key)
    rank = (F.col("_before") + F.row_number().over(within)).alias("rank")
    return hashed.join(offsets, "_range").select(*table.columns, rank)
