"""Expressions over probability arrays and timestamps."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sommelier.session import session_time_zone


def argmax(probability: str | Column) -> Column:
    """Index (from 0) of the largest entry, the lowest index on ties."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return (F.array_position(p, F.array_max(p)) - 1).cast("double")


def array_total(values: str | Column) -> Column:
    v = F.col(values) if isinstance(values, str) else values
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x)


def utc_month(spark: SparkSession, ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp, as a date,
    whatever the session time zone is."""
    t = F.col(ts) if isinstance(ts, str) else ts
    wall = F.to_utc_timestamp(t, session_time_zone(spark))
    return F.trunc(F.to_date(wall), "month")
