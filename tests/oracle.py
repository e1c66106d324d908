"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("wine_samples", "intake_lines", "model_registry", "predictions")


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connect(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """Type-agnostic form of a value: numbers as floats, NaN as a marker,
    timestamps as UTC instants, containers as tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int | decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    def k(v):
        if isinstance(v, float):
            return ("f", round(v, 6))
        if isinstance(v, tuple):
            return ("t", tuple(k(x) for x in v))
        return (type(v).__name__, v if v is not None else "")

    return repr(tuple(k(v) for v in row))


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.collect()), key=sort_key)


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    cols = spark_df.columns
    want_cols, want_raw = duck(data_dir, sql)
    assert sorted(cols) == sorted(want_cols), (cols, want_cols)
    idx = [want_cols.index(c) for c in cols]
    want = sorted((tuple(norm(r[i]) for i in idx) for r in want_raw), key=sort_key)
    got = spark_rows(spark_df, cols)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not bad, bad[:5]
