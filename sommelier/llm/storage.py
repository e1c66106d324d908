"""Intermediate tables that outlive a lost executor, and batch-wise Arrow maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from sommelier.sources.tables import stored

__all__ = ["map_arrow", "stored"]


def map_arrow(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str, rows: int | None = None
) -> DataFrame:
    """Apply ``function`` to every Arrow batch, or to parts of at most ``rows``
    rows; None gives no rows."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows or max(1, batch.num_rows)):
                out = function(batch.slice(at, rows))
                if out is not None:
                    yield out

    return df.mapInArrow(each, schema)
