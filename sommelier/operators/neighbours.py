"""Rows that lie within a tolerance of each other in every column.

Space is halved again and again until an area holds few enough rows for one
task, so the areas follow the data and stay the same size when a table grows.
Rows just below a cut are copied to its upper side; inside an area, rows just
below a grid line are copied to the next cell.  Each pair so meets in one place
where they are not both copies made at the same cut, and counts only there.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AREA_ROWS = 1 << 15
# Rows that the cuts are chosen from; where they lie does not alter the result.
SAMPLE_ROWS = 1 << 17
_SLACK = 1.001  # reach a little farther than the tolerance, for rounding


class Areas:
    """A binary tree of cuts, chosen to halve ``sample`` with few copies."""

    def __init__(self, sample: np.ndarray, tolerances: np.ndarray, most: float):
        self.reach = tolerances * _SLACK
        column, cut, lower = [-1], [0.0], [0]
        open_areas = [(0, 0, sample)]
        while open_areas:
            area, depth, rows = open_areas.pop()
            if len(rows) <= max(most, 1) or depth == 60:
                continue
            middle = np.quantile(rows, 0.5, axis=0, method="higher")
            fuller = np.maximum((rows < middle).mean(axis=0), (rows >= middle - self.reach).mean(axis=0))
            best = int(fuller.argmin())
            if fuller[best] > 0.75:  # too dense for a cut to help
                continue
            column[area], cut[area], lower[area] = best, middle[best], len(column)
            values = rows[:, best]
            open_areas.append((len(column), depth + 1, rows[values < middle[best]]))
            open_areas.append((len(column) + 1, depth + 1, rows[values >= middle[best] - self.reach[best]]))
            column, cut, lower = column + [-1, -1], cut + [0.0, 0.0], lower + [0, 0]
        self.column, self.cut, self.lower = np.array(column), np.array(cut), np.array(lower)

    def place(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, area and copy marks (a bit per cut passed) of every row and copy."""
        rows = np.arange(len(values))
        area, copied, depth, placed = np.zeros_like(rows), np.zeros_like(rows), 0, []
        while len(rows):
            column = self.column[area]
            last = column < 0
            placed.append((rows[last], area[last], copied[last]))
            rows, area, copied, column = rows[~last], area[~last], copied[~last], column[~last]
            value, cut, lower = values[rows, column], self.cut[area], self.lower[area]
            below, above = value < cut, value >= cut - self.reach[column]
            copied = np.r_[copied[below], copied[above] | below[above].astype(np.int64) << depth]
            rows, area, depth = np.r_[rows[below], rows[above]], np.r_[lower[below], lower[above] + 1], depth + 1
        return tuple(np.concatenate(part) for part in zip(*placed, strict=True)) if placed else (rows, area, copied)


def near_pairs(
    values: np.ndarray, copied: np.ndarray, tolerances: np.ndarray, cell_width: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one area that differ by less than ``tolerances``, each once.

    The grid is laid column by column, and rows alone in their cell are dropped
    before the next, so few are copied often.
    """
    rows = np.arange(len(values))
    cell, moved = np.zeros_like(rows), np.zeros_like(rows)
    low, high = np.quantile(values, [0.25, 0.75], axis=0)
    for k in np.argsort((low - high) / tolerances).tolist():
        width, value = cell_width * tolerances[k], values[rows, k]
        own, next_ = np.floor(value / width), np.floor((value + tolerances[k] * _SLACK) / width)
        up = next_ > own
        rows, moved = np.r_[rows, rows[up]], np.r_[moved, moved[up] | 1 << k]
        lines, line = np.unique(np.r_[own, next_[up]], return_inverse=True)
        _, cell, sizes = np.unique(np.r_[cell, cell[up]] * len(lines) + line, return_inverse=True, return_counts=True)
        shared = sizes[cell] > 1
        rows, moved, cell = rows[shared], moved[shared], cell[shared]
        if not len(rows):
            return
    order = np.argsort(cell, kind="stable")
    rows, moved, cell = rows[order], moved[order], cell[order]
    ends, at, step = np.searchsorted(cell, cell, "right"), np.arange(len(rows)), 1
    while len(at := at[at + step < ends[at]]):
        a, b = rows[at], rows[at + step]
        once = (moved[at] & moved[at + step] | copied[a] & copied[b]) == 0
        a, b = a[once], b[once]
        near = (np.abs(values[a] - values[b]) < tolerances).all(axis=1)
        yield a[near], b[near]
        step += 1


def near_vectors(vectors: DataFrame, tolerances: Mapping[str, float], cell_width: float) -> DataFrame:
    """``vector, near, nearest``: for every row with others within all
    ``tolerances``, how many samples these stand for, and their smallest id.

    ``vectors`` has distinct measurements with a ``vector`` id and the number
    ``n`` of samples.  ``cell_width`` is the width of a grid cell in tolerances.
    """
    names, widths = list(tolerances), np.array(list(tolerances.values()), float)
    count = vectors.count()
    share = min(1.0, SAMPLE_ROWS / max(count, 1))
    sample = vectors.select(*names)
    sample = (sample if share == 1 else sample.sample(share, seed=1)).toArrow()
    areas = Areas(np.column_stack([sample[c].to_numpy() for c in names]), widths, AREA_ROWS * share)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, area, copied = areas.place(np.column_stack([batch[c].to_numpy() for c in names]))
            placed = batch.take(pa.array(rows))
            yield pa.record_batch([*placed.columns, pa.array(area), pa.array(copied)], [*placed.schema.names, "area", "copied"])

    def compare(table: pa.Table) -> pa.Table:
        values = np.column_stack([table[c].to_numpy() for c in names])
        vector, n, copied = (table[c].to_numpy() for c in ("vector", "n", "copied"))
        near, nearest = np.zeros(len(n), np.int64), np.full(len(n), np.iinfo(np.int64).max)
        for a, b in near_pairs(values, copied, widths, cell_width):
            for one, other in ((a, b), (b, a)):
                np.add.at(near, one, n[other])
                np.minimum.at(nearest, one, vector[other])
        found = near > 0
        return pa.table({"vector": vector[found], "near": near[found], "nearest": nearest[found]})

    columns = ", ".join(f"{c} double" for c in names)
    placed = vectors.select("vector", "n", *names).mapInArrow(place, f"vector long, n long, {columns}, area long, copied long")
    found = placed.groupBy("area").applyInArrow(compare, "vector long, near long, nearest long")
    return found.groupBy("vector").agg(F.sum("near").alias("near"), F.min("nearest").alias("nearest"))
