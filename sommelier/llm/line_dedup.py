"""Removes blocks of lines that an earlier document already holds.

Documents meet through the hashes of the lines they share.  Each repeated line
leads to the first document holding it, so even a line in every document
gives one partner per document, not one per pair.  The two documents are aligned
by patience diff: equal lines with any visible text, in the longest common order,
are anchors, and equal neighbours extend them.  Aligned blocks are deleted from the
later document, and what is left of it is aligned again until nothing meets.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.llm.storage import map_arrow, stored
from sommelier.llm.textbytes import byte_values, pieces, row_ranges, runs

LINES = byte_values(outside="\n", fold_case=False)
VISIBLE = byte_values(outside=" \t\n\v\f\r") != 0
#: Bytes of text that are split at a time; the arrays for them take about thirty times as much.
SPLIT_BYTES = 1 << 20
#: Alignments of two documents, after which shared lines in yet another order are looked up one by one.
ALIGNMENTS = 8


def _anchors(earlier: list[int], later: list[tuple[int, int]], telling: set[int]) -> list[tuple[int, int]]:
    """Places of equal telling lines in both, in the longest common order.

    ``later`` has ``(position, line)``.  The nth occurrence of a line meets the
    nth in the other document, or the last if there are fewer.
    """
    places: dict[int, list[int]] = {}
    for k, line in enumerate(earlier):
        if line in telling:
            places.setdefault(line, []).append(k)
    count: dict[int, int] = {}
    common = []
    for k, (_, line) in enumerate(later):
        if line in places:
            n = count[line] = count.get(line, 0) + 1
            common.append((places[line][min(n, len(places[line])) - 1], k))
    tops: list[int] = []
    piles: list[int] = []
    below: list[int] = []
    for n, (place, _) in enumerate(common):  # longest run of places that never falls, by patience sorting
        pile = bisect_right(tops, place)
        below.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [place]
        piles[pile : pile + 1] = [n]
    found, n = [], piles[-1] if piles else -1
    while n >= 0:
        found.append(common[n])
        n = below[n]
    return found[::-1]


def align(earlier: list[int], later: list[int], telling: set[int]) -> list[int]:
    """Positions in ``later`` of blocks that ``earlier`` holds too.

    Every block has a telling line, and no telling line of ``earlier`` is left.
    The alignment is repeated on what is left, which finds blocks in another order.
    """
    left, gone = list(enumerate(later)), []
    for _ in range(ALIGNMENTS):
        anchors = _anchors(earlier, left, telling)
        if not anchors:
            return sorted(gone)
        block = {b for _, b in anchors}
        for a, b in anchors:
            for step in (-1, 1):
                i, j = a + step, b + step
                while 0 <= i < len(earlier) and 0 <= j < len(left) and j not in block and earlier[i] == left[j][1]:
                    block.add(j)
                    i, j = i + step, j + step
        gone += [left[k][0] for k in block]
        left = [line for k, line in enumerate(left) if k not in block]
    shared = telling.intersection(earlier)
    return sorted(gone + [k for k, line in left if line in shared])


def repeated_lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc_id`` and ``gone``, the positions of its lines that earlier documents hold."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Hashes and positions of the non-empty lines, and hashes of those of white space only."""
        lines, places, white = [], [], []
        for _, _, data, bounds in pieces(batch.column(1), SPLIT_BYTES):
            hashes, starts = runs(data, bounds, LINES)
            ranges = row_ranges(starts, bounds)
            breaks = np.r_[0, np.cumsum(data == 10)]
            row = np.repeat(np.arange(len(bounds) - 1), np.diff(ranges))
            place = breaks[starts] - breaks[bounds[row]]
            ends = np.minimum(np.r_[starts[1:], len(data)], bounds[row + 1])
            visible = np.r_[0, np.cumsum(VISIBLE[data])]
            unseen = visible[ends] == visible[starts]
            for a, b in zip(ranges[:-1], ranges[1:], strict=True):
                lines.append(hashes[a:b].view(np.int64))
                places.append(place[a:b])
                white.append(hashes[a:b][unseen[a:b]].view(np.int64))
        columns = [pa.array(x, pa.list_(pa.int64())) for x in (lines, places, white)]
        return pa.record_batch([batch.column(0), *columns], names=["doc_id", "lines", "places", "white"])

    schema = "doc_id long, lines array<long>, places array<long>, white array<long>"
    hashed = stored(map_arrow(texts.where("doc_id is not null"), split, schema), "line-hashes")
    held = hashed.select("doc_id", F.explode(F.array_except("lines", "white")).alias("line"))
    first = held.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    pairs = held.join(first, "line").where("doc_id > first").select("doc_id", "first").distinct()
    earlier = hashed.selectExpr("doc_id first", "lines earlier")
    pairs = pairs.join(hashed.select("doc_id", "lines", "places", "white"), "doc_id").join(earlier, "first")

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        gone = []
        for k in range(batch.num_rows):
            lines, places, white, earlier = (batch.column(c)[k].as_py() for c in range(1, 5))
            gone.append([places[n] for n in align(earlier, lines, set(lines).difference(white))])
        return pa.record_batch([batch.column(0), pa.array(gone, pa.list_(pa.int64()))], names=["doc_id", "gone"])

    found = map_arrow(pairs.select("doc_id", "lines", "places", "white", "earlier"), compare, "doc_id long, gone array<long>")
    return found.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone"))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Delete from every document the lines it shares with earlier ones.

    Earlier means a smaller id.  Lines of any length go; those of white space
    only go as part of an aligned block, and empty ones stay.  The first holder
    of a line keeps it, also where it repeats the line.

    Returns the rows and columns of ``docs`` with the shortened text, and
    ``lines_removed``, which replaces a column of that name.  Texts that are
    null stay null; rows without an id stay as they are.  Of rows that repeat
    an id, all lose the lines found in any.
    """
    gone = repeated_lines(docs, id_column, text_column).selectExpr("doc_id __doc", "gone __gone")
    joined = docs.join(gone, F.col(id_column) == F.col("__doc"), "left")
    lines = F.split(F.col(text_column), "\n", -1)
    kept = F.array_join(F.filter(lines, lambda line, k: ~F.array_contains("__gone", k.cast("long"))), "\n")
    columns = [F.when(F.col("__gone").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns if c != "lines_removed"]
    return joined.select(*columns, F.coalesce(F.size("__gone"), F.lit(0)).cast("long").alias("lines_removed"))
