"""Removes every byte that lies in a long string which also stands elsewhere.

All places where two texts share a string of ``length`` bytes must be found,
wherever it starts.  Each window of that length is therefore filed under its
anchor, the least hash among the shorter strings inside it.  Neighbouring windows
mostly share their anchor and form one stretch, so a text has few stretches.

A stretch whose anchor is found nowhere else repeats nothing, and one that recurs
as a whole repeats in full.  Differing stretches of one anchor, found at the ends
of shared passages, are compared by sorting all their suffixes: a round for each
column takes in one more byte of every stretch and updates the order of the
suffixes and the lengths of their common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.llm.storage import map_arrow, stored
from sommelier.llm.textbytes import mix, pieces

_RADIX = 0x9E3779B97F4A7C15
_INVERSE = pow(_RADIX, -1, 1 << 64)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


class _Hashes:
    """Hashes of any strings of one text, alike wherever they stand."""

    def __init__(self, text: np.ndarray):
        powers = np.full(len(text) + 1, _RADIX, np.uint64)
        self.back = np.full(len(text) + 1, _INVERSE, np.uint64)
        powers[0] = self.back[0] = 1
        powers, self.back = np.multiply.accumulate(powers), np.multiply.accumulate(self.back)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_VALUES[text] * powers[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.back[starts])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:size], ahead[width - 1 :][:size])


def stretches(text: np.ndarray, length: int, inner: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor and hash of every stretch of a
    text, and whether its anchor stands in it more than once."""
    hashes, width = _Hashes(text), length - inner + 1
    starts = np.arange(len(text) - inner + 1)
    short = hashes.of(starts, starts + inner)
    least = _least(short, width)
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    stop = np.r_[first[1:], len(least)]
    # A place is an anchor if the greatest of the least values around it is its own.
    around = np.r_[np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)]
    places = np.flatnonzero(~_least(~around, width) == short)
    values, ranks = np.unique(short[places], return_inverse=True)
    filed = np.sort(ranks * len(text) + places)
    own = np.searchsorted(values, least[first]) * len(text)
    loops = np.searchsorted(filed, own + stop + width - 1) - np.searchsorted(filed, own + first) > 1
    return first, stop - first, least[first], hashes.of(first, stop + length - 1), loops


def shared_columns(texts: np.ndarray, length: int) -> np.ndarray:
    """Where a string of ``length`` symbols starts that another row has in the
    same columns.

    ``texts`` has a row per text and 0 where it has no symbol.  From the last
    column to the first, the rows are kept in the order of what follows, which a
    stable sort by the new symbol renews, with the common prefix of neighbours.
    """
    rows, columns = texts.shape
    shared = np.zeros(texts.shape, bool)
    order, common = np.arange(rows), np.zeros(rows + 1, np.int32)
    for column in range(columns - 1, -1, -1):
        symbols = texts[order, column]
        places = np.argsort(symbols, kind="stable")
        symbols = symbols[places]
        same = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] > 0))
        renewed = np.zeros(rows + 1, np.int32)
        if len(same):
            between = np.column_stack([places[same] + 1, places[same + 1] + 1]).ravel()
            renewed[same + 1] = 1 + np.minimum.reduceat(common, between)[::2]
        order, common = order[places], renewed
        shared[order, column] = np.maximum(common[:-1], common[1:]) >= length
    return shared


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for low, high, data, bounds in pieces(batch.column("text")):
        for row in range(low, high):
            yield row, data[bounds[row - low] : bounds[row - low + 1]]


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    inner: int = 50,
    most: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id, text, n_bytes, n_removed, n_spans, kept``: every text without the
    bytes of strings of ``length`` bytes that also start anywhere else, in the
    same text too.  Overlaps count, and all strings are judged on the input.

    ``kept`` holds the remaining bytes, which may cut a character; ``n_spans``
    counts the removed runs.  Null texts are empty.  Repeated rows are copies of
    each other and lose what is long enough.

    ``inner`` is the length of anchors.  A task sorts the suffixes of at most
    ``most`` stretches of one anchor.  Where an anchor has more, or stands twice in
    a stretch, all windows are compared by their hashes instead, which Spark
    spreads over tasks.
    """
    if not 0 < inner < length:
        raise ValueError("anchors must be shorter than the strings to find")
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        names, found = batch.column("row").to_numpy(), []
        for row, data in _texts(batch):
            if len(data) >= length:
                first, windows, anchor, whole, loops = stretches(data, length, inner)
                found.append((np.full(len(first), names[row]), first, windows, anchor, whole, loops))
        if not found:
            return None
        row, first, windows, anchor, whole, loops = map(np.concatenate, zip(*found, strict=True))
        columns = [pa.array(row), pa.array(first.astype(np.int32)), pa.array(windows.astype(np.int32))]
        columns += [_signed(anchor), _signed(whole), pa.array(loops)]
        return pa.RecordBatch.from_arrays(columns, ["row", "first", "windows", "anchor", "whole", "loops"])

    schema = "row long, first int, windows int, anchor long, whole long, loops boolean"
    parts = stored(map_arrow(texts.where(F.octet_length("text") >= length).select("row", "text"), cut, schema), "stretches")
    anchors = parts.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("differ"), F.max("loops").alias("looped")
    )
    shared = stored(parts.join(anchors.where("n > 1 OR looped"), "anchor"), "shared-stretches")
    settled = shared.where("n > 1 AND NOT differ").select("row", "first", "windows")

    # One place of every differing stretch stands for all of its copies.
    differing = shared.where("differ OR n = 1")
    distinct = differing.groupBy("anchor", "whole", "looped").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "first", "windows")).alias("one")
    )
    distinct = stored(distinct.select("anchor", "whole", "copies", "looped", "one.*"), "differing-stretches")
    again = distinct.where("copies > 1").select("anchor", "whole")
    copied = differing.join(again, ["anchor", "whole"], "left_semi").select("row", "first", "windows")
    sizes = distinct.groupBy("anchor").agg((F.max("looped") | (F.count(F.lit(1)) > most)).alias("apart"))
    part = F.struct("first", "windows", "anchor", "apart")
    listed = distinct.join(sizes, "anchor").groupBy("row").agg(F.collect_list(part).alias("parts"))
    ahead = length - inner  # columns before the anchor

    def compared(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, lists, out = batch.column("row").to_numpy(), batch.column("parts").to_pylist(), []
        for row, data in _texts(batch):
            hashes = _Hashes(data)
            for part in lists[row]:
                at = np.arange(part["first"], part["first"] + part["windows"])
                if part["apart"]:
                    middle = at + length // 2
                    one, two = hashes.of(at, middle), hashes.of(middle, at + length)
                    out += zip([names[row]] * len(at), at, one.view(np.int64), two.view(np.int64), [None] * len(at), strict=True)
                else:
                    places = np.arange(at[0], at[-1] + ahead + 1)
                    anchor = places[hashes.of(places, places + inner).view(np.int64) == part["anchor"]][0]
                    out.append((names[row], at[0], part["anchor"], anchor - at[0], data[at[0] : at[-1] + length].tobytes()))
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["row", "first", "one", "two", "data"])

    def sorted_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in batches:
            for part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if len(waiting) >= most and part[2] != waiting[-1][2]:
                    yield found_in(waiting)
                    waiting = []
                waiting.append(part)
        if waiting:
            yield found_in(waiting)

    def found_in(parts: list[tuple]) -> pa.RecordBatch:
        texts = np.zeros((len(parts), ahead + length), np.int16)
        for line, (_, _, _, before, data) in zip(texts, parts, strict=True):
            line[ahead - before : ahead - before + len(data)] = np.frombuffer(data, np.uint8)
            line[ahead - before : ahead - before + len(data)] += 1
        shared = np.pad(shared_columns(texts, length), ((0, 0), (1, 1))).astype(np.int8)
        steps = np.diff(shared, axis=1)
        (line, start), (_, stop) = np.nonzero(steps == 1), np.nonzero(steps == -1)
        row, first, before = (np.array([p[k] for p in parts], np.int64)[line] for k in (0, 1, 3))
        first = (first + start - ahead + before).astype(np.int32)
        return pa.record_batch({"row": row, "first": first, "windows": (stop - start).astype(np.int32)})

    schema = "row long, first int, one long, two long, data binary"
    single = stored(map_arrow(texts.select("row", "text").join(listed, "row"), compared, schema), "compared-stretches")
    aligned = single.where("data IS NOT NULL").repartition("one").sortWithinPartitions("one")
    matched = aligned.mapInArrow(sorted_suffixes, "row long, first int, windows int")
    single = single.where("data IS NULL").drop("data")
    found = single.groupBy("one", "two").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("one", "two")
    matched = matched.unionByName(
        single.join(found, ["one", "two"], "left_semi").select("row", "first", F.lit(1).alias("windows"))
    )

    spans = settled.unionByName(copied).unionByName(matched)
    spans = spans.groupBy("row").agg(
        F.collect_list("first").alias("first"), F.collect_list("windows").alias("windows")
    )

    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        first, windows, figures, kept = batch.column("first"), batch.column("windows"), [], []
        for row, data in _texts(batch):
            gone = np.zeros(len(data) + 1, np.int32)
            if first[row].is_valid:
                start = first[row].values.to_numpy()
                np.add.at(gone, start, 1)
                np.add.at(gone, start + windows[row].values.to_numpy() + length - 1, -1)
            gone = np.cumsum(gone)[:-1] > 0
            figures.append((len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())))
            kept.append(data[~gone].tobytes())
        sizes = [pa.array(x, pa.int64()) for x in zip(*figures, strict=True)]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text"), *sizes, pa.array(kept, pa.binary())],
            ["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept"],
        )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_arrow(
        texts.join(spans, "row", "left"),
        remove,
        f"doc_id {kind}, text string, n_bytes long, n_removed long, n_spans long, kept binary",
    )
