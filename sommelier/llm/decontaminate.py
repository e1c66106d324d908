"""Finds passages of benchmark items inside documents by a prefix-filtered join.

Every item is cut into windows of consecutive words.  A document holds a window
only if it holds all its words, so one word is a sufficient prefix: the window's
rarest, counted over all documents.  Documents meet windows at those words
alone; the word's position in the window then fixes where the window must lie
and whether the document has room for it, and the other words are compared there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.llm.storage import map_arrow
from sommelier.llm.textbytes import byte_values, pieces, row_ranges, runs

WORDS = byte_values(inside="0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: Benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 16 << 20
_FILTER = np.uint64((1 << 20) - 1)


class WordSet:
    """Positions of the members of a set of word hashes in an array of them."""

    def __init__(self, members: np.ndarray):
        self.members = np.unique(members)
        self.bits = np.zeros(int(_FILTER) + 1, bool)
        self.bits[(self.members & _FILTER).astype(np.int64)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where members stand, and which they are."""
        at = np.flatnonzero(self.bits[(words & _FILTER).astype(np.int64)])
        if not len(self.members):
            return at[:0], at[:0]
        which = np.minimum(np.searchsorted(self.members, words[at]), len(self.members) - 1)
        real = self.members[which] == words[at]
        return at[real], which[real]


def word_counts(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word hash of the sorted ``vocabulary`` stands in all texts."""
    known = WordSet(vocabulary)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        totals = np.zeros(len(known.members), np.int64)
        for _, _, data, bounds in pieces(batch.column(0)):
            totals += np.bincount(known.find(runs(data, bounds, WORDS)[0])[1], minlength=len(totals))
        seen = np.flatnonzero(totals)
        return pa.record_batch([pa.array(seen, pa.int64()), pa.array(totals[seen], pa.int64())], names=["word", "n"])

    found = map_arrow(texts.select("text"), count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(len(known.members), np.int64)
    totals[found["word"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return totals


class Windows:
    """The windows of a block of items, to be looked up by their rarest word."""

    def __init__(self, texts: list[str], size: int):
        column = pa.array(texts, pa.large_string())
        self.items = [w for _, _, data, bounds in pieces(column) for w in self._rows(data, bounds)]
        self.size = size
        self.words = np.unique(np.concatenate([*self.items, np.empty(0, np.uint64)]))

    @staticmethod
    def _rows(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        words, starts = runs(data, bounds, WORDS)
        at = row_ranges(starts, bounds)
        return [words[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]

    def order(self, counts: np.ndarray) -> None:
        """Choose each window's rarest word, given the counts of ``words``."""
        rows, lengths, owners, keys, places = [], [], [], [], []
        for item, words in enumerate(self.items):
            if not len(words):
                continue
            length = min(self.size, len(words))
            grid = np.lib.stride_tricks.sliding_window_view(words, length)
            place = counts[np.searchsorted(self.words, grid)].argmin(axis=1)
            padded = np.zeros((len(grid), self.size), np.uint64)
            padded[:, :length] = grid
            rows.append(padded)
            lengths.append(np.full(len(grid), length))
            owners.append(np.full(len(grid), item))
            places.append(place)
            keys.append(grid[np.arange(len(grid)), place])
        join = lambda parts, kind: np.concatenate([*parts, np.empty(0, kind)]).astype(kind)
        key = join(keys, np.uint64)
        by_key = np.argsort(key, kind="stable")
        self.grid = np.concatenate([*rows, np.empty((0, self.size), np.uint64)])[by_key]
        self.length, self.owner, self.place = (join(x, np.int64)[by_key] for x in (lengths, owners, places))
        self.known = WordSet(key)
        self.first = np.r_[np.searchsorted(key[by_key], self.known.members), len(key)]
        self.items = None

    def occurrences(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, word after the last, and item of every window that occurs
        within one of the ``rows``, given as word ranges."""
        at, which = self.known.find(words)
        low, many = self.first[which], self.first[which + 1] - self.first[which]
        window = np.repeat(low - np.r_[0, np.cumsum(many)[:-1]], many) + np.arange(many.sum()) if len(at) else at
        start = np.repeat(at, many) - self.place[window]
        end = start + self.length[window]
        row = np.searchsorted(rows, np.repeat(at, many), "right") - 1
        fits = (start >= rows[row]) & (end <= rows[np.minimum(row + 1, len(rows) - 1)])
        start, end, window = start[fits], end[fits], window[fits]
        for k in range(self.size):
            inside = self.length[window] > k
            same = ~inside | (words[np.minimum(start + k, len(words) - 1)] == self.grid[window, k])
            start, end, window = start[same], end[same], window[same]
        return start, end, self.owner[window]


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    size: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Mark the words of documents that belong to passages of benchmark items.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case.  A passage is any ``size`` consecutive words of an item, or the
    whole item where it has fewer.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside a passage) and ``items``, the sorted distinct ids, as text,
    of the items whose passages occur.  Null texts have no words.  Items
    without an id or without words are never found; repeated items count once.
    Without items nothing is hit.  Other columns are ignored.

    Items are taken in blocks of bounded text, each with a pass of its own.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    state = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<long>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    texts = state.select("text")
    items = items.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).cast("string").alias("text"))
    items = items.where("item is not null and text is not null").distinct()
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").toPandas()
        windows = Windows(part["text"].tolist(), size)
        windows.order(word_counts(texts, windows.words))
        mark = _marker(windows, part["item"].tolist(), last=block == blocks - 1)
        state = map_arrow(state, mark, f"doc_id {kind}, text string, n_words long, n_hit long, spans array<long>, items array<string>")
    return state.select("doc_id", "n_words", "n_hit", "items")


def _marker(windows: Windows, ids: list[str], last: bool):
    """Adds the hits of one block of items to those found before."""

    def mark(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, before = batch.column(1), batch.column(4)
        items = batch.column(5).to_pylist()
        counts, hits, spans = [], [], []
        for first, end_row, data, bounds in pieces(texts):
            words, starts = runs(data, bounds, WORDS)
            rows = row_ranges(starts, bounds)
            start, end, item = windows.occurrences(words, rows)
            for row, found in set(zip((np.searchsorted(rows, start, "right") - 1 + first).tolist(), item.tolist(), strict=True)):
                items[row].append(ids[found])
            step = np.bincount(start, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
            for row in range(first, end_row) if len(before.flatten()) else ():
                old = np.array(before[row].as_py(), np.int64) + rows[row - first]
                np.add.at(step, old[::2], 1)
                np.add.at(step, old[1::2], -1)
            covered = np.cumsum(step)[:-1] > 0
            total = np.r_[0, np.cumsum(covered)]
            counts.append(np.diff(rows))
            hits.append(np.diff(total[rows]))
            for low, high in () if last else zip(rows[:-1], rows[1:], strict=True):
                spans.append(np.flatnonzero(np.diff(np.r_[False, covered[low:high], False])))
        return pa.record_batch(
            [
                batch.column(0),
                pa.nulls(len(texts), pa.string()) if last else texts,
                pa.array(np.concatenate(counts), pa.int64()),
                pa.array(np.concatenate(hits), pa.int64()),
                pa.array([[]] * len(texts) if last else spans, pa.list_(pa.int64())),
                pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())),
            ],
            names=["doc_id", "text", "n_words", "n_hit", "spans", "items"],
        )

    return mark
