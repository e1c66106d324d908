"""Packs documents into training sequences with a bounded number of open windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.llm.storage import stored
from sommelier.llm.textbytes import PIECE_BYTES, pieces
from sommelier.llm.tokens import encoder

#: Partitions whose open windows are merged together.
MERGED_PARTITIONS = 64


class Windows:
    """Open windows of one task.

    A piece goes to the window it fills best.  When it fits none, the fullest
    is closed; a gap worth filling first takes the head of the piece.
    """

    def __init__(self, size: int, most: int, shortest: int):
        self.size, self.most, self.shortest = size, most, shortest
        self.open: list[tuple[int, list[tuple]]] = []
        self.closed: list[list[tuple]] = []

    def add(self, doc, total: int, ids: np.ndarray, start: int = 0) -> None:
        while len(ids) >= self.size:
            self.closed.append([(doc, start, ids[: self.size], total)])
            ids, start = ids[self.size :], start + self.size
        while len(ids):
            fits = [(fill, k) for k, (fill, _) in enumerate(self.open) if fill + len(ids) <= self.size]
            if fits or len(self.open) < self.most:
                best = max(fits)[1] if fits else len(self.open)
                fill, held = self.open.pop(best) if fits else (0, [])
                held.append((doc, start, ids, total))
                if fill + len(ids) == self.size:
                    self.closed.append(held)
                else:
                    self.open.append((fill + len(ids), held))
                return
            fullest = max(range(len(self.open)), key=lambda k: self.open[k][0])
            fill, held = self.open.pop(fullest)
            gap = self.size - fill
            if gap >= self.shortest:
                held.append((doc, start, ids[:gap], total))
                ids, start = ids[gap:], start + gap
            self.closed.append(held)

    def finish(self) -> None:
        """Join the open windows end to end, so that one at most is not full."""
        rest, self.open = [p for _, held in sorted(self.open, key=lambda w: -w[0]) for p in held], []
        window, fill = [], 0
        for doc, start, ids, total in rest:
            while len(ids):
                part = ids[: self.size - fill]
                window.append((doc, start, part, total))
                ids, start, fill = ids[len(part) :], start + len(part), fill + len(part)
                if fill == self.size:
                    self.closed.append(window)
                    window, fill = [], 0
        if window:
            self.closed.append(window)


def _rows(windows: list[list[tuple]], first: int) -> dict[str, list]:
    out: dict[str, list] = {k: [] for k in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")}
    for number, held in enumerate(windows, first):
        offset = 0
        for doc, start, ids, total in held:
            for name, value in zip(out, (doc, start, len(ids), total, number, offset, ids.astype("<u4").tobytes()), strict=True):
                out[name].append(value)
            offset += len(ids)
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    size: int = 4096,
    end_id: int = 2,
    open_windows: int = 16,
    shortest: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut the token ids of all documents into sequences of at most ``size``.

    ``tokenizer`` is the path of a tokenizers file that drops white space and
    marks word ends.  Each row's ids end with ``end_id``; null and empty texts
    have that id alone.  Every id lies in exactly one piece.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the
    sequence, without gaps) and ``ids``, as little-endian 32-bit integers.
    Documents are cut only where they are longer than a sequence, or to fill a
    gap of ``shortest`` ids or more.  Repeated rows are packed each by itself;
    null ids are kept; other columns are ignored.

    A task holds ``open_windows`` windows.  What is left in them at its end is
    merged over groups of partitions.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        windows, number = Windows(size, open_windows, shortest), part << 32
        arrow = None
        for batch in batches:
            arrow = batch.schema.field(0).type
            for first, last, data, bounds in pieces(batch.column(1), PIECE_BYTES // 2):
                names = batch.column(0)[first:last].to_pylist()
                for name, ids in zip(names, encode.rows(data, bounds), strict=True):
                    windows.add(name, len(ids) + 1, np.append(ids, np.uint32(end_id)))
                if windows.closed:
                    yield _batch(_rows(windows.closed, number), arrow, -1)
                    number += len(windows.closed)
                    windows.closed = []
        if windows.open:
            yield _batch(_rows([held for _, held in windows.open], number), arrow, part // MERGED_PARTITIONS)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        windows = Windows(size, open_windows, shortest)
        for row in group.sort_values(["sequence_id", "offset"]).itertuples():
            doc = None if pd.isna(row.doc_id) else row.doc_id
            windows.add(doc, row.doc_tokens, np.frombuffer(row.ids, "<u4"), row.start)
        windows.finish()
        return pd.DataFrame(_rows(windows.closed, (1 << 62) + (int(group["merge"].iloc[0]) << 32)))

    packed = stored(texts.mapInArrow(pack, schema + ", merge long"), "packed-pieces")
    merged = packed.where("merge >= 0").groupBy("merge").applyInPandas(merge, schema)
    return packed.where("merge < 0").drop("merge").unionByName(merged)


def _batch(rows: dict[str, list], id_type: pa.DataType, merge: int) -> pa.RecordBatch:
    arrays = [pa.array(rows["doc_id"], id_type)]
    arrays += [pa.array(rows[k], pa.int64()) for k in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    arrays += [pa.array(rows["ids"], pa.binary()), pa.array([merge] * len(rows["ids"]), pa.int64())]
    return pa.record_batch(arrays, names=[*rows, "merge"])
