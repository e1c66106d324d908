"""Mines phrases whose words stand together more often than chance.

Each task counts phrases in hash containers under a shallow trie of word
numbers.  A container that grows full bursts: it splits where a leading word
begins.  When the task holds too many phrases, its largest containers are
written out whole, as sorted and compressed runs, one for each prefix partition.
The runs of a partition are then merged into the counts of the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sommelier.llm.storage import stored
from sommelier.llm.textbytes import pieces

# Three word numbers of 21 bits make up a phrase; absent words are 0.
_BITS = 21
_MASK = (1 << _BITS) - 1
_STRETCH = 1 << 18  # words taken at a time
HELD_PHRASES = 3 << 18
CONTAINER_PHRASES = 1 << 15
PARTITION_BYTES = 8 << 20
TEXT_BYTES = 1 << 20  # text taken at a time

_GAP, _BREAK = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[32, 9]] = _GAP
_KINDS[[*b".,;:!?\n\v\f\r"]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class PhraseTrie:
    """Counts of packed phrases in containers, each for a range of phrases."""

    def __init__(self, full: int = CONTAINER_PHRASES):
        self.full, self.starts, self.containers, self.held = full, [0], [{}], 0

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add to the counts of sorted, distinct ``phrases``."""
        cuts = [0, *np.searchsorted(phrases, self.starts[1:]).tolist(), len(phrases)]
        for k in range(len(self.containers) - 1, -1, -1):
            container, before = self.containers[k], len(self.containers[k])
            part = slice(cuts[k], cuts[k + 1])
            for phrase, n in zip(phrases[part].tolist(), counts[part].tolist(), strict=True):
                container[phrase] = container.get(phrase, 0) + n
            self.held += len(container) - before
            if len(container) > self.full:
                self._burst(k)

    def _burst(self, k: int) -> None:
        held = np.sort(np.fromiter(self.containers[k], np.int64))
        middle = int(held[len(held) // 2])
        for depth in (2, 1, 0):  # where a first word begins if possible, else a second or third
            start = middle >> depth * _BITS << depth * _BITS
            if start > held[0]:
                break
        upper = {p: n for p, n in self.containers[k].items() if p >= start}
        self.containers[k] = {p: n for p, n in self.containers[k].items() if p < start}
        self.starts.insert(k + 1, start)
        self.containers.insert(k + 1, upper)

    def take(self, leave: int) -> tuple[np.ndarray, np.ndarray]:
        """Remove the largest containers until at most ``leave`` phrases are held."""
        taken = []
        for k in sorted(range(len(self.containers)), key=lambda k: -len(self.containers[k])):
            if self.held <= leave:
                break
            taken.append(self.containers[k])
            self.held -= len(self.containers[k])
            self.containers[k] = {}
        size = sum(map(len, taken))
        phrases = np.fromiter((p for c in taken for p in c), np.int64, size)
        return phrases, np.fromiter((n for c in taken for n in c.values()), np.int64, size)


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lower-cased words of a piece, their rows, and the stretch without breaks
    that each lies in."""
    kinds = _KINDS[data]
    inside = kinds == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    rows = np.searchsorted(bounds, starts, "right") - 1
    stretch = np.cumsum(kinds == _BREAK)[starts] + rows
    offsets = np.r_[np.cumsum(inside)[starts] - 1, inside.sum()].astype(np.int64)
    text = pa.py_buffer(np.ascontiguousarray(_LOWER[data[inside]]))
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), text), rows, stretch


class _Counter:
    """Numbers the words of a task and turns counted phrases into runs."""

    def __init__(self, partitions: int):
        self.partitions = partitions
        self.reset()

    def reset(self) -> None:
        self.trie, self.numbers = PhraseTrie(), {}

    def add(self, words: pa.Array, langs: np.ndarray, stretch: np.ndarray) -> Iterator[pa.RecordBatch]:
        for low in range(0, len(words), _STRETCH):
            if len(self.numbers) + _STRETCH + 2 > _MASK:
                yield from self.runs(0)
                self.reset()
            high = min(low + _STRETCH, len(words))
            numbers = self._numbered(words[low : high + 2], langs[low : high + 2])
            near, size = stretch[low : high + 2], high - low
            found = numbers[:size] << 2 * _BITS
            parts = [found]
            for more in (1, 2):
                joined = np.flatnonzero(near[more:][:size] == near[: len(near) - more][:size])
                found = found.copy()
                found[joined] |= numbers[joined + more] << (2 - more) * _BITS
                parts.append(found[joined])
            self.trie.add(*np.unique(np.concatenate(parts), return_counts=True))
            if self.trie.held > HELD_PHRASES:
                yield from self.runs(HELD_PHRASES // 2)

    def _numbered(self, words: pa.Array, langs: np.ndarray) -> np.ndarray:
        coded = words.dictionary_encode()
        both = langs * len(coded.dictionary) + coded.indices.to_numpy()
        distinct, places = np.unique(both, return_inverse=True)
        texts = coded.dictionary.take(pa.array(distinct % len(coded.dictionary))).to_pylist()
        keys = zip((distinct // len(coded.dictionary)).tolist(), texts, strict=True)
        numbers = [self.numbers.setdefault(key, len(self.numbers) + 1) for key in keys]
        return np.array(numbers, np.int64)[places]

    def runs(self, leave: int) -> Iterator[pa.RecordBatch]:
        """Sorted runs of the largest containers, one per prefix partition."""
        phrases, counts = self.trie.take(leave)
        if not len(phrases):
            return
        texts = pa.array([None, *(w for _, w in self.numbers)], pa.string())
        langs = np.array([0, *(lang for lang, _ in self.numbers)])
        sums = np.array([0, *(zlib.crc32(w.encode()) for _, w in self.numbers)], np.int64)
        order = np.empty(len(texts), np.int64)
        order[pc.sort_indices(texts, null_placement="at_start").to_numpy()] = np.arange(len(texts))
        parts = [phrases >> 2 * _BITS, phrases >> _BITS & _MASK, phrases & _MASK]
        place = (sums[parts[0]] * 31 + sums[parts[1]]) % self.partitions
        sort = np.lexsort([*(order[p] for p in reversed(parts)), langs[parts[0]], place])
        joined = pc.binary_join_element_wise(*(texts.take(pa.array(p[sort])) for p in parts), " ", null_handling="skip")
        run = pa.record_batch({"lang": pa.array(langs[parts[0]][sort]), "phrase": joined, "n": pa.array(counts[sort])})
        cuts = np.searchsorted(place[sort], np.arange(self.partitions + 1))
        kept = np.flatnonzero(np.diff(cuts))
        packed = [_packed(run.slice(cuts[k], cuts[k + 1] - cuts[k])) for k in kept]
        yield pa.record_batch({"place": pa.array(kept, pa.int64()), "run": pa.array(packed, pa.binary())})


def _packed(run: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, run.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(run)
    return sink.getvalue().to_pybytes()


def phrase_counts(docs: DataFrame, least: int = 10, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``lang, phrase, n`` of all phrases of one to three words that occur at
    least ``least`` times, and a row with a null ``phrase`` per language for the
    number of all words.

    A-Z are lower-cased; phrases do not cross punctuation or line ends.  Null
    texts are empty, and a null language is ``und``.
    """
    texts = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = 1 + size // PARTITION_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, langs = _Counter(partitions), {}

        def named(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run in runs:
                names = pa.array([list(langs)] * run.num_rows, pa.list_(pa.string()))
                yield pa.record_batch({"place": run["place"], "langs": names, "run": run["run"]})

        for batch in batches:
            lang = np.array([langs.setdefault(x, len(langs)) for x in batch.column("lang").to_pylist()], np.int64)
            for first, last, data, bounds in pieces(batch.column("text"), TEXT_BYTES):
                words, rows, stretch = _words(data, bounds)
                yield from named(counter.add(words, lang[first:last][rows], stretch))
        yield from named(counter.runs(0))

    def merge(table: pa.Table) -> pa.Table:
        runs = []
        for names, run in zip(table["langs"].to_pylist(), table["run"], strict=True):
            part = pa.ipc.open_stream(run.as_buffer()).read_all()
            runs.append(part.set_column(0, "lang", pa.array(names, pa.string()).take(part["lang"].combine_chunks())))
        merged = pa.concat_tables(runs).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
        merged = merged.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])
        single = merged.filter(pc.invert(pc.match_substring(merged["phrase"], " "))).group_by("lang").aggregate([("n", "sum")])
        nothing = pa.nulls(len(single), pa.string())
        totals = pa.table({"lang": single["lang"], "phrase": nothing, "n": single["n_sum"]})
        return pa.concat_tables([merged.filter(pc.greater_equal(merged["n"], least)), totals])

    runs = texts.where("text IS NOT NULL").mapInArrow(count, "place long, langs array<string>, run binary")
    counts = stored(runs.groupBy("place").applyInArrow(merge, "lang string, phrase string, n long"), "phrase-counts")
    words = counts.where("phrase IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    return counts.where("phrase IS NOT NULL").unionByName(words.withColumn("phrase", F.lit(None).cast("string")))


def mine_phrases(
    docs: DataFrame,
    least: int = 10,
    absorbed: int = 50,
    most: int = 2000,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """The ``most`` best phrases of two or three words of each language:
    ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut where its parts, occurring ``l`` and
    ``r`` times, are least bound: ``score`` is a million times ``a * a / (l * r)``,
    rounded down.  ``n`` counts the words of the language.  Phrases are left out
    when a longer one accounts for ``absorbed`` percent of them.  Ties go to the
    more frequent phrase, then to the first in byte order.  Empty tables and
    texts give no rows; repeated texts count each time.
    """
    everything = stored(phrase_counts(docs, least, text_column, lang_column), "phrases")
    words = F.split("phrase", " ")
    counts = everything.where("phrase IS NOT NULL").withColumn("words", words).withColumn("size", F.size("words"))
    part = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    long = counts.where("size > 1").withColumnRenamed("n", "a")
    cuts = long.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select(
        "lang",
        "phrase",
        "a",
        "cut",
        F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("right"),
    )
    left = part.select("lang", F.col("part").alias("left"), F.col("part_n").alias("l"))
    right = part.select("lang", F.col("part").alias("right"), F.col("part_n").alias("r"))
    score = F.expr("(1000000BD * cast(a AS decimal(18, 0)) * a) div (cast(l AS decimal(19, 0)) * r)")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("w"))
    inner = F.explode(F.array(F.array_join(F.slice("words", 1, 2), " "), F.array_join(F.slice("words", 2, 2), " ")))
    longer = long.where("size = 3").select("lang", inner.alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("w.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = everything.where("phrase IS NULL").select("lang", "n")
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "w.l", "w.r", "n", "w.score"
    )
