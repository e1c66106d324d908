"""Similarity join of documents on word shingles, with adaptive multi-match prefixes.

Two sets whose Jaccard similarity reaches the threshold must share tokens among
the first few of each set, in any order common to all documents.  Rare tokens
come first, so few documents meet.  How rare a shingle is follows from how
often its words occur, so that the first ones stay rare in a corpus of any size;
shingles that are frequent beyond that are counted.  A document whose prefix is expected to meet
many others takes a longer prefix and must then share that many more tokens
with a partner before the pair is verified.

Copies of one set are compared once.  A token held by more than
``CROWD`` sets is not expanded into pairs: its holders are verified together as
a family, by blocks of bounded size, and only links that connect are returned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.llm.components import components
from sommelier.llm.storage import map_arrow, stored
from sommelier.llm.textbytes import byte_values, mix, pieces, runs, shingle_sets

WORDS = byte_values(outside=" \t\n\v\f\r")
#: Holders up to which a token's pairs are listed one by one.
CROWD = 32
#: Most frequent shingles, and most frequent words, whose counts order the prefixes.
FREQUENT = 1 << 17
#: Steps in which the logarithm of a count is kept; whole numbers add up alike in any order.
STEPS = 64
#: Longest extension of a prefix.
MOST_MATCHES = 4
#: Shingles that are verified together in one group.
BLOCK_SHINGLES = 2_000_000
#: Bits of the filter that keeps documents without candidates out of a shuffle.
FILTER_BITS = 1 << 24


def _overlap(size: int, percent: int) -> int:
    """Tokens that a set of ``size`` shares with any partner, at least."""
    return -(-size * percent // 100)


@dataclass
class Frequencies:
    """How often shingles occur, from their words' counts and those of the most frequent shingles."""

    tokens: np.ndarray
    counts: np.ndarray
    words: np.ndarray
    #: Logarithms of the words' counts, in ``STEPS`` per doubling.
    levels: np.ndarray
    #: The same of the number of all words.
    total: int

    def weigh(self, words: np.ndarray) -> np.ndarray:
        """The logarithm of each word's share of all words; words that are not listed count once."""
        if not len(self.words):
            return np.full(len(words), -self.total)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.levels[at], 0) - self.total

    def expected(self, tokens: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Occurrences of each shingle: its count if listed, or what its words make likely."""
        likely = np.exp2((weights + self.total) / STEPS)
        if not len(self.tokens):
            return likely
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return np.where(self.tokens[at] == tokens, np.maximum(self.counts[at], likely), likely)


def _counted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes that occur more than once, and how often."""
    hashes = np.sort(hashes)
    edges = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.empty(0, np.int64)
    counts = np.diff(np.r_[edges, len(hashes)])
    many = counts > 1
    return hashes[edges[many]].view(np.int64), counts[many].astype(np.int64)


def frequencies(texts: DataFrame, size: int) -> Frequencies:
    """Counts of the most frequent shingles and words of all documents.

    What occurs once in a batch of rows is left out of its counts, so that a
    count is a lower estimate; any estimate gives right results.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = [tokens for tokens, _ in shingle_sets(batch.column(0), size, WORDS)]
        words = [runs(data, bounds, WORDS)[0] for _, _, data, bounds in pieces(batch.column(0))]
        tokens, n = zip(*(_counted(np.concatenate([*x, np.empty(0, np.uint64)])) for x in (shingles, words)), strict=True)
        kinds = np.repeat([False, True], [len(x) for x in tokens])
        return pa.record_batch([pa.array(kinds), np.concatenate(tokens), np.concatenate(n)], names=["word", "token", "n"])

    counted = map_arrow(texts.select("text"), count, "word boolean, token long, n long").groupBy("word", "token").agg(F.sum("n").alias("n"))
    counted = stored(counted, "shingle-counts")
    tops = []
    for kind in (~F.col("word"), F.col("word")):
        top = counted.where(kind).orderBy(F.desc("n"), "token").limit(FREQUENT).toPandas()
        tokens, counts = top["token"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
        order = np.argsort(tokens)
        tops += [tokens[order], counts[order]]
    total = counted.where("word").agg(F.sum("n")).first()[0] or 1
    tops[3] = np.round(np.log2(tops[3]) * STEPS).astype(np.int64)
    return Frequencies(*tops, round(np.log2(total) * STEPS))


def prefix(tokens: np.ndarray, estimate: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """Matches that a set asks for, and its prefix of that length.

    ``estimate`` has the expected occurrences of each token, the same for all
    sets.  Each further match multiplies the expected partners by the share of
    documents that meet by chance; the prefix grows while its tokens' counts
    promise more than ``CROWD`` candidates per match.
    """
    n = len(tokens)
    if not n:
        return 1, tokens
    order = np.lexsort((mix(tokens), estimate))
    need = _overlap(n, percent)
    matches = 1
    while matches < min(MOST_MATCHES, need) and estimate[order[: n - need + matches]].sum() > CROWD * matches * (n - need + matches):
        matches += 1
    return matches, tokens[order[: n - need + matches]]


def _connect(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component of each set under links of sufficient similarity.

    Sets are compared with all others one by one until only members of the
    largest component are left; any link outside it has then been seen.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, holders = tokens[order], owner[order]
    number = np.cumsum(np.r_[False, tokens[1:] != tokens[:-1]])
    first = np.r_[np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]]), len(tokens)]
    own = np.empty(len(tokens), np.int64)
    own[order] = number
    bounds = np.r_[0, np.cumsum(sizes)]
    root, done = np.arange(count), np.zeros(count, bool)
    while True:
        largest = np.bincount(root, minlength=count).argmax()
        left = np.flatnonzero(~done & (root != largest))
        if not len(left):
            return root
        one = left[0]
        mine = own[bounds[one] : bounds[one + 1]]
        low, length = first[mine], first[mine + 1] - first[mine]
        at = np.repeat(low - np.r_[0, np.cumsum(length)[:-1]], length) + np.arange(length.sum())
        shared = np.bincount(holders[at], minlength=count)
        near = np.flatnonzero(100 * shared >= percent * (sizes[one] + sizes - shared))
        done[one] = True
        found = np.unique(np.r_[root[near], root[one]])
        if len(found) > 1:
            root[np.isin(root, found)] = found[0]


def _verify(percent: int):
    def verify(group: pd.DataFrame) -> pd.DataFrame:
        left, right = [], []
        for _, family in group.groupby("family", sort=False):
            docs = family["doc"].to_numpy()
            root = _connect([np.frombuffer(b, np.uint64) for b in family["tokens"]], percent)
            tied = root != np.arange(len(root))
            left.append(docs[tied])
            right.append(docs[root[tied]])
        return pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)})

    return verify


def candidates(heads: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that hold every pair which may be similar in one family.

    ``heads`` has a row per set: ``doc, n, matches, prefix``, and ``rest``, the size
    of the set without the prefix.  Common tokens
    outside both prefixes lie behind the prefix that ends first, so what the
    longer rest of the two sets cannot supply must be shared in the prefixes.
    """
    dealt = heads.select(F.explode("prefix").alias("token"), "doc").repartition("token")
    met = dealt.groupBy("token").agg(F.count("*").alias("holders"), F.min("doc").alias("least")).where("holders > 1")
    met = stored(dealt.join(met, "token"), "shared-prefixes")
    few = met.where(F.col("holders") <= CROWD).join(heads.select("doc", "n", "matches", "rest"), "doc")
    sides = [few.selectExpr("token", f"doc {x}", f"n n{x}", f"rest r{x}", f"matches m{x}") for x in "ab"]
    similar_size = f"a < b and 100 * least(na, nb) >= {percent} * greatest(na, nb)"
    common = f"ceil({percent} * (na + nb) / {100 + percent}) - greatest(ra, rb)"
    pairs = (
        sides[0]
        .join(sides[1], "token")
        .where(similar_size)
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"), F.max(F.expr(f"greatest(least(ma, mb), {common})")).alias("needed"))
        .where("shared >= needed")
        .select("a", "b")
    )
    crowds = met.where((F.col("holders") > CROWD) & (F.col("doc") > F.col("least"))).selectExpr("doc a", "least b").distinct()
    return pairs.unionByName(crowds)


def similar_documents(
    docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose word-shingle sets are similar.

    Words are separated by ASCII white space, with A-Z in lower case.  Two
    documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more.  A text of fewer words is one
    shingle.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable over links.  Texts that are
    null or without words have no shingles and link with nothing.  Rows without
    an id get no component and link nothing.  Repeated rows are repeated in the
    result.  Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    known = frequencies(texts, size)

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, first, second, matches, prefixes = [], [], [], [], []
        for tokens, weights in shingle_sets(batch.column(1), size, WORDS, known.weigh):
            wanted, head = prefix(tokens, known.expected(tokens, weights), percent)
            sizes.append(len(tokens))
            first.append(int(tokens.sum(dtype=np.uint64).view(np.int64)))
            second.append(int(mix(tokens).sum(dtype=np.uint64).view(np.int64)))
            matches.append(wanted)
            prefixes.append(head.view(np.int64))
        lengths = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
        flat = pa.ListArray.from_arrays(lengths, np.concatenate(prefixes))
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64())]
        rest = pa.array(np.array(sizes, np.int64) - np.diff(lengths))
        return pa.record_batch([*columns, pa.array(matches, pa.int32()), rest, flat], names=["doc_id", "n", "x", "y", "matches", "rest", "prefix"])

    schema = "doc_id long, n long, x long, y long, matches int, rest long, prefix array<long>"
    described = stored(map_arrow(texts, describe, schema), "shingle-prefixes")
    classes = described.where("n > 0").groupBy("n", "x", "y").agg(F.min("doc_id").alias("doc")).where("doc is not null")
    classes = stored(classes, "shingle-classes")
    heads = described.join(classes.selectExpr("doc doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    families = components(candidates(heads.withColumnRenamed("doc_id", "doc"), percent)).selectExpr("node doc_id", "component family")

    families = stored(families, "families")
    wanted = _id_filter(families)

    def shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.filter(pa.array(wanted[batch.column(2).to_numpy()]))
        sets = [s.tobytes() for s, _ in shingle_sets(batch.column(1), size, WORDS)]
        return pa.record_batch([batch.column(0), pa.array(sets, pa.binary())], names=["doc", "tokens"])

    placed = texts.where("doc_id is not null").withColumn("place", _place("doc_id"))
    members = map_arrow(placed, shingles, "doc long, tokens binary").join(families.withColumnRenamed("doc_id", "doc"), "doc")
    members = stored(members.dropDuplicates(["doc"]), "shingle-sets")
    links = verified_links(members, percent)
    merged = components(links).selectExpr("node doc", "component")
    classes = classes.join(merged, "doc", "left").select("n", "x", "y", F.coalesce("component", "doc").alias("component"))
    return described.select("doc_id", "n", "x", "y").join(classes, ["n", "x", "y"], "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def _place(column: str):
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def _id_filter(families: DataFrame) -> np.ndarray:
    """A Bloom filter of fixed size over the ids: true at the places of all of
    them, and of few others."""
    place = _place("doc_id") + 1
    parts = families.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    wanted = np.zeros(FILTER_BITS, bool)
    for row in parts.collect():
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little").astype(bool)
        wanted[(row["part"] - 1) * len(bits) : row["part"] * len(bits)] = bits
    return wanted


def verified_links(members: DataFrame, percent: int) -> DataFrame:
    """Links that connect the similar sets of each family.

    A family of many shingles is dealt into blocks, and every two blocks are
    compared together; small families share groups.
    """
    weight = F.sum(F.length("tokens")) / 8
    sizes = members.groupBy("family").agg(F.ceil(weight / BLOCK_SHINGLES * 2).cast("int").alias("blocks"))
    total = members.agg(weight).first()[0] or 0
    shelves = int(total // BLOCK_SHINGLES) + 1
    sized = members.join(sizes, "family").withColumn(
        "block", F.when(F.col("blocks") > 2, F.pmod(F.xxhash64("doc"), "blocks")).otherwise(0).cast("int")
    )
    other = F.explode(F.when(F.col("blocks") > 2, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.lit(0))))
    paired = sized.withColumn("other", other)
    crowd = F.struct(F.col("family"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    shelf = F.struct(F.pmod(F.xxhash64("family"), F.lit(shelves)).alias("family"), F.lit(-1).alias("i"), F.lit(-1).alias("j"))
    grouped = paired.withColumn("place", F.when(F.col("blocks") > 2, crowd).otherwise(shelf))
    return grouped.select("place", "family", "doc", "tokens").groupBy("place").applyInPandas(_verify(percent), "a long, b long")

