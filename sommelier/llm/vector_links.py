"""Near-duplicate embeddings by product quantisation.

Vectors lie in coarse inverted lists by their nearest centroid; what is left
after subtracting it is coded per subspace.  A query visits its own list and those
whose border is so near that a vector within the wanted distance may well lie
beyond it.  In a list, lookup tables give the distance from the query to each coded vector, and the known
coding error says which of them may be near enough; only those are compared by
exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.llm.components import components, spanning_links
from sommelier.llm.storage import map_arrow, stored

#: Vectors that centroids and codebooks are fitted on.
FITTED = 20_000
#: Vectors of a list on average, up to so many lists.
LISTED = 500
MOST_LISTS = 4096
#: A near copy differs in a direction of chance, so only a small share of its
#: distance points across a border: one standard deviation is the distance over the
#: root of the dimensions.  Lists are visited up to so many of them.
SPREAD = 3.0
SUBSPACES = 8
CODES = 64
#: Vectors of a list that are compared with one block of queries.
BLOCK = 2048
#: Queries whose distances are looked up together.
ASKED = 256


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _kmeans(points: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(0).permutation(len(points))[:count]]
    for _ in range(rounds):
        near = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        sizes = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(sizes, sums / np.maximum(sizes, 1), centres)
    return np.unique(centres, axis=0)


@dataclass
class Quantiser:
    """Centroids of the inverted lists and codebooks of the residuals' subspaces."""

    centres: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centres = _kmeans(sample, lists)
        rest = sample - centres[_nearest(sample, centres)]
        parts = np.array_split(rest, min(SUBSPACES, rest.shape[1]), axis=1)
        return cls(centres, [_kmeans(p, CODES) for p in parts])

    def encode(self, vectors: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals, and the distance lost by coding."""
        rest = vectors - self.centres[lists]
        parts = np.array_split(rest, len(self.books), axis=1)
        codes = np.stack([_nearest(p, b) for p, b in zip(parts, self.books, strict=True)], axis=1)
        coded = np.concatenate([b[codes[:, k]] for k, b in enumerate(self.books)], axis=1)
        return codes.astype(np.uint8), np.linalg.norm(rest - coded, axis=1)

    def probes(self, vectors: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """``(query, list)`` for every list that may hold a vector within ``radius``.

        A vector lies in another list than the query's own only beyond the
        plane half way between the two centroids.
        """
        squared = (vectors**2).sum(axis=1)[:, None] + (self.centres**2).sum(axis=1) - 2 * vectors @ self.centres.T
        own = squared.argmin(axis=1)
        between = np.linalg.norm(self.centres[own][:, None] - self.centres[None], axis=2)
        beyond = (squared - squared.min(axis=1, keepdims=True)) / np.maximum(2 * between, 1e-12)
        return np.nonzero((beyond <= radius + 1e-9) | (np.arange(len(self.centres)) == own[:, None]))

    def distances(self, queries: np.ndarray, centre: int, codes: np.ndarray) -> np.ndarray:
        """Distances from every query to every coded vector of a list, by table lookup."""
        total = np.zeros((len(queries), len(codes)), np.float32)
        parts = np.array_split(queries - self.centres[centre], len(self.books), axis=1)
        for k, (part, book) in enumerate(zip(parts, self.books, strict=True)):
            table = (part**2).sum(axis=1)[:, None] + (book**2).sum(axis=1) - 2 * part @ book.T
            total += table.astype(np.float32)[:, codes[:, k]]
        return np.sqrt(np.maximum(total, 0))


def _unit(values: list) -> np.ndarray | None:
    """The vector scaled to length 1, or None if it has no direction."""
    if not values or None in values:
        return None
    vector = np.array(values, np.float64)
    largest = np.abs(vector).max()
    if not np.isfinite(largest) or not largest:
        return None
    vector /= largest
    return vector / np.linalg.norm(vector)


def link_vectors(
    vectors: DataFrame,
    cosine: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    spread: float | None = SPREAD,
) -> DataFrame:
    """Link vectors of one label whose cosine reaches ``cosine``.

    ``spread`` sets how many lists are searched; None searches every list that can
    hold a link, so that none is missed, at several times the cost.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other rows
    linked with it), ``component_id`` (the smallest id reachable over links)
    and ``kept`` (``vec_id`` = ``component_id``).  Rows whose label is null, or
    whose vector is null, zero, or has null or non-finite components, link with
    nothing, and neither do rows without an id.  Repeated rows link with each
    other.  Shorter vectors count as padded with zeros.  An empty table gives no
    rows.  Other columns are ignored.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        F.col(label_column).cast("string").alias("label"),
    )
    width = int(rows.agg(F.max(F.size("vector"))).first()[0] or 0)

    def scale(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for values in batch.column(1).to_pylist():
            unit = _unit(values)
            out.append(None if unit is None else np.pad(unit, (0, width - len(unit))).tobytes())
        return pa.record_batch([batch.column(0), pa.array(out, pa.binary()), batch.column(2)], names=["vec_id", "unit", "label"])

    units = stored(map_arrow(rows, scale, "vec_id long, unit binary, label string"), "unit-vectors")
    valid = units.where("unit is not null and label is not null and vec_id is not null")
    copies = valid.groupBy("label", "unit").agg(F.min("vec_id").alias("doc"), F.count("*").alias("copies"))
    copies = stored(copies, "vector-classes")
    total = copies.count()
    if not total:
        return _result(units, copies.selectExpr("label", "unit", "0L links", "doc component"))
    share = F.pmod(F.xxhash64("doc", F.lit("sample")), F.lit(1 << 30)) < int((1 << 30) * min(1, FITTED / total))
    sample = np.stack([np.frombuffer(r["unit"]) for r in copies.where(share).orderBy("doc").select("unit").toLocalIterator()] or [np.zeros(width)])
    quantiser = Quantiser.fit(sample, int(min(MOST_LISTS, max(1, total // LISTED))))
    radius = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-6
    reach = radius if spread is None else radius * min(1.0, spread / np.sqrt(width))

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Each vector once in its own list, and as a query in every probed list."""
        points = np.stack([np.frombuffer(u) for u in batch.column(1).to_pylist()])
        own = _nearest(points, quantiser.centres)
        query, probed = (np.concatenate(x) for x in zip(*(
            (lambda q, c, at=at: (q + at, c))(*quantiser.probes(points[at : at + 256], reach)) for at in range(0, len(points), 256)
        ), strict=True))
        which = np.r_[np.arange(len(points)), query]
        stored_here = np.r_[np.ones(len(points), bool), np.zeros(len(query), bool)]
        columns = [batch.column(k).take(pa.array(which)) for k in range(4)]
        columns += [pa.array(np.r_[own, probed].astype(np.int32)), pa.array(stored_here)]
        return pa.record_batch(columns, names=["label", "unit", "doc", "copies", "list", "held"])

    placed = map_arrow(copies.select("label", "unit", "doc", "copies"), place, "label string, unit binary, doc long, copies long, list int, held boolean")
    placed = stored(placed, "inverted-lists")
    sizes = placed.groupBy("label", "list").agg(
        F.ceil(F.sum(F.col("held").cast("int")) / BLOCK).cast("int").alias("blocks"),
        F.ceil(F.sum((~F.col("held")).cast("int")) / BLOCK).cast("int").alias("rounds"),
    ).where("blocks > 0")
    sizes = stored(sizes, "list-sizes")  # small, so that no list's rows are shuffled together

    def deal(count, mine):
        """The vector's own block, or every block for the other side."""
        return F.when(mine, F.array(F.pmod(F.xxhash64("doc"), F.col(count)).cast("int"))).otherwise(F.sequence(F.lit(0), F.col(count) - 1))

    dealt = placed.join(sizes, ["label", "list"]).withColumn("block", F.explode(deal("blocks", F.col("held"))))
    dealt = dealt.withColumn("round", F.explode(deal("rounds", ~F.col("held"))))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        held, asked = group[group["held"]].sort_values("doc"), group[~group["held"]]
        if held.empty or asked.empty:
            return pd.DataFrame({"doc": [], "links": [], "near": []})
        centre = int(group["list"].iloc[0])
        points, queries = (np.stack([np.frombuffer(u) for u in side["unit"]]) for side in (held, asked))
        codes, lost = quantiser.encode(points, np.full(len(points), centre))
        names, copies = held["doc"].to_numpy(), held["copies"].to_numpy()
        everyone = np.union1d(names, asked["doc"].to_numpy())
        place_of, askers = np.searchsorted(everyone, names), np.searchsorted(everyone, asked["doc"])
        links, left, right = np.zeros(len(asked), np.int64), [], []
        for at in range(0, len(asked), ASKED):
            some, own = queries[at : at + ASKED], askers[at : at + ASKED]
            query, held_at = np.nonzero(quantiser.distances(some, centre, codes) <= radius + lost)
            near = (np.einsum("ij,ij->i", some[query], points[held_at]) >= cosine) & (own[query] != place_of[held_at])
            query, held_at = query[near], held_at[near]
            np.add.at(links, at + query, copies[held_at])
            left.append(own[query])
            right.append(place_of[held_at])
        root = spanning_links(np.concatenate(left), np.concatenate(right), len(everyone))
        found = pd.DataFrame({"doc": asked["doc"].to_numpy(), "links": links, "near": asked["doc"].to_numpy()})
        tied = pd.DataFrame({"doc": everyone, "links": 0, "near": everyone[root]})
        return pd.concat([found[found["links"] > 0], tied[tied["doc"] != tied["near"]]])

    found = stored(dealt.groupBy("label", "list", "block", "round").applyInPandas(compare, "doc long, links long, near long"), "vector-links")
    counts = found.groupBy("doc").agg(F.sum("links").alias("links"))
    merged = components(found.where("doc <> near").selectExpr("doc a", "near b")).selectExpr("node doc", "component")
    classes = copies.join(counts, "doc", "left").join(merged, "doc", "left")
    links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    return _result(units, classes.select("label", "unit", links, F.coalesce("component", "doc").alias("component")))


def _result(units: DataFrame, classes: DataFrame) -> DataFrame:
    return units.join(classes, ["label", "unit"], "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
    )
