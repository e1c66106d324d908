"""Connected components of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.llm.storage import stored


def _lowest(pairs: DataFrame) -> DataFrame:
    """Each node ``u`` with the smaller of itself and its least neighbour ``v``."""
    return pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has integer columns ``a`` and ``b``; order, repeats and self-links
    do not matter.  Returns ``node`` and ``component``, the smallest node it
    reaches.  Nulls link nothing.

    Every round hangs each node's larger neighbours, then its smaller ones, on
    the least node near it, until the links are stars around the smallest node
    of each component.  The number of rounds grows with the logarithm of the
    component size; hubs are handled by aggregates and joins that Spark splits.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = edges.selectExpr("a u", "b v").unionByName(edges.selectExpr("b u", "a v"))
        large = both.join(_lowest(both), "u").where("v > u").selectExpr("v a", "m b").distinct()
        down = large.selectExpr("a u", "b v")
        small = down.join(_lowest(down), "u")
        edges = stored(
            small.selectExpr("v a", "m b").unionByName(small.selectExpr("u a", "m b")).where("a <> b").distinct(), "links"
        )


def spanning_links(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Component number of nodes ``0 .. size - 1`` under the given links: the
    least node of the component."""
    root = np.arange(size)
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root = up
    return root
