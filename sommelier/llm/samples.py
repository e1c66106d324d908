"""Bounded, repeatable samples of labelled texts to fit classifiers on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.llm.storage import stored

_SPREAD = 1 << 30


def per_class(rows: DataFrame, key: str, label: str, bound: int, together: int = 40_000) -> DataFrame:
    """About ``bound`` rows at most of every value of ``label``.

    Rows are chosen by a hash of ``key``, so the choice depends neither on row
    order nor on partitions.  Null labels are left out.  With many labels each
    has fewer rows, so that there are about ``together`` at most.
    """
    sizes = stored(rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count("*").alias("rows_of_label")), "label-sizes")
    each = min(bound, together / max(1, sizes.count()))
    share = (F.lit(_SPREAD * each) / F.col("rows_of_label")).cast("long")
    chosen = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(_SPREAD)) < share
    return rows.join(sizes, label).where(chosen).select(*rows.columns)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, bound: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, text, label`` of a sample of at most about ``bound`` texts per class.

    The sampled labels are sent to every task; their number has that bound.
    """
    chosen = per_class(labels.select(F.col(id_column).alias("doc_id"), F.col(label).cast("int").alias("label")), "doc_id", "label", bound)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")


def logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, the constant last.

    Without both labels the constant alone follows their share.
    """
    if not len(labels) or labels.min() == labels.max():
        return np.r_[np.zeros(features.shape[1]), 0.0 if not len(labels) else 4.0 * (2 * labels[0] - 1)]
    middle, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.c_[(features - middle) / spread, np.ones(len(features))]
    weights = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, x @ w * (1 - 2 * labels)).mean() + penalty / 2 * (w @ w)

    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) / len(x) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        while np.abs(step).max() > 1e-8 and loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() <= 1e-8:
            break
    scaled = weights[:-1] / spread
    return np.r_[scaled, weights[-1] - middle @ scaled]


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
