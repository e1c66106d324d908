"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus ones.  One linear classifier
per bit reads the byte n-grams of a text and predicts that bit; the language
whose codeword loses least against all bits wins.  A wrong bit is outvoted by
the others, and two codewords that fit about as well mark an ambiguous text.
A text that no codeword fits is in none of the languages.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.llm.samples import per_class
from sommelier.llm.storage import map_arrow
from sommelier.llm.textbytes import pieces

BUCKETS = 2048
#: Texts per language that the classifiers are fitted on.
FITTED = 1000
#: Loss that must separate the two best languages of a clear text.
CLEAR = 0.1
#: Parts of the fitted texts; each is judged by classifiers fitted on the others to see what loss is usual.
PARTS = 5
#: Loss allowed beyond that of nearly all of these texts.
ROOM = 0.05
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_FOLD = np.zeros(256, np.uint32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Unit vectors of hashed two- and three-byte letter sequences of text rows."""
    folded = _FOLD[data]
    pairs = folded[:-1] + (folded[1:] << np.uint32(8))
    triples = pairs[:-1] + (folded[2:] << np.uint32(16))
    pairs, triples = ((x * np.uint32(2654435769) >> np.uint32(21)).astype(np.int64) for x in (pairs, triples))
    out = np.zeros((len(bounds) - 1, BUCKETS), np.float32)
    for row, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if high - low > 1:
            out[row] = np.bincount(pairs[low : high - 1], minlength=BUCKETS)
            out[row] += np.bincount(triples[low : max(low, high - 2)], minlength=BUCKETS)
    np.sqrt(out, out=out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def codewords(classes: int) -> np.ndarray:
    """Every split of up to five classes in two; for more, as many random splits
    as keep the codewords far apart."""
    if classes < 2:
        return np.ones((classes, 1))
    if classes <= 5:
        bits = np.arange(1, 1 << (classes - 1))
        return np.array([np.ones(len(bits)), *(np.where(bits >> k & 1, -1.0, 1.0) for k in range(classes - 1))])
    random = np.random.default_rng(classes)
    drawn = [random.choice([-1.0, 1.0], (classes, 10 * int(np.ceil(np.log2(classes))))) for _ in range(50)]
    return min(drawn, key=lambda c: (c @ c.T - 2 * c.shape[1] * np.eye(classes)).max())


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    #: Largest loss of a text in one of the languages.
    limit: float = np.inf

    def losses(self, vectors: np.ndarray) -> np.ndarray:
        """Weighted hinge loss of every language's codeword."""
        bits = vectors @ self.weights[:-1] + self.weights[-1]
        trust = self.trust / self.trust.sum()
        ones = self.codes > 0
        return np.maximum(0, 1 - bits) * trust @ ones.T + np.maximum(0, 1 + bits) * trust @ ~ones.T


def fit(docs: DataFrame, text_column: str = "text", label_column: str = "lang", id_column: str = "doc_id") -> LanguageModel:
    """Fit the bit classifiers on a sample of ``FITTED`` texts per language, fewer
    if there are more than 40 languages.

    The limit of the loss comes from texts that the classifiers judging them were
    not fitted on.  With fewer than two languages there is none.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"), F.col(label_column).alias("lang"))
    chosen = per_class(rows.where("text is not null"), "doc_id", "lang", FITTED)

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = [row.astype(np.float16).tobytes() for _, _, d, b in _blocks(batch.column(1)) for row in features(d, b)]
        return pa.record_batch([batch.column(2), batch.column(0).cast(pa.string()), pa.array(vectors, pa.binary())], names=["lang", "id", "vector"])

    found = map_arrow(chosen, describe, "lang string, id string, vector binary").toPandas().sort_values(["lang", "id"])
    languages, which = np.unique(found["lang"].to_numpy(str), return_inverse=True)
    codes = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages.tolist(), codes, np.r_[np.zeros((BUCKETS, 1)), np.ones((1, 1))], np.ones(1))
    x = np.ones((len(found), BUCKETS + 1), np.float32)
    for row, vector in zip(x, found["vector"], strict=True):
        row[:-1] = np.frombuffer(vector, np.float16)
    share = 1 / np.bincount(which)[which]
    wanted = codes[which]
    part = np.arange(len(x)) % PARTS

    def products(rows: np.ndarray) -> np.ndarray:
        return (x[rows] * share[rows, None]).T @ np.c_[x[rows], wanted[rows]]

    def solved(total: np.ndarray) -> np.ndarray:
        np.einsum("ii->i", total[:, : x.shape[1]])[:] += 1e-3
        return np.linalg.solve(total[:, : x.shape[1]], total[:, x.shape[1] :])

    # A matrix of products takes tens of megabytes, so those of the parts are made again instead of kept.
    total = np.zeros((x.shape[1], x.shape[1] + wanted.shape[1]))
    for k in range(PARTS):
        total += products(part == k)
    weights = solved(total.copy())
    right = (np.sign(x @ weights.astype(np.float32)) == wanted).T @ share / share.sum()
    model = LanguageModel(languages.tolist(), codes, weights, np.maximum(1e-3, 2 * right - 1))
    usual = []
    for rows in (part == k for k in range(PARTS) if (part == k).any()):
        others = products(rows)
        np.subtract(total, others, out=others)
        usual.append(replace(model, weights=solved(others)).losses(x[rows, :-1]).min(axis=1))
        del others
    return replace(model, limit=float(np.quantile(np.concatenate(usual), 0.999)) + ROOM)


def _blocks(column: pa.Array, rows: int = 512):
    for at in range(0, len(column), rows):
        yield from pieces(column[at : at + rows])


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of every text.

    Returns one row per row of ``docs``: ``doc_id``, ``lang_pred``, ``score``
    (0 to 1), ``ambiguous``, true where two languages fit about as well, and
    ``fits``, false where even the best language does not.  Texts that are null
    or have no letter are ``und`` with score 0 and fit none, as are all texts if
    the model knows no language.  Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def decide(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, scores, unclear, fits = [], [], [], []
        for _, _, data, bounds in _blocks(batch.column(1)):
            loss = model.losses(features(data, bounds)) if model.languages else np.zeros((len(bounds) - 1, 1))
            order = np.sort(loss, axis=1)
            chance = np.exp(-6 * loss)
            best = loss.argmin(axis=1)
            names += [model.languages[k] if model.languages else UNKNOWN for k in best]
            scores += (chance.max(axis=1) / chance.sum(axis=1)).tolist()
            unclear += (order[:, 1] - order[:, 0] < CLEAR).tolist() if loss.shape[1] > 1 else [False] * len(loss)
            fits += (order[:, 0] <= model.limit).tolist()
        for k, text in enumerate(batch.column(1)):
            if not model.languages or not _LETTER.search(text.as_py() or ""):
                names[k], scores[k], unclear[k], fits[k] = UNKNOWN, 0.0, False, False
        columns = [batch.column(0), *map(pa.array, (names, scores, unclear, fits))]
        return pa.record_batch(columns, names=["doc_id", "lang_pred", "score", "ambiguous", "fits"])

    texts = docs.select(id_column, F.col(text_column).cast("string"))
    return map_arrow(texts, decide, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean, fits boolean")
