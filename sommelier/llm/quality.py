"""Text quality by compression with dictionaries of good and of bad text.

A text shrinks more with the dictionary of the text it resembles.  Texts are
compressed in short parts with either dictionary.  The difference of the two
sizes, over the whole text and in its worst part, and how far parts shrink at
all (endless repeats shrink too well) become the probability that it is good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.llm.samples import labelled_texts, logistic, probability
from sommelier.llm.storage import map_arrow

#: Labelled texts per class that the dictionaries and the calibration use.
FITTED = 1500
#: Bytes of a part; short ones let the dictionary count and show a bad passage in a good text.
PART = 256
#: Bytes of a compressed part that do not depend on its content.
FRAME = 5
DICTIONARY = 64 << 10
LEVEL = 1


def _parts(text: str) -> list[bytes]:
    data = text.encode()
    return [data[k : k + PART] for k in range(0, len(data), PART)]


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary of parts drawn evenly from all texts."""
    parts = [p for t in texts for p in _parts(t) if len(p) > 8]
    try:
        return zstandard.train_dictionary(DICTIONARY, parts).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: use it as it is
        return b"".join(parts)[-DICTIONARY:] or b"        "


@dataclass
class QualityModel:
    """Dictionaries of good and bad text, and the weights that turn a size
    difference into a probability."""

    good: bytes
    bad: bytes
    weights: np.ndarray

    def __post_init__(self):
        self.compressors = None

    def __getstate__(self):
        return self.good, self.bad, self.weights

    def __setstate__(self, state):
        self.good, self.bad, self.weights = state
        self.compressors = None

    def sizes(self, text: str) -> list[float]:
        """Difference of sizes (total, worst part) and sizes as shares of the
        parts' lengths (least, largest, mean)."""
        if self.compressors is None:
            self.compressors = []
            for data in (self.good, self.bad):
                dictionary = zstandard.ZstdCompressionDict(data)
                dictionary.precompute_compress(level=LEVEL)
                self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
        parts = _parts(text)
        if not parts:
            return [0.0, 0.0, 0.5, 0.5, 0.5]
        length = np.array([len(p) for p in parts])
        good, bad = (np.maximum(1, np.array([len(c.compress(p)) for p in parts]) - FRAME) for c in self.compressors)
        difference, share = (bad - good) / np.minimum(good, bad), good / length
        whole = length >= length.max() / 2  # a short rest says little
        total = (bad.sum() - good.sum()) / min(good.sum(), bad.sum())
        return [total, difference[whole].min(), share[whole].min(), share[whole].max(), (np.minimum(good, bad) / length)[whole].mean()]


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Build dictionaries from half of a bounded sample and calibrate on the rest."""
    rows = labelled_texts(docs, labels, label, FITTED).toPandas().sort_values("doc_id")
    half = np.arange(len(rows)) % 2 == 0
    good, bad = (_dictionary(rows["text"][half & (rows["label"] == k)].tolist()) for k in (1, 0))
    model = QualityModel(good, bad, np.zeros(6))
    rest = rows[~half]
    model.weights = logistic(np.array([model.sizes(t) for t in rest["text"]]).reshape(-1, 5), rest["label"].to_numpy(float))
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The probability that each text is good.

    Returns one row per row of ``docs``: ``doc_id`` and ``score``.  Null and
    empty texts favour neither dictionary.  Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes = np.array([model.sizes(t.as_py() or "") for t in batch.column(1)])
        return pa.record_batch([batch.column(0), pa.array(probability(sizes, model.weights))], names=["doc_id", "score"])

    return map_arrow(docs.select(id_column, F.col(text_column).cast("string")), score, f"doc_id {kind}, score double")
