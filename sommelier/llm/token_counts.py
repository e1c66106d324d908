"""Keeps token counts of documents current while their texts are edited.

A document's text is cut into segments before white space, so that no token
crosses a cut.  A tree over the segments holds sums of characters and tokens.
An edit encodes only the segments it touches, and the one before when the
edit took away the white space between them, then corrects the sums above.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.llm.personal_data import spans
from sommelier.llm.storage import map_arrow
from sommelier.llm.textbytes import pieces
from sommelier.llm.tokens import WordEncoder, encoder

#: Characters after which a segment ends at the next white space.
SEGMENT = 256
_SEGMENT = re.compile(rf"(?s).{{1,{SEGMENT}}}[^ \t\n\r]*")
#: Texts held with their trees, and encoded, in one go.
TOGETHER = 500
EDITS = "array<struct<start:long, end:long, text:string>>"


def _sums(leaves: np.ndarray) -> np.ndarray:
    """A complete binary tree: node ``k`` is the sum of nodes ``2k`` and ``2k + 1``."""
    width = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros(2 * width, np.int64)
    tree[width : width + len(leaves)] = leaves
    while width > 1:
        half = width // 2
        tree[half:width] = tree[width : 2 * width].reshape(-1, 2).sum(axis=1)
        width = half
    return tree


def _count(encode: WordEncoder, texts: list[str]) -> list[int]:
    out: list[int] = []
    for _, _, data, bounds in pieces(pa.array(texts, pa.large_string())):
        slots, _, ranges = encode.words(data, bounds)
        total = np.r_[0, np.cumsum(encode.lengths(slots))]
        out += np.diff(total[ranges]).tolist()
    return out


def _set(tree: np.ndarray, leaf: int, value: int) -> None:
    node = len(tree) // 2 + leaf
    change = value - tree[node]
    while node:
        tree[node] += change
        node //= 2


def _leaf(tree: np.ndarray, position: int) -> tuple[int, int]:
    """The leaf holding the character at ``position``, and the leaf's first."""
    node, before = 1, 0
    while node < len(tree) // 2:
        node *= 2
        if before + tree[node] <= position and tree[node + 1]:
            before += int(tree[node])
            node += 1
    return node - len(tree) // 2, before


def apply_edits(encode: WordEncoder, text: str, chars: np.ndarray, tokens: np.ndarray, edits: list[tuple[int, int, str]]) -> tuple[str, int]:
    """Edit ``text`` and bring both trees up to date in place.

    ``edits`` are ``(start, end, replacement)`` of the given text and do not
    overlap.  Returns the new text and the number of characters encoded.
    """
    encoded = 0
    for start, end, new in sorted(edits, reverse=True):  # from the end, so that earlier positions hold
        first, low = _leaf(chars, start)
        last, high = _leaf(chars, max(start, end - 1))
        high += int(chars[len(chars) // 2 + last])
        changed = text[low:start] + new + text[end:high]
        while first and changed[:1] not in (" ", "\t", "\n", "\r"):
            first -= 1
            size = int(chars[len(chars) // 2 + first])
            changed = text[low - size : low] + changed
            low -= size
        for leaf in range(first, last + 1):
            _set(chars, leaf, len(changed) if leaf == first else 0)
            _set(tokens, leaf, _count(encode, [changed])[0] if leaf == first else 0)
        text = text[:low] + changed + text[high:]
        encoded += len(changed)
    return text, encoded


def _trees(encode: WordEncoder, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The trees of characters and of tokens of every text."""
    cut = [_SEGMENT.findall(text) or [""] for text in texts]
    counts = np.array(_count(encode, [s for segments in cut for s in segments]))
    ends = np.cumsum([len(segments) for segments in cut])
    chars = [_sums(np.array([len(s) for s in segments])) for segments in cut]
    return list(zip(chars, map(_sums, np.split(counts, ends[:-1])), strict=True))


def count_trees(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Segment trees of all texts: ``doc_id, text, chars, tokens`` and ``keep``.

    Element 1 of ``tokens`` is the document's token count.  Null texts are
    empty, repeated rows have a tree each, and an empty table gives no rows.
    ``tokenizer`` must drop white space and mark word ends.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"), *keep)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema)

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        trees = zip(*_trees(encoder(tokenizer), batch.column(1).to_pylist()), strict=True)
        trees = [pa.array(x, pa.list_(pa.int64())) for x in trees]
        return pa.record_batch([*batch.columns, *trees], names=[*batch.schema.names, "chars", "tokens"])

    return map_arrow(source, build, f"{fields}, chars array<long>, tokens array<long>", TOGETHER)


def recount(trees: DataFrame, tokenizer: str, edits: str = "edits") -> DataFrame:
    """Apply the edits in column ``edits`` to documents with segment trees.

    Returns ``doc_id``, the edited ``text`` with its trees ``chars`` and
    ``tokens``, ``n_before`` and ``n_tokens`` (counts before and after) and
    ``n_encoded``, the characters that had to be encoded.  A null array has no
    edits.  Repeated rows are edited each, and an empty table gives no rows.
    """
    kind = trees.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text string, chars array<long>, tokens array<long>, n_before long, n_tokens long, n_encoded long"

    def update(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode, rows = encoder(tokenizer), []
        for k in range(batch.num_rows):
            text = batch.column(1)[k].as_py()
            chars, tokens = (np.array(batch.column(c)[k].values) for c in (2, 3))
            before = int(tokens[1])
            changes = [(e["start"], e["end"], e["text"]) for e in batch.column(4)[k].as_py() or ()]
            text, encoded = apply_edits(encode, text, chars, tokens, changes)
            rows.append((text, chars, tokens, before, int(tokens[1]), encoded))
        texts, chars, tokens, *numbers = zip(*rows, strict=True)
        trees = [pa.array(x, pa.list_(pa.int64())) for x in (chars, tokens)]
        columns = [batch.column(0), pa.array(texts, pa.string()), *trees, *(pa.array(n, pa.int64()) for n in numbers)]
        return pa.record_batch(columns, names=["doc_id", "text", "chars", "tokens", "n_before", "n_tokens", "n_encoded"])

    return map_arrow(trees.select("doc_id", "text", "chars", "tokens", edits), update, schema, TOGETHER)


def _masks(text: str) -> list[tuple[int, int, str]]:
    """Edits that put ``[kind]`` in the place of personal data; of findings that
    overlap, the one that starts first is masked."""
    edits, free = [], 0
    for kind, start, end, _ in sorted(spans(text), key=lambda s: (s[1], -s[2])):
        if start >= free:
            edits.append((start, end, f"[{kind}]"))
            free = end
    return edits


def masked_counts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token counts before and after personal data is masked.

    Returns ``doc_id``, ``n_before``, ``n_tokens`` and ``n_encoded`` as
    ``recount`` does for the edits of ``masking_edits``, in one pass that keeps
    the trees of few texts at a time.  Null texts are empty, repeated rows count
    each, and an empty table gives no rows.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode, rows = encoder(tokenizer), []
        texts = [text or "" for text in batch.column(1).to_pylist()]
        for text, (chars, tokens) in zip(texts, _trees(encode, texts), strict=True):
            before = int(tokens[1])
            _, encoded = apply_edits(encode, text, chars, tokens, _masks(text))
            rows.append((before, int(tokens[1]), encoded))
        numbers = (pa.array(n, pa.int64()) for n in zip(*rows, strict=True))
        return pa.record_batch([batch.column(0), *numbers], names=["doc_id", "n_before", "n_tokens", "n_encoded"])

    texts = docs.select(id_column, F.col(text_column).cast("string"))
    return map_arrow(texts, count, f"doc_id {kind}, n_before long, n_tokens long, n_encoded long", TOGETHER)


def masking_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Edits that put ``[kind]`` in the place of personal data.

    Returns ``doc_id``, ``text`` and ``edits``.  Where findings overlap, the
    one that starts first is masked.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def mask(batch: pa.RecordBatch) -> pa.RecordBatch:
        edits = [[dict(zip(("start", "end", "text"), e, strict=True)) for e in _masks(text.as_py() or "")] for text in batch.column(1)]
        struct = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("text", pa.string())])
        return pa.record_batch([batch.column(0), batch.column(1), pa.array(edits, pa.list_(struct))], names=["doc_id", "text", "edits"])

    return map_arrow(docs.select(id_column, F.col(text_column).cast("string")), mask, f"doc_id {kind}, text string, edits {EDITS}")
