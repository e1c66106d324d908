"""Removal of repeated strings against a comparison of all strings, on random
texts made up for the test."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from sommelier.llm.repeats import remove_repeats, shared_columns


def _plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)


@pytest.mark.parametrize("length,inner,most", [(12, 4, 10_000), (12, 11, 3), (30, 9, 5), (30, 9, 0)])
def test_matches_all_strings(spark, length, inner, most):
    rng = random.Random(length + inner)
    passages = ["".join(rng.choices("abcdé ", k=rng.randint(5, 60))) for _ in range(12)]
    texts = []
    for _ in range(150):
        fresh = ["".join(rng.choices("abcdefgh é", k=rng.randint(0, 40))) for _ in range(3)]
        texts.append(fresh[0] + rng.choice(passages) + fresh[1] + rng.choice(["", *passages]) + fresh[2])
    texts += [None, "", "x" * length, "y" * (length + 1), "ab" * 40, "ab" * 25 + "c", "abcdeabcdfabcde" * 9 + "abcd", "z" * 3000, texts[0], texts[0][3:], texts[1][:-2]]
    rows = [(n, t, "clash") for n, t in enumerate(texts)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, row string"), length, inner, most).collect()
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found}
    want = dict(enumerate(_plain(texts, length)))
    assert {n: (got[n], want[n]) for n in want if got[n] != want[n]} == {}
    assert len(found) == len(texts)


def test_suffix_order_finds_shared_columns():
    rng = np.random.default_rng(6)
    for _ in range(50):
        texts = rng.integers(0, 3, (int(rng.integers(1, 12)), 20)).astype(np.int16)
        want = np.zeros(texts.shape, bool)
        for (i, a), c in product(enumerate(texts), range(17)):
            alike = (texts[:, c : c + 4] == a[c : c + 4]).all(axis=1)
            want[i, c] = (a[c : c + 4] > 0).all() and alike.sum() > 1
        assert (shared_columns(texts, 4) == want).all()


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "one text of some length"), (1, "one text of some length"), (None, "another text, without a copy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = remove_repeats(docs, 12, 5).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found) == [(0, 0), (1, 23), (1, 23)]
    assert remove_repeats(docs.limit(0)).count() == 0
