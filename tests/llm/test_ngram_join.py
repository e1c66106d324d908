import random

import numpy as np
import pyarrow as pa

from sommelier.llm import ngram_join
from sommelier.llm.textbytes import shingle_sets


def test_prefixes_hold_shingles_of_rare_words(spark, monkeypatch):
    """Documents of the same few common words do not meet, also where most shingles are not listed."""
    monkeypatch.setattr(ngram_join, "FREQUENT", 20)
    pick = random.Random(5)
    common = [f"common{k}" for k in range(12)]
    texts = [" ".join(f"rare{d}x{k}" if k % 10 == 0 else pick.choice(common) for k in range(200)) for d in range(300)]
    known = ngram_join.frequencies(spark.createDataFrame([(t,) for t in texts], "text string"), 4)
    heads = [
        ngram_join.prefix(tokens, known.expected(tokens, weights), 85)[1]
        for tokens, weights in shingle_sets(pa.array(texts), 4, ngram_join.WORDS, known.weigh)
    ]
    tokens = np.concatenate(heads)
    assert len(heads) == 300 and min(map(len, heads)) >= 29
    assert len(np.unique(tokens)) == len(tokens)


def test_shingle_weights_follow_the_words():
    column = pa.array(["a b c a b c a", None, "x y", "b"])
    plain = [tokens for tokens, _ in shingle_sets(column, 3, ngram_join.WORDS)]
    found = list(shingle_sets(column, 3, ngram_join.WORDS, lambda words: np.full(len(words), 2)))
    assert [t.tolist() for t in plain] == [t.tolist() for t, _ in found]
    assert [w.tolist() for _, w in found] == [[6, 6, 6], [], [4], [2]]
