"""Mined phrases against plain counting, on made-up texts."""

import random
import re
from collections import Counter

from sommelier.llm import phrases


def _plain(rows, least, most):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(zip(*(words[k:] for k in range(size))))
    found = []
    for lang, f in counts.items():
        scored = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            longer = [f[p] for p in f if len(p) == 3 > len(phrase) and phrase in (p[:2], p[1:]) and f[p] >= least]
            if any(100 * n >= 50 * a for n in longer):
                continue
            cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, text.decode(), -a, left, right, total[lang], -score))
    return found


def test_phrases_match_plain_counts(spark, monkeypatch):
    rng = random.Random(2)
    vocabulary = "The of a New york city étude x-ray ÀB ab ba  nb".split(" ")
    rows = []
    for _ in range(120):
        words = rng.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=rng.randint(0, 60))
        rows.append((rng.choice(["en", "fr", None]), "".join(w + rng.choice([" ", " ", "\t ", ". ", "\n", ","]) for w in words)))
    rows += [("en", None), ("en", ""), ("xx", " .\n"), ("en", "new York city " * 500), ("yy", "w" * 70_000)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, n int")
    want = sorted(_plain(rows, 10, 25))
    assert len({r[0] for r in want}) == 3
    assert sorted(map(tuple, phrases.mine_phrases(docs, most=25).collect())) == want
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_trie_bursts_and_gives_up_whole_containers():
    import numpy as np

    rng, plain = np.random.default_rng(1), Counter()
    trie, taken = phrases.PhraseTrie(full=50), Counter()
    for _ in range(40):
        keys = rng.integers(1, 9, (200, 3)) @ np.array([1 << 42, 1 << 21, 1])
        keys, counts = np.unique(keys, return_counts=True)
        trie.add(keys, counts)
        plain.update(dict(zip(keys.tolist(), counts.tolist())))
        if trie.held > 400:
            out = dict(zip(*(x.tolist() for x in trie.take(200))))
            assert trie.held <= 200 and len(trie.containers) > 1
            taken.update(out)
    taken.update(dict(zip(*(x.tolist() for x in trie.take(0)))))
    assert taken == plain and trie.held == 0
