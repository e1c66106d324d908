"""Spelling variants against a comparison of all pairs, on made-up words."""

import random

from sommelier.llm.spelling import frequent_words, letter_runs, one_edit_apart, spelling_variants


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_match_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(250)} | {"aaaa", "aaaaa", "abab", "baba", "x" * 40, "x" * 41}
    sizes = {w: rng.choice([5, 6, 25, 30, 125, 700, 4000]) for w in sorted(words)}
    near = {w: [v for v in words if _near(w, v)] for w in words}
    pairs = one_edit_apart(spark.createDataFrame([(w,) for w in words] + [("aaaa",), (None,)], "word string")).collect()
    assert sorted(map(tuple, pairs)) == sorted((w, v) for w in words for v in near[w])
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-sizes[v], v), default=None)
        form[w] = best if best and sizes[best] >= 5 * sizes[w] else None
    want = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        want.add((w, form[w], root, sizes[w], len(near[w]), sizes.get(form[w])))
    found = spelling_variants(spark.createDataFrame(list(sizes.items()), "word string, n long")).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_words_of_odd_texts(spark):
    texts = [None, "", " 12 ", "Straße ÀB c", "word " * 50_000, "word"]
    docs = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(texts)], "doc_id long, text string, word string")
    runs = letter_runs(docs)
    assert {r["word"] for r in runs.where("doc_id = 3").collect()} == {"straße", "Àb", "c"}
    assert [tuple(r) for r in frequent_words(runs, shortest=4).collect()] == [("word", 50_001)]
    assert spelling_variants(frequent_words(runs.where("doc_id < 3"))).count() == 0
