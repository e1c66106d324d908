"""Corpus operators against brute force, on small texts made up for the tests."""

import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from sommelier.llm import language, quality, queries, toxicity, vector_links
from sommelier.llm.components import components
from sommelier.llm.decontaminate import find_passages
from sommelier.llm.line_dedup import remove_repeated_lines
from sommelier.llm.ngram_join import similar_documents
from sommelier.llm.packing import pack_documents
from sommelier.llm.personal_data import find_personal_data, luhn, mod97, spans
from sommelier.llm.token_counts import count_trees, masked_counts, masking_edits, recount
from sommelier.llm.vector_links import link_vectors

DOCS = "doc_id long, text string, score int, component_id string, label int"


def _words(n, seed):
    pick = random.Random(seed)
    stems = "alpha beta gamma delta Epsilon zeta it's théta 7 iota, kappa. lam-da".split()
    return " ".join(f"{pick.choice(stems)}{pick.randint(0, 60)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = [_words(120, k) for k in range(6)]
    near = [" ".join(w if k != 60 + j else "changed" for k, w in enumerate(base[0].split())) for j in range(8)]
    odd = [None, "", " \n\t ", "one", "one", "two words", "é" * 3000, "x" * 70_000, "long " * 30_000, base[1], base[1]]
    rows = [(n, text, n, "clash", None) for n, text in enumerate([*base, *near, *odd])] + [(None, base[2], 1, None, 1), (3, base[3], 1, None, 1)]
    return spark.createDataFrame(rows, DOCS)


def _roots(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(60), 60)
    links = list(zip(order[:40], order[1:41])) + [(5, 5)] + list(zip(order[42:], order[43:]))
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _roots(range(60), links)
    assert got == {n: want[n] for n in got} and {n for link in links[:40] for n in link} <= got.keys()


def test_similar_documents_match_all_pairs(spark, docs):
    rows = docs.collect()
    sets = []
    for r in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or ""))
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    ids = [r["doc_id"] for r in rows]
    links = [
        (ids[i], ids[j])
        for i, j in combinations(range(len(rows)), 2)
        if None not in (ids[i], ids[j]) and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])
    ]
    root = _roots([i for i in ids if i is not None], links)
    want = sorted((str(i), len(s), str(root.get(i))) for i, s in zip(ids, sets, strict=True))
    got = similar_documents(docs, size=4, percent=85).collect()
    assert sorted((str(r[0]), r[1], str(r[2])) for r in got) == want
    assert len(links) > 20


def test_passages(spark, docs):
    text = docs.where("doc_id = 4").first()["text"]
    items = [(1, " ".join(text.split()[20:40])), (2, "two WORDS"), (2, "two WORDS"), (3, None), (None, text), (4, "…")]
    found = find_passages(docs, spark.createDataFrame(items, "item_id int, text string"))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}
    hit = {k: v for k, v in got.items() if v[1]}
    words = len(re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", " ".join(text.split()[20:40]).lower()))
    assert hit == {4: (got[4][0], words, ["1"]), 19: (2, 2, ["2"])}
    none = find_passages(docs, spark.createDataFrame([], "item_id int, text string"))
    assert none.count() == docs.count() and none.where("n_hit > 0 or size(items) > 0").count() == 0


def test_lines_leave_later_documents_only(spark):
    a, b, c = ("line %s that is long enough to bring documents together" % x for x in "abc")
    rows = [(1, f"{a}\nshort\n{b}", "k"), (2, f"{b}\nnew\n{a}\nshort\n{a}", "k"), (3, f"{c}\n{c}", "k"), (4, None, "k"), (None, a, "k"), (5, c + "\n", "k")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, lines_removed string"))
    assert got.columns == ["doc_id", "text", "lines_removed"]
    assert {tuple(r) for r in got.collect()} == {(1, rows[0][1], 0), (2, "new", 4), (3, rows[2][1], 0), (4, None, 0), (None, a, 0), (5, "", 1)}


def test_short_lines_leave_later_documents_too(spark):
    names = [f"n{k}" for k in range(40)]
    texts = ["All rights reserved.\n \nRoses are red", "new\n \nAll rights reserved.", "yes\nno", "yes\nno", "\n".join(names), "\n".join(["own", *names[::-1], *names[:3] * 2])]
    got = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: (r["text"], r["lines_removed"]) for r in got.collect()} == {
        0: (texts[0], 0), 1: ("new\n ", 1), 2: (texts[2], 0), 3: ("", 2), 4: (texts[4], 0), 5: ("own", 46)
    }


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    points = [c + rng.normal(size=16) * s for c in centres for s in (0, 0, 0.02, 0.05, 0.05, 0.1, 0.1)]
    rows = [(n, p.tolist(), n % 2) for n, p in enumerate(points)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [1.0, None], 0)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.stack([p / np.linalg.norm(p) for p in points])
    links = [(i, j) for i, j in combinations(range(len(points)), 2) if i % 2 == j % 2 and unit[i] @ unit[j] >= 0.98]
    root = _roots(range(len(points)), links)
    want = {n: (sum(n in link for link in links), root[n]) for n in range(len(points))} | {n: (0, n) for n in range(900, 905)}
    assert got == want and links


@pytest.mark.parametrize(("spread", "found"), [(vector_links.SPREAD, 0.99), (None, 1.0)])
def test_links_across_many_lists(spark, monkeypatch, spread, found):
    monkeypatch.setattr(vector_links, "LISTED", 20)
    rng = np.random.default_rng(8)
    points = np.repeat(rng.normal(size=(300, 32)), 5, axis=0)
    points += rng.normal(size=points.shape) * rng.choice([0.05, 0.1, 0.14], (len(points), 1))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    rows = spark.createDataFrame([(n, p.tolist(), 1) for n, p in enumerate(points)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in link_vectors(rows, spread=spread).collect()}
    assert all(got[n] <= most for n, most in enumerate(want)) and sum(got.values()) >= found * want.sum() > 1000


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_round_trip(docs, tokenizer):
    exact = Tokenizer.from_file(tokenizer)
    docs = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = pack_documents(docs, tokenizer, size=512).toPandas()
    for row in docs.collect():
        own = pieces[pieces["doc_id"] == row["doc_id"]].sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == exact.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        assert own["start"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and set(own["doc_tokens"]) == {len(ids)}
    filled = pieces.groupby("sequence_id")["length"].sum()
    assert filled.max() <= 512 and filled.sum() > 0.95 * 512 * (len(filled) - 1)


def test_edited_counts_equal_fresh_counts(spark, tokenizer):
    exact, pick = Tokenizer.from_file(tokenizer), random.Random(5)
    rows, edited = [], {}
    for n in range(40):
        text, edits, at = _words(pick.choice([0, 3, 300]), n), [], 0
        new = ""
        while at < len(text) and len(edits) < 6:
            start = pick.randint(at, len(text))
            end = pick.randint(start, min(len(text), start + 90))
            edits.append({"start": start, "end": end, "text": pick.choice(["", " ", "word", "a b  c", "é!"])})
            new += text[at:start] + edits[-1]["text"]
            at = end + 1
            new += text[end : end + 1]
        rows.append((n, text, edits))
        edited[n] = new + text[at:]
    frame = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:long,end:long,text:string>>")
    for r in recount(count_trees(frame, tokenizer, keep=("edits",)), tokenizer).collect():
        assert r["text"] == edited[r["doc_id"]]
        assert r["n_tokens"] == r["tokens"][1] == len(exact.encode(r["text"], add_special_tokens=False).ids)


def test_masked_counts_equal_counts_of_masked_texts(spark, docs, tokenizer):
    # Addresses made up for the test.
    more = [(50, "write to a.b@c.org, from 1.2.3.4 ." * 40, None, None, None), (51, "a@b.org", None, None, None)]
    texts = docs.union(spark.createDataFrame(more, DOCS))
    counted = recount(count_trees(masking_edits(texts), tokenizer, keep=("edits",)), tokenizer)
    columns = ["doc_id", "n_before", "n_tokens", "n_encoded"]
    got = sorted(map(str, masked_counts(texts, tokenizer).collect()))
    assert got == sorted(map(str, counted.select(columns).collect())) and len(got) == texts.count()
    exact = Tokenizer.from_file(tokenizer)
    for r in counted.where("doc_id >= 50").collect():
        assert "@" not in r["text"] and r["n_tokens"] == len(exact.encode(r["text"], add_special_tokens=False).ids)


def test_account_numbers_before_other_capitals():
    # Published sample account numbers.
    german, british = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    for after in ("", " EUR 500", " 12", " " + british, ".", "\nAB"):
        found = [text[s[1] : s[2]] for text in [f"to {german}{after}"] for s in spans(text) if s[0] == "iban"]
        assert found == [german, *([british] if british in after else [])]
    assert not [s for s in spans(f"{german}7 X{german} ZZ89370400440532013000 DE89") if s[0] == "iban"]


def test_many_languages_are_all_learned(spark):
    # Languages made up for the test: each has letters of its own.
    pick = random.Random(2)
    names = {f"l{k:03}": [chr(0x4E00 + 40 * k + j) * 2 for j in range(30)] for k in range(300)}
    rows = [(n, " ".join(pick.choices(words, k=40)), lang) for n, (lang, words) in enumerate((x for x in names.items() for _ in range(12)))]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(table.where("doc_id % 3 > 0"))
    assert len(model.languages) == 300
    judged = language.identify(table.where("doc_id % 3 = 0"), model).join(table, "doc_id")
    assert judged.where("lang_pred = lang").count() > 0.9 * judged.count()


def test_personal_data_spans(spark):
    text = "mail a.b@c.org or 1.2.3.4, card 4111 1111 1111 1111 not 4111 1111 1111 1112; +49 (30) 1234-567; IBAN DE89 3704 0044 0532 0130 00"
    rows = [(1, text), (2, None), (3, "9" * 50_000 + "." * 9), (4, "a@b@c.de @x.y 300.1.1.1 +1 2")]
    got = {r["doc_id"]: [s["kind"] + ":" + (r2 or "")[s["start"] : s["end"]] for s in r["spans"]] for r, r2 in
           ((r, dict(rows)[r["doc_id"]]) for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect())}
    assert got[1] == ["email:a.b@c.org", "ip:1.2.3.4", "card:4111 1111 1111 1111", "phone:+49 (30) 1234-567", "iban:DE89 3704 0044 0532 0130 00"]
    assert got[2] == got[3] == [] and got[4] == ["email:b@c.de"]
    assert luhn("4111111111111111") and not luhn("4111111111111112") and mod97("GB82 WEST 1234 5698 7654 32")


def test_words_nearby_raise_the_confidence(spark, scratch_dir):
    # Addresses made up for the test.
    rows = [(1, "write to a.b@c.org"), (2, "my mail: a.b@c.org, server 1.2.3.4"), (3, "none")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    got = {r["doc_id"]: r["confidences"] for r in queries.personal_data(spark, scratch_dir).collect()}
    assert got == {1: [0.9], 2: [0.95, 0.8], 3: []}


def test_classifiers_on_held_out_documents(spark, docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = language.fit(table.where(~held))
    found = language.identify(table.where(held), model).join(table, "doc_id")
    assert found.where("lang_pred = lang").count() > 0.99 * found.count()
    judge = quality.fit(table, labels.where(~held))
    scored = quality.score_quality(table, judge).join(labels.where(held), "doc_id")
    assert scored.where("(score >= 0.3) = (quality = 1)").count() > 0.95 * scored.count()
    grammar = toxicity.fit(table, labels.where(~held))
    scored = toxicity.score_toxicity(table, grammar).join(labels.where(held), "doc_id")
    assert scored.where("(score >= 0.5) = (toxic = 1)").count() > 0.95 * scored.count()
    for result in (language.identify(docs, model), quality.score_quality(docs, judge), toxicity.score_toxicity(docs, grammar)):
        assert result.count() == docs.count() and result.where("score is null or score not between 0 and 1").count() == 0
    assert language.identify(docs, model).where("lang_pred = 'und'").count() == 3
