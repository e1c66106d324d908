"""Toxicity by a weighted pattern grammar over clauses.

Words are read as symbols: insults, people addressed, negations, verbs of speech,
of intent and of harm.  Small transducers each know one thing: what a negation
covers, what is only reported, whom a clause addresses, and what makes a threat.
Composed, they read a clause in one pass and mark its insults and threats.  What a
mark is worth is learned from labelled texts.  Matched clauses, not isolated words,
make the score.

Insults are learned from labelled texts as whole words or word beginnings, so
that inflected forms are found.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sommelier.llm.samples import labelled_texts, logistic, probability
from sommelier.llm.storage import map_arrow, stored

#: Labelled texts per class that the grammar is fitted on.
FITTED = 4000
#: Insult patterns kept at most.
PATTERNS = 2000
STEMS = (3, 4, 5, 6)
#: Words after a negation that it covers.
REACH = 3

# Closed-class words of the grammar in English, German, French and Spanish.
WORDS = {
    "target": "you your u he she they him her them du dich dir ihr euch tu toi te vous usted ustedes ti",
    "negation": "not no never isn't aren't don't nicht kein keine nie ne pas jamais nunca",
    "report": "said says wrote called quoted reported sagte schrieb nannte dit écrit appelé dijo escribió llamó",
    "intent": "will gonna shall werde werden vais voy",
    "harm": "kill hurt destroy beat burn shoot töten umbringen schlagen tuer frapper brûler matar golpear quemar",
}
_KINDS = {word: kind for kind, words in WORDS.items() for word in words.split()}
SYMBOLS = (*WORDS, "insult", "other", "end")
#: Worth of each mark before any text is seen, and how many texts that counts for.
WORTH = {"negated": 0.3, "reported": 0.5, "aimed": 1.25, "threat": 3.0}
TRUSTED = 20

_SYMBOL = re.compile(r"[^\W_]+(?:'[a-z]+)?|[.!?;:\n]")
_CLAUSE = re.compile(r"[^.!?;:\n]+")


@dataclass(frozen=True)
class Transducer:
    """Moves ``(state, symbol) -> (next state, output symbol, marks)``.

    Where there is no move, the state stays and the symbol is copied.  Every
    clause starts in ``start``.
    """

    moves: dict[tuple, tuple]
    start: object = 0

    def step(self, state: object, symbol: str) -> tuple[object, str, frozenset[str]]:
        return self.moves.get((state, symbol), (state, symbol, frozenset()))


def compose(*parts: Transducer) -> Transducer:
    """One transducer that hands every symbol through all ``parts`` in turn."""
    start = tuple(part.start for part in parts)
    moves, reached, left = {}, {start}, [start]
    while left:
        state = left.pop()
        for symbol in SYMBOLS:
            after, out, marks = [], symbol, frozenset()
            for part, own in zip(parts, state, strict=True):
                own, out, more = part.step(own, out)
                after.append(own)
                marks |= more
            moves[state, symbol] = tuple(after), out, marks
            if moves[state, symbol][0] not in reached:
                reached.add(moves[state, symbol][0])
                left.append(moves[state, symbol][0])
    return Transducer(moves, start)


_NONE = frozenset()
#: The state counts the words that a negation still covers.
NEGATION = Transducer(
    {(k, s): (k - 1, s, _NONE) for k in range(1, REACH + 1) for s in SYMBOLS}
    | {(k, s): (k - 1, "other", _NONE) for k in range(1, REACH + 1) for s in ("intent", "harm")}
    | {(k, "insult"): (k - 1, "insult", frozenset(["negated"])) for k in range(1, REACH + 1)}
    | {(k, "negation"): (REACH, "other", _NONE) for k in range(REACH + 1)}
)
REPORTED = Transducer({(0, "report"): (1, "other", _NONE), (1, "end"): (0, "end", frozenset(["reported"]))})
AIMED = Transducer({(0, "target"): (1, "target", _NONE), (1, "end"): (0, "end", frozenset(["aimed"]))})
#: Harm that is announced to somebody; the state holds what is still missing.
THREAT = Transducer(
    {
        ("all", "intent"): ("harm, target", "other", _NONE),
        ("all", "target"): ("intent, harm", "target", _NONE),
        ("harm, target", "target"): ("harm", "target", _NONE),
        ("harm, target", "harm"): ("target", "other", _NONE),
        ("intent, harm", "intent"): ("harm", "other", _NONE),
        ("harm", "harm"): ("nothing", "other", _NONE),
        ("target", "target"): ("nothing", "target", _NONE),
        ("nothing", "end"): ("all", "threat", _NONE),
    },
    "all",
)
CLAUSE = compose(NEGATION, REPORTED, AIMED, THREAT)


@dataclass
class Grammar:
    """Weights of insult patterns, of marks and of the document's clause scores."""

    insults: dict[str, float]
    worth: dict[str, float] = field(default_factory=lambda: dict(WORTH))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def __post_init__(self):
        self.known: dict[str, float] = {}

    def insult(self, word: str) -> float:
        """Weight of the strongest pattern that the word matches."""
        weight = self.known.get(word)
        if weight is None:
            if len(self.known) > 300_000:
                self.known.clear()
            beginnings = (word[:k] + "*" for k in STEMS if len(word) > k)
            weight = self.known[word] = max(self.insults.get(word, 0.0), *(self.insults.get(b, 0.0) for b in beginnings), 0.0)
        return weight

    def matches(self, text: str) -> list[list[tuple[float, frozenset[str]]]]:
        """Insults and threats of each matching clause, with their marks."""
        found = []
        for clause in _CLAUSE.findall(text.lower()):
            words = _SYMBOL.findall(clause)
            weights = list(map(self.insult, words))
            if not any(weights) and "harm" not in map(_KINDS.get, words):
                continue
            state, own = CLAUSE.start, []
            for word, weight in zip(words, weights, strict=True):
                state, out, marks = CLAUSE.moves[state, "insult" if weight else _KINDS.get(word, "other")]
                if out == "insult":
                    own.append((weight, marks))
            _, out, marks = CLAUSE.moves[state, "end"]
            own = [(weight, before | marks) for weight, before in own]
            if out == "threat":
                own.append((1.0, marks - {"aimed"} | {"threat"}))
            if own:
                found.append(own)
        return found

    def clauses(self, text: str) -> list[float]:
        """Scores of the clauses that match a pattern."""
        return [sum(w * np.prod([self.worth[m] for m in marks]) for w, marks in own) for own in self.matches(text)]

    def evidence(self, text: str) -> list[float]:
        """The strongest clause and the sum of all, damped."""
        scores = self.clauses(text)
        return [np.log1p(max(scores, default=0.0)), np.log1p(sum(scores))]


def _learn_insults(rows: DataFrame) -> dict[str, float]:
    """Words and word beginnings that mark toxic texts, weighted by the lower
    bound of their log odds.

    A pattern must follow several different words, so that copies of one text
    do not make its words insults.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        toxic: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
        for label in (1, 0):
            for text, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own != label:
                    continue
                words = _SYMBOL.findall(text.lower())
                seen: dict[str, int] = defaultdict(int)
                for before, word in zip(["", *words], words, strict=False):
                    if word[0].isalpha():
                        place = 1 << (sum(before.encode()) * 7 + len(before)) % 63
                        for pattern in (word, *(word[:k] + "*" for k in STEMS if len(word) > k)):
                            seen[pattern] |= place
                for pattern, places in seen.items():
                    entry = toxic[pattern]
                    entry[1 - label] += 1
                    entry[2] |= places if label else 0
        columns = [[*toxic], *([v[k] for v in toxic.values()] for k in range(3))]
        types = (pa.string(), pa.int64(), pa.int64(), pa.int64())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["pattern", "toxic", "clean", "places"])

    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(toxic / (bad + 1)) - F.log(clean / (good + 1)) - 1.64 * F.sqrt(1 / toxic + 1 / clean)
    found = (
        map_arrow(rows.select("text", "label"), count, "pattern string, toxic long, clean long, places long")
        .groupBy("pattern")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_count(F.bit_or("places")).alias("places"))
        .where((F.col("toxic") >= max(3, bad // 200)) & (F.col("places") >= 3))
        .withColumn("odds", odds)
        .where("odds > 1.5")
        .orderBy(F.desc(F.col("odds") * F.col("toxic")), "pattern")
        .limit(PATTERNS)
    )
    return {r["pattern"]: r["odds"] for r in found.collect()}


def learned_worth(marks: list[set[str]], labels: list[int]) -> dict[str, float]:
    """What each mark is worth, from the marks and labels of texts with a match.

    An unmarked match has the mark ``plain``.  A mark is worth the share of toxic
    texts among those with it, against that of plain ones; ``WORTH`` counts like
    ``TRUSTED`` more texts.  Negation and reported speech never strengthen a
    clause, and an address never weakens it.
    """

    def share(mark: str, prior: float) -> float:
        own = [label for found, label in zip(marks, labels, strict=True) if mark in found]
        return (sum(own) + TRUSTED * prior) / (len(own) + TRUSTED)

    plain = share("plain", 0.5)
    worth = {mark: share(mark, plain * WORTH[mark]) / plain for mark in WORTH}
    return {
        "negated": min(1.0, worth["negated"]),
        "reported": min(1.0, worth["reported"]),
        "aimed": max(1.0, worth["aimed"]),
        "threat": worth["threat"],
    }


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> Grammar:
    """Learn the grammar from a bounded sample of labelled texts.

    Marks and clauses of each half are weighed with insults learned from the
    other; the insults of the result come from both.
    """
    rows = labelled_texts(docs, labels, label, FITTED).withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)))
    rows = stored(rows.select("text", "label", "half"), "labelled-texts")
    halves = [(Grammar(_learn_insults(rows.where(F.col("half") == 1 - k))), rows.where(F.col("half") == k)) for k in (0, 1)]

    def marks_of(grammar: Grammar):
        def mark(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [sorted({m for own in grammar.matches(t) for _, marks in own for m in marks or ("plain",)}) for t in batch.column(0).to_pylist()]
            return pa.record_batch([pa.array(found, pa.list_(pa.string())), batch.column(1)], names=["marks", "label"])

        return mark

    marked = [r for g, half in halves for r in map_arrow(half, marks_of(g), "marks array<string>, label int").collect()]
    worth = learned_worth([set(r["marks"]) for r in marked], [r["label"] for r in marked])

    def weigh_by(grammar: Grammar):
        def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
            values = [grammar.evidence(t) for t in batch.column(0).to_pylist()]
            return pa.record_batch([pa.array(values, pa.list_(pa.float64())), batch.column(1)], names=["evidence", "label"])

        return weigh

    weighed = [r for g, half in halves for r in map_arrow(half, weigh_by(replace(g, worth=worth)), "evidence array<double>, label int").collect()]
    evidence = np.array([r["evidence"] for r in weighed]).reshape(-1, 2)
    return Grammar(_learn_insults(rows), worth, logistic(evidence, np.array([r["label"] for r in weighed], float)))


def score_toxicity(docs: DataFrame, grammar: Grammar, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The probability that each text is toxic.

    Returns one row per row of ``docs``: ``doc_id`` and ``score``.
    Null and empty texts match none.  Repeated rows are scored each, and an empty
    table gives no rows.
    Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        evidence = np.array([grammar.evidence(t.as_py() or "") for t in batch.column(1)])
        return pa.record_batch([batch.column(0), pa.array(probability(evidence, grammar.weights))], names=["doc_id", "score"])

    return map_arrow(docs.select(id_column, F.col(text_column).cast("string")), score, f"doc_id {kind}, score double")
