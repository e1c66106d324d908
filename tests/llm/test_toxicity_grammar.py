"""The clause grammar on sentences made up for the tests."""

import random

from sommelier.llm.toxicity import AIMED, CLAUSE, NEGATION, REACH, REPORTED, SYMBOLS, THREAT, WORTH, Grammar, learned_worth

GRAMMAR = Grammar({"idiot": 2.0})


def _score(text):
    return sum(GRAMMAR.clauses(text))


def test_context_changes_the_score_of_a_clause():
    plain, aimed = _score("an idiot"), _score("you are an idiot")
    assert aimed > plain > 0
    assert _score("you are not an idiot") < plain and _score("he said you are an idiot") < aimed
    assert _score("not that, it is, as all of them know, one idiot") == _score("they know one idiot")
    assert _score("not so. you are an idiot") == aimed
    assert _score("") == _score("\n..") == _score("a kind word") == 0


def test_threats_need_intent_harm_and_somebody():
    threat = _score("I will kill you")
    assert threat == _score("you, I will kill") > 0
    assert 0 < _score("she wrote: I said I will kill you") < threat
    assert _score("I will not kill you") == _score("I will kill time") == _score("you kill. I will") == 0


def test_composition_equals_one_transducer_after_the_other():
    pick = random.Random(4)
    for _ in range(300):
        symbols = pick.choices(SYMBOLS[:-1], k=pick.randint(0, 12)) + ["end"]
        state, got = CLAUSE.start, []
        for symbol in symbols:
            state, out, marks = CLAUSE.step(state, symbol)
            got.append((out, marks))
        want = [(symbol, frozenset()) for symbol in symbols]
        for part in (NEGATION, REPORTED, AIMED, THREAT):
            state = part.start
            for k, (symbol, marks) in enumerate(want):
                state, out, more = part.step(state, symbol)
                want[k] = out, marks | more
        assert got == want
    assert REACH == 3


def test_marks_are_worth_what_labels_say():
    assert all(abs(learned_worth([], [])[m] - worth) < 1e-9 for m, worth in WORTH.items())
    marks = [{"plain"}] * 400 + [{"negated"}] * 400 + [{"reported"}] * 400
    worth = learned_worth(marks, [1] * 400 + [0] * 400 + [1] * 400)
    assert worth["negated"] < 0.05 and worth["reported"] > 0.9
