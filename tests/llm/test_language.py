"""Fitting the language classifiers in bounded memory."""

import tracemalloc

from sommelier.llm import language


def test_fitting_holds_few_matrices_at_a_time(spark):
    # Texts made up for the test.
    texts = {"en": "the wine is dry and the year was good", "de": "der Wein ist trocken und das Jahr war gut"}
    rows = [(n, f"{texts[lang]} {n}", lang) for n, lang in enumerate(["en", "de"] * 20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tracemalloc.start()
    try:
        model = language.fit(table)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 4 * 8 * (language.BUCKETS + 1) ** 2
    assert {tuple(r) for r in language.identify(table, model).select("doc_id", "lang_pred").collect()} == {(n, lang) for n, _, lang in rows}
