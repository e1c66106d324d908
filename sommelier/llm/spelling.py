"""Groups spelling variants: words that differ by one inserted, deleted or
replaced character, with the much more frequent form that each may stand for.

The words form a trie, kept as a table of its nodes.  A frontier of states
``(word, position, node)``, each with one edit made, moves down through it by
joins: a state lives on while the trie has the node that the word's next
characters lead to.  States whose word is used up at the end of
another word are neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sommelier.llm.storage import stored


# A letter run: ASCII letters and the accented ones of Latin-1.
LETTERS = r"[A-Za-z\u00C0-\u00FF]+"


def letter_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, word`` for every maximal run of letters of every text, with
    A-Z lower-cased.  Null and letterless texts give no rows."""
    runs = F.explode(F.regexp_extract_all(text_column, F.lit(LETTERS), F.lit(0)))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.col(id_column).alias("doc_id"), runs.alias("word")).select("doc_id", lower.alias("word"))


def frequent_words(words: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """``word, n`` of the words with at least ``shortest`` characters that occur
    at least ``least`` times."""
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least)


def _moved(states: DataFrame, trie: DataFrame, levels: int) -> DataFrame:
    """States moved down by up to ``levels`` characters of their word, without
    those that the trie has no node for."""
    node = F.concat("node", F.substring("word", F.col("position") + 1, F.lit(levels)))
    position = F.least(F.length("word"), F.col("position") + levels)
    return states.select("word", position.alias("position"), node.alias("node")).join(trie.select("node"), "node", "left_semi")


def one_edit_apart(words: DataFrame) -> DataFrame:
    """``word, near``: all pairs of distinct ``word`` values, in both directions,
    that differ by exactly one inserted, deleted or replaced character.

    Nulls and repeated words add nothing.  Deletions also give the insertions
    seen from the other word, and replacements by a later character those by an
    earlier one, so that each pair is searched for once.

    A node implies the nodes above it.  The frontier, thinned most by its first
    moves, therefore goes down one level, then two, four and so on.
    """
    words = stored(words.select("word").where("word <> ''").distinct(), "words")
    places = words.select("word", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("position"))
    places = places.select("*", F.substring("word", F.lit(1), F.col("position")).alias("node"))
    places = places.withColumn("own", F.substring("word", F.col("position") + 1, F.lit(1)))
    trie = stored(places.groupBy("node").agg(F.collect_set(F.when(F.col("own") != "", F.col("own"))).alias("next")), "trie")
    behind = F.col("position") + 1
    inside = places.where("own <> ''")
    # Of equal neighbouring characters only the first is deleted.
    deleted = inside.where(~F.endswith("node", "own")).select("word", behind.alias("position"), "node")
    later = F.explode(F.filter("next", lambda c: c > F.col("own"))).alias("other")
    replaced = inside.join(trie, "node").select("word", behind.alias("position"), "node", later)
    replaced = replaced.select("word", "position", F.concat("node", "other").alias("node"))
    frontier, levels, ended = deleted.unionByName(replaced), 1, []
    while True:
        frontier = stored(_moved(frontier, trie, levels), "frontier")
        ended.append(frontier.where(F.col("position") == F.length("word")))
        frontier, levels = frontier.where(F.col("position") < F.length("word")), 2 * levels
        if frontier.isEmpty():
            break
    finished = ended[0]
    for part in ended[1:]:
        finished = finished.unionByName(part)
    found = finished.join(words.select(F.col("word").alias("node")), "node").select("word", F.col("node").alias("near"))
    found = stored(found, "neighbours")
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("word").alias("near")))


def spelling_variants(counts: DataFrame, factor: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of ``counts``
    (``word, n``; words distinct and not null).

    ``form`` is the most frequent word one edit away (the first in code-point
    order on ties) if it is at least ``factor`` times as frequent as the word,
    else null.  ``root`` follows forms to the last one, the word itself without
    any.  An empty table gives no rows.
    """
    if factor < 2:
        raise ValueError("factor must be at least 2")
    counts = stored(counts.select("word", "n"), "word-counts")
    sizes = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = one_edit_apart(counts).join(sizes, "near")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    frequent = -F.col("best.less") >= factor * F.col("n")
    found = counts.join(best, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "forms")
    # Every step multiplies the count, so chains are short and end; following
    # each link's link halves what is left of them.
    links = stored(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "form-links")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = links.join(onward, "root", "left")
        if moved.where("onward IS NOT NULL").isEmpty():
            break
        links = stored(moved.select("word", F.coalesce("onward", "root").alias("root")), "form-links")
    return found.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
