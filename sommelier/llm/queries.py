"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sommelier.llm import language, quality, toxicity
from sommelier.llm.decontaminate import find_passages
from sommelier.llm.line_dedup import remove_repeated_lines
from sommelier.llm.ngram_join import similar_documents
from sommelier.llm.packing import pack_documents
from sommelier.llm.personal_data import KINDS, find_personal_data
from sommelier.llm.phrases import mine_phrases
from sommelier.llm.repeats import remove_repeats
from sommelier.llm.token_counts import masked_counts
from sommelier.llm.vector_links import link_vectors
from sommelier.sources.tables import read_table


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sharing 85 % of their four-word shingles, with the smallest
    id of their group."""
    return similar_documents(read_table(spark, data_dir, "documents"), size=4, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in ten-word passages of benchmark items."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), size=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents cut into sequences of at most 4096 tokens, with a checksum
    of each piece's ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer, size=4096, end_id=2)
    columns = ["doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"]
    return packed.select(*columns)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``base_sha256`` digests the places of e-mail and IP addresses, card and
    phone numbers; ``spans`` lists the places of every kind, and ``confidences``
    how sure each of them is.
    """
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    base = KINDS[:4]

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(places(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
        F.col("spans.confidence").alias("confidences"),
    )


def masked_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document before and after its personal data is masked,
    encoding only what the masks touch."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return masked_counts(read_table(spark, data_dir, "documents"), tokenizer)


def _fold(doc_id, folds: int):
    """The fold of a document, from the checksum of its id; null ids are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit(docs.where(_fold("doc_id", 3) != 1))
    held_out = (_fold("doc_id", 3) == 1).alias("held_out")
    return language.identify(docs, model).select("doc_id", held_out, "lang_pred", "score", "ambiguous", "fits")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality.fit(docs, labels.where(_fold("doc_id", 5) != 0))
    held_out, predicted = _fold("doc_id", 5) == 0, (F.col("score") >= 0.3).cast("int")
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    grammar = toxicity.fit(docs, labels.where(_fold("doc_id", 5) != 0))
    held_out, predicted = _fold("doc_id", 5) == 0, (F.col("score") >= 0.5).cast("int")
    return toxicity.score_toxicity(docs, grammar).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more, and their groups."""
    return link_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.98)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the blocks of lines that earlier documents hold."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "lines_removed", "text")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return mine_phrases(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that
    stand in the corpus more than once."""
    found = remove_repeats(read_table(spark, data_dir, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
