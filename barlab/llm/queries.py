"""The operators as queries over a folder that holds ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.llm import language, lines, mixing, pieces, quality, repeats, shingle_join, token_alignment, toxicity, url_rules, vector_groups, vector_search
from barlab.llm.tables import stored
from barlab.llm.url_rules import ALLOW, BLOCK, Rule

URL_RULES = [
    Rule("com", "/", ALLOW),
    Rule("example.com", "/en/", BLOCK),
    Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK),
    Rule("net", "/fr/", BLOCK),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights 5, 2, 1 takes of every document."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from the labelled ones."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the 200-byte strings that occur more than once."""
    left = repeats.remove_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return shingle_join.near_duplicate_groups(_table(spark, folder, "documents"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    return language.predict_languages(_table(spark, folder, "documents"))


def documents_without_known_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that the corpus had before it, exactly or but for a few edits."""
    documents = _table(spark, folder, "documents")
    return lines.drop_known_lines(documents.select("doc_id", "text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, learned from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document; the model file lies in ``TOKENIZER_DIR`` unless given."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_pieces(_table(spark, folder, "documents"), pieces.read_model(path))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every embedding belongs to."""
    return vector_groups.near_vector_groups(_table(spark, folder, "embeddings"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return vector_search.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def token_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the encodings of every document by two tokenizers align, and how usual its token pairs are.

    The tokenizers' files lie in ``TOKENIZER_DIR`` unless given.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    models = token_alignment.read_tokenizers(os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
    linked = stored(token_alignment.summarise_alignment(_table(spark, folder, "documents"), models), "token-links")
    scored = token_alignment.score_links(linked, token_alignment.link_counts(linked))
    return scored.withColumn("n_links", F.col("n_groups")).drop("linked_a", "linked_b")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the url of every page is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), URL_RULES)
