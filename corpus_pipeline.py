"""Prepares a corpus for language-model training in five stages.

Each stage takes the documents its predecessor kept.  ``run`` writes every stage's
result under the shared checkpoint folder and gives the last one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.llm import lines, mixing, pieces, quality, shingle_join
from barlab.llm.tables import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones.

    Texts that share an id, or have none, are judged each on its own.
    """
    scores = quality.score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rejected = scores.where("predicted = 0").select(F.struct("doc_id", "text_hash").alias("rejected")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("rejected.doc_id")) & (F.xxhash64(docs["text"]) == F.col("rejected.text_hash"))
    return docs.join(rejected, same, "left_anti")


def drop_known_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that came earlier; one of which nothing is left goes."""
    left = lines.drop_known_lines(docs).where("n_removed = 0 or trim(text) != ''")
    return left.select(*docs.columns).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return shingle_join.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target shares; small favoured sources repeat."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_pieces(docs, model)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_known_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mix", mix_sources),
    ("SentencePiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.lower().replace(' ', '-')}")
    return docs
