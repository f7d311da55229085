"""From raw documents to token ids: each stage reads what the stage before it kept.

Low-quality documents go, of near copies one stays, benchmark passages are cut,
secrets are masked, and what remains is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvane.llm import decontaminate, jobs, pieces, quality, secrets, simhash
from tickvane.llm.words import materialised
from tickvane.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontaminate.remove_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return secrets.mask_secrets(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pieces.encode_documents(docs, jobs.default_pieces())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("secret scans", mask_secrets),
    ("SentencePiece encoding and decoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialised(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
