"""The text operators with their production parameters, each over the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.llm import alignment, decontaminate, language_model, licences, pieces, prefix_trie, quality, secrets, simhash, toxicity
from tickvane.sources.tables import read_table


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def run_benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it stands in the benchmark, and a digest of the items found."""
    hits = decontaminate.benchmark_hits(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def run_licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document; the score is what its notices permit."""
    found = licences.scan_licences(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
                        F.col("permission").alias("score"), F.array_join("expressions", "; ").alias("expressions"))


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, and all spans as text."""
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    known = F.filter("spans", lambda s: ~s["kind"].isin("rest", "tagged"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), count("tagged"))


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good text for every document, with the evidence and site rate behind it."""
    scored = quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", "source", "lang", "quality_evidence", "site_rate", "quality",
                         (F.col("quality") >= quality.MIN_PROBABILITY).alias("keep"))


def run_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; about a seventh of them, by a hash of the id, is kept out of the model."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(read_table(spark, data_dir, "documents"), held_out)


def default_pieces() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_encoding(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    return pieces.encode_documents(read_table(spark, data_dir, "documents"), model_file or default_pieces())


def run_alignment(spark: SparkSession, data_dir: str, byte_file: str | None = None,
                  piece_file: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are."""
    byte_file = byte_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return alignment.link_counts(read_table(spark, data_dir, "documents"), byte_file, piece_file or default_pieces())


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct conversation beginning, what it is shared by, and a digest of the conversations that end there."""
    trie = prefix_trie.prefix_trie(turns, conversations)
    nodes = trie.nodes.join(prefix_trie.end_digests(trie.ends), "node", "left")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity and grade of every document."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
