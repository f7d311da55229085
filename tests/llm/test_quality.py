"""Quality scores: held-out accuracy, shrinkage and odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from tickvane.llm import quality

DOC = "doc_id bigint, text string, lang string, source string, n_chars bigint, quality string"


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    seen = labels.where("doc_id % 2 = 0")
    held = labels.where("doc_id % 2 = 1").select("doc_id", F.col("quality").alias("good"))
    got = quality.score_quality(docs, seen).join(held, "doc_id").select("quality", "good").collect()
    assert len(got) == held.count()
    assert sum((r.quality >= 0.5) == bool(r.good) for r in got) >= 0.95 * len(got)


def test_sparse_sites_are_shrunk(spark):
    rows = [("a", "x", 0.9)] * 400 + [("a", "y", 0.0)] + [("b", "x", 0.2)] * 400 + [("c", None, 1.0), (None, None, 1.0)]
    rates = {(r.host, r.path): r.rate for r in quality.site_rates(
        spark.createDataFrame(rows, "host string, path string, good double"), ("host", "path")).collect()}
    assert len(rates) == 5 and all(0 < r < 1 for r in rates.values())
    assert rates["a", "x"] == pytest.approx(0.9, abs=0.02) and rates["b", "x"] == pytest.approx(0.2, abs=0.02)
    assert 0.2 < rates["a", "y"] < 0.9  # one bad page does not condemn a good host's path
    assert rates["c", None] < 1.0


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, "mine"), (None, "", "en", "s", 0, None),
                                  (2, "word " * 50_000, "en", "s", 1, None), (2, "word " * 50_000, "en", "s", 1, None)], DOC)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    kept = quality.keep_good(docs.drop("quality"), labels)
    assert kept.columns == docs.columns[:-1] and kept.count() == 4
    assert quality.keep_good(docs.drop("quality").limit(0), labels).count() == 0


def test_rates_and_posterior_worked_out_by_hand(spark):
    rows = [("a", "x", 0.9), ("a", "x", 0.7), ("a", "y", 0.2), ("b", "x", 0.4)]
    got = {(r.host, r.path): r.rate for r in quality.site_rates(
        spark.createDataFrame(rows, "host string, path string, good double"), ("host", "path")).collect()}

    def strength(groups):  # documents, sum of good
        total = sum(n for n, _ in groups)
        mean = sum(g for _, g in groups) / total
        spread = sum(n * (g / n) ** 2 for n, g in groups) / total - mean ** 2 - sum(g / n * (1 - g / n) for n, g in groups) / total
        return min(max(mean * (1 - mean) / max(spread, 1e-4) - 1, 1.0), 10_000.0)

    overall = (2.2 + 1) / (4 + 2)
    hosts, paths = {"a": (3, 1.8), "b": (1, 0.4)}, {("a", "x"): (2, 1.6), ("a", "y"): (1, 0.2), ("b", "x"): (1, 0.4)}
    weight = strength(list(hosts.values()))
    by_host = {h: (g + weight * overall) / (n + weight) for h, (n, g) in hosts.items()}
    weight = strength(list(paths.values()))
    assert got == pytest.approx({k: (g + weight * by_host[k[0]]) / (n + weight) for k, (n, g) in paths.items()})
    docs = spark.createDataFrame([(i, "A short text, twice.", "x", "a") for i in range(2)], "doc_id bigint, text string, lang string, source string")
    for r in quality.score_quality(docs, spark.createDataFrame([(0, 1)], "doc_id bigint, quality int")).collect():
        odds = r.site_rate / (1 - r.site_rate) * 2.718281828459045 ** r.quality_evidence
        assert r.quality == pytest.approx(odds / (1 + odds))
