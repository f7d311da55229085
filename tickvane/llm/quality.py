"""Document quality by hierarchical empirical Bayes.

A document classifier gives evidence from the text alone. How common good text is
at the document's host, and below one path of that host, is estimated from the
evidence of all documents there; sites with few documents are shrunk towards their
host, and hosts towards the whole corpus. Evidence and site rate combine to the
probability that the document is good.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.llm.words import free_batches, materialised, set_apart, small_batches

# Labelled documents the classifier is fitted on, at most.
MAX_LABELLED = 20_000
MIN_PROBABILITY = 0.5
SITE_LEVELS = ("source", "lang")
RUN_WORDS = 50
# Everything but signs: letters, digits, full stops, commas and white space.
PLAIN = bytes([*range(97, 123), *range(65, 91), *range(48, 58), *range(128, 256), *b" \t\n\r.,"])
NOT_CAPITALS = bytes(sorted(set(range(256)) - set(range(65, 91))))


def features(text: str | None) -> list[float]:
    """What the classifier sees of a text: signs, capitals, repetition and lengths, as shares."""
    raw = (text or "").encode("utf-8", "replace")
    tokens = raw.split()
    n, size = max(1, len(tokens)), max(1, len(raw))
    repeated = sum(map(eq, tokens, tokens[1:])) / n
    runs = [tokens[i:i + RUN_WORDS] for i in range(0, len(tokens), RUN_WORDS)]
    distinct = [len(set(run)) / len(run) for run in runs]
    signs = len(raw.translate(None, PLAIN)) / size
    loners = sum(1 for t in tokens if not t.strip(b"|-*=_#~<>/\\")) / n
    ends = min(0.3, (raw.count(b".") + raw.count(b"!") + raw.count(b"?")) / n)
    capitals = len(raw.translate(None, NOT_CAPITALS)) / size
    return [signs, min(signs, 0.05), capitals, min(capitals, 0.1), repeated, float(repeated > 0.05), loners,
            float(loners > 0.02), 1 - sum(distinct) / max(1, len(distinct)), 1 - min(distinct, default=1.0), ends,
            np.log1p(len(tokens)), size / n / 10]


@dataclass(frozen=True)
class QualityModel:
    """A logistic classifier; ``base`` is the log odds of good text among its training documents."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    base: float

    def evidence(self, rows: list[list[float]]) -> np.ndarray:
        """Log likelihood ratio of good against bad text."""
        x = (np.array(rows, float).reshape(len(rows), -1) - self.mean) / self.scale
        return np.clip(x @ self.weights[1:] + self.weights[0] - self.base, -15, 15)


def fit_classifier(rows: list[list[float]], good: list[int], penalty: float = 1.0, steps: int = 30) -> QualityModel:
    """Logistic regression by Newton steps. With one class only, every text is neutral evidence."""
    width = len(features(None))
    if len(set(good)) < 2:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width + 1), 0.0)
    x, y = np.array(rows, float), np.array(good, float)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = np.c_[np.ones(len(x)), (x - mean) / scale]
    w = np.zeros(width + 1)
    ridge = np.diag([1e-6, *[penalty] * width])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return QualityModel(mean, scale, w, float(np.log(y.mean() / (1 - y.mean()))))


def train_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit the classifier on labelled documents, at most ``max_labelled`` chosen by a hash of their id."""
    chosen = (labels.where("quality IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled))
    seen = F.pandas_udf(lambda texts: pd.Series([features(t) for t in texts], dtype=object), "array<double>")
    rows = (small_batches(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", seen("text").alias("seen")).collect())
    rows.sort(key=lambda r: (r.doc_id, r.quality, r.seen))
    return fit_classifier([r.seen for r in rows], [r.quality for r in rows])


def evidence(text: Column, model: QualityModel) -> Column:
    """Log likelihood ratio of good against bad text, from the text alone."""

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        free_batches()
        return pd.Series(model.evidence([features(t) for t in texts]))

    return run(text)


def _strength(groups: DataFrame) -> float:
    """How many documents the prior of a level weighs: few if its groups differ much.

    By moments: the spread of the groups' rates beyond what chance explains.
    """
    rate = F.col("good") / F.col("n")
    total, mean, square, chance = groups.agg(
        F.sum("n"), F.sum("good") / F.sum("n"), F.sum(F.col("n") * rate * rate) / F.sum("n"),
        F.sum(rate * (1 - rate)) / F.sum("n")).first()
    if not total:
        return 1.0
    spread = max(square - mean * mean - chance, 1e-4)
    return float(np.clip(mean * (1 - mean) / spread - 1, 1.0, 10_000.0))


def site_rates(scored: DataFrame, levels: tuple[str, ...] = SITE_LEVELS) -> DataFrame:
    """Share of good documents per site, shrunk level by level towards the whole corpus.

    ``scored`` has the level columns and ``good``, each document's own probability.
    """
    finest = materialised(scored.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("good").alias("good")), "sites")
    overall = finest.agg((F.sum("good") + 1) / (F.sum("n") + 2)).first()[0] or 0.5
    rates = finest.select(*levels, F.lit(overall).alias("rate"))
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        groups = finest.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        weight = F.lit(_strength(groups))
        named = groups.select(*[F.col(k).alias(f"_{k}") for k in keys], "n", "good")
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        rates = rates.join(named, same).select(
            *levels, ((F.col("good") + weight * F.col("rate")) / (F.col("n") + weight)).alias("rate"))
    return materialised(rates, "site-rates")


def score_quality(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = SITE_LEVELS,
                  max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``docs`` with ``quality_evidence``, ``site_rate`` and ``quality``, the probability of good text.

    Columns of these names that ``docs`` has are replaced. Every document counts towards
    its site's rate. Missing texts are scored as
    empty ones, and rows without a site value share a site.
    """
    docs = docs.drop("quality_evidence", "site_rate", "quality")
    model = train_quality(docs, labels, max_labelled)
    found = evidence(F.col("text"), model)
    logistic = 1 / (1 + F.exp(-F.col("e") - F.lit(model.base)))
    rates = site_rates(docs.select(*levels, found.alias("e")).select(*levels, logistic.alias("good")), levels)
    sites = rates.select(*[F.col(k).alias(f"rated {k}") for k in levels], F.col("rate").alias("site_rate"))
    joined = docs.join(sites, [F.col(k).eqNullSafe(F.col(f"rated {k}")) for k in levels])
    odds = F.ln(F.col("site_rate") / (1 - F.col("site_rate")))
    return (joined.select(*docs.columns, "site_rate", found.alias("quality_evidence"))
            .withColumn("quality", 1 / (1 + F.exp(-F.col("quality_evidence") - odds))))


def keep_good(docs: DataFrame, labels: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The documents whose probability of good text is at least ``min_probability``, with all their columns as they are."""
    apart, together = set_apart(docs, "doc_id", "text", *SITE_LEVELS)
    return together(score_quality(apart, labels).where(F.col("quality") >= min_probability))
