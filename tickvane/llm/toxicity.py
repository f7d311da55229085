"""Severity of toxic text by cumulative-link ordinal regression.

One set of weights over sparse word features places a text on a scale; ordered
thresholds cut the scale into grades. Features are words and word beginnings, so
that unseen inflections of toxic words count too.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.llm.words import words

GRADES = 4  # clean, mild, strong, severe
# Labelled documents to learn from, and features to keep, at most.
MAX_LABELLED = 4_000
MAX_FEATURES = 1_000
MIN_TOXIC_DOCS = 3
BEGINNINGS = range(4, 10)  # in bytes
CACHED_WORDS = 300_000


def word_features(word: bytes) -> list[str]:
    """A word and its beginnings, as hex of their bytes."""
    return [word.hex(), *(f"{word[:k].hex()}*" for k in BEGINNINGS if len(word) >= k)]


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """Weights by feature and rising thresholds between the grades."""

    features: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    thresholds: np.ndarray = field(default_factory=lambda: np.full(GRADES - 1, 30.0))
    seen: dict[bytes, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return vars(self) | {"seen": {}}

    def counts(self, text: str | None) -> tuple[int, int, dict[int, int]]:
        """Number of words, of words with any known feature, and how often each feature occurs."""
        tokens = words(text)
        found: Counter[int] = Counter()
        marked = 0
        if len(self.seen) > CACHED_WORDS:
            self.seen.clear()
        for word in tokens:
            own = self.seen.get(word)
            if own is None:
                own = tuple(i for f in word_features(word) if (i := self.features.get(f)) is not None)
                self.seen[word] = own
            if own:
                marked += 1
                found.update(own)
        return len(tokens), marked, found

    def position(self, n_words: int, found: dict[int, int]) -> float:
        """Place on the scale; features count by how often they occur per hundred words."""
        return sum(self.weights[i] * rate(c, n_words) for i, c in found.items())

    def exceeds(self, position: float) -> np.ndarray:
        """Probability of each grade or a higher one, from the second grade on."""
        return sigmoid(position - self.thresholds)


def rate(count: int, n_words: int) -> float:
    return float(np.log1p(100 * count / (n_words + 20)))


def fit_ordinal(x: np.ndarray, grades: np.ndarray, penalty: float = 0.5, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that make the given grades most likely.

    The gaps between thresholds are fitted as exponentials, so they stay in order.
    """
    weights, cuts = np.zeros(x.shape[1]), np.r_[1.0, np.zeros(GRADES - 2)]
    power_w, power_c = np.zeros_like(weights), np.zeros_like(cuts)
    rows = np.arange(len(grades))
    for _ in range(steps):
        thresholds = np.cumsum(np.r_[cuts[0], np.exp(cuts[1:])])
        below = np.c_[np.zeros(len(x)), sigmoid(thresholds - (x @ weights)[:, None]), np.ones(len(x))]
        high, low = below[rows, grades + 1], below[rows, grades]
        chance = np.maximum(high - low, 1e-9)
        slope = x.T @ (high + low - 1) - penalty * weights
        bend = np.zeros((len(x), GRADES + 1))
        bend[rows, grades + 1] += high * (1 - high) / chance
        bend[rows, grades] -= low * (1 - low) / chance
        by_cut = bend.sum(axis=0)[1:-1]
        rise = np.cumsum(by_cut[::-1])[::-1] * np.r_[1.0, np.exp(cuts[1:])]
        power_w += slope ** 2
        power_c += rise ** 2
        weights += 0.2 * slope / np.sqrt(power_w + 1e-9)
        cuts += 0.2 * rise / np.sqrt(power_c + 1e-9)
    return weights, np.cumsum(np.r_[cuts[0], np.exp(cuts[1:])])


def severity_grades(toxic: np.ndarray, density: np.ndarray) -> np.ndarray:
    """Grades of labelled documents: clean ones 0, toxic ones in equal parts by how dense their signals are."""
    grades = np.zeros(len(toxic), int)
    cuts = np.quantile(density[toxic], [i / (GRADES - 1) for i in range(1, GRADES - 1)])
    grades[toxic] = 1 + np.searchsorted(cuts, density[toxic], side="right")
    return grades


def train_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> OrdinalModel:
    """Fit on at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    Without labels of both kinds no text is toxic.
    """
    chosen = (labels.where("toxic IS NOT NULL").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    @F.pandas_udf("array<string>")
    def distinct_features(texts: pd.Series) -> pd.Series:
        return pd.Series([list({f for w in set(words(t)) for f in word_features(w)}) for t in texts], dtype=object)

    sizes = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return OrdinalModel()
    toxic, clean = F.count_if("toxic"), F.count_if(~F.col("toxic"))
    lift = F.ln((toxic + 0.5) / (sizes[True] + 1)) - F.ln((clean + 0.5) / (sizes[False] + 1))
    best = (known.select("toxic", F.explode(distinct_features("text")).alias("feature")).groupBy("feature")
            .agg(toxic.alias("n"), (toxic * lift).alias("gain")).where((F.col("n") >= MIN_TOXIC_DOCS) & (F.col("gain") > 0))
            .orderBy(F.desc("gain"), "feature").limit(MAX_FEATURES).collect())
    model = OrdinalModel({r.feature: i for i, r in enumerate(best)})

    @F.pandas_udf("n int, marked int, ids array<int>, times array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = [model.counts(t) for t in texts]
        return pd.DataFrame([(n, m, list(f), list(f.values())) for n, m, f in rows], columns=["n", "marked", "ids", "times"])

    rows = known.select("doc_id", "toxic", count("text").alias("c")).select("doc_id", "toxic", "c.*").collect()
    rows.sort(key=lambda r: (r.doc_id, r.toxic, r.n, r.marked))
    x = np.zeros((len(rows), len(best)))
    for i, r in enumerate(rows):
        for j, c in zip(r.ids, r.times):
            x[i, j] = rate(c, r.n)
    toxic_rows = np.array([r.toxic for r in rows])
    density = np.array([r.marked / (r.n + 20) for r in rows])
    model.weights, model.thresholds = fit_ordinal(x, severity_grades(toxic_rows, density))
    return model


def toxicity(text: Column, model: OrdinalModel) -> Column:
    """``severity`` (expected grade, from 0), ``grade`` (the most likely), ``toxic`` and its ``probability``.

    Whole texts are read; a missing or empty one stands at the origin of the scale.
    """

    @F.pandas_udf("severity double, grade int, probability double, toxic boolean")
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n, _, found = model.counts(text)
            over = model.exceeds(model.position(n, found))
            chances = -np.diff(np.r_[1.0, over, 0.0])
            rows.append((over.sum(), int(chances.argmax()), over[0], bool(over[0] >= 0.5)))
        return pd.DataFrame(rows, columns=["severity", "grade", "probability", "toxic"])

    return run(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``toxicity`` of every document, with its ``doc_id``."""
    model = train_toxicity(docs, labels, max_labelled)
    return docs.select("doc_id", toxicity(F.col("text"), model).alias("t")).select("doc_id", "t.*")
