"""Fingerprints: their likeness against generalised Jaccard similarity counted out."""

import random
from collections import Counter

import numpy as np

from tickvane.llm.fingerprints import fingerprints, likeness

ROW = "id bigint, one string, other string, fingerprint string"


def jaccard(one, other):
    a, b = Counter((one or "").lower().split()), Counter((other or "").lower().split())
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_likeness_estimates_weighted_similarity(spark):
    rng = random.Random(6)
    rows = []
    for i in range(300):
        words = [f"w{min(rng.randrange(60), rng.randrange(60))}" for _ in range(200)]
        cut = rng.randrange(200)
        rows.append((i, " ".join(words), " ".join(words[:cut] + [f"v{rng.randrange(9)}" for _ in range(rng.randrange(200))]), None))
    found = fingerprints(spark.createDataFrame(rows, ROW).drop("fingerprint"), ["id"], {"a": "one", "b": "other"})
    got = {r.id: r.like for r in found.select("id", likeness("a", "b").alias("like")).collect()}
    gaps = np.array([got[i] - jaccard(a, b) for i, a, b, _ in rows])
    assert abs(gaps.mean()) < 0.02 and gaps.std() < 0.08


def test_likeness_of_texts_with_many_words(spark):
    rows = []
    for i in range(24):
        common = [f"c{i}x{j}" for j in range(200) for _ in range(20_000 // (j + 20))]
        rows.append((i, *(" ".join(common + [f"{side}{i}x{j}" for j in range(20_000 + 2_000 * i)]) for side in "ab"), None))
    found = fingerprints(spark.createDataFrame(rows, ROW).drop("fingerprint"), ["id"], {"a": "one", "b": "other"})
    got = {r.id: r.like for r in found.select("id", likeness("a", "b").alias("like")).collect()}
    assert abs(np.mean([got[i] - jaccard(a, b) for i, a, b, _ in rows])) < 0.04


def test_equal_and_odd_texts(spark):
    rows = [(1, None, "", None), (2, "", "  ", None), (3, "b a a", "A b\na", None), (4, "word " * 100_000, "word", None),
            (5, "x y", "p q", None), (6, "x y", "p q", None)]
    found = fingerprints(spark.createDataFrame(rows, ROW).drop("fingerprint"), ["id"], {"a": "one", "b": "other"})
    got = {r.id: r for r in found.withColumn("like", likeness("a", "b")).collect()}
    assert len(got) == 6 and {len(r.a) for r in got.values()} == {256}
    assert got[1].a == got[1].b == got[2].a and got[1].like == got[3].like == 1.0
    assert got[4].like < 0.1 and got[5].like < 0.1 and got[5].a == got[6].a
    assert fingerprints(spark.createDataFrame([], ROW).drop("fingerprint"), ["id"], {"a": "one"}).count() == 0
