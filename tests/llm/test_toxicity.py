"""Toxicity: held-out accuracy, ordered grades and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from tickvane.llm import toxicity

DOC = "doc_id bigint, text string, lang string, source string, n_chars bigint, toxic string"


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = labels.where("doc_id % 2 = 1").select("doc_id", (F.col("toxic") > 0).alias("truth"))
    got = toxicity.score_toxicity(docs, labels.where("doc_id % 2 = 0")).join(held, "doc_id").collect()
    truth = np.array([r.truth for r in got])
    found = np.array([r.toxic for r in got])
    assert len(got) == held.count()
    assert (found & truth).sum() >= 0.9 * truth.sum()
    assert (found & ~truth).sum() <= 0.005 * (~truth).sum()


def test_fitted_grades_follow_a_planted_scale():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 3))
    scale = x @ [2.0, -1.0, 0.0] + rng.logistic(size=3000)
    grades = np.searchsorted([0.0, 1.0, 3.0], scale)
    weights, thresholds = toxicity.fit_ordinal(x, grades)
    assert np.allclose(weights, [2, -1, 0], atol=0.25) and np.allclose(thresholds, [0, 1, 3], atol=0.25)


def test_more_toxic_words_are_more_severe_and_odd_rows_are_clean(spark):
    # Made-up words: "vexor..." marks toxic texts here.
    plain = " ".join(f"w{i}" for i in range(40))
    rows = [(i, f"{plain} {'vexora vexory ' * (i % 4)}", "en", "s", 1, None) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(300, None)], "doc_id bigint, toxic int")
    odd = [(300, None, None, None, None, "x"), (301, "", "en", "s", 0, None), (301, "", "en", "s", 0, None),
           (302, "w1 " * 60_000, "en", "s", 1, None), (303, plain + " vexoring" * 12, "en", "s", 1, None)]
    docs = spark.createDataFrame(rows + odd, DOC)
    got = toxicity.score_toxicity(docs, labels).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == 205
    assert by_id[0].severity < by_id[1].severity < by_id[2].severity < by_id[3].severity
    assert [by_id[i].toxic for i in (0, 1, 2, 3, 300, 301, 302, 303)] == [False, True, True, True, False, False, False, True]
    assert not any(r.toxic for r in toxicity.score_toxicity(docs, labels.limit(0)).collect())
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_expected_severity_follows_from_given_weights(spark):
    model = toxicity.OrdinalModel({b"vile".hex(): 0, f"{b'rude'.hex()}*": 1}, np.array([2.0, 0.7]), np.array([-1.0, 0.5, 3.0])[:toxicity.GRADES - 1])
    texts = ["vile and rudely said", "a calm text", "VILE vile vile", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t")).collect():
        said = (texts[r.doc_id] or "").lower().split()
        place = sum(w * np.log1p(100 * n / (len(said) + 20)) for w, n in
                    ((2.0, said.count("vile")), (0.7, sum(t.startswith("rude") for t in said))))
        at_least = [1 / (1 + np.exp(t - place)) for t in model.thresholds]
        exactly = [a - b for a, b in zip([1.0, *at_least], [*at_least, 0.0])]
        assert np.isclose(r.t.severity, sum(g * p for g, p in enumerate(exactly)))
        assert r.t.grade == exactly.index(max(exactly)) and r.t.toxic == (at_least[0] >= 0.5)
