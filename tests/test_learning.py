"""Forecasters tuned over time, and the sentiment network, on planted patterns."""

import math
import random
from datetime import date, timedelta
from functools import partial

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tests.support import data_dir
from tickvane.operators import models
from tickvane.plans import capture_jobs, ingest_jobs, retraining, tuning


def planted_closes(spark, days=900):
    """Prices that rise after large moves of either sign and fall after small ones, which no linear model sees."""
    rng, rows = random.Random(3), []
    for symbol, size in (("a", 0.01), ("b", 0.05)):
        close, move = 100.0, 0.0
        for d in range(days):
            move = 1.2 * (abs(move) - 0.8) + rng.gauss(0, 0.5)
            close *= math.exp(size * move)
            rows.append((symbol, date(2020, 1, 1) + timedelta(days=d), close, 0))
    return spark.createDataFrame(rows, "symbol string, day date, close double, streak int")


def test_settings_are_judged_on_later_years_only(spark, monkeypatch):
    windows = tuning.archive_moves(planted_closes(spark)).persist()
    trained, fit = [], tuning.fit
    monkeypatch.setattr(tuning, "fit", lambda w, setting: trained.append((setting, w.agg(F.max("day")).first()[0])) or fit(w, setting))
    found = {(f["setting"], f["year"]): f for f in tuning.tune(windows, settings=[1, 3])}
    assert sorted(found) == [(1, 2021), (1, 2022), (3, 2021), (3, 2022)]
    assert sorted(trained) == [(s, date(y, 12, 31)) for s in (1, 3) for y in (2020, 2021)]
    per_year = {r.year: r["count"] for r in windows.groupBy(F.year("day").alias("year")).count().collect()}
    assert all(f["n_test"] == per_year[y] and f["n_train"] == sum(n for x, n in per_year.items() if x < y) for (_, y), f in found.items())
    assert all(f["chosen"] == (s == 3) for (s, _), f in found.items())
    assert all(found[3, y]["error"] < 0.9 * min(found[1, y]["error"], found[1, y]["baseline_error"]) for y in (2021, 2022))


def test_tasks_grow_with_the_windows_to_learn_from(spark, monkeypatch):
    seen = []

    class Learner(GBTRegressor):
        def _fit(self, dataset):
            seen.append(dataset.rdd.getNumPartitions())
            return super()._fit(dataset)

    monkeypatch.setitem(tuning.SETTINGS, 3, partial(Learner, maxIter=1))
    windows = tuning.archive_moves(planted_closes(spark, 60)).repartition(8)
    tuning.fit(windows, 3)
    monkeypatch.setattr(tuning, "WINDOWS_PER_TASK", 30)
    tuning.fit(windows, 3)
    assert seen == [1, 4]


def test_windows_do_not_span_two_runs_of_days(spark):
    closes = planted_closes(spark, 40).withColumn("streak", (F.dayofyear("day") > 20).cast("int"))
    assert tuning.archive_moves(closes).count() == 2 * (13 + 13)


def test_the_network_learns_what_no_linear_model_separates(spark):
    rng, rows = random.Random(4), []
    for i in range(600):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        label = 1 if rng.random() < 0.2 else 2 * (a != b)
        said = ["calm"] if label == 1 else [w for w, there in (("rise", a), ("debt", b)) if there]
        rows.append((i, " ".join([*said, f"filler{rng.randrange(3)}"]), label))
    docs = spark.createDataFrame(rows, "line_no bigint, cleaned string, label int")
    train, test = docs.filter("line_no % 4 != 0"), docs.filter("line_no % 4 = 0")
    words = ["rise", "debt", "calm", "filler0", "filler1", "filler2"]

    def accuracy(model):
        names = F.element_at(F.array(*[F.lit(x) for x in ("Negative", "Neutral", "Positive")]), F.col("label") + 1)
        return models.predict_sentiment(test, model).agg(F.avg((F.col("predicted") == names).cast("int"))).first()[0]

    assert accuracy(models.train_sentiment(train, words)) < 0.85
    assert accuracy(models.train_sentiment_network(train, words, selected=6, hidden=(16, 8), max_iter=200)) > 0.95


def test_one_sentiment_model_is_served_from_the_store(spark, tmp_path):
    found = retraining.sentiment_candidates(spark, data_dir("sf0.001"), str(tmp_path), vocab_size=200)
    assert [f["model"] for f in found] == ["linear", "network"] and sum(f["served"] for f in found) == 1
    runs = spark.read.parquet(f"{tmp_path}/runs").collect()
    assert {r.model_path for r in runs} == {f"{f['path']}/model" for f in found}


def test_the_dashboard_of_captures_follows_from_the_frames(spark):
    folder = data_dir("sf0.001")
    got = capture_jobs.run_dashboard_from_captures(spark, folder).collect()
    hourly = ingest_jobs.run_frames_to_bars(spark, folder).collect()
    last, volume = {}, {}
    for r in sorted(hourly, key=lambda r: (r.ts, r.trade_date)):
        last[r.symbol, r.ts.date()] = r.price
        volume[r.symbol, r.ts.date()] = volume.get((r.symbol, r.ts.date()), 0.0) + r.volume
    assert {(r.symbol, r.day): r.close for r in got if r.close is not None} == last
    assert all(math.isclose(r.volume, volume[r.symbol, r.day]) for r in got if r.volume is not None)
    assert len({(r.symbol, r.day) for r in got}) == len(got) and all(r.pos + r.neg + r.neu == r.news for r in got)
