"""Learners recover planted signals and survive save and load."""

from datetime import date

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tickvane.operators import models, series


def test_linear_forecaster_recovers_a_planted_recurrence(spark, tmp_path):
    rng = np.random.default_rng(0)
    x = [0.5, 0.4, 0.6, 0.5, 0.45, 0.55, 0.5]
    for _ in range(400):
        x.append(0.6 * x[-1] + 0.3 * x[-2] + 0.05 + rng.normal(0, 0.001))
    base = date(2020, 1, 1).toordinal()
    rows = [("S", "train" if i < 300 else "test", date.fromordinal(base + i), float(v)) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "symbol STRING, split STRING, day DATE, x DOUBLE")
    windows = series.supervised_windows(df).withColumn("lo", F.lit(0.0)).withColumn("hi", F.lit(1.0))
    model = models.train_forecaster(windows)
    coef = model.stages[-1].coefficients.toArray()
    assert abs(coef[6] - 0.6) < 0.05 and abs(coef[5] - 0.3) < 0.05
    model.write().overwrite().save(str(tmp_path / "m"))
    again = PipelineModel.load(str(tmp_path / "m"))
    a = models.score_forecasts(windows, model).select("day", "predicted_price").orderBy("day").collect()
    b = models.score_forecasts(windows, again).select("day", "predicted_price").orderBy("day").collect()
    assert a == b


def test_sentiment_classifier_separates_planted_words(spark):
    words = {0: "plunge loss", 1: "steady flat", 2: "rally gain"}
    rows = [(i, f"{words[i % 3]} market day{i % 7}", i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "line_no BIGINT, cleaned STRING, label INT")
    vocab = ["plunge", "loss", "steady", "flat", "rally", "gain", "market"]
    model = models.train_sentiment(df, vocab, max_iter=50)
    pred = models.predict_sentiment(df, model)
    acc = pred.filter(F.lower("predicted") == F.element_at(
        F.array(F.lit("negative"), F.lit("neutral"), F.lit("positive")), F.col("label") + 1)).count() / 300
    assert acc > 0.99


def test_model_scores_price_windows_in_price_units(spark):
    from datetime import datetime, timedelta, timezone

    from tickvane.streaming.forecasts import model_forecasts

    x = [0.5, 0.4, 0.6, 0.5, 0.45, 0.55, 0.5]
    for _ in range(200):
        x.append(0.6 * x[-1] + 0.3 * x[-2] + 0.05)
    base = date(2020, 1, 1).toordinal()
    df = spark.createDataFrame([("S", "train", date.fromordinal(base + i), float(v)) for i, v in enumerate(x)],
                               "symbol STRING, split STRING, day DATE, x DOUBLE")
    model = models.train_forecaster(series.supervised_windows(df))
    # Prices are x scaled into [100, 200]; the scored forecast must come back in price units.
    stats = spark.createDataFrame([("S", 100.0, 200.0)], "symbol STRING, lo DOUBLE, hi DOUBLE")
    t0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    last = x[-7:]
    win = spark.createDataFrame([(1, "S", t0, 0.0, 1.0, *[100.0 + 100.0 * v for v in last])],
                                "msg_offset BIGINT, symbol STRING, ts TIMESTAMP, price DOUBLE, volume DOUBLE, "
                                + ", ".join(f"p{i} DOUBLE" for i in range(1, 8)))
    r = model_forecasts(win, model, stats).first()
    want = 100.0 + 100.0 * (0.6 * last[-1] + 0.3 * last[-2] + 0.05)
    assert abs(r.predicted_price - want) < 1e-3
    assert r.prediction_time == (t0 + timedelta(days=7)).replace(tzinfo=None)


def test_retraining_without_a_long_enough_streak_trains_nothing(spark, tmp_path):
    from tickvane.plans.retraining import retrain_forecaster

    hist = spark.createDataFrame([("S", f"2024-01-{d:02d}", float(d)) for d in range(1, 30)],
                                 "symbol STRING, date STRING, close DOUBLE")
    runs = spark.createDataFrame([], "run_id BIGINT, dataset STRING, run_date DATE, model_path STRING, "
                                     "scaler_path STRING, train_samples BIGINT, rmse DOUBLE")
    out = retrain_forecaster(spark, hist, runs, str(tmp_path / "work"), min_days=90)
    assert out.count() == 0
    assert not (tmp_path / "work" / "models").exists()


def test_batch_scoring_labels_every_article(spark):
    from tests.support import data_dir
    from tickvane.operators import news as news_ops
    from tickvane.plans import model_jobs
    from tickvane.sources.tables import read_table

    root = data_dir("sf0.01")
    got = model_jobs.run_score_sentiment(spark, root)
    arts = read_table(spark, root, "articles")
    assert got.count() == arts.select("news_id").distinct().count()
    whole = arts.filter("description IS NOT NULL AND date_time IS NOT NULL").select("news_id").distinct()
    labels = got.join(whole, "news_id", "left_semi").select("predicted").distinct().collect()
    assert {r[0] for r in labels} <= {"Negative", "Neutral", "Positive"}
    assert got.join(whole, "news_id", "left_anti").filter("predicted IS NOT NULL OR sentiment IS NOT NULL").count() == 0
    p = news_ops.news_move_probability(arts, read_table(spark, root, "forecasts"))
    j = got.join(p, "news_id")
    assert j.filter(F.abs(F.col("probability") - F.col("p")) > 1e-12).count() == 0
