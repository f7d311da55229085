"""Forecaster training and retraining, and sentiment training and scoring, as Spark jobs.

The retraining flow: continuity gate, per-symbol daily closes, chronological
split, min-max scaling fitted on train, seven-step windows, a pooled
least-squares fit, test RMSE in price units, saving the model with its
scaling statistics, recording the run, and promoting the best run of the same
dataset.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.functions.sentiment import TRAIN_LABELS
from tickvane.functions.timeparse import utc_day
from tickvane.operators import models, series, text
from tickvane.functions.sentiment import adjust_sentiment
from tickvane.operators.common import distinct_articles
from tickvane.operators.news import with_moves
from tickvane.sources import stores
from tickvane.sources.model_store import load_model, new_run_id, save_model
from tickvane.sources.tables import read_table

DATASET = "daily_close"


def prepare_windows(history: DataFrame, min_days: int | None = series.MIN_STREAK_DAYS) -> tuple[DataFrame, DataFrame]:
    """Scaled seven-step windows and the per-symbol scaling statistics.

    With ``min_days`` only the days of long enough streaks are used and a
    window never spans two streaks; ``None`` uses every day (first training).
    """
    if min_days is None:
        daily = series.daily_closes(history).withColumn("streak", F.lit(0))
    else:
        daily = series.keep_long_streaks(history, min_days)
    split = series.chronological_split(daily)
    stats = series.fit_minmax(split)
    scaled = series.minmax_scale(split, stats)
    windows = series.supervised_windows(scaled, by=("symbol", "streak", "split"))
    return windows, stats


def fit_and_evaluate(spark: SparkSession, windows: DataFrame, stats: DataFrame, model_root: str):
    """Fit, score the test windows and save the model with its statistics. Returns (model, report, path, run_id)."""
    windows = windows.persist()
    model = models.train_forecaster(windows)
    scored = models.score_forecasts(windows.filter(F.col("split") == "test"), model)
    report = models.forecaster_report(scored)
    run_id = new_run_id()
    path = save_model(model, stats, model_root, run_id)
    overall = models.forecast_metrics(scored).first()
    n_train = windows.filter(F.col("split") == "train").count()
    windows.unpersist()
    return model, report, path, run_id, overall, n_train


def record_run(spark: SparkSession, history_path: str, run_id: int, path: str, overall, n_train: int,
               dataset: str = DATASET) -> DataFrame:
    """Add a finished run with its test RMSE to the run history; returns its row."""
    today = datetime.now(timezone.utc).date()
    rmse = None if overall is None or overall["rmse"] is None else float(overall["rmse"])
    new = spark.createDataFrame(
        [(run_id, dataset, today, f"{path}/model", f"{path}/scaling", n_train, rmse)],
        "run_id BIGINT, dataset STRING, run_date DATE, model_path STRING, scaler_path STRING, "
        "train_samples BIGINT, rmse DOUBLE")
    stores.record_runs(spark, new, history_path)
    return new


def served_forecaster(spark: SparkSession, served_path: str):
    """The forecaster that the one-row served table names now, with its scaling statistics."""
    return load_model(spark, spark.read.parquet(served_path).first().model_path.removesuffix("/model"))


def retrain_forecaster(spark: SparkSession, history: DataFrame, runs: DataFrame, work: str,
                       min_days: int | None = series.MIN_STREAK_DAYS, dataset: str = DATASET) -> DataFrame:
    """Retrain, record the run in the history under ``work`` and promote the best run of the dataset.

    Returns one row describing the new run and whether it is now served. When
    no streak passes the gate, nothing is trained and the result is empty.
    """
    windows, stats = prepare_windows(history, min_days)
    return train_and_promote(spark, windows, stats, runs, work, dataset)[0]


def train_and_promote(spark: SparkSession, windows: DataFrame, stats: DataFrame, runs: DataFrame, work: str,
                      dataset: str = DATASET) -> tuple[DataFrame, DataFrame | None]:
    """Train on prepared windows, record the run next to ``runs`` and serve the best run of the dataset.

    Returns the new run (empty without train windows, when the served model stays)
    and the report of its errors per symbol.
    """
    history_path, served_path = f"{work}/runs", f"{work}/served"
    stores.record_runs(spark, runs, history_path)
    if windows.filter(F.col("split") == "train").limit(1).count() == 0:
        return spark.createDataFrame([], "run_id BIGINT, run_date DATE, rmse DOUBLE, train_samples BIGINT, "
                                         "model_path STRING, promoted BOOLEAN"), None
    _, report, path, run_id, overall, n_train = fit_and_evaluate(spark, windows, stats, f"{work}/models")
    new = record_run(spark, history_path, run_id, path, overall, n_train, dataset)
    same = (stores.read_runs(spark, history_path).filter(F.col("dataset") == dataset)
            .withColumnRenamed("run_id", "line_no"))
    models.promote_model(same, candidate_id=run_id).write.mode("overwrite").parquet(served_path)
    served = spark.read.parquet(served_path).select("model_path").scalar()
    return new.select("run_id", "run_date", "rmse", "train_samples", "model_path",
                      F.coalesce(F.col("model_path") == served, F.lit(False)).alias("promoted")), report


def window_counts(windows: DataFrame) -> DataFrame:
    """Train and test windows per symbol."""
    return windows.groupBy("symbol").agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                         F.count_if(F.col("split") == "test").alias("n_test"))


def archive_bars(lines: DataFrame, *columns: str) -> DataFrame:
    """The bars of the forecast archive, with their price and further ``columns``; of several lines for one the last counts."""
    last = F.max_by(F.struct("price", *columns), "line_id").alias("bar")
    return lines.filter("symbol IS NOT NULL AND price IS NOT NULL").groupBy("symbol", "ts").agg(last).select("symbol", "ts", "bar.*")


def gated_closes(bars: DataFrame, min_days: int = series.MIN_STREAK_DAYS) -> DataFrame:
    """Daily closes on runs of at least ``min_days`` consecutive days with a bar: ``symbol``, ``day``, ``close``, ``streak``."""
    closes = bars.groupBy("symbol", utc_day("ts").alias("day")).agg(F.max_by("price", "ts").alias("close"))
    streaks = series.streak_ids(closes)
    long = series.streak_lengths(streaks).filter(F.col("days") >= min_days).select("symbol", "streak")
    return streaks.join(long, ["symbol", "streak"]).select("symbol", "day", "close", "streak")


def archive_windows(lines: DataFrame, min_days: int = series.MIN_STREAK_DAYS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Training windows from the bars in the forecast archive, with their scaling, and each symbol's longest run.

    Of several lines for one bar the last counts. Only bars on days in runs of at
    least ``min_days`` consecutive days with bars are used.
    """
    bars = archive_bars(lines).withColumnRenamed("price", "close").withColumn("date", utc_day("ts"))
    streaks = series.streak_ids(bars.select("symbol", F.col("date").alias("day")).distinct())
    lengths = series.streak_lengths(streaks)
    longest = lengths.groupBy("symbol").agg(F.max("days").cast("int").alias("longest_run"))
    kept = streaks.join(lengths.filter(F.col("days") >= min_days), ["symbol", "streak"], "left_semi")
    used = bars.join(kept.select("symbol", F.col("day").alias("date")), ["symbol", "date"], "left_semi")
    split = series.chronological_split(used.select("symbol", F.col("ts").alias("day"), "close"))
    stats = series.fit_minmax(split)
    return series.supervised_windows(series.minmax_scale(split, stats)), stats, longest


# ---- sentiment -----------------------------------------------------------


def labelled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Labelled records with cleaned text, class id and seeded split."""
    lex = text.load_lexicon(read_table(spark, root, "lexicon_tags"), read_table(spark, root, "lexicon_lemmas"))
    docs = text.clean_text(read_table(spark, root, "labelled_text"), lex)
    return models.random_split(models.encode_labels(docs))


def train_sentiment_model(spark: SparkSession, root: str, vocab_size: int = text.VOCAB_SIZE):
    """Fit the sentiment classifier on the train split; returns (model, test rows, vocabulary)."""
    docs = labelled_documents(spark, root).persist()
    train = docs.filter(F.col("split") == "train")
    vocab = text.ngram_vocabulary(train, size=vocab_size)
    terms = [r.term for r in vocab.orderBy("idx").collect()]
    model = models.train_sentiment(train, terms)
    return model, docs.filter(F.col("split") == "test"), terms


def sentiment_candidates(spark: SparkSession, root: str, work: str, vocab_size: int = text.VOCAB_SIZE) -> list[dict]:
    """A linear classifier and a network, trained and tested on the same records; the one to serve is marked.

    Both are saved with their vocabulary and recorded as runs, whose error is what macro F1
    lacks to 1. The network is served if its macro F1 is greater, else the linear one.
    """
    docs = labelled_documents(spark, root).persist()
    train, test = (docs.filter(F.col("split") == split) for split in ("train", "test"))
    vocabulary = [r.term for r in text.ngram_vocabulary(train, size=vocab_size).orderBy("idx").collect()]
    found = []
    for name, learn in (("linear", models.train_sentiment), ("network", models.train_sentiment_network)):
        model, run_id = learn(train, vocabulary), new_run_id()
        path = save_model(model, None, f"{work}/models", run_id)
        report = sentiment_report(model, test).first()
        error = None if report.macro_f1 is None else 1 - report.macro_f1
        record_run(spark, f"{work}/runs", run_id, path, {"rmse": error}, train.count(), dataset="sentiment")
        found.append({"model": name, "n_test": report.n_test or 0, "accuracy": report.accuracy, "macro_f1": report.macro_f1, "path": path})
    docs.unpersist()
    scores = [f["macro_f1"] for f in found]
    served = int(None not in scores and scores[1] > scores[0])
    return [f | {"served": i == served} for i, f in enumerate(found)]


def sentiment_report(model, test: DataFrame) -> DataFrame:
    """n_test, accuracy and macro F1 of the model on the test rows."""
    pred = models.predict_sentiment(test, model)
    truth = F.element_at(F.array(*[F.lit(x) for x in TRAIN_LABELS]), (F.col("label") + 1).cast("int"))
    labelled = pred.select(truth.alias("truth"), F.lower("predicted").alias("pred"))
    return models.classification_metrics(labelled, "truth", "pred").select(
        F.col("n").alias("n_test"), "accuracy", "macro_f1")


def score_articles(spark: SparkSession, root: str, model, lex: text.Lexicon) -> DataFrame:
    """Clean, featurise, predict, decode and adjust each distinct stored article (description only).

    As in the stream, articles without a description or publication time get no label.
    """
    arts = distinct_articles(read_table(spark, root, "articles"), "description", "date_time")
    whole = F.col("description").isNotNull() & F.col("date_time").isNotNull()
    cleaned = text.clean_text(arts.filter(whole), lex, text="description", key="news_id")
    pred = models.predict_sentiment(cleaned, model).select("news_id", "date_time", "predicted")
    pred = pred.unionByName(arts.filter(~whole).select("news_id", "date_time", F.lit(None).cast("string").alias("predicted")))
    return (with_moves(pred, read_table(spark, root, "forecasts"))
            .select("news_id", "predicted", "move", F.col("p").alias("probability"),
                    adjust_sentiment("predicted", "p", F.col("news_id")).alias("sentiment")))

