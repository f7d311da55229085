"""Training, retraining, model-store and sentiment jobs over a data folder.

Models, statistics and run histories are written to a new folder under the
session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.functions.keys import uniform
from tickvane.operators import models, text
from tickvane.operators.news import with_moves
from tickvane.operators.common import distinct_articles
from tickvane.functions.sentiment import adjust_sentiment
from tickvane.plans import retraining
from tickvane.session import run_folder
from tickvane.sources import files
from tickvane.sources.json_messages import parse_archive_lines, parse_news_responses
from tickvane.sources.model_store import load_model
from tickvane.sources.tables import read_table


def _logged_runs(spark: SparkSession, root: str) -> DataFrame:
    return files.parse_run_log(read_table(spark, root, "run_log")).select(
        F.col("line_no").alias("run_id"), F.lit(retraining.DATASET).alias("dataset"), "run_date", "model_path",
        "scaler_path", "train_samples", "rmse")


def run_train_forecaster(spark: SparkSession, root: str) -> DataFrame:
    """Fit the pooled next-close regressor; per symbol, its test RMSE next to the repeat-last-close RMSE."""
    work = run_folder(spark, "train-forecaster")
    windows, stats = retraining.prepare_windows(read_table(spark, root, "price_history"), min_days=None)
    _, report, path, run_id, overall, n_train = retraining.fit_and_evaluate(spark, windows, stats, f"{work}/models")
    retraining.record_run(spark, f"{work}/runs", run_id, path, overall, n_train)
    return report


def run_first_training_forecaster(spark: SparkSession, root: str) -> DataFrame:
    """First training on the whole history (no continuity gate), recorded next to the logged runs."""
    return retraining.retrain_forecaster(spark, read_table(spark, root, "price_history"),
                                         _logged_runs(spark, root), run_folder(spark, "first-training"),
                                         min_days=None)


def run_retrain_forecaster(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retraining behind the 90-day continuity gate, with promotion of the best run."""
    return retraining.retrain_forecaster(spark, read_table(spark, root, "price_history"),
                                         _logged_runs(spark, root), run_folder(spark, "retraining"))


def run_train_from_history_files(spark: SparkSession, root: str) -> DataFrame:
    """First training from one history file per symbol: lines, windows and errors per symbol."""
    work = run_folder(spark, "history-files")
    files.write_history_files(read_table(spark, root, "price_history"), f"{work}/history")
    history = files.read_history_files(spark, f"{work}/history")
    windows, stats = retraining.prepare_windows(history, min_days=None)
    _, report, path, run_id, overall, n_train = retraining.fit_and_evaluate(spark, windows, stats, f"{work}/models")
    retraining.record_run(spark, f"{work}/runs", run_id, path, overall, n_train)
    return (history.groupBy("symbol").agg(F.count("*").alias("lines"))
            .join(retraining.window_counts(windows), "symbol", "left").join(report.drop("n"), "symbol", "left")
            .select("symbol", "lines", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_train", "n_test")],
                    "baseline_rmse", "rmse"))


def run_retrain_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Retraining from the service's own forecast archive, promoted only over every logged run."""
    lines = parse_archive_lines(read_table(spark, root, "archive_lines"))
    windows, stats, longest = retraining.archive_windows(lines)
    _, report = retraining.train_and_promote(spark, windows, stats, _logged_runs(spark, root),
                                             run_folder(spark, "archive-retraining"))
    if report is None:
        report = spark.createDataFrame([], "symbol STRING, rmse DOUBLE, baseline_rmse DOUBLE")
    return (longest.join(retraining.window_counts(windows), "symbol", "left").join(report, "symbol", "left")
            .select("symbol", "longest_run", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_train", "n_test")],
                    "baseline_rmse", "rmse"))


def run_news_capture_to_store(spark: SparkSession, root: str) -> DataFrame:
    """Captured search responses to labelled articles, each stored whole and once.

    Unreadable responses and incomplete articles go to a quarantine with a reason.
    """
    return capture_news(spark, root, read_table(spark, root, "forecasts"), run_folder(spark, "news-capture"))


def capture_news(spark: SparkSession, root: str, forecasts: DataFrame, work: str) -> DataFrame:
    """The news table under ``work`` from captured responses, with labels adjusted by the moves of ``forecasts``."""
    articles, rejected = parse_news_responses(read_table(spark, root, "news_responses"))
    missing = F.when(F.col("description").isNull(), "no description").when(F.col("date_time").isNull(), "no time")
    (rejected.select("response_id", F.lit(None).cast("int").alias("pos"), "reason")
     .unionByName(articles.select("response_id", "pos", missing.alias("reason")).filter("reason IS NOT NULL"))
     .write.parquet(f"{work}/quarantine"))
    order = F.struct("retrieved_at", "response_id", "pos")
    once = (articles.filter(missing.isNull()).groupBy("title", "description", "date_time", "source")
            .agg(F.max(order).alias("last"), F.count_distinct("response_id", "pos").alias("copies"))
            .select("last.*", "title", "description", "date_time", "source", "copies")
            .withColumn("article", F.concat_ws(":", "response_id", "pos")))
    model, _, _ = retraining.train_sentiment_model(spark, root)
    lex = text.load_lexicon(read_table(spark, root, "lexicon_tags"), read_table(spark, root, "lexicon_lemmas"))
    scored = models.predict_sentiment(text.clean_text(once, lex, text="description", key="article"), model)
    labelled = with_moves(scored, forecasts)
    (labelled.select("response_id", "pos", "title", "description", "date_time", "source", "retrieved_at", "copies",
                     adjust_sentiment("predicted", "p", F.col("article")).alias("sentiment"))
     .write.parquet(f"{work}/news"))
    return spark.read.parquet(f"{work}/news")


def run_model_store(spark: SparkSession, root: str) -> DataFrame:
    """Train, save under a run id with the scaling statistics, load back and score again.

    Per symbol: test windows, RMSE of the saved and of the reloaded model, and
    the largest difference between their predictions (0 when the store is faithful).
    """
    work = run_folder(spark, "model-store")
    windows, stats = retraining.prepare_windows(read_table(spark, root, "price_history"), min_days=None)
    model, _, path, _, _, _ = retraining.fit_and_evaluate(spark, windows, stats, f"{work}/models")
    loaded, loaded_stats = load_model(spark, path)
    test = windows.filter(F.col("split") == "test")
    a = models.score_forecasts(test, model).select("symbol", "day", "close", F.col("predicted_price").alias("a"))
    rescaled = test.drop("lo", "hi").join(loaded_stats, "symbol")
    b = models.score_forecasts(rescaled, loaded).select("symbol", "day", F.col("predicted_price").alias("b"))
    j = a.join(b, ["symbol", "day"])
    return j.groupBy("symbol").agg(
        F.count("*").alias("n"), F.sqrt(F.avg((F.col("a") - F.col("close")) ** 2)).alias("rmse_saved"),
        F.sqrt(F.avg((F.col("b") - F.col("close")) ** 2)).alias("rmse_loaded"),
        F.max(F.abs(F.col("a") - F.col("b"))).alias("max_difference"))


def run_train_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Train the sentiment classifier, save it with its vocabulary, and report test accuracy and macro F1."""
    work = run_folder(spark, "train-sentiment")
    model, test, _ = retraining.train_sentiment_model(spark, root)
    model.write().overwrite().save(f"{work}/model")
    report = retraining.sentiment_report(model, test)
    report.write.mode("overwrite").parquet(f"{work}/metrics")
    return spark.read.parquet(f"{work}/metrics")


def run_score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Batch scoring of every stored article with a freshly trained sentiment model."""
    model, _, _ = retraining.train_sentiment_model(spark, root)
    lex = text.load_lexicon(read_table(spark, root, "lexicon_tags"), read_table(spark, root, "lexicon_lemmas"))
    return retraining.score_articles(spark, root, model, lex)


def run_adjust_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Stored labels forced toward the next-day move with chance |p|, with the per-article draw shown."""
    labels = distinct_articles(read_table(spark, root, "articles"), "date_time", "sentiment")
    return (with_moves(labels, read_table(spark, root, "forecasts"))
            .select("news_id", "sentiment", "p", uniform(F.lit("adjust:"), F.col("news_id")).alias("u"),
                    adjust_sentiment("sentiment", "p", F.col("news_id")).alias("adjusted")))


def run_walk_forward_retraining(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retraining replayed over the whole history: refit at each month end, score the next month,
    and promote a refit only when it beats every earlier one."""
    from tickvane.operators import series, walkforward

    return walkforward.walk_forward(series.daily_closes(read_table(spark, root, "price_history")))


def run_choose_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    """The linear sentiment classifier against the network; the better one, loaded from the store, labels the news."""
    work = run_folder(spark, "choose-sentiment-model")
    found = retraining.sentiment_candidates(spark, root, work)
    served = next(f for f in found if f["served"])
    model, _ = load_model(spark, served["path"], with_stats=False)
    lex = text.load_lexicon(read_table(spark, root, "lexicon_tags"), read_table(spark, root, "lexicon_lemmas"))
    retraining.score_articles(spark, root, model, lex).write.parquet(f"{work}/labelled-news")
    return spark.createDataFrame([(f["model"], f["n_test"], f["accuracy"], f["macro_f1"], f["served"]) for f in found],
                                 "model STRING, n_test BIGINT, accuracy DOUBLE, macro_f1 DOUBLE, served BOOLEAN")
