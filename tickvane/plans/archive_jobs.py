"""Studies of the daily forecast archive, and totals from stored summaries, over a data folder."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.functions.timeparse import utc_day
from tickvane.operators import archive_studies, summaries
from tickvane.plans.retraining import archive_bars
from tickvane.session import run_folder
from tickvane.sources import stores
from tickvane.sources.json_messages import parse_archive_lines
from tickvane.sources.tables import read_table

SPANS = {"week": (date(2024, 1, 8), date(2024, 1, 14)), "month": (date(2024, 1, 1), date(2024, 1, 31)),
         "quarter": (date(2024, 1, 1), date(2024, 3, 31))}


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """The bars of the daily forecast archive with a price above 0, and the forecasts they carry."""
    lines = parse_archive_lines(read_table(spark, root, "daily_archive_lines")).filter("price > 0")
    return archive_bars(lines, "prediction_time", "predicted_price")


def run_forecast_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Every archived forecast with the price range that should hold nine times in ten."""
    return archive_studies.forecast_ranges(daily_bars(spark, root))


def run_price_regimes(spark: SparkSession, root: str) -> DataFrame:
    """Calm and wild periods per symbol; training windows that stay within one are written out."""
    work = run_folder(spark, "price-regimes")
    bars = daily_bars(spark, root)
    archive_studies.price_regimes(bars).write.parquet(f"{work}/regimes")
    regimes = spark.read.parquet(f"{work}/regimes")
    archive_studies.regime_windows(bars, regimes).write.parquet(f"{work}/windows")
    return regimes


def run_drift_retraining(spark: SparkSession, root: str) -> DataFrame:
    """A new model at every drift alarm, saved with its scaling and recorded as a run with its error."""
    work = run_folder(spark, "drift-retraining")
    bars = daily_bars(spark, root)
    found = archive_studies.drift_alarms(archive_studies.forecast_errors(bars))
    archive_studies.retrain_at_alarms(bars, found).write.parquet(f"{work}/models")
    models = spark.read.parquet(f"{work}/models")
    runs = models.select(F.abs(F.xxhash64("symbol", "alarm_at")).alias("run_id"), F.lit("drift").alias("dataset"),
                         utc_day("alarm_at").alias("run_date"), F.lit(f"{work}/models").alias("model_path"),
                         F.lit(f"{work}/models").alias("scaler_path"), F.col("n_train").alias("train_samples"), "rmse")
    stores.record_runs(spark, runs, f"{work}/runs")
    return models.select("symbol", "alarm_at", "n", "mean_error", "n_next", "baseline_rmse", "rmse")


def run_totals_from_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Trade and title totals of a week, a month and a quarter from stored daily summaries.

    The quarter's last day is added on its own, as a daily job would.
    """
    path = f"{run_folder(spark, 'daily-summaries')}/days"
    trades, articles = read_table(spark, root, "trades"), read_table(spark, root, "articles")
    first, last = SPANS["quarter"]
    summaries.store_days(spark, trades, articles, path, first, last - timedelta(days=1))
    summaries.store_days(spark, trades, articles, path, last, last)
    return summaries.range_totals(spark, path, SPANS)
