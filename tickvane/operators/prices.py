"""Daily price and forecast series over the forecast (scored bar) table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvane.functions.keys import bar_key, exact_sum, time_id_key
from tickvane.functions.timeparse import in_range, parse_day_bounds, parse_minute_bounds, utc_day
from tickvane.operators.common import distinct_bars, distinct_forecasts


def daily_close(forecasts: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per symbol and UTC day: price of the latest bar ``(ts, trade_date)``, its ts, and total bar volume."""
    bars = distinct_bars(forecasts)
    if start is not None:
        lo, hi = parse_day_bounds(start, end)
        bars = bars.filter(in_range("ts", lo, hi))
    return (
        bars.groupBy("symbol", utc_day("ts").alias("day"))
        .agg(F.max("ts").alias("last_ts"),
             F.max_by("price", bar_key()).alias("close"),
             exact_sum("volume").alias("volume"))
        .select("symbol", "day", "last_ts", "close", "volume")
    )


def daily_forecast(forecasts: DataFrame, start: str, end: str) -> DataFrame:
    """Among forecasts whose target time is in the day range, per symbol and bar day
    (UTC day of ``ts``), the one with the greatest ``(prediction_time, forecast_id)``."""
    lo, hi = parse_day_bounds(start, end)
    key = time_id_key("prediction_time", "forecast_id")
    return (
        forecasts.filter(in_range("prediction_time", lo, hi))
        .groupBy("symbol", utc_day("ts").alias("day"))
        .agg(F.max_by("ts", key).alias("ts"),
             F.max("prediction_time").alias("prediction_time"),
             F.max_by("predicted_price", key).alias("predicted_price"))
    )


def daily_snapshot(forecasts: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per symbol and UTC day: the latest row by ``(ts, trade_date, forecast_id)`` gives
    close, last_ts, predicted_price and prediction_time; volume sums the day's distinct bars.

    Two aggregation levels: per bar (latest score of the bar, its volume once),
    then per day over bars. Both order by fixed-width keys, so both stay hash aggregates.
    """
    fc = forecasts
    if start is not None:
        lo, hi = parse_day_bounds(start, end)
        fc = fc.filter(in_range("ts", lo, hi))
    per_bar = (
        fc.groupBy("symbol", "ts", "trade_date")
        .agg(F.max("price").alias("price"), F.max("volume").alias("volume"),
             F.max_by("predicted_price", "forecast_id").alias("predicted_price"),
             F.max_by("prediction_time", "forecast_id").alias("prediction_time"))
    )
    key = bar_key()
    return (
        per_bar.groupBy("symbol", utc_day("ts").alias("day"))
        .agg(F.max("ts").alias("last_ts"), F.max_by("price", key).alias("close"),
             F.max_by("predicted_price", key).alias("predicted_price"),
             F.max_by("prediction_time", key).alias("prediction_time"),
             exact_sum("volume").alias("volume"))
    )


def first_forecast_of_day(forecasts: DataFrame, symbol: str | None = None) -> DataFrame:
    """Per symbol and UTC day of ``ts``: ts and predicted_price of the row with the smallest ``(ts, forecast_id)``."""
    fc = forecasts if symbol is None else forecasts.filter(F.col("symbol") == symbol)
    key = time_id_key("ts", "forecast_id")
    return (
        fc.groupBy("symbol", utc_day("ts").alias("day"))
        .agg(F.min("ts").alias("ts"), F.min_by("predicted_price", key).alias("predicted_price"))
        .select("symbol", "day", "ts", "predicted_price")
    )


def forecast_by_target_day(forecasts: DataFrame, lo=None, hi=None) -> DataFrame:
    """Per symbol and UTC day of ``prediction_time``: predicted_price of the row with the
    smallest ``(ts, forecast_id)`` (forecasts placed on their target date)."""
    fc = forecasts if lo is None else forecasts.filter(in_range("prediction_time", lo, hi))
    return (
        fc.groupBy("symbol", utc_day("prediction_time").alias("day"))
        .agg(F.min_by("predicted_price", time_id_key("ts", "forecast_id")).alias("forecast"))
    )


def total_volume(forecasts: DataFrame, start: str, end: str) -> DataFrame:
    """One row: volume of the distinct bars with ``ts`` in the minute range; 0 when none."""
    lo, hi = parse_minute_bounds(start, end)
    bars = distinct_bars(forecasts.filter(in_range("ts", lo, hi)))
    return bars.agg(F.coalesce(exact_sum("volume"), F.lit(0.0)).alias("total_volume"))


def latest_prices(forecasts: DataFrame, start: str, end: str, limit: int = 10) -> DataFrame:
    """The ``limit`` most recent forecast rows in a minute range, forecast columns renamed.

    A top-k (``TakeOrderedAndProject``): each task keeps its own best ``limit`` rows.
    """
    lo, hi = parse_minute_bounds(start, end)
    order = [F.col("ts").desc(), F.col("forecast_id").desc()]
    top = distinct_forecasts(forecasts.filter(in_range("ts", lo, hi))).orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("pos"), "forecast_id", "symbol", "ts", "price",
        "volume", F.col("predicted_price").alias("prediction"),
        F.col("prediction_time").alias("timestamp_prediction"))


def attach_total_volume(latest: DataFrame, total: DataFrame) -> DataFrame:
    """Repeat the range's total volume (a one-row frame) on each row, as a scalar subquery."""
    return latest.withColumn("total_volume", total.select("total_volume").scalar())


def forecast_records(scored: DataFrame, horizon_days: int = 7, keys: tuple[str, ...] = ()) -> DataFrame:
    """Six-field forecast rows (after any ``keys``); the target time is computed as ``ts + horizon``."""
    return scored.select(
        *keys, "symbol", "ts", "price", "volume",
        (F.col("ts") + F.make_dt_interval(F.lit(horizon_days))).alias("prediction_time"),
        "predicted_price")


def date_axis(forecasts: DataFrame) -> DataFrame:
    """Distinct UTC dates of bar times and forecast target times."""
    return (forecasts.select(utc_day("ts").alias("day"))
            .union(forecasts.select(utc_day("prediction_time").alias("day"))).distinct())


def forecast_backtest(forecasts: DataFrame) -> DataFrame:
    """Per symbol: error of stored forecasts against the bar price at their target time,
    and of the naive forecast (the row's own price)."""
    fc = distinct_forecasts(forecasts).select("forecast_id", "symbol", "prediction_time", "predicted_price", "price")
    actual = distinct_bars(forecasts).groupBy("symbol", "ts").agg(F.max("price").alias("actual"))
    m = fc.join(actual, (fc.symbol == actual.symbol) & (fc.prediction_time == actual.ts)).drop(actual.symbol)
    err = F.col("predicted_price") - F.col("actual")
    naive = F.col("price") - F.col("actual")
    return m.groupBy("symbol").agg(
        F.count("*").alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(naive * naive)).alias("naive_rmse"))


def day_coverage(forecasts: DataFrame) -> DataFrame:
    """Per symbol and UTC day: distinct hours that have a bar, and how many of the 24 are missing."""
    hours = (distinct_bars(forecasts).select("symbol", utc_day("ts").alias("day"), F.hour("ts").alias("h"))
             .distinct().groupBy("symbol", "day").agg(F.count("*").alias("hours")))
    return hours.withColumn("missing_hours", F.lit(24) - F.col("hours"))
