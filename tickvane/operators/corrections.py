"""Repairs: bars changed by late trades, and forecast records that one of two stores lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvane.functions.keys import exact_sum, time_id_key
from tickvane.functions.timeparse import utc_day
from tickvane.operators import models, series
from tickvane.operators.bars import bar_end, trade_bars
from tickvane.operators.common import distinct_trades
from tickvane.operators.quality import running_max_before

RECORD = ["symbol", "ts", "price", "volume", "prediction_time", "predicted_price"]


def late_bar_corrections(trades: DataFrame, blocks: int = 64) -> DataFrame:
    """Bars with trades that came after the bar was published: as published, and as they should be.

    Trades are captured in order of ``trade_id``. One is late if an earlier one of
    its symbol is already past the end of its window. ``late`` counts them;
    ``published_price`` and ``published_volume`` leave them out, and are NULL if
    nothing else was traded.
    """
    t = distinct_trades(trades.filter("price IS NOT NULL AND volume IS NOT NULL"))
    seen = running_max_before(t, "trade_id", "ts", blocks, by=("symbol",)).withColumn("bar", bar_end("ts"))
    late = F.coalesce(F.col("prior_max") >= F.col("bar"), F.lit(False))
    key = time_id_key("ts", "trade_id")
    return (seen.groupBy("symbol", F.col("bar").alias("bar"), utc_day("ts").alias("trade_date"))
            .agg(F.count_if(late).alias("late"), F.max_by("price", F.when(~late, key)).alias("published_price"),
                 exact_sum(F.when(~late, F.col("volume"))).alias("published_volume"),
                 F.max_by("price", key).alias("price"), exact_sum("volume").alias("volume"))
            .filter("late > 0").withColumnRenamed("bar", "ts"))


def compare_stores(archive: DataFrame, serving: DataFrame) -> DataFrame:
    """Distinct forecast records of both stores with flags ``archived`` and ``served``.

    Records are the same only if all their values are.
    """
    both = archive.select(*RECORD, F.lit(True).alias("a"), F.lit(False).alias("s")).unionByName(
        serving.select(*RECORD, F.lit(False).alias("a"), F.lit(True).alias("s")))
    return both.groupBy(*RECORD).agg(F.bool_or("a").alias("archived"), F.bool_or("s").alias("served"))


def reconcile_stores(compared: DataFrame) -> DataFrame:
    """Per bar (symbol, ts) on which the stores disagree: records in both, and in only one of them."""
    return (compared.groupBy("symbol", "ts").agg(
        F.count_if(F.col("archived") & F.col("served")).alias("in_both"),
        F.count_if(~F.col("served")).alias("only_archive"), F.count_if(~F.col("archived")).alias("only_serving"))
        .filter("only_archive + only_serving > 0"))


def missing_forecasts(trades: DataFrame, forecasts: DataFrame, weights: list[float], horizon_days: int = 7) -> DataFrame:
    """Forecasts for traded bars that were never forecast, from their symbol's last prices (as many as ``weights``).

    Stored and missing bars together are one series per symbol. A bar too early in it to
    have a full window gives no row. ``forecast_id`` follows from the bar, so computing a
    forecast again gives the same one.
    """
    key = ["symbol", "ts", "trade_date"]
    stored = forecasts.groupBy(*key).agg(F.max_by("price", "forecast_id").alias("price"))
    missing = trade_bars(trades).join(stored, key, "left_anti")
    both = (stored.select(*key, "price", F.lit(None).cast("double").alias("volume"), F.lit(False).alias("missing"))
            .unionByName(missing.select(*key, "price", "volume", F.lit(True).alias("missing"))))
    windows = series.trailing_windows(both, len(weights), keep=("price", "volume", "missing")).filter("missing")
    prices = [F.col(f"p{i}") for i in range(1, len(weights) + 1)]
    return windows.select(F.xxhash64(*key).alias("forecast_id"), *key, "price", "volume",
                          (F.col("ts") + F.make_dt_interval(F.lit(horizon_days))).alias("prediction_time"),
                          models.fixed_weight_forecast(prices, weights).alias("predicted_price"))
