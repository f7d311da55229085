"""The market dashboard: per symbol and day, price, volume, forecast and news sentiment.

Plan shape: one pruned, filtered scan per input; per-(symbol, day) partial and
final aggregates; joins of day-sized results. Raw rows never cross a join.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvane.functions.keys import bar_key, exact_sum, time_id_key
from tickvane.functions.sentiment import sentiment_ratio
from tickvane.functions.timeparse import in_range, parse_day_bounds, utc_day
from tickvane.operators.common import broadcast_if_small, distinct_articles, distinct_bars
from tickvane.operators.news import TRACKED_SYMBOL, sentiment_day_counts
from tickvane.operators.prices import daily_close, forecast_by_target_day

# Longest day range whose per-day news counts are broadcast to every symbol's rows.
BROADCAST_DAYS = 100_000


def market_dashboard(forecasts: DataFrame, articles: DataFrame, start: str, end: str) -> DataFrame:
    """One row per symbol and day of [start, end] with an actual, a forecast or news.

    close/volume: the day's latest bar and total bar volume (bars by ``ts``);
    forecast: the earliest-scored forecast targeting that day; pos/neg/neu:
    the day's article counts (news has no symbol, so they repeat per symbol);
    ratio: the signed sentiment ratio.
    """
    lo, hi = parse_day_bounds(start, end)
    actual = daily_close(forecasts, start, end).select("symbol", "day", "close", "volume")
    forecast = forecast_by_target_day(forecasts, lo, hi)
    news = sentiment_day_counts(
        distinct_articles(articles.filter(in_range("date_time", lo, hi)), "date_time", "sentiment"))
    # The news side has at most one row per day of the range: a bound known before running.
    n_days = (hi - lo).days
    if n_days <= BROADCAST_DAYS:
        news = F.broadcast(news)
    # Symbols with a bar or a forecast target in range: one filtered scan.
    symbols = (forecasts.filter(in_range("ts", lo, hi) | in_range("prediction_time", lo, hi))
               .select("symbol").distinct())
    # Every (symbol, day) of the range is a candidate; the output has at most that many rows.
    days = F.explode(F.sequence(F.lit(lo.date()), F.lit((hi - timedelta(days=1)).date())))
    axis = symbols.select("symbol", days.alias("day"))
    j = (axis.join(actual, ["symbol", "day"], "left")
         .join(forecast, ["symbol", "day"], "left")
         .join(news, "day", "left")
         .filter(F.col("close").isNotNull() | F.col("forecast").isNotNull() | F.col("pos").isNotNull()))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("pos", "neg", "neu")]
    return (j.select("symbol", "day", "close", "volume", "forecast", *counts)
            .withColumn("ratio", sentiment_ratio("pos", "neg", "neu")))


def whole_dashboard(bars: DataFrame, forecasts: DataFrame, news: DataFrame) -> DataFrame:
    """One row per symbol with bars and day on which it has a bar or a forecast's target, or on which any article appeared.

    ``close`` and ``volume`` are the day's last price and total; ``forecast`` is the earliest
    made of those that target the day; ``news``, ``pos``, ``neg`` and ``neu`` count its articles
    and their labels. All days that occur are listed.
    """
    actual = bars.groupBy("symbol", utc_day("ts").alias("day")).agg(F.max_by("price", bar_key()).alias("close"),
                                                                   exact_sum("volume").alias("volume"))
    target = forecasts.groupBy("symbol", utc_day("prediction_time").alias("day")).agg(F.min_by("predicted_price", bar_key()).alias("forecast"))
    labels = [F.count_if(F.col("sentiment") == label).alias(name) for name, label in (("pos", "Positive"), ("neg", "Negative"), ("neu", "Neutral"))]
    daily = broadcast_if_small(news.groupBy(utc_day("date_time").alias("day")).agg(F.count("*").alias("news"), *labels))
    axis = (bars.select("symbol").distinct().crossJoin(daily.select("day"))  # symbols by days: as many rows as the dashboard has
            .union(actual.select("symbol", "day")).union(target.select("symbol", "day")).distinct())
    joined = axis.join(actual, ["symbol", "day"], "left").join(target, ["symbol", "day"], "left").join(daily, "day", "left")
    return (joined.select("symbol", "day", "close", "volume", "forecast", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("news", "pos", "neg", "neu")])
            .withColumn("ratio", sentiment_ratio("pos", "neg", "neu")))


def headline_metrics(forecasts: DataFrame, articles: DataFrame, start: str, end: str) -> DataFrame:
    """Per symbol with a bar in range: article count, volume (exact, 4 places), last price, last forecast.

    Volumes count to ten places; their sum is rounded as a decimal.
    """
    lo, hi = parse_day_bounds(start, end)
    in_ts = forecasts.filter(in_range("ts", lo, hi))
    vol = (distinct_bars(in_ts).groupBy("symbol")
           .agg(F.sum(F.col("volume").try_cast("decimal(38,10)")).alias("v")))
    # Rows of one bar share its price, so the latest bar by (ts, trade_date) gives the last price.
    last = in_ts.groupBy("symbol").agg(F.max_by("price", bar_key()).alias("last_price"))
    target = (forecasts.filter(in_range("prediction_time", lo, hi)).groupBy("symbol")
              .agg(F.max_by("predicted_price", time_id_key("prediction_time", "forecast_id")).alias("last_forecast")))
    news = (articles.filter(in_range("date_time", lo, hi)).agg(F.count_distinct("news_id").alias("news")))
    return (vol.join(last, "symbol").join(target, "symbol", "left")
            .select("symbol", news.scalar().alias("news"),
                    F.round(F.col("v"), 4).cast("decimal(38,4)").alias("volume"),
                    "last_price", "last_forecast"))


def align_actual_forecast(forecasts: DataFrame, symbol: str = TRACKED_SYMBOL) -> DataFrame:
    """A symbol's daily close and its forecasts on one date axis (forecasts on their target day)."""
    fc = forecasts.filter(F.col("symbol") == symbol)
    actual = daily_close(fc).select("day", "close")
    forecast = forecast_by_target_day(fc).select("day", "forecast")
    return actual.join(forecast, "day", "full_outer").select("day", "close", "forecast")

