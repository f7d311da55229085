"""Per-symbol time-series preparation: continuity, streaks, splits, scaling and windows.

Windows here are partitioned by symbol and run over daily closes or hourly
bars, never over raw trades: a symbol's series holds one row per day (or per
hour), so the largest window partition stays small even for a hot symbol.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvane.functions.keys import time_id_key
from tickvane.functions.timeparse import in_range, utc_day, wall_clock

WINDOW = 7
TRAIN_SHARE = 0.75
MIN_STREAK_DAYS = 90


def _by_symbol(*order: str | Column):
    return Window.partitionBy("symbol").orderBy(*order)


def history_day(date_text: Column | str) -> Column:
    """Wall-clock date of a history date text: its first ten characters as ``yyyy-MM-dd``."""
    c = F.col(date_text) if isinstance(date_text, str) else date_text
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def read_history(history: DataFrame) -> DataFrame:
    """History rows as (symbol, ts, close): wall-clock time, UTC offset dropped and never applied."""
    return history.select("symbol", wall_clock("date").alias("ts"), "close")


def calendar_parts(history: DataFrame) -> DataFrame:
    """Date, year, month, day of month and a zero-padded day key per distinct (symbol, date text)."""
    d = (history.select("symbol", "date").distinct()
         .withColumn("day", history_day("date")).filter(F.col("day").isNotNull()))
    return d.select("symbol", "date", "day", F.year("day").alias("year"), F.month("day").alias("month"),
                    F.dayofmonth("day").alias("dom"), F.date_format("day", "yyyy-MM-dd").alias("day_key"))


def history_days(history: DataFrame) -> DataFrame:
    """One row per symbol and parseable wall-clock day."""
    return (history.select("symbol", history_day("date").alias("day"))
            .filter(F.col("day").isNotNull()).distinct())


def day_gaps(days: DataFrame) -> DataFrame:
    """Days since the symbol's previous day; NULL for its first."""
    return days.withColumn("gap", F.datediff("day", F.lag("day").over(_by_symbol("day"))))


def streak_ids(days: DataFrame) -> DataFrame:
    """Gaps and islands: a streak id from 0 that rises at every day whose gap is not 1."""
    g = day_gaps(days)
    start = F.when(F.col("gap") == 1, F.lit(0)).otherwise(F.lit(1))
    run = _by_symbol("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.withColumn("streak", (F.sum(start).over(run) - 1).cast("int")).drop("gap")


def streak_lengths(streaks: DataFrame) -> DataFrame:
    """First day, last day and number of days of every streak."""
    return (streaks.groupBy("symbol", "streak")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days")))


def daily_closes(history: DataFrame) -> DataFrame:
    """One close per symbol and wall-clock day: the row with the latest time of day, ties by larger close.

    NULL closes are dropped first.
    """
    rows = (history.filter(F.col("close").isNotNull())
            .select("symbol", history_day("date").alias("day"), wall_clock("date").alias("ts"), "close")
            .filter(F.col("day").isNotNull()))
    return (rows.groupBy("symbol", "day")
            .agg(F.max_by("close", F.struct(F.coalesce("ts", F.col("day").cast("timestamp")), "close")).alias("close")))


def keep_long_streaks(history: DataFrame, min_days: int = MIN_STREAK_DAYS) -> DataFrame:
    """Continuity gate: the daily closes of streaks of at least ``min_days`` consecutive days.

    A semi-join of the days against the qualifying streaks; empty when none qualifies.
    """
    streaks = streak_ids(history_days(history))
    long_runs = streak_lengths(streaks).filter(F.col("days") >= min_days).select("symbol", "streak")
    kept = streaks.join(long_runs, ["symbol", "streak"], "left_semi")
    return kept.join(daily_closes(history), ["symbol", "day"]).select("symbol", "day", "streak", "close")


def chronological_split(daily: DataFrame, train: float = TRAIN_SHARE) -> DataFrame:
    """Train when the day's percent rank within its symbol is at most ``train``, else test;
    ``seq`` numbers the rows of each (symbol, split) in day order."""
    r = F.percent_rank().over(_by_symbol("day"))
    s = daily.withColumn("split", F.when(r <= F.lit(train), F.lit("train")).otherwise(F.lit("test")))
    seq = F.row_number().over(Window.partitionBy("symbol", "split").orderBy("day"))
    return s.withColumn("seq", seq.cast("int"))


def fit_minmax(split: DataFrame, value: str = "close") -> DataFrame:
    """Per-symbol min and max of the train rows (one small row per symbol)."""
    return (split.filter(F.col("split") == "train").groupBy("symbol")
            .agg(F.min(value).alias("lo"), F.max(value).alias("hi")))


def minmax_scale(df: DataFrame, stats: DataFrame, value: str = "close", out: str = "x") -> DataFrame:
    """``(v - lo) / (hi - lo)`` with per-symbol statistics, unclipped; 0 when hi = lo."""
    j = df.join(stats, "symbol")
    span = F.col("hi") - F.col("lo")
    return j.withColumn(out, F.when(span == 0, F.lit(0.0)).otherwise((F.col(value) - F.col("lo")) / span))


def minmax_inverse(x: Column | str, lo: Column | str = "lo", hi: Column | str = "hi") -> Column:
    """Scaled value back to price units: ``x * (hi - lo) + lo``."""
    cx = F.col(x) if isinstance(x, str) else x
    clo = F.col(lo) if isinstance(lo, str) else lo
    chi = F.col(hi) if isinstance(hi, str) else hi
    return cx * (chi - clo) + clo


def supervised_windows(scaled: DataFrame, size: int = WINDOW, value: str = "x",
                       by: tuple[str, ...] = ("symbol", "split")) -> DataFrame:
    """Features f1..f<size> = the previous ``size`` values (oldest first), label = the current value.

    Built within ``by`` (symbol and split; add ``streak`` so that a window never
    spans two runs), so a window never crosses from train to test.
    """
    w = Window.partitionBy(*by).orderBy("day")
    cols = [F.lag(value, size - i).over(w).alias(f"f{i + 1}") for i in range(size)]
    out = scaled.select("*", *cols, F.row_number().over(w).alias("_n"))
    return out.filter(F.col("_n") > size).drop("_n").withColumn("label", F.col(value))


def trailing_windows(bars: DataFrame, size: int = WINDOW, keep: tuple[str, ...] = ()) -> DataFrame:
    """For each bar with at least ``size - 1`` earlier bars: its own and the previous prices, oldest first
    (plus any ``keep`` columns of the bar)."""
    w = _by_symbol("ts", "trade_date")
    cols = [F.lag("price", size - 1 - i).over(w).alias(f"p{i + 1}") for i in range(size)]
    out = bars.select("symbol", "ts", "trade_date", *keep, *cols, F.row_number().over(w).alias("_n"))
    return out.filter(F.col("_n") >= size).drop("_n")


def seed_prices(forecasts: DataFrame, symbol: str, as_of: date, days: int = 8, hour: int = 23) -> DataFrame:
    """For each of the ``days`` days before ``as_of``: the symbol's first row in hour ``hour``, oldest first."""
    start = datetime.combine(as_of - timedelta(days=days), datetime.min.time(), tzinfo=timezone.utc)
    stop = datetime.combine(as_of, datetime.min.time(), tzinfo=timezone.utc)
    rows = forecasts.filter((F.col("symbol") == symbol) & in_range("ts", start, stop) & (F.hour("ts") == hour))
    per_day = (rows.groupBy(utc_day("ts").alias("day"))
               .agg(F.min("ts").alias("ts"), F.min_by("price", time_id_key("ts", "forecast_id")).alias("price")))
    return per_day.select(F.row_number().over(Window.orderBy("day")).cast("int").alias("seq"), "day", "ts", "price")


def seed_prices_all(forecasts: DataFrame, as_of: date, days: int = 8, hour: int = 23) -> DataFrame:
    """For every symbol and each of the ``days`` days before ``as_of``: its first row in hour ``hour``."""
    start = datetime.combine(as_of - timedelta(days=days), datetime.min.time(), tzinfo=timezone.utc)
    stop = datetime.combine(as_of, datetime.min.time(), tzinfo=timezone.utc)
    rows = forecasts.filter(in_range("ts", start, stop) & (F.hour("ts") == hour))
    return (rows.groupBy("symbol", utc_day("ts").alias("day"))
            .agg(F.min("ts").alias("ts"), F.min_by("price", time_id_key("ts", "forecast_id")).alias("price")))


def warm_start(seeds: DataFrame, live: DataFrame) -> DataFrame:
    """Seed prices ahead of live bars; ``seq`` numbers seeds by ts, then live bars by (ts, msg_offset)."""
    s = seeds.select("ts", "price", F.lit(True).alias("is_seed"), F.lit(None).cast("bigint").alias("msg_offset"))
    v = live.select("ts", "price", F.lit(False).alias("is_seed"), "msg_offset")
    order = Window.orderBy(F.col("is_seed").desc(), "ts", "msg_offset")
    return s.unionByName(v).select(F.row_number().over(order).cast("int").alias("seq"), "ts", "price", "is_seed")
