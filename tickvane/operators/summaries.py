"""Totals for any range of days from small daily summaries.

A day's trades become one row a symbol, and its articles one row, with exact counts
and sums next to sketches of prices and titles that can be merged. Their size does
not grow with the day's rows, and a new day is added without reading others.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.functions.timeparse import utc_day
from tickvane.operators.common import distinct_trades

# Sketch sizes: ranks of prices are right to about 1%, numbers of titles to about 1%.
PRICE_SKETCH, TITLE_SKETCH = 400, 14
TRADE_DAYS = "day DATE, symbol STRING, n BIGINT, volume DECIMAL(38,10), volume_rest DECIMAL(38,30), prices BINARY"
TITLE_DAYS = "day DATE, titles BINARY"


def trade_days(trades: DataFrame) -> DataFrame:
    """Per UTC day and symbol: number and exact volume of the trades with a finite price and volume, and a price sketch."""
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in ("price", "volume")]
    t = distinct_trades(trades.filter(finite[0] & finite[1]))
    coarse = F.col("volume").cast("decimal(38,10)")
    rest = (F.col("volume") - coarse.cast("double")).cast("decimal(38,30)")
    return t.groupBy(utc_day("ts").alias("day"), "symbol").agg(
        F.count("*").alias("n"), F.sum(coarse).cast("decimal(38,10)").alias("volume"), F.sum(rest).cast("decimal(38,30)").alias("volume_rest"),
        F.kll_sketch_agg_double("price", F.lit(PRICE_SKETCH)).alias("prices"))


def title_days(articles: DataFrame) -> DataFrame:
    """Per UTC day of publication, a sketch of the distinct titles."""
    return (articles.filter("date_time IS NOT NULL").groupBy(utc_day("date_time").alias("day"))
            .agg(F.hll_sketch_agg("title", F.lit(TITLE_SKETCH)).alias("titles")))


def store_days(spark: SparkSession, trades: DataFrame, articles: DataFrame, path: str, first: date | None = None,
               last: date | None = None) -> None:
    """Summarise the days from ``first`` to ``last`` and put them in place of what is stored for them.

    Only rows of these days are read; other days' summaries aren't touched.
    """
    for name, rows, time, summarise in (("trades", trades, "ts", trade_days), ("titles", articles, "date_time", title_days)):
        if first is not None:
            rows = rows.filter(F.col(time) >= F.lit(first).cast("timestamp"))
        if last is not None:
            rows = rows.filter(F.col(time) < F.date_add(F.lit(last), 1).cast("timestamp"))
        (summarise(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
         .parquet(f"{path}/{name}"))


def range_totals(spark: SparkSession, path: str, spans: dict[str, tuple[date, date]]) -> DataFrame:
    """Per named range of days (end days included) and symbol, from the stored summaries alone.

    ``n`` and ``volume`` are exact. ``p50`` and ``p95`` of prices and the number of distinct
    ``titles``, which is the same for every symbol, are close.
    """
    ranges = F.broadcast(spark.createDataFrame([(s, *days) for s, days in spans.items()], "span string, first date, last date"))

    def stored(name: str, schema: str) -> DataFrame:
        days = spark.read.schema(schema).parquet(f"{path}/{name}")
        bounds = [d for days_ in spans.values() for d in days_]
        return days.filter(F.col("day").between(min(bounds), max(bounds))).join(ranges, F.col("day").between(F.col("first"), F.col("last")))

    totals = stored("trades", TRADE_DAYS).groupBy("span", "symbol").agg(
        F.sum("n").alias("n"), (F.sum("volume").cast("double") + F.sum("volume_rest").cast("double")).alias("volume"),
        F.kll_merge_agg_double("prices").alias("prices"))
    titles = stored("titles", TITLE_DAYS).groupBy("span").agg(F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("titles"))
    price = [F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p95", 0.95))]
    return totals.join(F.broadcast(titles), "span", "left").select(
        "span", "symbol", "n", "volume", *price, F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"))
