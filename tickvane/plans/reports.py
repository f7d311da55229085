"""The three range-query API responses as named result sets.

Each variant scans each input once with the range filter (pushed to the Parquet
scan), derives its parts from those filtered frames, and can be returned as a
dict of DataFrames or as one long-form frame of (part, pos, record JSON).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvane.functions.keys import exact_sum
from tickvane.functions.timeparse import in_range, parse_day_bounds, parse_minute_bounds
from tickvane.operators import listings, news, prices
from tickvane.operators.common import distinct_bars


def report_v1(forecasts: DataFrame, articles: DataFrame, start: str, end: str) -> dict[str, DataFrame]:
    """Minute range: label counts and total of articles retrieved in range, the per-minute listing,
    the ten latest forecast rows and the range's total volume on each of them."""
    lo, hi = parse_minute_bounds(start, end)
    arts = articles.filter(in_range("retrieved_at", lo, hi))
    fc = forecasts.filter(in_range("ts", lo, hi))
    total = distinct_bars(fc).agg(F.coalesce(exact_sum("volume"), F.lit(0.0)).alias("total_volume"))
    return {
        "sentiments": news.ranked_label_counts(arts),
        "total_news": arts.agg(F.count_distinct("news_id").alias("total_news")),
        "news": listings.news_listing_by_span(articles, start, end),
        "latest": prices.attach_total_volume(prices.latest_prices(forecasts, start, end), total),
    }


def report_v2(forecasts: DataFrame, articles: DataFrame, start: str, end: str) -> dict[str, DataFrame]:
    """Day range: daily close series, daily forecast series, label counts, total and listing."""
    parse_day_bounds(start, end)
    return {
        "latest_financial_real": prices.daily_close(forecasts, start, end),
        "latest_financial_prediction": prices.daily_forecast(forecasts, start, end),
        "sentiments": news.sentiment_counts(articles, start, end),
        "total_news": news.total_news(articles, start, end),
        "news": listings.news_listing(articles, start, end),
    }


def report_v3(forecasts: DataFrame, articles: DataFrame, start: str, end: str) -> dict[str, DataFrame]:
    """Day range: one combined daily series (close, volume, forecast), label counts, total and listing."""
    parse_day_bounds(start, end)
    return {
        "financial": prices.daily_snapshot(forecasts, start, end),
        "sentiments": news.sentiment_counts(articles, start, end),
        "total_news": news.total_news(articles, start, end),
        "news": listings.news_listing(articles, start, end),
    }


def as_records(parts: dict[str, DataFrame]) -> DataFrame:
    """All parts as one frame: part name, 1-based position (where the part is ordered) and the row as JSON."""
    out = None
    for name, df in parts.items():
        pos = F.col("pos").cast("int") if "pos" in df.columns else F.lit(None).cast("int")
        rec = df.select(F.lit(name).alias("part"), pos.alias("pos"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))
        out = rec if out is None else out.unionByName(rec)
    return out
