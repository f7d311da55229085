"""Ordered article listings, paging and top-k reports.

Every listing is a total order followed by a limit, which Spark runs as a
top-k (each task keeps its own best rows) instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvane.functions.keys import exact_sum
from tickvane.functions.timeparse import in_range, iso_text, parse_day_bounds, parse_minute_bounds, utc_day
from tickvane.operators.common import distinct_articles, distinct_trades
from tickvane.operators.filters import NO_DESCRIPTION, NO_SENTIMENT, NO_SOURCE, NO_TITLE, mentions

LISTING_LIMIT = 1000
SPAN_LIMIT = 10000


def _numbered(top: DataFrame, order, first: int = 1) -> DataFrame:
    return top.withColumn("pos", (F.row_number().over(Window.orderBy(*order)) + F.lit(first - 1)).cast("int"))


def top_articles(articles: DataFrame, order, sort_cols: list[str], cols: list[str], k: int) -> DataFrame:
    """The first ``k`` distinct articles by ``order``, with ``cols``.

    Only the id and the sort columns are deduplicated and ranked (a top-k);
    the full rows, text included, are then fetched for those ``k`` ids by a
    broadcast join, whose size is bounded by ``k``. Article text never crosses
    a shuffle.
    """
    keys = articles.select("news_id", *sort_cols).distinct().orderBy(*order).limit(k).select("news_id")
    rows = articles.join(F.broadcast(keys), "news_id", "left_semi")
    return distinct_articles(rows, *[c for c in cols if c != "news_id"])


def news_listing(articles: DataFrame, start: str, end: str, limit: int = LISTING_LIMIT) -> DataFrame:
    """Up to ``limit`` articles of a day range by (date_time, news_id), with display defaults."""
    lo, hi = parse_day_bounds(start, end)
    order = [F.col("date_time").asc(), F.col("news_id").asc()]
    a = top_articles(articles.filter(in_range("date_time", lo, hi)), order, ["date_time"],
                     ["date_time", "title", "description", "source", "sentiment"], limit)
    top = _numbered(a, order)
    return top.select(
        "pos", "news_id", iso_text("date_time").alias("date_time"),
        F.coalesce("title", F.lit(NO_TITLE)).alias("title"),
        F.coalesce("description", F.lit(NO_DESCRIPTION)).alias("description"),
        F.coalesce("source", F.lit(NO_SOURCE)).alias("source"),
        F.coalesce("sentiment", F.lit(NO_SENTIMENT)).alias("sentiment"))


def span_limit(start: str, end: str, cap: int = SPAN_LIMIT) -> int:
    """One article per minute of the range (both end minutes included), at most ``cap``."""
    lo, hi = parse_minute_bounds(start, end)
    return min(int((hi - lo).total_seconds() // 60), cap)


def news_listing_by_span(articles: DataFrame, start: str, end: str, cap: int = SPAN_LIMIT) -> DataFrame:
    """Articles retrieved in a minute range, at most one per minute of the range and at most ``cap``."""
    lo, hi = parse_minute_bounds(start, end)
    order = [F.col("retrieved_at").asc(), F.col("news_id").asc()]
    a = top_articles(articles.filter(in_range("retrieved_at", lo, hi)), order, ["retrieved_at"],
                     ["retrieved_at", "title", "sentiment"], span_limit(start, end, cap))
    top = _numbered(a, order)
    return top.select("pos", "news_id", "retrieved_at", "title", "sentiment")


def news_page(articles: DataFrame, search: str, page: int = 1, size: int = 10) -> DataFrame:
    """One page of the articles whose title or description contains ``search`` (case-insensitive),
    newest first (NULL times last), then by id."""
    order = [F.col("date_time").desc_nulls_last(), F.col("news_id").asc()]
    first = (page - 1) * size
    top = top_articles(articles.filter(mentions(search, "title", "description")), order, ["date_time"],
                       ["date_time", "title", "source", "sentiment"], first + size)
    numbered = _numbered(top, order)
    return (numbered.filter(F.col("pos") > first)
            .select("pos", "news_id", "date_time", "title", "source", "sentiment"))


def top_symbols_by_volume(trades: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` symbols with the largest traded volume (ties by symbol)."""
    t = distinct_trades(trades).filter(F.col("volume").isNotNull())
    daily = t.groupBy(utc_day("ts").alias("day"), "symbol").agg(exact_sum("volume").alias("volume"))
    w = Window.partitionBy("day").orderBy(F.col("volume").desc(), F.col("symbol").asc())
    return (daily.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int").alias("rank"), "symbol", "volume"))
