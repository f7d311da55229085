"""Range, symbol and keyword selection, and display projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvane.functions.timeparse import in_range, iso_text, parse_day_bounds, parse_minute_bounds
from tickvane.operators.common import distinct_articles


def filter_symbols(df: DataFrame, symbols: list[str]) -> DataFrame:
    """Rows of the chosen instruments, compared exactly."""
    return df.filter(F.col("symbol").isin(list(symbols)))


def filter_day_range(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Rows whose ``col`` falls on a day of [start, end] (``yyyy-MM-dd``), both end days whole."""
    lo, hi = parse_day_bounds(start, end)
    return df.filter(in_range(col, lo, hi))


def filter_minute_range(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Rows whose ``col`` falls in [start, end] (``yyyy-MM-ddTHH:mm``), the end minute whole."""
    lo, hi = parse_minute_bounds(start, end)
    return df.filter(in_range(col, lo, hi))


def mentions(keyword: str, *cols: str):
    """The lower-cased keyword is a substring of one of the lower-cased columns (NULL never matches)."""
    kw = keyword.lower()
    cond = None
    for c in cols:
        term = F.coalesce(F.lower(F.col(c)).contains(kw), F.lit(False))
        cond = term if cond is None else cond | term
    return cond


def select_articles(articles: DataFrame, keyword: str, start: str, end: str, lang: str = "en") -> DataFrame:
    """Distinct articles in a language and publication range that mention the keyword."""
    lo, hi = parse_day_bounds(start, end)
    hits = articles.filter(in_range("date_time", lo, hi) & (F.col("lang") == lang)
                           & mentions(keyword, "title", "description"))
    return distinct_articles(hits, "title", "date_time")


# Display placeholders for missing fields.
NO_DATE = "No date"
NO_DESCRIPTION = "No description"
NO_SENTIMENT = "No sentiment"
NO_SOURCE = "No source"
NO_TITLE = "No title"


def project_news(articles: DataFrame) -> DataFrame:
    """Id and five display fields of each distinct article, placeholders for NULLs."""
    a = distinct_articles(articles, "date_time", "description", "sentiment", "source", "title")
    return a.select(
        "news_id",
        F.coalesce(iso_text("date_time"), F.lit(NO_DATE)).alias("date_time"),
        F.coalesce("description", F.lit(NO_DESCRIPTION)).alias("description"),
        F.coalesce("sentiment", F.lit(NO_SENTIMENT)).alias("sentiment"),
        F.coalesce("source", F.lit(NO_SOURCE)).alias("source"),
        F.coalesce("title", F.lit(NO_TITLE)).alias("title"))
