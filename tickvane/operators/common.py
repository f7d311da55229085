"""Small shared helpers for building plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that is hinted for broadcast after a size check.
BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is left to the
    planner (and to adaptive execution, which measures shuffle sizes at run time).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def distinct_trades(trades: DataFrame) -> DataFrame:
    """One row per trade. Repeated trades are whole-row copies, so a row-level
    distinct keeps each ``trade_id`` once and plans as a hash aggregate."""
    return trades.select("trade_id", "ts", "symbol", "price", "volume").distinct()


def distinct_bars(forecasts: DataFrame) -> DataFrame:
    """One row per bar ``(symbol, ts, trade_date)``; a bar scored twice keeps its price and volume."""
    return forecasts.select("symbol", "ts", "trade_date", "price", "volume").distinct()


def distinct_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per ``forecast_id`` (repeated inserts are whole-row copies)."""
    return forecasts.distinct()


def distinct_articles(articles: DataFrame, *cols: str) -> DataFrame:
    """One row per ``news_id`` over the chosen columns (replayed rows are whole-row copies)."""
    keep = ["news_id", *[c for c in cols if c != "news_id"]]
    return articles.select(*keep).distinct()


def balanced_bounds(df: DataFrame, order: str, blocks: int) -> list[int]:
    """Values of an integer column that cut its rows into about equal blocks, however unevenly they lie."""
    if blocks < 2:
        return []
    cuts = [i / blocks for i in range(1, blocks)]
    return sorted(set(df.agg(F.percentile_approx(order, cuts, 20 * blocks)).first()[0] or []))


def block_number(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, by binary search; 0 for NULL."""
    if not bounds:
        return F.lit(0)
    known = F.array(*map(F.lit, bounds))
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0),
                       lambda at, step: F.when(F.get(known, at + step - 1) <= value, at + step).otherwise(at))
