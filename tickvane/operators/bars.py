"""Hourly bars from trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.functions.keys import exact_sum, time_id_key
from tickvane.functions.timeparse import utc_day
from tickvane.operators.common import distinct_trades

EVERY = "1 hour"
OFFSET = "4 minutes"


def bar_end(ts: Column | str, every: str = EVERY, offset: str = OFFSET) -> Column:
    """End of the half-open window ``[hh:04, hh+1:04)`` holding ``ts``."""
    return F.window(ts, every, every, offset).end


def trade_bars(trades: DataFrame, every: str = EVERY, offset: str = OFFSET,
               tie: str | tuple[str, ...] = "trade_id", dedupe: bool = True) -> DataFrame:
    """Per symbol, window and UTC trade date: last price and total volume.

    ``ts`` is the window end; a window spanning midnight yields two rows with
    the same ``ts`` and different ``trade_date``. The last price is the price
    of the trade with the greatest ``(ts, tie)``. Trades with NULL price or
    volume are ignored; repeated trades count once.

    Plan: a hash aggregate by trade (map-side partial distinct), then a hash
    aggregate by bar with partial aggregation, so only per-bar partials cross
    the second shuffle. With one tie column the ordering key is a fixed-width
    decimal so that ``max_by`` stays on the hash aggregate; several tie columns
    order by a struct.
    """
    t = trades.filter(F.col("price").isNotNull() & F.col("volume").isNotNull())
    key = time_id_key("ts", tie) if isinstance(tie, str) else F.struct("ts", *tie)
    if dedupe:
        t = distinct_trades(t)
    return (
        t.groupBy("symbol", bar_end("ts", every, offset).alias("ts"), utc_day("ts").alias("trade_date"))
        .agg(F.max_by("price", key).alias("price"), exact_sum("volume").alias("volume"))
        .select("symbol", "ts", "trade_date", "price", "volume")
    )


def frame_trade_bars(trades: DataFrame, every: str = EVERY, offset: str = OFFSET) -> DataFrame:
    """Bars from frame-keyed trades (frame_id, pos), last price by (ts, frame_id, pos).

    All trades of a frame share its receive time, so the frame's own last
    trade is the one with the largest position. Two hash aggregates: per frame
    within a bar (last price by position, exact volume partial), then per bar
    by the fixed-width key (ts, frame_id).
    """
    t = trades.filter(F.col("price").isNotNull() & F.col("volume").isNotNull())
    per_frame = (t.groupBy("symbol", bar_end("ts", every, offset).alias("bar"), utc_day("ts").alias("trade_date"),
                           "frame_id")
                 .agg(F.max("ts").alias("ts"), F.max_by("price", "pos").alias("price"),
                      exact_sum("volume").alias("v")))
    return (per_frame.groupBy("symbol", "bar", "trade_date")
            .agg(F.max_by("price", time_id_key("ts", "frame_id")).alias("price"),
                 exact_sum("v").alias("volume"))
            .select("symbol", F.col("bar").alias("ts"), "trade_date", "price", "volume"))
