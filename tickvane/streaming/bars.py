"""Hourly bars as a stream over trades, with a watermark that closes windows and bounds state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvane.functions.keys import exact_sum, time_id_key
from tickvane.functions.timeparse import utc_day
from tickvane.operators.bars import EVERY, OFFSET

DELAY = "10 minutes"


def stream_trade_bars(trades: DataFrame, delay: str = DELAY, every: str = EVERY, offset: str = OFFSET) -> DataFrame:
    """Streaming hourly bars (append mode): each bar is emitted once, after the watermark passes its end.

    Replayed trades are dropped by (trade_id, ts) within the watermark; trades
    older than the watermark may be dropped. State holds only open windows.
    """
    t = (trades.filter(F.col("price").isNotNull() & F.col("volume").isNotNull())
         .withWatermark("ts", delay)
         .dropDuplicates(["trade_id", "ts"]))
    w = F.window("ts", every, every, offset)
    return (t.groupBy("symbol", w.alias("w"), utc_day("ts").alias("trade_date"))
            .agg(F.max_by("price", time_id_key("ts", "trade_id")).alias("price"), exact_sum("volume").alias("volume"))
            .select("symbol", F.col("w.end").alias("ts"), "trade_date", "price", "volume"))
