"""The per-symbol daily snapshot kept current as forecasts stream in (update mode)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvane.functions.timeparse import utc_day
from tickvane.sources.stores import SNAPSHOT_SCHEMA, merge_snapshot, read_or_empty

REFRESH = "5 minutes"


def snapshot_updates(forecasts: DataFrame) -> DataFrame:
    """Streaming aggregation per symbol and UTC day: the latest row by (ts, trade_date, forecast_id)
    and the set of the day's distinct bars (at most about 25 per day), whose volume is summed exactly."""
    agg = forecasts.groupBy("symbol", utc_day("ts").alias("day")).agg(
        F.max_by(F.struct("ts", "price", "predicted_price", "prediction_time"),
                 F.struct("ts", "trade_date", "forecast_id")).alias("last"),
        F.collect_set(F.struct("ts", "trade_date", "volume")).alias("bars"))
    # The bars are summed in one fixed order, so the sum does not depend on how they arrived.
    volume = F.aggregate(F.array_sort("bars"), F.lit(0.0), lambda total, b: total + F.coalesce(b["volume"], F.lit(0.0)))
    return agg.select("symbol", "day", F.col("last.ts").alias("last_ts"), F.col("last.price").alias("close"),
                      F.col("last.predicted_price").alias("predicted_price"),
                      F.col("last.prediction_time").alias("prediction_time"), volume.alias("volume"))


def stream_daily_snapshot(forecasts: DataFrame, out: str, checkpoint: str, refresh: str = REFRESH,
                          available_now: bool = False) -> StreamingQuery:
    """Run the snapshot in update mode; every trigger merges its updated rows into the table ``out``.

    The table holds one row per symbol and day, partitioned by day; a batch reads
    and rewrites only the days it updates.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_snapshot(batch.sparkSession, batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), out)

    w = (snapshot_updates(forecasts).writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=refresh)
    return w.start()


def read_snapshot(spark, out: str) -> DataFrame:
    """The current snapshot, one row per symbol and day."""
    return read_or_empty(spark, out, SNAPSHOT_SCHEMA).select(
        "symbol", "day", "last_ts", "close", "predicted_price", "prediction_time", "volume")
