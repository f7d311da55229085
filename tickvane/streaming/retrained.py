"""A forecasting service that retrains while it runs.

Training is due at fixed publication times. The first micro-batch that reaches such a
time trains on all bars published before it and records a new model version. Every bar
is then scored with the version that was served when the bar was published, so results
depend neither on how bars fall into micro-batches nor on when a batch is run again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvane.sources.model_store import load_model
from tickvane.sources.stores import read_or_empty
from tickvane.streaming.common import write_batch
from tickvane.streaming.forecasts import fixed_weight_forecasts, model_forecasts

VERSIONS = "run INT, valid_from TIMESTAMP, path STRING, rmse DOUBLE, served BOOLEAN"
FORECASTS = ("msg_offset BIGINT, symbol STRING, ts TIMESTAMP, trade_date DATE, price DOUBLE, volume DOUBLE, "
             "prediction_time TIMESTAMP, predicted_price DOUBLE, run INT, run_rmse DOUBLE")


@dataclass(frozen=True)
class Version:
    """A training run: its number from 1, the time it may serve from, where its model is and its test error."""

    run: int
    valid_from: datetime
    path: str | None
    rmse: float | None
    served: bool


def read_versions(spark: SparkSession, path: str) -> list[Version]:
    """All runs so far, oldest first (one row per training time)."""
    rows = read_or_empty(spark, path, VERSIONS).select(*Version.__dataclass_fields__).orderBy("run")
    return [Version(**r.asDict()) for r in rows.collect()]


def add_version(spark: SparkSession, path: str, run: int, valid_from: datetime, model: str | None, rmse: float | None) -> None:
    """Record a run. It is served if it has a test error below that of every earlier run."""
    earlier = [v.rmse for v in read_versions(spark, path) if v.run < run and v.rmse is not None]
    served = rmse is not None and all(rmse < e for e in earlier)
    row = spark.createDataFrame([(run, valid_from, model, rmse, served)], VERSIONS)
    row.coalesce(1).write.mode("overwrite").parquet(f"{path}/number={run}")  # a repeated training replaces itself


def score_by_version(windows: DataFrame, versions: list[Version]) -> DataFrame:
    """Forecasts from price windows, each by the version served at its ``published_at``.

    Before the first served version the fixed weights serve, as run 0 without an error.
    """
    served = [v for v in versions if v.served]
    starts = [None, *(v.valid_from for v in served), None]
    parts = []
    for version, start, stop in zip([None, *served], starts, starts[1:]):
        inside = F.lit(True) if start is None else F.col("published_at") >= F.lit(start)
        part = windows.filter(inside if stop is None else inside & (F.col("published_at") < F.lit(stop)))
        scored = (fixed_weight_forecasts(part) if version is None
                  else model_forecasts(part, *load_model(windows.sparkSession, version.path)))
        parts.append(scored.select("*", F.lit(version.run if version else 0).alias("run"),
                                   F.lit(version.rmse if version else None).cast("double").alias("run_rmse")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stream_retrained_forecasts(windows: DataFrame, read_bars: Callable[[], DataFrame], train_at: list[datetime],
                               train: Callable[[DataFrame, int], tuple[str | None, float | None]], versions: str,
                               forecasts: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score price windows as they arrive, training at each time of ``train_at`` once publication reaches it.

    ``read_bars`` gives the topic's bars so far as a table with ``published_at``;
    ``train`` gets those published before the training time and the run's number, and
    returns the saved model's path and its test error. Forecasts go into one folder a
    micro-batch. The windows' state lives in the checkpoint and knows nothing of models,
    so a promoted model takes over without disturbing it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        reached = batch.agg(F.unix_micros(F.max("published_at"))).first()[0]
        known = {v.run for v in read_versions(spark, versions)}
        for run, due in enumerate(sorted(train_at), 1):
            if run not in known and reached is not None and reached >= due.timestamp() * 1e6:
                path, rmse = train(read_bars().filter(F.col("published_at") < F.lit(due)), run)
                add_version(spark, versions, run, due, path, rmse)
        write_batch(score_by_version(batch, read_versions(spark, versions)), forecasts, batch_id)
        batch.unpersist()

    w = windows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()
