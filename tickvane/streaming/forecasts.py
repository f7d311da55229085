"""Scoring bars as they arrive: per-symbol state of the last seven prices, then the forecast stores."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickvane.functions.timeparse import utc_day
from tickvane.sources import stores
from tickvane.sources.json_messages import archive_json
from tickvane.streaming.common import write_batch

# Fixed forecast weights over the last seven prices, oldest first (sum 64).
WEIGHTS = [1, 1, 2, 4, 8, 16, 32]
WINDOW = len(WEIGHTS)

WINDOW_SCHEMA = "msg_offset BIGINT, symbol STRING, ts TIMESTAMP, trade_date DATE, price DOUBLE, volume DOUBLE, " + ", ".join(
    f"p{i} DOUBLE" for i in range(1, WINDOW + 1))
# Last taken bar time (microseconds, in the same clock as the batch values) and up to seven prices.
STATE_SCHEMA = "last_us BIGINT, prices ARRAY<DOUBLE>"


# The state function runs in Python workers: ship it by value so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _window_function(seeds: dict, published: bool = False):
    """The state function; ``seeds`` maps a symbol to (last seed time in microseconds, seed prices oldest first)."""
    order = ["published_at", "msg_offset"] if published else ["msg_offset"]

    def windows(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """One symbol's bars of a micro-batch, in offset order, against its stored last ts and prices."""
        (symbol,) = key
        last_us, prices = (None, [])
        if state.exists:
            last_us, prices = state.get
            prices = list(prices)
        elif symbol in seeds:
            last_us, prices = seeds[symbol]
            prices = list(prices)[-WINDOW:]
        bars = pd.concat(list(pdfs), ignore_index=True).sort_values(order, kind="mergesort")
        rows = []
        for r in bars.itertuples(index=False):
            us = pd.Timestamp(r.ts).value // 1000
            if last_us is not None and us <= last_us:
                continue
            last_us = us
            prices = (prices + [float(r.price)])[-WINDOW:]
            if len(prices) == WINDOW:
                rows.append((r.msg_offset, symbol, r.ts, r.trade_date, r.price, r.volume, *prices,
                             *((r.published_at,) if published else ())))
        if last_us is not None:
            state.update((int(last_us), prices))
        if rows:
            yield pd.DataFrame(rows, columns=["msg_offset", "symbol", "ts", "trade_date", "price", "volume",
                                              *[f"p{i}" for i in range(1, WINDOW + 1)],
                                              *(["published_at"] if published else [])])

    return windows


def collect_seeds(seed_prices: DataFrame) -> dict:
    """Seed prices (symbol, ts, price) as a small dict for the state function: at most a week or so of
    daily prices per symbol, so the size is bounded by the number of symbols."""
    per = (seed_prices.groupBy("symbol")
           .agg(F.max(F.unix_micros("ts")).alias("last_us"),
                F.sort_array(F.collect_list(F.struct("ts", "price"))).alias("p"))
           .select("symbol", "last_us", F.col("p.price").alias("prices")))
    return {r.symbol: (int(r.last_us), [float(x) for x in r.prices]) for r in per.collect()}


def dated(bars: DataFrame) -> DataFrame:
    """Bars with the ``trade_date`` their trades belong to; where it is not given, the day of ``ts``."""
    return bars if "trade_date" in bars.columns else bars.withColumn("trade_date", utc_day("ts"))


def trailing_price_windows(bars: DataFrame, seeds: dict | None = None, published: bool = False) -> DataFrame:
    """Streaming per-symbol windows of the last seven taken prices (a bar not newer than the last taken is skipped).

    Bars of a micro-batch are taken by ``msg_offset``; with ``published`` by
    ``published_at`` first, which the windows then keep.

    State per symbol is one timestamp and at most seven prices, kept in the
    checkpoint. ``seeds`` (from :func:`collect_seeds`) starts a symbol's state
    from stored prices, so its first live bar can already be scored.
    """
    schema = WINDOW_SCHEMA + (", published_at TIMESTAMP" if published else "")
    return dated(bars).groupBy("symbol").applyInPandasWithState(
        _window_function(seeds or {}, published), outputStructType=schema, stateStructType=STATE_SCHEMA, outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout)


def fixed_weight_forecasts(windows: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Forecast rows from windows: the fixed weighted average, summed oldest first, target ts + horizon."""
    total = float(sum(WEIGHTS))
    acc = None
    for i, w in enumerate(WEIGHTS, start=1):
        term = F.col(f"p{i}") * F.lit(float(w))
        acc = term if acc is None else acc + term
    return dated(windows).select("msg_offset", "symbol", "ts", "trade_date", "price", "volume",
                          (F.col("ts") + F.make_dt_interval(F.lit(horizon_days))).alias("prediction_time"),
                          (acc / F.lit(total)).alias("predicted_price"))


def to_stores(forecasts: DataFrame, archive: str, serving: str, checkpoint: str,
              available_now: bool = True, score: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Write every forecast micro-batch to the archive (JSON lines) and merge it into the serving table.

    With ``score`` the stream carries price windows instead, and each batch is
    scored as it arrives, so a newly served model takes over with the next batch.

    The archive batch goes into its own batch-id folder and the serving merge is
    keyed, so a replayed batch leaves both unchanged.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (score(batch) if score else batch).persist()
        write_batch(rows.select(archive_json(rows).alias("value")), archive, batch_id, fmt="text")
        serving_rows = rows.select(
            F.col("msg_offset").alias("forecast_id"), "symbol", "ts", "trade_date", "price",
            "volume", "prediction_time", "predicted_price")
        stores.merge_serving(rows.sparkSession, serving_rows, serving)
        rows.unpersist()

    w = forecasts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def model_forecasts(windows: DataFrame, model, stats: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Forecast rows from price windows with a trained forecaster and its per-symbol scaling statistics.

    Prices are scaled with the saved (lo, hi) of their symbol, the model
    predicts the next scaled value, and the prediction is mapped back to price
    units. A symbol that training didn't know is scaled by its window's own range.
    Works on batch and streaming windows alike (a join with the static statistics,
    then a column transform).
    """
    from tickvane.operators.series import minmax_inverse

    from tickvane.operators.common import broadcast_if_small

    j = dated(windows).join(broadcast_if_small(stats.select("symbol", "lo", "hi")), "symbol", "left")
    prices = [f"p{i}" for i in range(1, WINDOW + 1)]
    j = j.withColumns({"lo": F.coalesce("lo", F.least(*prices)), "hi": F.coalesce("hi", F.greatest(*prices))})
    span = F.col("hi") - F.col("lo")
    feats = [F.when(span == 0, F.lit(0.0)).otherwise((F.col(f"p{i}") - F.col("lo")) / span).alias(f"f{i}")
             for i in range(1, WINDOW + 1)]
    scored = model.transform(j.select("*", *feats))
    return scored.select("msg_offset", "symbol", "ts", "trade_date", "price", "volume",
                         (F.col("ts") + F.make_dt_interval(F.lit(horizon_days))).alias("prediction_time"),
                         minmax_inverse("prediction").alias("predicted_price"))
