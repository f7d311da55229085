"""Hourly bars that correct themselves.

A bar is published when it closes, and again with the next revision number when
trades that come later change its price or volume. Its state is dropped at a stated
age; later trades are ignored.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import astuple, dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickvane.functions.timeparse import parse_iso_instant, utc_day
from tickvane.operators.bars import bar_end
from tickvane.schemas import BAR_MESSAGE

CLOSE_MINUTES = 10
MAX_AGE_DAYS = 7
REVISION = "symbol STRING, end_us BIGINT, day INT, revision INT, price DOUBLE, volume DOUBLE"
# A symbol's bars of one day. Of each: its end, the trades seen, the latest of them, the exact volume in two parts, and
# what was published last (revision -1: nothing yet).
STATE = ("bars ARRAY<STRUCT<end_us: BIGINT, ids: ARRAY<BIGINT>, last_us: BIGINT, last_id: BIGINT, price: DOUBLE, volume: DOUBLE, "
         "volume_rest: DOUBLE, revision: INT, sent_price: DOUBLE, sent_volume: DOUBLE>>")

# The state function runs in Python workers: ship it by value so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Bar:
    """An hourly bar that may still change."""

    end_us: int
    ids: list[int] = field(default_factory=list)
    last_us: int = -1
    last_id: int = -1
    price: float = 0.0
    volume: float = 0.0
    volume_rest: float = 0.0
    revision: int = -1
    sent_price: float = 0.0
    sent_volume: float = 0.0

    def add(self, trades: pd.DataFrame) -> None:
        """Count trades that weren't seen before."""
        known = set(self.ids)
        new = {int(t.trade_id): t for t in trades.itertuples(index=False) if t.trade_id not in known}
        if new:
            self.ids = [*self.ids, *new]
            latest = max(new.values(), key=lambda t: (t.us, t.trade_id))
            if (latest.us, latest.trade_id) > (self.last_us, self.last_id):
                self.last_us, self.last_id, self.price = int(latest.us), int(latest.trade_id), float(latest.price)
            parts = [self.volume, self.volume_rest, *(t.volume for t in new.values())]
            self.volume = math.fsum(parts)
            self.volume_rest = math.fsum([*parts, -self.volume]) if math.isfinite(self.volume) else 0.0

    def publish(self) -> bool:
        """Whether there is something new to publish, which then counts as published."""
        if self.revision >= 0 and (self.sent_price, self.sent_volume) == (self.price, self.volume):
            return False
        self.revision, self.sent_price, self.sent_volume = self.revision + 1, self.price, self.volume
        return True


def _revise(close_us: int, age_us: int):
    """The state function of a symbol's bars of one day. Spark's watermark trails the newest trade by ``age_us``."""

    def revise(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        watermark = state.getCurrentWatermarkMs() * 1000
        bars = {b[0]: Bar(*b) for b in state.get[0]} if state.exists else {}
        if not state.hasTimedOut:
            for rows in pdfs:
                for end_us, trades in rows.groupby("end_us"):
                    bars.setdefault(int(end_us), Bar(int(end_us))).add(trades)
        closes = close_us - age_us  # after a bar's end, in the watermark's time
        out = [(key[0], b.end_us, int(key[1]), b.revision, b.price, b.volume) for b in bars.values()
               if watermark >= b.end_us + closes and b.publish()]
        bars = {end: b for end, b in bars.items() if watermark < end}  # older bars are final
        if bars:
            state.update(([astuple(b) for b in bars.values()],))
            due = min(b.end_us + (closes if b.revision < 0 else 0) for b in bars.values())
            state.setTimeoutTimestamp(max(watermark, due) // 1000 + 1)
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=["symbol", "end_us", "day", "revision", "price", "volume"])

    return revise


def stream_bar_revisions(trades: DataFrame, close_minutes: int = CLOSE_MINUTES, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Every published bar of a trade stream, with its ``revision`` from 0.

    A bar closes when a trade at least ``close_minutes`` after its end was read. Trades
    read in one micro-batch share a revision. Repeated trades change nothing, for which
    a bar keeps its trades' ids until it is ``max_age_days`` old.
    """
    t = (trades.filter("price IS NOT NULL AND volume IS NOT NULL").withWatermark("ts", f"{max_age_days} days")
         .select("ts", "symbol", F.unix_micros(bar_end("ts")).alias("end_us"), F.unix_date(utc_day("ts")).alias("day"),
                 "trade_id", F.unix_micros("ts").alias("us"), "price", "volume"))
    found = t.groupBy("symbol", "day").applyInPandasWithState(
        _revise(close_minutes * 60_000_000, max_age_days * 86_400_000_000), outputStructType=REVISION, stateStructType=STATE,
        outputMode="append", timeoutConf=GroupStateTimeout.EventTimeTimeout)
    return found.select("symbol", F.timestamp_micros("end_us").alias("ts"), F.date_from_unix_date("day").alias("trade_date"),
                        "revision", "price", "volume")


def revision_json(bars: DataFrame) -> Column:
    """One topic message a revision: a bar message with its revision number."""
    return F.to_json(F.struct("symbol", "price", "volume", F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("@timestamp"),
                              F.date_format("trade_date", "yyyy-MM-dd").alias("trade_date"), "revision"))


def last_revisions(messages: DataFrame) -> DataFrame:
    """The newest revision of every bar, from topic messages (``value``)."""
    m = messages.select(F.from_json("value", BAR_MESSAGE).alias("b"), F.get_json_object("value", "$.revision").cast("int").alias("revision"))
    bars = m.select("b.symbol", parse_iso_instant(F.col("b.`@timestamp`")).alias("ts"), F.to_date("b.trade_date").alias("trade_date"),
                    "revision", "b.price", "b.volume")
    newest = F.max_by(F.struct("revision", "price", "volume"), "revision").alias("r")
    return bars.groupBy("symbol", "ts", "trade_date").agg(newest).select("symbol", "ts", "trade_date", "r.*")
