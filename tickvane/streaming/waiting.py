"""News that waits for its price move.

An article's label is adjusted by the tracked symbol's move from its publication day to
the next. Live, that next day's forecast doesn't exist yet. Articles and forecasts are
therefore read as two streams, and an article is held until both days have a forecast,
but not longer than a stated time. Watermarks on both streams decide when that time has
passed, so neither stream can get ahead of the other.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickvane.functions.sentiment import adjust_sentiment, move_probability
from tickvane.functions.timeparse import utc_day
from tickvane.operators.news import TRACKED_SYMBOL

MAX_WAIT_DAYS = 2
# A day's articles are held in so many groups.
BUCKETS = 8
DELAY = "1 minute"
RELEASED = "news_id BIGINT, released_us BIGINT, move DOUBLE, sentiment STRING"
# First forecast of the day and of the next (time, id, price), and the articles held.
STATE = ("first ARRAY<STRUCT<us: BIGINT, id: BIGINT, price: DOUBLE>>, "
         "held ARRAY<STRUCT<id: BIGINT, us: BIGINT, sentiment: STRING>>")

# The state function runs in Python workers: ship it by value so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _release(wait_us: int):
    """The state function of one publication day."""

    def release(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, held = [None, None], {}
        if state.exists:
            stored, waiting = state.get
            first = [tuple(f) if f is not None else None for f in stored]
            held = {a[0]: (a[1], a[2]) for a in waiting}
        if not state.hasTimedOut:
            for rows in pdfs:
                for r in rows.itertuples(index=False):
                    sentiment = r.sentiment if isinstance(r.sentiment, str) else None
                    if r.side < 0:
                        held[int(r.id)] = (int(r.us), sentiment)
                    else:
                        one = (int(r.us), int(r.id), float(r.price))
                        first[r.side] = one if first[r.side] is None else min(first[r.side], one)
        watermark = state.getCurrentWatermarkMs() * 1000
        known = max(f[0] for f in first) if None not in first else None
        out = []
        for ident, (us, sentiment) in list(held.items()):
            if known is not None and known <= us + wait_us:
                out.append((ident, max(us, known), first[1][2] - first[0][2], sentiment))
            elif key[0] < 0:  # no publication time, so no day to wait for
                out.append((ident, us, None, sentiment))
            elif known is not None or us + wait_us <= watermark:
                out.append((ident, us + wait_us, None, sentiment))
            else:
                continue
            del held[ident]
        state.update((first, [(i, *a) for i, a in held.items()]))
        if held:
            state.setTimeoutTimestamp(max(watermark, min(us for us, _ in held.values()) + wait_us) // 1000 + 1)
        if out:
            yield pd.DataFrame(out, columns=["news_id", "released_us", "move", "sentiment"]).astype({"move": "float64"})

    return release


def stream_waiting_news(articles: DataFrame, forecasts: DataFrame, symbol: str = TRACKED_SYMBOL,
                        max_wait_days: int = MAX_WAIT_DAYS, buckets: int = BUCKETS) -> DataFrame:
    """Articles as they are released: ``news_id``, ``released_at``, ``move``, ``probability`` and the adjusted ``sentiment``.

    An article is released when the first forecasts of its day and of the next are
    known, at the latest of its own time and theirs. If that is more than
    ``max_wait_days`` after it was retrieved, it is released unadjusted at that limit.
    Articles without a publication time don't wait. Rows without an id only move the
    clock of their stream. Released articles are forgotten; of each day, two prices stay.
    """
    bucket = F.pmod(F.col("news_id"), F.lit(buckets)).cast("int")
    a = (articles.withWatermark("retrieved_at", DELAY)
         .select(F.col("retrieved_at").alias("at"), F.coalesce(F.unix_date(utc_day("date_time")), F.lit(-1)).alias("day"),
                 F.coalesce(bucket, F.lit(0)).alias("bucket"), F.lit(-1).alias("side"), F.col("news_id").alias("id"),
                 F.unix_micros("retrieved_at").alias("us"), F.lit(None).cast("double").alias("price"), "sentiment"))
    day = F.unix_date(utc_day("ts"))
    places = F.explode(F.flatten(F.array(*[F.array(*[F.struct((day - side).alias("day"), F.lit(b).alias("bucket"), F.lit(side).alias("side"))
                                                    for b in range(buckets)]) for side in (0, 1)])))
    f = (forecasts.withWatermark("ts", DELAY).filter((F.col("symbol") == symbol) | F.col("forecast_id").isNull())
         .select(F.col("ts").alias("at"), places.alias("p"), F.col("forecast_id").alias("id"), F.unix_micros("ts").alias("us"),
                 F.col("predicted_price").alias("price"))
         .select("at", "p.*", "id", "us", "price", F.lit(None).cast("string").alias("sentiment")))
    # The condition reads "at" so that Spark doesn't move it before the watermark, where clock rows must count.
    events = a.union(f).filter(F.when(F.col("id").isNotNull(), F.col("at")).isNotNull())
    out = events.groupBy("day", "bucket").applyInPandasWithState(
        _release(max_wait_days * 86_400_000_000), outputStructType=RELEASED, stateStructType=STATE, outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout)
    p = move_probability("move")
    return out.select("news_id", F.timestamp_micros("released_us").alias("released_at"), "move", p.alias("probability"),
                      adjust_sentiment("sentiment", p, F.col("news_id")).alias("sentiment"))
