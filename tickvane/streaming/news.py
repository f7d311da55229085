"""Scoring articles as they arrive: clean, featurise, predict, adjust by the forecast move, store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvane.functions.sentiment import adjust_sentiment
from tickvane.operators import models, text
from tickvane.operators.news import TRACKED_SYMBOL, with_moves
from tickvane.sources import stores


def score_batch(batch: DataFrame, forecasts: DataFrame, model, lex: text.Lexicon,
                symbol: str = TRACKED_SYMBOL) -> DataFrame:
    """One batch of articles with predicted and adjusted labels.

    Articles need a description and a parseable publication time to be scored;
    the others have no label. The move comes from the forecasts stored so far.
    Rows that a replay repeats are scored once.
    """
    batch = batch.distinct()
    ok = F.col("description").isNotNull() & F.col("date_time").isNotNull()
    good = batch.filter(ok)
    first, last = good.agg(F.min("date_time"), F.max("date_time")).first()
    if first is not None:  # only the days of the batch, and the day after each, are looked up
        forecasts = forecasts.filter((F.col("ts") >= F.date_trunc("day", F.lit(first)))
                                     & (F.col("ts") < F.date_trunc("day", F.lit(last)) + F.expr("INTERVAL 2 DAYS")))
    cleaned = text.clean_text(good, lex, text="description", key="news_id")
    pred = models.predict_sentiment(cleaned, model)
    scored = (with_moves(pred, forecasts, symbol)
              .withColumn("sentiment", adjust_sentiment("predicted", "p", F.col("news_id")))
              .select(*batch.columns))
    return scored.unionByName(batch.filter(~ok).withColumn("sentiment", F.lit(None).cast("string")))


def stream_news_sentiment(articles: DataFrame, read_forecasts: Callable[[], DataFrame],
                          load_model: Callable[[], object], lex: text.Lexicon, news_table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Each micro-batch re-reads the stored forecasts and the served model, scores its articles and
    merges them into the news table (keyed, so a replay leaves it unchanged). Bad rows never stop the stream."""
    def write(batch: DataFrame, batch_id: int) -> None:
        scored = score_batch(batch, read_forecasts(), load_model(), lex)
        stores.merge_news(batch.sparkSession, scored, news_table)

    w = articles.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()
