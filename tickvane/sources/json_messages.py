"""Parsing raw JSON captures with fixed schemas; unreadable input is set aside with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane import schemas
from tickvane.functions.timeparse import parse_iso_instant


def is_json_object(text: Column | str) -> Column:
    """True when the text parses as a JSON object (empty, truncated or invalid text gives False)."""
    c = F.col(text) if isinstance(text, str) else text
    keys = F.json_object_keys(c)
    return F.coalesce(keys.isNotNull(), F.lit(False))


def parse_trade_frames(frames: DataFrame, payload: str = "payload") -> tuple[DataFrame, DataFrame]:
    """Captured frames to (trades, rejected frames).

    Trades: one row per element of ``data`` (frame_id, pos, ts = received_at,
    symbol, price, volume as given). Rejected: frames with no trades and why.
    """
    parsed = frames.select("frame_id", "received_at", payload,
                           F.from_json(F.col(payload), schemas.TRADE_FRAME).alias("m"))
    ok = is_json_object(payload)
    trades = (parsed.filter(ok & (F.size("m.data") > 0))
              .select("frame_id", "received_at", F.posexplode("m.data").alias("pos", "t"))
              .select("frame_id", F.col("pos").cast("int").alias("pos"), F.col("received_at").alias("ts"),
                      F.col("t.s").alias("symbol"), F.col("t.p").alias("price"), F.col("t.v").alias("volume")))
    reason = (F.when(F.coalesce(F.length(F.trim(F.col(payload))), F.lit(0)) == 0, F.lit("empty"))
              .when(~ok, F.lit("malformed"))
              .when(F.col("m.data").isNull(), F.lit("no data"))
              .when(F.size("m.data") == 0, F.lit("empty data")))
    rejected = (parsed.select("frame_id", "received_at", reason.alias("reason"))
                .filter(F.col("reason").isNotNull()))
    return trades, rejected


def parse_bar_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Bar topic messages to (accepted bars, rejected messages with offset and reason).

    A bar needs symbol, price, volume and an ISO-8601 ``@timestamp``; a missing
    key and a null are alike. Accepted bars also have the ``keep`` columns of their message.
    """
    m = messages.select("msg_offset", *keep, "value", F.from_json("value", schemas.BAR_MESSAGE).alias("b"))
    ts = parse_iso_instant(F.col("b.`@timestamp`"))
    m = m.withColumn("ts", ts)
    reason = (F.when(~is_json_object("value"), F.lit("malformed"))
              .when(F.col("b.symbol").isNull(), F.lit("missing symbol"))
              .when(F.col("b.price").isNull(), F.lit("missing price"))
              .when(F.col("b.volume").isNull(), F.lit("missing volume"))
              .when(F.col("b.`@timestamp`").isNull(), F.lit("missing timestamp"))
              .when(F.col("ts").isNull(), F.lit("bad timestamp")))
    m = m.withColumn("reason", reason)
    accepted = m.filter(F.col("reason").isNull()).select(
        "msg_offset", F.col("b.symbol").alias("symbol"), "ts", F.col("b.price").alias("price"),
        F.col("b.volume").alias("volume"), *keep)
    rejected = m.filter(F.col("reason").isNotNull()).select("msg_offset", "reason")
    return accepted, rejected


def bar_timestamps(messages: DataFrame, hours: int = 7) -> DataFrame:
    """Raw ``@timestamp`` text of each readable message, its instant, and that instant shifted by ``hours``."""
    from tickvane.functions.timeparse import local_time

    m = (messages.filter(is_json_object("value"))
         .select("msg_offset", F.get_json_object("value", "$['@timestamp']").alias("raw")))
    m = m.withColumn("ts", parse_iso_instant("raw"))
    return m.withColumn("local_ts", local_time("ts", hours))


def parse_news_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Article-search responses to (articles, rejected responses with a reason).

    One article row per element of ``articles``; text is kept byte for byte.
    """
    r = responses.select("response_id", "retrieved_at", "query", "body",
                         F.from_json("body", schemas.NEWS_RESPONSE).alias("r"))
    ok = is_json_object("body")
    arts = (r.filter(ok & (F.size("r.articles") > 0))
            .select("response_id", "retrieved_at", "query", F.posexplode("r.articles").alias("pos", "a"))
            .select("response_id", F.col("pos").cast("int").alias("pos"), "query",
                    F.col("a.title").alias("title"), F.col("a.description").alias("description"),
                    parse_iso_instant(F.col("a.publishedAt")).alias("date_time"),
                    F.col("a.source.name").alias("source"), "retrieved_at"))
    reason = (F.when(~ok, F.lit("malformed")).when(F.col("r.articles").isNull(), F.lit("no articles"))
              .when(F.size("r.articles") == 0, F.lit("empty articles")))
    rejected = r.select("response_id", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return arts, rejected


def parse_archive_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Forecast archive lines to rows; blank, malformed and cut-off lines give no row."""
    p = lines.select("*", F.from_json(F.col(line), schemas.ARCHIVE_LINE).alias("a"))
    ts = parse_iso_instant(F.col("a.timestamp"))
    return (p.filter(is_json_object(line) & ts.isNotNull())
            .select(*[c for c in lines.columns if c != line], F.col("a.symbol").alias("symbol"), ts.alias("ts"),
                    F.col("a.price").alias("price"), F.col("a.volume").alias("volume"),
                    parse_iso_instant(F.col("a.prediction_time")).alias("prediction_time"),
                    F.col("a.predicted_price").alias("predicted_price")))


def archive_json(forecasts: DataFrame) -> Column:
    """One archive line per forecast row: naive ISO times (UTC) with microseconds."""
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    return F.to_json(F.struct(
        F.date_format("ts", fmt).alias("timestamp"), F.col("price"),
        F.date_format("prediction_time", fmt).alias("prediction_time"), F.col("predicted_price"),
        F.col("volume"), F.col("symbol")))


def bar_message_json(bars: DataFrame) -> Column:
    """One bar topic message: symbol, price, volume, ``@timestamp`` (``yyyy-MM-ddTHH:mm:ssZ``) and trade_date."""
    return F.to_json(F.struct(
        F.col("symbol"), F.col("price"), F.col("volume"),
        F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("@timestamp"),
        F.date_format("trade_date", "yyyy-MM-dd").alias("trade_date")))


def parse_bar_topic(messages: DataFrame, value: str = "value") -> DataFrame:
    """Bar topic messages written by :func:`bar_message_json` back to bars."""
    b = messages.select(F.from_json(F.col(value), schemas.BAR_MESSAGE).alias("b"))
    return b.select(F.col("b.symbol").alias("symbol"), parse_iso_instant(F.col("b.`@timestamp`")).alias("ts"),
                    F.try_to_date(F.col("b.trade_date"), "yyyy-MM-dd").alias("trade_date"), F.col("b.price").alias("price"),
                    F.col("b.volume").alias("volume"))
