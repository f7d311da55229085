"""Streaming jobs over a data folder.

Each job stages its input table as an ordered file stream in a new folder
under the checkpoint root, runs the streaming query over the first part,
stops, adds the rest and restarts from the checkpoint, then returns what the
query stored.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.operators import text
from tickvane.plans.series_jobs import ACCEPTED_BARS_SQL
from tickvane.schemas import TRADES
from tickvane.session import run_folder
from tickvane.sources import stores
from tickvane.sources.json_messages import archive_json, parse_archive_lines, parse_bar_messages
from tickvane.sources.tables import read_table
from tickvane.streaming import bars as sbars
from tickvane.streaming import forecasts as sfc
from tickvane.streaming import ingest, news, retrained, revisions, snapshot, topics, waiting
from tickvane.streaming.common import add_chunk, feed_in_order, file_stream, ordered_chunks, run_available, write_batch

CHUNKS = 4

STREAM_FORECASTS_SQL = """
WITH a AS ({accepted}),
t AS (SELECT *, max(ts) OVER (PARTITION BY symbol ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS prior FROM a),
k AS (SELECT * FROM t WHERE prior IS NULL OR ts > prior),
w AS (SELECT *, row_number() OVER p AS n, lag(price, 6) OVER p AS p1, lag(price, 5) OVER p AS p2,
             lag(price, 4) OVER p AS p3, lag(price, 3) OVER p AS p4, lag(price, 2) OVER p AS p5,
             lag(price, 1) OVER p AS p6 FROM k WINDOW p AS (PARTITION BY symbol ORDER BY msg_offset))
SELECT msg_offset, symbol, ts, price, volume, ts + INTERVAL 7 DAY AS prediction_time,
       (p1 * 1.0 + p2 * 1.0 + p3 * 2.0 + p4 * 4.0 + p5 * 8.0 + p6 * 16.0 + price * 32.0) / 64.0 AS predicted_price
FROM w WHERE n >= 7
""".replace("{accepted}", ACCEPTED_BARS_SQL)


STREAM_TO_STORES_SQL = "SELECT DISTINCT forecast_id, symbol, ts, predicted_price FROM forecasts"

STREAM_DAILY_SNAPSHOT_SQL = """
WITH f AS (SELECT DISTINCT * FROM forecasts),
l AS (SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
             arg_max((ts, price, predicted_price, prediction_time), (ts, trade_date, forecast_id)) AS r
      FROM f GROUP BY 1, 2),
v AS (SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
             CAST(sum(CAST(volume AS DECIMAL(38,10))) AS DOUBLE) AS volume
      FROM (SELECT DISTINCT symbol, ts, trade_date, volume FROM f) GROUP BY 1, 2)
SELECT l.symbol, l.day, r[1] AS last_ts, r[2] AS close, r[3] AS predicted_price, r[4] AS prediction_time, v.volume
FROM l JOIN v USING (symbol, day)
"""

STREAM_TRADE_DEDUP_SQL = "SELECT DISTINCT trade_id, frame_id, ts, symbol, price, volume FROM trades"


def _feed(spark: SparkSession, table: DataFrame, order: str, work: str, start) -> None:
    """Feed ``table`` in ``order``, one micro-batch a chunk; the query stops and restarts between chunks."""
    feed_in_order(spark, table, order, f"{work}/source", CHUNKS, lambda stream: run_available(lambda: start(stream)))


def run_stream_trade_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars emitted by the streaming roll-up (closed windows only)."""
    work = run_folder(spark, "stream-trade-bars")
    out, ckpt = f"{work}/bars", f"{work}/checkpoint"

    def start(stream):
        return (sbars.stream_trade_bars(stream).writeStream.outputMode("append").format("parquet")
                .option("path", out).option("checkpointLocation", ckpt).trigger(availableNow=True).start())

    _feed(spark, read_table(spark, root, "trades"), "trade_id", work, start)
    return stores.read_or_empty(spark, out, "symbol STRING, ts TIMESTAMP, trade_date DATE, price DOUBLE, volume DOUBLE")


def run_stream_trade_frames(spark: SparkSession, root: str) -> DataFrame:
    """Trades ingested from captured frames by the streaming job."""
    work = run_folder(spark, "stream-trade-frames")
    _feed(spark, read_table(spark, root, "trade_frames"), "frame_id", work,
                lambda s: ingest.stream_trade_frames(s, work, f"{work}/checkpoint"))
    return stores.read_or_empty(spark, f"{work}/trades", TRADES + ", batch STRING").drop("batch")


def run_stream_trade_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each trade id once, as stored by the streaming dedup."""
    work = run_folder(spark, "stream-trade-dedup")
    out = f"{work}/trades"
    _feed(spark, read_table(spark, root, "trades"), "trade_id", work,
                lambda s: ingest.stream_trade_dedup(s, out, f"{work}/checkpoint", granularity="day"))
    schema = "trade_id BIGINT, frame_id BIGINT, ts TIMESTAMP, symbol STRING, price DOUBLE, volume DOUBLE"
    return stores.read_or_empty(spark, out, schema).select("trade_id", "frame_id", "ts", "symbol", "price", "volume")


def run_stream_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts scored by the streaming job from the bar topic, as stored in the serving table."""
    work = run_folder(spark, "stream-forecasts")
    archive, serving = f"{work}/archive", f"{work}/serving"

    def start(stream):
        accepted, _ = parse_bar_messages(stream)
        fc = sfc.fixed_weight_forecasts(sfc.trailing_price_windows(accepted))
        return sfc.to_stores(fc, archive, serving, f"{work}/checkpoint")

    _feed(spark, read_table(spark, root, "bar_messages"), "msg_offset", work, start)
    return stores.read_serving(spark, serving).select(
        F.col("forecast_id").alias("msg_offset"), "symbol", "ts", "price", "volume", "prediction_time",
        "predicted_price")


def run_stream_to_stores(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts streamed into the archive and the serving table; the archive content, one row per id."""
    work = run_folder(spark, "stream-to-stores")
    archive, serving = f"{work}/archive", f"{work}/serving"

    def start(stream):
        def write(batch, batch_id):
            rows = batch.persist()
            lines = rows.select("forecast_id", F.to_date("ts").alias("day"),
                                archive_json(rows).alias("line"))
            ingest.append_new_keys(lines, archive, "forecast_id", "day", batch_id)
            stores.merge_serving(rows.sparkSession, rows, serving)
            rows.unpersist()
        return (stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint")
                .trigger(availableNow=True).start())

    _feed(spark, read_table(spark, root, "forecasts"), "forecast_id", work, start)
    stored = stores.read_or_empty(spark, archive, "forecast_id BIGINT, line STRING")
    return parse_archive_lines(stored.select("forecast_id", "line")).select("forecast_id", "symbol", "ts",
                                                                            "predicted_price")


def run_stream_daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The daily snapshot as kept by the streaming query after all forecasts arrived."""
    work = run_folder(spark, "stream-daily-snapshot")
    out = f"{work}/updates"
    _feed(spark, read_table(spark, root, "forecasts"), "forecast_id", work,
                lambda s: snapshot.stream_daily_snapshot(s, out, f"{work}/checkpoint", available_now=True))
    return snapshot.read_snapshot(spark, out)


def run_stream_news_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Articles scored by the streaming job with the served sentiment model and stored in the news table."""
    from tickvane.plans.retraining import train_sentiment_model

    work = run_folder(spark, "stream-news-sentiment")
    model, _, _ = train_sentiment_model(spark, root)
    model.write().overwrite().save(f"{work}/served-model")
    lex = text.load_lexicon(read_table(spark, root, "lexicon_tags"), read_table(spark, root, "lexicon_lemmas"))
    forecasts_path = f"{root.rstrip('/')}/forecasts.parquet"
    table = f"{work}/news"
    _feed(spark, read_table(spark, root, "articles"), "news_id", work,
                lambda s: news.stream_news_sentiment(
                    s, lambda: spark.read.parquet(forecasts_path),
                    lambda: PipelineModel.load(f"{work}/served-model"), lex, table, f"{work}/checkpoint"))
    return stores.read_news(spark, table)


def run_stream_bar_topic(spark: SparkSession, root: str) -> DataFrame:
    """The price pipeline end to end: trades stream into hourly bars published to the bar topic; a second
    stream reads the topic, scores each new bar from its symbol's last seven prices and stores the forecasts."""
    from tickvane.functions.timeparse import parse_iso_instant
    from tickvane.schemas import BAR_MESSAGE
    from tickvane.sources.json_messages import bar_message_json

    work = run_folder(spark, "stream-bar-topic")
    topic, serving, archive = f"{work}/bar-topic", f"{work}/serving", f"{work}/archive"

    def publish(stream):
        bars_stream = sbars.stream_trade_bars(stream)
        return topics.write_topic(bars_stream, bar_message_json(bars_stream), topic, f"{work}/checkpoint-bars")

    def score():
        msgs = topics.read_topic(spark, topic, BAR_MESSAGE)
        ts = parse_iso_instant(F.col("m.`@timestamp`"))
        # Bars reach the topic in time order; the topic position is the bar time in microseconds, less one
        # for the part of a midnight window that belongs to the previous day, so it orders by (ts, trade_date).
        trade_date = F.try_to_date(F.col("m.trade_date"), "yyyy-MM-dd")
        day_shift = F.unix_date(trade_date) - F.unix_date(F.to_date(ts))
        accepted = msgs.select((F.unix_micros(ts) + day_shift).alias("msg_offset"), F.col("m.symbol").alias("symbol"),
                               ts.alias("ts"), F.col("m.price").alias("price"), F.col("m.volume").alias("volume"),
                               trade_date.alias("trade_date"))
        fc = sfc.fixed_weight_forecasts(sfc.trailing_price_windows(accepted))
        # Symbols share topic positions; a forecast's id must be its own.
        fc = fc.withColumn("msg_offset", F.xxhash64("symbol", "msg_offset"))
        return sfc.to_stores(fc, archive, serving, f"{work}/checkpoint-forecasts")

    def advance(trades):
        run_available(lambda: publish(trades))
        run_available(score)

    feed_in_order(spark, read_table(spark, root, "trades"), "trade_id", f"{work}/source", CHUNKS, advance)
    return stores.read_serving(spark, serving).select(
        "symbol", "ts", "price", "volume", "prediction_time", "predicted_price")


def run_stream_warm_start(spark: SparkSession, root: str) -> DataFrame:
    """Live bars from the as-of date on, scored by the streaming job with each symbol's state seeded
    from its stored hour-23 prices of the eight days before, so early bars are already scored."""
    from tickvane.operators import series
    from tickvane.plans.series_jobs import AS_OF

    work = run_folder(spark, "stream-warm-start")
    archive, serving = f"{work}/archive", f"{work}/serving"
    seeds = sfc.collect_seeds(series.seed_prices_all(read_table(spark, root, "forecasts"), AS_OF))
    start = datetime.combine(AS_OF, datetime.min.time(), tzinfo=timezone.utc)

    def begin(stream):
        accepted, _ = parse_bar_messages(stream)
        live = accepted.filter(F.col("ts") >= F.lit(start))
        fc = sfc.fixed_weight_forecasts(sfc.trailing_price_windows(live, seeds))
        return sfc.to_stores(fc, archive, serving, f"{work}/checkpoint")

    _feed(spark, read_table(spark, root, "bar_messages"), "msg_offset", work, begin)
    return stores.read_serving(spark, serving).select(
        F.col("forecast_id").alias("msg_offset"), "symbol", "ts", "price", "volume", "prediction_time",
        "predicted_price")


STREAM_WARM_START_SQL = """
WITH s AS (SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, min(ts) AS ts,
                  arg_min(price, (ts, forecast_id)) AS price
           FROM forecasts WHERE ts >= TIMESTAMPTZ '2024-02-07 00:00:00+00' AND ts < TIMESTAMPTZ '2024-02-15 00:00:00+00'
             AND hour(ts AT TIME ZONE 'UTC') = 23 GROUP BY 1, 2),
l AS (SELECT * FROM ({accepted}) WHERE ts >= TIMESTAMPTZ '2024-02-15 00:00:00+00'),
u AS (SELECT symbol, ts, price, CAST(NULL AS DOUBLE) AS volume, CAST(NULL AS BIGINT) AS msg_offset, 0 AS grp,
             row_number() OVER (PARTITION BY symbol ORDER BY ts) AS o FROM s
      UNION ALL SELECT symbol, ts, price, volume, msg_offset, 1, msg_offset FROM l),
t AS (SELECT *, max(ts) OVER (PARTITION BY symbol ORDER BY grp, o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS prior FROM u),
k AS (SELECT * FROM t WHERE grp = 0 OR prior IS NULL OR ts > prior),
w AS (SELECT *, row_number() OVER p AS n, lag(price, 6) OVER p AS p1, lag(price, 5) OVER p AS p2,
             lag(price, 4) OVER p AS p3, lag(price, 3) OVER p AS p4, lag(price, 2) OVER p AS p5,
             lag(price, 1) OVER p AS p6 FROM k WINDOW p AS (PARTITION BY symbol ORDER BY grp, o))
SELECT msg_offset, symbol, ts, price, volume, ts + INTERVAL 7 DAY AS prediction_time,
       (p1 * 1.0 + p2 * 1.0 + p3 * 2.0 + p4 * 4.0 + p5 * 8.0 + p6 * 16.0 + price * 32.0) / 64.0 AS predicted_price
FROM w WHERE grp = 1 AND n >= 7
""".replace("{accepted}", ACCEPTED_BARS_SQL)


def bar_training_windows(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seven-bar training windows from hourly bars (one bar per symbol and close time: a window
    split at midnight keeps its later part), with the per-symbol scaling statistics of the train split."""
    from tickvane.functions.keys import bar_key
    from tickvane.operators import series

    per_ts = (bars.groupBy("symbol", "ts").agg(F.max_by("price", bar_key()).alias("close"))
              .withColumnRenamed("ts", "day"))
    split = series.chronological_split(per_ts)
    stats = series.fit_minmax(split)
    return series.supervised_windows(series.minmax_scale(split, stats)), stats


def run_stream_model_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts from a trained model, at the bar size it was trained on.

    The forecaster is fitted on seven-bar windows of hourly bars rolled up
    from the trades and saved with its scaling statistics; the bar topic is
    then streamed through the per-symbol window state and each batch is scored with
    the model served at that moment, and the forecasts go to the archive and the serving table.
    """
    from tickvane.operators import bars as bar_ops
    from tickvane.plans.retraining import fit_and_evaluate, served_forecaster

    work = run_folder(spark, "stream-model-forecasts")
    windows, stats = bar_training_windows(bar_ops.trade_bars(read_table(spark, root, "trades")))
    _, _, path, _, _, _ = fit_and_evaluate(spark, windows, stats, f"{work}/models")
    served = f"{work}/served"
    spark.createDataFrame([(f"{path}/model",)], "model_path STRING").write.mode("overwrite").parquet(served)
    archive, serving = f"{work}/archive", f"{work}/serving"

    def begin(stream):
        accepted, _ = parse_bar_messages(stream)
        return sfc.to_stores(sfc.trailing_price_windows(accepted), archive, serving, f"{work}/checkpoint",
                             score=lambda batch: sfc.model_forecasts(batch, *served_forecaster(spark, served)))

    _feed(spark, read_table(spark, root, "bar_messages"), "msg_offset", work, begin)
    return stores.read_serving(spark, serving).select(
        F.col("forecast_id").alias("msg_offset"), "symbol", "ts", "price", "volume", "prediction_time",
        "predicted_price")


# When the forecaster of the bar topic is trained anew: at the start of each month.
TRAIN_AT = [datetime(2024, month, 1, tzinfo=timezone.utc) for month in (2, 3)]


def run_stream_retrained_forecasts(spark: SparkSession, root: str, train_at: list[datetime] = TRAIN_AT,
                                   chunks: int = CHUNKS) -> DataFrame:
    """The live service over the whole bar topic: every bar scored by the model served when it was published.

    A forecaster is trained at each of ``train_at`` and serves if it beats all earlier
    ones. The stream stops and restarts between the ``chunks`` of the topic.
    """
    from tickvane.plans.retraining import fit_and_evaluate, record_run

    work = run_folder(spark, "stream-retrained-forecasts")
    messages = read_table(spark, root, "bar_messages").withColumn("place", F.unix_micros("published_at"))

    def read_bars() -> DataFrame:
        topic = spark.read.schema(messages.schema).option("recursiveFileLookup", "true").parquet(f"{work}/source")
        return parse_bar_messages(topic, keep=("published_at",))[0]

    def train(bars: DataFrame, run: int) -> tuple[str | None, float | None]:
        first = F.min_by(F.struct("price", "volume"), F.struct("published_at", "msg_offset"))
        taken = bars.groupBy("symbol", "ts").agg(first.alias("b")).select("symbol", "ts", "b.*")
        windows, stats = bar_training_windows(sfc.dated(taken))
        if windows.filter(F.col("split") == "train").isEmpty():
            return None, None
        _, report, path, _, overall, n_train = fit_and_evaluate(spark, windows, stats, f"{work}/models")
        record_run(spark, f"{work}/runs", run, path, overall, n_train, dataset="hourly_bars")
        return path, report.agg(F.sqrt(F.sum(F.col("n") * F.col("rmse") * F.col("rmse")) / F.sum("n"))).first()[0]

    def start(stream):
        accepted, _ = parse_bar_messages(stream, keep=("published_at",))
        return retrained.stream_retrained_forecasts(
            sfc.trailing_price_windows(accepted, published=True), read_bars, train_at, train, f"{work}/versions",
            f"{work}/forecasts", f"{work}/checkpoint")

    feed_in_order(spark, messages, "place", f"{work}/source", chunks, lambda stream: run_available(lambda: start(stream)))
    return stores.read_or_empty(spark, f"{work}/forecasts", retrained.FORECASTS).select(
        "msg_offset", "symbol", "ts", "price", "prediction_time", "predicted_price", "run", "run_rmse")


def run_stream_bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Live bars that correct themselves: the last published revision of every bar, read back from the topic."""
    work = run_folder(spark, "stream-bar-revisions")

    def start(stream):
        found = revisions.stream_bar_revisions(stream)
        return topics.write_topic(found, revisions.revision_json(found), f"{work}/topic", f"{work}/checkpoint")

    _feed(spark, read_table(spark, root, "trades"), "trade_id", work, start)
    return revisions.last_revisions(spark.read.text(f"{work}/topic"))


def run_stream_waiting_news(spark: SparkSession, root: str) -> DataFrame:
    """Live news held until its price move is known, then adjusted, released once and stored.

    Both tables arrive in parts in time order, and the stream restarts between parts.
    At the end a clock row in each stream lets the waiting time of what is still held pass.
    """
    work = run_folder(spark, "stream-waiting-news")
    tables = {"articles": (read_table(spark, root, "articles"), "retrieved_at"),
              "forecasts": (read_table(spark, root, "forecasts"), "ts")}

    def write(batch: DataFrame, batch_id: int) -> None:
        released = batch.persist()
        write_batch(released, f"{work}/released", batch_id)
        landed = spark.read.schema(tables["articles"][0].schema).option("recursiveFileLookup", "true").parquet(f"{work}/articles")
        whole = landed.drop("sentiment").join(released.select("news_id", "sentiment"), "news_id").dropDuplicates(["news_id"])
        stores.merge_news(spark, whole, f"{work}/news")
        released.unpersist()

    def start():
        articles, forecasts = (file_stream(spark, t.schema, f"{work}/{name}") for name, (t, _) in tables.items())
        return (waiting.stream_waiting_news(articles, forecasts).writeStream.foreachBatch(write)
                .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())

    parts = {name: ordered_chunks(t.withColumn("place", F.unix_micros(time)), "place", CHUNKS) for name, (t, time) in tables.items()}
    for i in range(max(map(len, parts.values()))):
        for name, chunks in parts.items():
            if i < len(chunks):
                add_chunk(chunks[i].drop("place"), f"{work}/{name}", i)
        run_available(start)
    end = max((t.agg(F.max(time)).first()[0] for t, time in tables.values()), key=lambda m: (m is not None, m))
    if end is not None:
        for name, (t, time) in tables.items():
            clock = F.lit(end) + F.make_dt_interval(F.lit(waiting.MAX_WAIT_DAYS + 1))
            row = [clock.alias(c) if c == time else F.lit(None).cast(t.schema[c].dataType).alias(c) for c in t.columns]
            add_chunk(spark.range(1).select(*row), f"{work}/{name}", CHUNKS)
        run_available(start)
    once = stores.read_or_empty(spark, f"{work}/released", "news_id BIGINT, released_at TIMESTAMP, move DOUBLE, "
                                                           "probability DOUBLE, sentiment STRING")
    return once.select("news_id", "released_at", "move", "probability", "sentiment").distinct()


STREAM_WAITING_NEWS_SQL = """
WITH a AS (SELECT DISTINCT news_id, date_time, retrieved_at, sentiment FROM articles),
f AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, min(ts) AS ts, arg_min(predicted_price, (ts, forecast_id)) AS price
      FROM forecasts WHERE symbol = 'KORVA:ZEN-USD' GROUP BY 1),
j AS (SELECT a.*, greatest(a.retrieved_at, d.ts, n.ts) AS known, n.price - d.price AS step,
             d.ts IS NOT NULL AND n.ts IS NOT NULL
               AND greatest(a.retrieved_at, d.ts, n.ts) <= a.retrieved_at + INTERVAL 2 DAY AS adjusted
      FROM a LEFT JOIN f d ON d.day = CAST(a.date_time AT TIME ZONE 'UTC' AS DATE)
             LEFT JOIN f n ON n.day = CAST(a.date_time AT TIME ZONE 'UTC' AS DATE) + 1),
m AS (SELECT news_id, sentiment, CASE WHEN adjusted THEN step END AS move,
             CASE WHEN date_time IS NULL THEN retrieved_at WHEN adjusted THEN known ELSE retrieved_at + INTERVAL 2 DAY END AS released_at
      FROM j),
p AS (SELECT *, CASE WHEN move > 0 THEN move / 5983.2 * 1.25 WHEN move < 0 THEN move / 5643.4 * 1.25 ELSE 0.0 END AS probability,
             CAST(('0x' || substr(md5('adjust:' || news_id), 1, 8)) AS BIGINT) / 4294967296.0 AS draw FROM m)
SELECT news_id, released_at, move, probability,
       CASE WHEN draw < abs(probability) AND probability > 0 AND sentiment IN ('Negative', 'Neutral') THEN 'Positive'
            WHEN draw < abs(probability) AND probability < 0 AND sentiment IN ('Neutral', 'Positive') THEN 'Negative'
            ELSE sentiment END AS sentiment
FROM p
"""
