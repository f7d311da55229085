"""Streams equal batch results after a stop and restart, and replays leave stores unchanged."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests.support import data_dir, duck, rows_equal, spark_rows
from tickvane.operators import bars
from tickvane.plans import ingest_jobs, stream_jobs
from tickvane.sources import stores
from tickvane.sources.tables import read_table


def bars_with_late_trades(root):
    """Bars holding a trade more than 10 minutes older than a trade captured before it."""
    rows = duck(root).execute("""
        WITH t AS (SELECT *, max(ts) OVER (ORDER BY trade_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
                   FROM (SELECT DISTINCT * FROM trades))
        SELECT DISTINCT symbol, time_bucket(INTERVAL 1 HOUR, ts AT TIME ZONE 'UTC', INTERVAL 4 MINUTE) + INTERVAL 1 HOUR,
               CAST(ts AT TIME ZONE 'UTC' AS DATE) FROM t WHERE ts < seen - INTERVAL 10 MINUTE""").fetchall()
    return set(rows)


def check_stream_bars(spark, root, folder):
    key = lambda r: (r.symbol, r.ts.astimezone(timezone.utc).replace(tzinfo=None), r.trade_date)
    streamed = stream_jobs.run_stream_trade_bars(spark, folder).collect()
    batch = {key(r): r for r in bars.trade_bars(read_table(spark, root, "trades")).collect()}
    late = bars_with_late_trades(root)
    newest = read_table(spark, root, "trades").agg(F.max("ts")).first()[0].astimezone(timezone.utc).replace(tzinfo=None)
    assert len({key(r) for r in streamed}) == len(streamed)
    assert [(r, batch[key(r)]) for r in streamed if key(r) not in late and batch[key(r)] != r] == []
    closed = {k for k in batch if k[1] <= newest - timedelta(minutes=10)}
    assert closed - late <= {key(r) for r in streamed}


def test_stream_bars_equal_batch_bars_for_closed_windows(spark):
    check_stream_bars(spark, data_dir("sf0.01"), data_dir("sf0.01"))


def test_streams_do_not_depend_on_files(spark, tmp_path):
    """Tables cut into several files, rows shuffled, give the results of the single files."""
    root = data_dir("sf0.01")
    for name in ("trades", "bar_messages", "forecasts"):
        read_table(spark, root, name).repartition(6).write.parquet(str(tmp_path / f"{name}.parquet"))
    check_stream_bars(spark, root, str(tmp_path))
    con = duck(root)
    for job, sql in ((stream_jobs.run_stream_forecasts, stream_jobs.STREAM_FORECASTS_SQL),
                     (stream_jobs.run_stream_warm_start, stream_jobs.STREAM_WARM_START_SQL)):
        ok, msg = rows_equal(spark_rows(job(spark, str(tmp_path))), con.execute(sql).fetchall())
        assert ok, msg


def test_stream_frames_equal_batch_ingest(spark):
    root = data_dir("sf0.01")
    ok, msg = rows_equal(spark_rows(stream_jobs.run_stream_trade_frames(spark, root)),
                         spark_rows(ingest_jobs.run_ingest_trade_frames(spark, root)))
    assert ok, msg


def test_interrupted_merge_is_completed(spark, tmp_path):
    ts = datetime(2024, 1, 1, 5, 4, tzinfo=timezone.utc)
    schema = ("forecast_id BIGINT, symbol STRING, ts TIMESTAMP, trade_date DATE, price DOUBLE, volume DOUBLE, "
              "prediction_time TIMESTAMP, predicted_price DOUBLE")
    row = lambda i: (i, f"S{i}", ts, date(2024, 1, 1), 1.0, 2.0, ts + timedelta(days=7), 3.0)
    path = str(tmp_path / "serving")
    stores.merge_serving(spark, spark.createDataFrame([row(1)], schema), path)
    # Stop where the new partitions are staged and the old ones are already gone.
    whole = stores.read_serving(spark, path).unionByName(
        stores.read_serving(spark, path).withColumn("symbol", F.lit("S2")).withColumn("forecast_id", F.lit(2).cast("bigint")))
    whole.write.mode("overwrite").parquet(f"{path}.staged")
    spark.createDataFrame([], whole.schema).write.mode("overwrite").partitionBy("day").parquet(path)
    stores.merge_serving(spark, spark.createDataFrame([row(3)], schema), path)
    assert sorted(r.symbol for r in stores.read_serving(spark, path).collect()) == ["S1", "S2", "S3"]


def test_stored_articles_can_be_listed(spark, tmp_path):
    from tickvane.operators import listings

    root, path = data_dir("sf0.001"), str(tmp_path / "news")
    articles = read_table(spark, root, "articles")
    stores.merge_news(spark, articles, path)
    stored = stores.read_articles(spark, path)
    assert stored.select("news_id", "lang", "description").exceptAll(articles.select("news_id", "lang", "description").distinct()).count() == 0
    listed = listings.news_listing(stored, "2024-01-01", "2024-03-31").collect()
    assert listed and any(r.description and r.description != "No description" for r in listed)


def test_serving_merge_is_idempotent(spark, tmp_path):
    ts = datetime(2024, 1, 1, 5, 4, tzinfo=timezone.utc)
    rows = spark.createDataFrame(
        [(1, "S", ts, date(2024, 1, 1), 1.0, 2.0, ts + timedelta(days=7), 3.0),
         (2, "S", ts, date(2024, 1, 1), 1.0, 2.0, ts + timedelta(days=7), 4.0)],
        "forecast_id BIGINT, symbol STRING, ts TIMESTAMP, trade_date DATE, price DOUBLE, volume DOUBLE, "
        "prediction_time TIMESTAMP, predicted_price DOUBLE")
    path = str(tmp_path / "serving")
    stores.merge_serving(spark, rows.filter("forecast_id = 1"), path)
    stores.merge_serving(spark, rows, path)
    stores.merge_serving(spark, rows, path)
    got = stores.read_serving(spark, path).collect()
    assert [(r.forecast_id, r.predicted_price) for r in got] == [(2, 4.0)]


def test_news_merge_counts_copies_once(spark, tmp_path):
    t = datetime(2024, 1, 1, 5, tzinfo=timezone.utc)
    rows = spark.createDataFrame(
        [(1, "T", "D", t, "src", t, "Positive"), (2, "T", "D", t, "src", t + timedelta(hours=1), "Negative"),
         (3, "T", None, t, None, t, None)],
        "news_id BIGINT, title STRING, description STRING, date_time TIMESTAMP, source STRING, "
        "retrieved_at TIMESTAMP, sentiment STRING")
    path = str(tmp_path / "news")
    stores.merge_news(spark, rows, path)
    stores.merge_news(spark, rows, path)
    got = sorted((r.news_id, r.sentiment, r.copies) for r in stores.read_news(spark, path).collect())
    assert got == [(2, "Negative", 2), (3, None, 1)]


def test_topic_chain_scores_each_newer_bar_from_its_last_seven(spark):
    import duckdb

    root = data_dir("sf0.01")
    got = spark_rows(stream_jobs.run_stream_bar_topic(spark, root))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("b", stream_jobs.run_stream_trade_bars(spark, root).toPandas())
    want = con.execute("""
        WITH t AS (SELECT *, max(ts) OVER (PARTITION BY symbol ORDER BY ts, trade_date
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM b),
        k AS (SELECT * FROM t WHERE prior IS NULL OR ts > prior),
        w AS (SELECT *, row_number() OVER p AS n, lag(price, 6) OVER p p1, lag(price, 5) OVER p p2,
                     lag(price, 4) OVER p p3, lag(price, 3) OVER p p4, lag(price, 2) OVER p p5, lag(price, 1) OVER p p6
              FROM k WINDOW p AS (PARTITION BY symbol ORDER BY ts))
        SELECT symbol, ts, price, volume, ts + INTERVAL 7 DAY,
               (p1 * 1.0 + p2 * 1.0 + p3 * 2.0 + p4 * 4.0 + p5 * 8.0 + p6 * 16.0 + price * 32.0) / 64.0
        FROM w WHERE n >= 7""").fetchall()
    ok, msg = rows_equal(got, want)
    assert ok, msg


class _State:
    """A minimal stand-in for the streaming group state, holding one value."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_seeded_state_scores_the_first_live_bar_and_skips_older_bars():
    import pandas as pd

    from tickvane.streaming.forecasts import _window_function

    seed_ts = pd.Timestamp("2024-02-14 23:04")
    seeds = {"S": (seed_ts.value // 1000, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0])}
    fn = _window_function(seeds)
    bars = pd.DataFrame({"msg_offset": [2, 1, 3], "symbol": ["S"] * 3, "trade_date": [date(2024, 2, 15)] * 3,
                         "ts": [pd.Timestamp("2024-02-15 01:04"), pd.Timestamp("2024-02-15 00:04"),
                                pd.Timestamp("2024-02-14 22:04")],
                         "price": [10.0, 9.0, 99.0], "volume": [1.0, 1.0, 1.0]})
    state = _State()
    out = pd.concat(list(fn(("S",), iter([bars]), state)))
    assert list(out.msg_offset) == [1, 2]
    assert list(out.iloc[0][[f"p{i}" for i in range(1, 8)]]) == [3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0]
    assert state.get[1] == [4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0]


def test_model_scored_stream_equals_batch_scoring(spark):
    from tickvane.operators import models
    from tickvane.plans.series_jobs import ACCEPTED_BARS_SQL
    from tickvane.streaming.forecasts import model_forecasts

    root = data_dir("sf0.01")
    got = spark_rows(stream_jobs.run_stream_model_forecasts(spark, root))
    windows, stats = stream_jobs.bar_training_windows(bars.trade_bars(read_table(spark, root, "trades")))
    model = models.train_forecaster(windows)
    taken = duck(root).execute(f"""
        WITH a AS ({ACCEPTED_BARS_SQL}),
        t AS (SELECT *, max(ts) OVER (PARTITION BY symbol ORDER BY msg_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM a),
        k AS (SELECT * FROM t WHERE prior IS NULL OR ts > prior),
        w AS (SELECT *, row_number() OVER p AS n, lag(price, 6) OVER p AS p1, lag(price, 5) OVER p AS p2,
                     lag(price, 4) OVER p AS p3, lag(price, 3) OVER p AS p4, lag(price, 2) OVER p AS p5,
                     lag(price, 1) OVER p AS p6, price AS p7 FROM k WINDOW p AS (PARTITION BY symbol ORDER BY msg_offset))
        SELECT msg_offset, symbol, ts, price, volume, p1, p2, p3, p4, p5, p6, p7 FROM w WHERE n >= 7""").df()
    win = spark.createDataFrame(taken)
    want = spark_rows(model_forecasts(win, model, stats).drop("trade_date"))
    ok, msg = rows_equal(got, want, rel=1e-9, abs_tol=1e-6)
    assert ok, msg


def test_topic_batches_can_be_written_again(spark, tmp_path):
    from tickvane.sources import files

    some = bars.trade_bars(read_table(spark, data_dir("sf0.001"), "trades"))
    for _ in range(2):
        files.write_bar_topic(some, str(tmp_path / "topic"))
    files.write_bar_topic(some.limit(3), str(tmp_path / "topic"), batch_id=1)
    assert files.read_bar_topic(spark, str(tmp_path / "topic")).count() == some.count() + 3
