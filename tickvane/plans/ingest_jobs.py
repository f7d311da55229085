"""Ingestion, store and run-history jobs over a data folder.

Jobs that write (tables, quarantines, archives, stores) write into a new
folder under the session's checkpoint root and return what they wrote, read
back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.operators import bars, models, quality
from tickvane.plans.market_jobs import TRADE_BARS_SQL
from tickvane.plans.series_jobs import ACCEPTED_BARS_SQL
from tickvane.schemas import TRADES
from tickvane.session import run_folder
from tickvane.sources import files, stores
from tickvane.sources.json_messages import parse_news_responses, parse_trade_frames
from tickvane.sources.tables import read_table, stream_table
from tickvane.streaming import ingest
from tickvane.streaming.common import run_available


def write_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_ingest_trade_frames(spark: SparkSession, root: str) -> DataFrame:
    """Captured frames to the trades table; frames without trades go to a quarantine with a reason.

    A checkpointed stream over all frames there are, so a stopped run resumes without loss or repeats.
    """
    out = run_folder(spark, "ingest-trade-frames")
    run_available(lambda: ingest.stream_trade_frames(stream_table(spark, root, "trade_frames"), out, f"{out}/checkpoint"))
    return stores.read_or_empty(spark, f"{out}/trades", TRADES + ", batch STRING").drop("batch")


INGEST_TRADE_FRAMES_SQL = """
WITH f AS (SELECT frame_id, received_at, payload FROM trade_frames
           WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
             AND json_type(payload, '$.data') = 'ARRAY'),
e AS (SELECT frame_id, received_at, unnest(range(CAST(json_array_length(payload, '$.data') AS BIGINT))) AS pos, payload FROM f)
SELECT frame_id, CAST(pos AS INTEGER) AS pos, received_at AS ts,
       json_extract_string(payload, '$.data[' || pos || '].s') AS symbol,
       CAST(json_extract(payload, '$.data[' || pos || '].p') AS DOUBLE) AS price,
       CAST(json_extract(payload, '$.data[' || pos || '].v') AS DOUBLE) AS volume
FROM e
"""


def run_frames_to_bars(spark: SparkSession, root: str) -> DataFrame:
    """Captured frames straight to hourly bars, with (frame_id, pos) as the trade tie-break."""
    trades, _ = parse_trade_frames(read_table(spark, root, "trade_frames"))
    return bars.frame_trade_bars(trades)


FRAMES_TO_BARS_SQL = f"""
WITH t AS ({INGEST_TRADE_FRAMES_SQL}),
w AS (SELECT *, time_bucket(INTERVAL 1 HOUR, ts AT TIME ZONE 'UTC', INTERVAL 4 MINUTE) + INTERVAL 1 HOUR AS bar,
             CAST(ts AT TIME ZONE 'UTC' AS DATE) AS trade_date FROM t WHERE price IS NOT NULL AND volume IS NOT NULL)
SELECT symbol, bar AS ts, trade_date, arg_max(price, (ts, frame_id, pos)) AS price,
       CAST(sum(CAST(volume AS DECIMAL(38,10))) AS DOUBLE) AS volume
FROM w GROUP BY symbol, bar, trade_date
"""


def run_ingest_bar_messages(spark: SparkSession, root: str) -> DataFrame:
    """Bar topic to the bars table; incomplete messages go to a quarantine with offset and reason.

    A checkpointed stream, so a stopped run resumes without loss or repeats.
    """
    out = run_folder(spark, "ingest-bar-messages")
    run_available(lambda: ingest.stream_bar_messages(stream_table(spark, root, "bar_messages"), out, f"{out}/checkpoint"))
    schema = "msg_offset BIGINT, symbol STRING, ts TIMESTAMP, price DOUBLE, volume DOUBLE"
    return stores.read_or_empty(spark, f"{out}/bars", schema).select("msg_offset", "symbol", "ts", "price", "volume")


INGEST_BAR_MESSAGES_SQL = ACCEPTED_BARS_SQL


def run_ingest_news_responses(spark: SparkSession, root: str) -> DataFrame:
    """Article-search responses to one article row each; unreadable responses are quarantined."""
    out = run_folder(spark, "ingest-news-responses")
    articles, rejected = parse_news_responses(read_table(spark, root, "news_responses"))
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    return write_table(spark, articles, f"{out}/articles")


INGEST_NEWS_RESPONSES_SQL = """
WITH r AS (SELECT response_id, retrieved_at, query, body FROM news_responses
           WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.articles') = 'ARRAY'),
e AS (SELECT *, unnest(range(CAST(json_array_length(body, '$.articles') AS BIGINT))) AS pos FROM r)
SELECT response_id, CAST(pos AS INTEGER) AS pos, query,
       json_extract_string(body, '$.articles[' || pos || '].title') AS title,
       json_extract_string(body, '$.articles[' || pos || '].description') AS description,
       timezone('UTC', try_strptime(json_extract_string(body, '$.articles[' || pos || '].publishedAt'),
                                    '%Y-%m-%dT%H:%M:%SZ')) AS date_time,
       json_extract_string(body, '$.articles[' || pos || '].source.name') AS source, retrieved_at
FROM e
"""


def run_read_forecast_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive lines parsed to forecast rows, blank and malformed lines skipped."""
    from tickvane.sources.json_messages import parse_archive_lines

    return parse_archive_lines(read_table(spark, root, "archive_lines"))


READ_FORECAST_ARCHIVE_SQL = """
WITH l AS (SELECT line_id, line FROM archive_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
p AS (SELECT line_id, json_extract_string(line, '$.symbol') AS symbol,
             timezone('UTC', try_strptime(json_extract_string(line, '$.timestamp'), '%Y-%m-%dT%H:%M:%S')) AS ts,
             CAST(json_extract(line, '$.price') AS DOUBLE) AS price, CAST(json_extract(line, '$.volume') AS DOUBLE) AS volume,
             timezone('UTC', try_strptime(json_extract_string(line, '$.prediction_time'), '%Y-%m-%dT%H:%M:%S'))
               AS prediction_time,
             CAST(json_extract(line, '$.predicted_price') AS DOUBLE) AS predicted_price FROM l)
SELECT * FROM p WHERE ts IS NOT NULL
"""


def run_append_forecast_archive(spark: SparkSession, root: str) -> DataFrame:
    """Append every forecast row to a new archive and read it back."""
    path = run_folder(spark, "forecast-archive")
    files.append_archive(read_table(spark, root, "forecasts"), path)
    return files.read_archive(spark, path).select("symbol", "ts", "price", "volume", "prediction_time",
                                                  "predicted_price")


APPEND_FORECAST_ARCHIVE_SQL = "SELECT symbol, ts, price, volume, prediction_time, predicted_price FROM forecasts"


def run_parse_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Training-log lines to run rows."""
    return files.parse_run_log(read_table(spark, root, "run_log"))


_RUNS = r"""
SELECT line_no, try_strptime(regexp_extract(line, 'Date:\s*(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::DATE AS run_date,
       CASE WHEN contains(line, 'Model: ') THEN regexp_extract(line, 'Model: ([^,]*)', 1) END AS model_path,
       CASE WHEN contains(line, 'Scaler: ') THEN regexp_extract(line, 'Scaler: ([^,]*)', 1) END AS scaler_path,
       TRY_CAST(CASE WHEN contains(line, 'Train Samples: ')
                     THEN regexp_extract(line, 'Train Samples: (\d+)', 1) END AS BIGINT) AS train_samples,
       TRY_CAST(regexp_extract(line, 'RMSE:\s*([-+]?(\d+\.?\d*|\.\d+))', 1) AS DOUBLE) AS rmse
FROM run_log
"""
PARSE_RUN_LOG_SQL = f"SELECT * FROM ({_RUNS}) WHERE run_date IS NOT NULL AND rmse IS NOT NULL AND isfinite(rmse)"


def run_best_run(spark: SparkSession, root: str) -> DataFrame:
    """The logged run with the lowest RMSE."""
    runs = files.parse_run_log(read_table(spark, root, "run_log"))
    return models.best_run(runs).select("line_no", "run_date", "model_path", "rmse")


BEST_RUN_SQL = f"SELECT line_no, run_date, model_path, rmse FROM ({PARSE_RUN_LOG_SQL}) ORDER BY rmse, run_date, line_no LIMIT 1"


def run_promote_model(spark: SparkSession, root: str) -> DataFrame:
    """Choose the model to serve and overwrite the one-row served-model table with it."""
    runs = files.parse_run_log(read_table(spark, root, "run_log"))
    path = run_folder(spark, "served-model")
    models.promote_model(runs).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


PROMOTE_MODEL_SQL = f"""
WITH r AS ({PARSE_RUN_LOG_SQL}),
c AS (SELECT * FROM r ORDER BY line_no DESC LIMIT 1),
e AS (SELECT * FROM r WHERE line_no <> (SELECT line_no FROM c)),
b AS (SELECT * FROM e ORDER BY rmse, run_date, line_no LIMIT 1),
w AS (SELECT coalesce((SELECT rmse FROM c) < (SELECT min(rmse) FROM e), true) AS win)
SELECT line_no, model_path, rmse, true AS promoted FROM c WHERE (SELECT win FROM w)
UNION ALL SELECT line_no, model_path, rmse, false FROM b WHERE NOT (SELECT win FROM w)
"""


def run_record_run(spark: SparkSession, root: str) -> DataFrame:
    """Record every logged run in a run history (twice, to show the append is idempotent)."""
    runs = files.parse_run_log(read_table(spark, root, "run_log")).select(
        F.col("line_no").alias("run_id"), F.lit(None).cast("string").alias("dataset"), "run_date", "model_path",
        "scaler_path", "train_samples", "rmse")
    path = run_folder(spark, "run-history")
    stores.record_runs(spark, runs, path)
    stores.record_runs(spark, runs, path)
    return stores.read_runs(spark, path)


RECORD_RUN_SQL = f"""
SELECT line_no AS run_id, CAST(NULL AS VARCHAR) AS dataset, run_date, model_path, scaler_path, train_samples, rmse
FROM ({PARSE_RUN_LOG_SQL})
"""


def run_read_labelled_text(spark: SparkSession, root: str) -> DataFrame:
    """Labelled text written as a Latin-1 CSV and read back, quoting intact."""
    path = run_folder(spark, "labelled-text")
    files.write_labelled_text(read_table(spark, root, "labelled_text"), path, numbered=True)
    return files.read_labelled_text(spark, path, numbered=True)


READ_LABELLED_TEXT_SQL = "SELECT line_no, sentiment, text FROM labelled_text"


def run_serving_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge all forecasts into a day-partitioned serving table, then replay the merge."""
    path = run_folder(spark, "serving")
    fc = read_table(spark, root, "forecasts")
    stores.merge_serving(spark, fc, path)
    stores.merge_serving(spark, fc, path)
    return stores.read_serving(spark, path)


SERVING_TABLE_UPSERT_SQL = """
SELECT symbol, ts, trade_date, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, max(forecast_id) AS forecast_id,
       arg_max(price, forecast_id) AS price, arg_max(volume, forecast_id) AS volume,
       arg_max(prediction_time, forecast_id) AS prediction_time, arg_max(predicted_price, forecast_id) AS predicted_price
FROM forecasts GROUP BY symbol, ts, trade_date
"""


def run_news_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge all stored articles into the news table on article identity, then replay the merge."""
    path = run_folder(spark, "news-table")
    arts = read_table(spark, root, "articles")
    stores.merge_news(spark, arts, path)
    stores.merge_news(spark, arts, path)
    return stores.read_news(spark, path)


NEWS_TABLE_UPSERT_SQL = """
SELECT arg_max(news_id, (retrieved_at, news_id)) AS news_id, title, date_time, source,
       max(retrieved_at) AS retrieved_at, arg_max_null(sentiment, (retrieved_at, news_id)) AS sentiment,
       count(DISTINCT news_id) AS copies
FROM articles GROUP BY title, description, date_time, source
"""


def run_write_bar_topic(spark: SparkSession, root: str) -> DataFrame:
    """Bars written as one JSON message each to a topic folder and parsed back."""
    path = run_folder(spark, "bar-topic")
    files.write_bar_topic(bars.trade_bars(read_table(spark, root, "trades")), path)
    return files.read_bar_topic(spark, path)


# Parsing the topic back must return exactly the hourly bars.
WRITE_BAR_TOPIC_SQL = TRADE_BARS_SQL


def run_trade_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw trade defects per symbol and day."""
    return quality.trade_quality_report(read_table(spark, root, "trades"))


TRADE_QUALITY_REPORT_SQL = """
WITH raw AS (SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows FROM trades GROUP BY 1, 2),
d AS (SELECT DISTINCT trade_id, ts, symbol, price, volume FROM trades),
m AS (SELECT *, max(ts) OVER (ORDER BY trade_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d),
p AS (SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS trades,
             count(*) FILTER (WHERE price IS NULL) AS null_price, count(*) FILTER (WHERE volume IS NULL) AS null_volume,
             count(*) FILTER (WHERE volume = 0) AS zero_volume,
             count(*) FILTER (WHERE ts < prior - INTERVAL 10 MINUTE) AS late FROM m GROUP BY 1, 2)
SELECT symbol, day, rows, rows - trades AS repeats, null_price, null_volume, zero_volume, late
FROM raw JOIN p USING (symbol, day)
"""


def run_approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of trade prices per symbol and day."""
    return quality.approx_price_quantiles(read_table(spark, root, "trades"))


def run_approx_distinct_titles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct titles per source and day."""
    return quality.approx_distinct_titles(read_table(spark, root, "articles"))
