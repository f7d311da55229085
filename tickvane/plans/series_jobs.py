"""Jobs over the daily price history and the bar topic of a data folder.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the tables; the test suite compares the two.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.operators import series
from tickvane.operators.common import distinct_bars
from tickvane.operators.news import TRACKED_SYMBOL
from tickvane.sources.json_messages import bar_timestamps, parse_bar_messages
from tickvane.sources.tables import read_table

AS_OF = date(2024, 2, 15)

_DAY = "try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE"
_DAYS = f"SELECT DISTINCT symbol, {_DAY} AS day FROM price_history WHERE {_DAY} IS NOT NULL"
_GAPS = f"SELECT symbol, day, CAST(day - lag(day) OVER (PARTITION BY symbol ORDER BY day) AS INTEGER) AS gap FROM ({_DAYS})"
_STREAKS = f"""SELECT symbol, day, CAST(sum(CASE WHEN gap = 1 THEN 0 ELSE 1 END)
       OVER (PARTITION BY symbol ORDER BY day ROWS UNBOUNDED PRECEDING) - 1 AS INTEGER) AS streak FROM ({_GAPS})"""
_WALL = ("coalesce(try_strptime(regexp_replace(trim(date), '([+-][0-9]{2}:?[0-9]{2}|Z)$', ''), '%Y-%m-%d %H:%M:%S'), "
         "try_strptime(regexp_replace(trim(date), '([+-][0-9]{2}:?[0-9]{2}|Z)$', ''), '%Y-%m-%d'))")
_CLOSES = f"""SELECT symbol, day, arg_max(close, (coalesce(ts, day::TIMESTAMP), close)) AS close
FROM (SELECT symbol, {_DAY} AS day, {_WALL} AS ts, close FROM price_history WHERE close IS NOT NULL)
WHERE day IS NOT NULL GROUP BY 1, 2"""
_SPLIT = f"""SELECT symbol, day, close,
  CASE WHEN percent_rank() OVER (PARTITION BY symbol ORDER BY day) <= 0.75 THEN 'train' ELSE 'test' END AS split
FROM ({_CLOSES})"""
_SCALED = f"""WITH s AS ({_SPLIT}),
st AS (SELECT symbol, min(close) AS lo, max(close) AS hi FROM s WHERE split = 'train' GROUP BY 1)
SELECT s.*, lo, hi, CASE WHEN hi = lo THEN 0.0 ELSE (close - lo) / (hi - lo) END AS x FROM s JOIN st USING (symbol)"""
_WINDOWS = f"""WITH x AS ({_SCALED}),
w AS (SELECT *, row_number() OVER (PARTITION BY symbol, split ORDER BY day) AS n,
  lag(x, 7) OVER p AS f1, lag(x, 6) OVER p AS f2, lag(x, 5) OVER p AS f3, lag(x, 4) OVER p AS f4,
  lag(x, 3) OVER p AS f5, lag(x, 2) OVER p AS f6, lag(x, 1) OVER p AS f7
  FROM x WINDOW p AS (PARTITION BY symbol, split ORDER BY day))
SELECT * FROM w WHERE n > 7"""


def history_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily closes of the history table split chronologically into train and test."""
    return series.chronological_split(series.daily_closes(read_table(spark, root, "price_history")))


def scaled_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily closes with split and min-max scaling fitted on each symbol's train rows."""
    split = history_series(spark, root)
    return series.minmax_scale(split, series.fit_minmax(split))


def history_windows(spark: SparkSession, root: str) -> DataFrame:
    """Seven-step supervised windows of the scaled history."""
    return series.supervised_windows(scaled_history(spark, root))


def run_read_price_history(spark: SparkSession, root: str) -> DataFrame:
    """History rows with wall-clock timestamps (offsets dropped)."""
    return series.read_history(read_table(spark, root, "price_history"))


READ_PRICE_HISTORY_SQL = f"SELECT symbol, {_WALL} AS ts, close FROM price_history"


def run_calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Date parts and day key of each history date."""
    return series.calendar_parts(read_table(spark, root, "price_history"))


CALENDAR_PARTS_SQL = f"""
SELECT symbol, date, day, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(day(day) AS INTEGER) AS dom, strftime(day, '%Y-%m-%d') AS day_key
FROM (SELECT DISTINCT symbol, date, {_DAY} AS day FROM price_history) WHERE day IS NOT NULL
"""


def run_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days since the previous history day, per symbol."""
    return series.day_gaps(series.history_days(read_table(spark, root, "price_history")))


DAY_GAPS_SQL = _GAPS


def run_streak_ids(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive history days, numbered per symbol."""
    return series.streak_ids(series.history_days(read_table(spark, root, "price_history")))


STREAK_IDS_SQL = _STREAKS


def run_streak_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Length of every run of consecutive history days."""
    return series.streak_lengths(series.streak_ids(series.history_days(read_table(spark, root, "price_history"))))


STREAK_LENGTHS_SQL = f"""
SELECT symbol, streak, min(day) AS first_day, max(day) AS last_day, count(*) AS days FROM ({_STREAKS}) GROUP BY 1, 2
"""


def run_keep_long_streaks(spark: SparkSession, root: str) -> DataFrame:
    """The continuity gate: history days in runs of at least 90 days."""
    return series.keep_long_streaks(read_table(spark, root, "price_history"))


KEEP_LONG_STREAKS_SQL = f"""
WITH s AS ({_STREAKS}),
l AS (SELECT symbol, streak FROM s GROUP BY 1, 2 HAVING count(*) >= 90)
SELECT s.symbol, s.day, s.streak, c.close FROM s JOIN l USING (symbol, streak) JOIN ({_CLOSES}) c USING (symbol, day)
"""


def run_chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's daily closes split into the first 75% (train) and the rest (test)."""
    return history_series(spark, root).select("symbol", "day", "close", "split", "seq")


CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT symbol, day, close, split, CAST(row_number() OVER (PARTITION BY symbol, split ORDER BY day) AS INTEGER) AS seq
FROM ({_SPLIT})
"""


def run_minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Closes scaled with per-symbol train min and max."""
    return scaled_history(spark, root).select("symbol", "day", "close", "lo", "hi", "x")


MINMAX_SCALE_SQL = f"SELECT symbol, day, close, lo, hi, x FROM ({_SCALED})"


def run_minmax_inverse(spark: SparkSession, root: str) -> DataFrame:
    """Scaled closes mapped back to prices."""
    return scaled_history(spark, root).select("symbol", "day", series.minmax_inverse("x").alias("price"))


MINMAX_INVERSE_SQL = f"SELECT symbol, day, x * (hi - lo) + lo AS price FROM ({_SCALED})"


def run_supervised_windows(spark: SparkSession, root: str) -> DataFrame:
    """Seven previous scaled closes as features and the current one as label."""
    return history_windows(spark, root).select("symbol", "split", "day", *[f"f{i}" for i in range(1, 8)], "label")


SUPERVISED_WINDOWS_SQL = f"SELECT symbol, split, day, f1, f2, f3, f4, f5, f6, f7, x AS label FROM ({_WINDOWS})"


def run_forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE and MAE of the repeat-last-close forecast per symbol."""
    from tickvane.operators.models import naive_forecast_metrics

    return naive_forecast_metrics(history_windows(spark, root))


FORECAST_METRICS_SQL = f"""
SELECT symbol, count(*) AS n, round(sqrt(avg((f7 * (hi - lo) + lo - close) ^ 2)), 2) AS rmse,
       avg(abs(f7 * (hi - lo) + lo - close)) AS mae
FROM ({_WINDOWS}) WHERE split = 'test' GROUP BY symbol
"""


def run_trailing_windows(spark: SparkSession, root: str) -> DataFrame:
    """For each bar, its own and the six previous bar prices of its symbol."""
    bars = distinct_bars(read_table(spark, root, "forecasts"))
    return series.trailing_windows(bars)


TRAILING_WINDOWS_SQL = """
WITH b AS (SELECT DISTINCT symbol, ts, trade_date, price FROM forecasts),
w AS (SELECT symbol, ts, trade_date, row_number() OVER p AS n,
  lag(price, 6) OVER p AS p1, lag(price, 5) OVER p AS p2, lag(price, 4) OVER p AS p3, lag(price, 3) OVER p AS p4,
  lag(price, 2) OVER p AS p5, lag(price, 1) OVER p AS p6, price AS p7
  FROM b WINDOW p AS (PARTITION BY symbol ORDER BY ts, trade_date))
SELECT symbol, ts, trade_date, p1, p2, p3, p4, p5, p6, p7 FROM w WHERE n >= 7
"""


def run_seed_prices(spark: SparkSession, root: str) -> DataFrame:
    """The tracked symbol's first hour-23 price on each of the eight days before the as-of date."""
    return series.seed_prices(read_table(spark, root, "forecasts"), TRACKED_SYMBOL, AS_OF)


SEED_PRICES_SQL = """
WITH d AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, min(ts) AS ts, arg_min(price, (ts, forecast_id)) AS price
           FROM forecasts WHERE symbol = 'KORVA:ZEN-USD' AND ts >= TIMESTAMPTZ '2024-02-07 00:00:00+00'
             AND ts < TIMESTAMPTZ '2024-02-15 00:00:00+00' AND hour(ts AT TIME ZONE 'UTC') = 23 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS seq, day, ts, price FROM d
"""


def accepted_bars(spark: SparkSession, root: str) -> DataFrame:
    """Accepted bars of the bar topic, one per message offset."""
    accepted, _ = parse_bar_messages(read_table(spark, root, "bar_messages").distinct())
    return accepted


def run_warm_start(spark: SparkSession, root: str) -> DataFrame:
    """Stored hour-23 seed prices ahead of the live bars from the as-of date on."""
    seeds = series.seed_prices(read_table(spark, root, "forecasts"), TRACKED_SYMBOL, AS_OF)
    start = datetime.combine(AS_OF, datetime.min.time(), tzinfo=timezone.utc)
    live = accepted_bars(spark, root).filter((F.col("symbol") == TRACKED_SYMBOL) & (F.col("ts") >= F.lit(start)))
    return series.warm_start(seeds, live)


def run_local_time(spark: SparkSession, root: str) -> DataFrame:
    """Bar topic timestamps parsed and shifted to UTC+7 wall-clock time."""
    return bar_timestamps(read_table(spark, root, "bar_messages").distinct(), hours=7)


ACCEPTED_BARS_SQL = """
WITH m AS (SELECT DISTINCT msg_offset, value FROM bar_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
p AS (SELECT msg_offset, json_extract_string(value, '$.symbol') AS symbol,
             CAST(json_extract(value, '$.price') AS DOUBLE) AS price,
             CAST(json_extract(value, '$.volume') AS DOUBLE) AS volume,
             timezone('UTC', try_strptime(json_extract_string(value, '$."@timestamp"'), '%Y-%m-%dT%H:%M:%SZ')) AS ts
      FROM m)
SELECT msg_offset, symbol, ts, price, volume FROM p
WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL AND ts IS NOT NULL
"""

LOCAL_TIME_SQL = """
WITH m AS (SELECT DISTINCT msg_offset, value FROM bar_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
p AS (SELECT msg_offset, json_extract_string(value, '$."@timestamp"') AS raw FROM m),
t AS (SELECT *, timezone('UTC', try_strptime(raw, '%Y-%m-%dT%H:%M:%SZ')) AS ts FROM p)
SELECT msg_offset, raw, ts, ts + INTERVAL 7 HOUR AS local_ts FROM t
"""

WARM_START_SQL = f"""
WITH s AS ({SEED_PRICES_SQL}),
l AS (SELECT * FROM ({ACCEPTED_BARS_SQL}) WHERE symbol = 'KORVA:ZEN-USD' AND ts >= TIMESTAMPTZ '2024-02-15 00:00:00+00'),
u AS (SELECT ts, price, true AS is_seed, NULL::BIGINT AS msg_offset FROM s
      UNION ALL SELECT ts, price, false, msg_offset FROM l)
SELECT CAST(row_number() OVER (ORDER BY is_seed DESC, ts, msg_offset) AS INTEGER) AS seq, ts, price, is_seed FROM u
"""
