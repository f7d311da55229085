"""Jobs over the trade and forecast tables of a data folder.

Each ``run_*`` function takes a session and the folder holding the tables and
returns the result DataFrame. The ``*_SQL`` constants state the same results
in DuckDB SQL over views named like the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.operators import bars, filters, listings, networks, prices, series
from tickvane.operators.common import distinct_bars
from tickvane.plans import dashboard
from tickvane.session import run_folder
from tickvane.sources.tables import read_table

DAY_RANGE = ("2024-01-08", "2024-01-21")
TARGET_RANGE = ("2024-01-15", "2024-01-28")
LATEST_RANGE = ("2024-02-01T00:00", "2024-02-03T23:59")
VOLUME_RANGE = ("2024-01-08T00:00", "2024-01-10T12:30")
V1_RANGE = ("2024-01-08T00:00", "2024-01-09T06:29")
CHOSEN_SYMBOLS = ["KORVA:ZEN-USD", "TELLIS:QAAK-USDX"]


def run_trade_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars (closing at minute 4) from the trades table."""
    return bars.trade_bars(read_table(spark, root, "trades"))


TRADE_BARS_SQL = """
WITH t AS (SELECT DISTINCT trade_id, ts, symbol, price, volume FROM trades
           WHERE price IS NOT NULL AND volume IS NOT NULL),
w AS (SELECT *, time_bucket(INTERVAL 1 HOUR, ts AT TIME ZONE 'UTC', INTERVAL 4 MINUTE) + INTERVAL 1 HOUR AS bar,
             CAST(ts AT TIME ZONE 'UTC' AS DATE) AS trade_date FROM t)
SELECT symbol, bar AS ts, trade_date, arg_max(price, (ts, trade_id)) AS price,
       CAST(sum(CAST(volume AS DECIMAL(38,10))) AS DOUBLE) AS volume
FROM w GROUP BY symbol, bar, trade_date
"""


def run_filter_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Trades of two chosen instruments."""
    t = read_table(spark, root, "trades")
    return filters.filter_symbols(t, CHOSEN_SYMBOLS).select("trade_id", "symbol", "ts", "price", "volume")


FILTER_SYMBOLS_SQL = """
SELECT trade_id, symbol, ts, price, volume FROM trades WHERE symbol IN ('KORVA:ZEN-USD', 'TELLIS:QAAK-USDX')
"""


def run_filter_day_range(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows of a day range, both end days whole."""
    f = read_table(spark, root, "forecasts")
    return filters.filter_day_range(f, "ts", *DAY_RANGE).select("forecast_id", "symbol", "ts")


FILTER_DAY_RANGE_SQL = """
SELECT forecast_id, symbol, ts FROM forecasts
WHERE ts >= TIMESTAMPTZ '2024-01-08 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-22 00:00:00+00'
"""


def run_daily_close(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and day of the range: latest bar price and the day's bar volume."""
    return prices.daily_close(read_table(spark, root, "forecasts"), *DAY_RANGE)


DAILY_CLOSE_SQL = """
WITH b AS (SELECT DISTINCT symbol, ts, trade_date, price, volume FROM forecasts
           WHERE ts >= TIMESTAMPTZ '2024-01-08 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-22 00:00:00+00')
SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, max(ts) AS last_ts,
       arg_max(price, (ts, trade_date)) AS close, CAST(sum(CAST(volume AS DECIMAL(38,10))) AS DOUBLE) AS volume
FROM b GROUP BY 1, 2
"""


def run_daily_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and bar day: the forecast with the latest target inside the target range."""
    return prices.daily_forecast(read_table(spark, root, "forecasts"), *TARGET_RANGE)


DAILY_FORECAST_SQL = """
SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       arg_max(ts, (prediction_time, forecast_id)) AS ts, max(prediction_time) AS prediction_time,
       arg_max(predicted_price, (prediction_time, forecast_id)) AS predicted_price
FROM forecasts
WHERE prediction_time >= TIMESTAMPTZ '2024-01-15 00:00:00+00' AND prediction_time < TIMESTAMPTZ '2024-01-29 00:00:00+00'
GROUP BY 1, 2
"""


def run_daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and day: latest bar, its forecast and target, and the day's bar volume."""
    return prices.daily_snapshot(read_table(spark, root, "forecasts"), *DAY_RANGE)


DAILY_SNAPSHOT_SQL = """
WITH f AS (SELECT DISTINCT * FROM forecasts
           WHERE ts >= TIMESTAMPTZ '2024-01-08 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-22 00:00:00+00'),
l AS (SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
             arg_max((ts, price, predicted_price, prediction_time), (ts, trade_date, forecast_id)) AS r
      FROM f GROUP BY 1, 2),
v AS (SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
             CAST(sum(CAST(volume AS DECIMAL(38,10))) AS DOUBLE) AS volume
      FROM (SELECT DISTINCT symbol, ts, trade_date, volume FROM f) GROUP BY 1, 2)
SELECT l.symbol, l.day, r[1] AS last_ts, r[2] AS close, r[3] AS predicted_price, r[4] AS prediction_time, v.volume
FROM l JOIN v USING (symbol, day)
"""


def run_first_forecast_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and day: the predicted price of the day's earliest forecast row."""
    return prices.first_forecast_of_day(read_table(spark, root, "forecasts"))


FIRST_FORECAST_OF_DAY_SQL = """
SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, min(ts) AS ts,
       arg_min(predicted_price, (ts, forecast_id)) AS predicted_price
FROM forecasts GROUP BY 1, 2
"""


def run_total_volume(spark: SparkSession, root: str) -> DataFrame:
    """Total bar volume over a minute range."""
    return prices.total_volume(read_table(spark, root, "forecasts"), *VOLUME_RANGE)


TOTAL_VOLUME_SQL = """
SELECT coalesce(CAST(sum(CAST(volume AS DECIMAL(38,10))) AS DOUBLE), 0.0) AS total_volume
FROM (SELECT DISTINCT symbol, ts, trade_date, volume FROM forecasts
      WHERE ts >= TIMESTAMPTZ '2024-01-08 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-10 12:31:00+00')
"""


def run_latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recent forecast rows of a minute range."""
    return prices.latest_prices(read_table(spark, root, "forecasts"), *LATEST_RANGE)


LATEST_PRICES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, forecast_id DESC) AS INTEGER) AS pos, forecast_id, symbol, ts,
       price, volume, predicted_price AS prediction, prediction_time AS timestamp_prediction
FROM (SELECT DISTINCT * FROM forecasts
      WHERE ts >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-02-04 00:00:00+00')
ORDER BY ts DESC, forecast_id DESC LIMIT 10
"""


def run_attach_total_volume(spark: SparkSession, root: str) -> DataFrame:
    """The latest-price rows with the range's total volume on each."""
    f = read_table(spark, root, "forecasts")
    latest = prices.latest_prices(f, *LATEST_RANGE).select("forecast_id", "ts", "price")
    return prices.attach_total_volume(latest, prices.total_volume(f, *LATEST_RANGE))


ATTACH_TOTAL_VOLUME_SQL = """
WITH l AS (SELECT DISTINCT forecast_id, ts, price FROM forecasts
           WHERE ts >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-02-04 00:00:00+00'
           ORDER BY ts DESC, forecast_id DESC LIMIT 10),
v AS (SELECT coalesce(CAST(sum(CAST(volume AS DECIMAL(38,10))) AS DOUBLE), 0.0) AS total_volume
      FROM (SELECT DISTINCT symbol, ts, trade_date, volume FROM forecasts
            WHERE ts >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-02-04 00:00:00+00'))
SELECT l.*, v.total_volume FROM l, v
"""


def run_forecast_records(spark: SparkSession, root: str) -> DataFrame:
    """Six-field forecast records with the target a fixed 7 days after the bar."""
    f = read_table(spark, root, "forecasts").select(
        "forecast_id", "symbol", "ts", "price", "volume", "predicted_price").distinct()
    return prices.forecast_records(f, keys=("forecast_id",))

FORECAST_RECORDS_SQL = """
SELECT DISTINCT forecast_id, symbol, ts, price, volume, ts + INTERVAL 7 DAY AS prediction_time, predicted_price
FROM forecasts
"""


def run_date_axis(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bar dates and forecast target dates."""
    return prices.date_axis(read_table(spark, root, "forecasts"))


DATE_AXIS_SQL = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM forecasts
UNION SELECT CAST(prediction_time AT TIME ZONE 'UTC' AS DATE) FROM forecasts
"""


def run_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecasts against the bar price at their target time, per symbol."""
    return prices.forecast_backtest(read_table(spark, root, "forecasts"))


FORECAST_BACKTEST_SQL = """
WITH f AS (SELECT DISTINCT forecast_id, symbol, prediction_time, predicted_price, price FROM forecasts),
a AS (SELECT symbol, ts, max(price) AS actual FROM forecasts GROUP BY 1, 2)
SELECT f.symbol, count(*) AS n, sqrt(avg((predicted_price - actual) ^ 2)) AS rmse,
       avg(abs(predicted_price - actual)) AS mae, sqrt(avg((f.price - actual) ^ 2)) AS naive_rmse
FROM f JOIN a ON f.symbol = a.symbol AND f.prediction_time = a.ts GROUP BY f.symbol
"""


def run_top_symbols_by_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the ten symbols with the most traded volume."""
    return listings.top_symbols_by_volume(read_table(spark, root, "trades"))


TOP_SYMBOLS_BY_VOLUME_SQL = """
WITH d AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, symbol,
                  CAST(sum(CAST(volume AS DECIMAL(38,10))) AS DOUBLE) AS volume
           FROM (SELECT DISTINCT trade_id, ts, symbol, volume FROM trades WHERE volume IS NOT NULL) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY volume DESC, symbol) AS rank FROM d)
SELECT day, CAST(rank AS INTEGER) AS rank, symbol, volume FROM r WHERE rank <= 10
"""


def run_market_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard series for a two-week range."""
    return dashboard.market_dashboard(read_table(spark, root, "forecasts"), read_table(spark, root, "articles"),
                                      *DAY_RANGE)


MARKET_DASHBOARD_SQL = """
WITH b AS (SELECT DISTINCT symbol, ts, trade_date, price, volume FROM forecasts
           WHERE ts >= TIMESTAMPTZ '2024-01-08 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-22 00:00:00+00'),
act AS (SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, arg_max(price, (ts, trade_date)) AS close,
               CAST(sum(CAST(volume AS DECIMAL(38,10))) AS DOUBLE) AS volume FROM b GROUP BY 1, 2),
fc AS (SELECT symbol, CAST(prediction_time AT TIME ZONE 'UTC' AS DATE) AS day,
              arg_min(predicted_price, (ts, forecast_id)) AS forecast FROM forecasts
       WHERE prediction_time >= TIMESTAMPTZ '2024-01-08 00:00:00+00'
         AND prediction_time < TIMESTAMPTZ '2024-01-22 00:00:00+00' GROUP BY 1, 2),
a AS (SELECT DISTINCT news_id, date_time, sentiment FROM articles
      WHERE date_time >= TIMESTAMPTZ '2024-01-08 00:00:00+00' AND date_time < TIMESTAMPTZ '2024-01-22 00:00:00+00'),
nw AS (SELECT CAST(date_time AT TIME ZONE 'UTC' AS DATE) AS day,
              count(*) FILTER (WHERE sentiment IS NOT DISTINCT FROM 'Positive') AS pos,
              count(*) FILTER (WHERE sentiment IS NOT DISTINCT FROM 'Negative') AS neg,
              count(*) FILTER (WHERE sentiment IS DISTINCT FROM 'Positive'
                               AND sentiment IS DISTINCT FROM 'Negative') AS neu FROM a GROUP BY 1),
sym AS (SELECT symbol FROM act UNION SELECT symbol FROM fc),
ax AS (SELECT symbol, day FROM act UNION SELECT symbol, day FROM fc UNION SELECT symbol, day FROM sym, nw)
SELECT ax.symbol, ax.day, act.close, act.volume, fc.forecast,
       CAST(coalesce(nw.pos, 0) AS BIGINT) AS pos, CAST(coalesce(nw.neg, 0) AS BIGINT) AS neg,
       CAST(coalesce(nw.neu, 0) AS BIGINT) AS neu,
       CASE WHEN coalesce(nw.pos + nw.neg + nw.neu, 0) = 0 THEN 0.0
            WHEN nw.neg > nw.pos THEN -nw.neg / (nw.pos + nw.neg + nw.neu)
            ELSE nw.pos / (nw.pos + nw.neg + nw.neu) END AS ratio
FROM ax LEFT JOIN act USING (symbol, day) LEFT JOIN fc USING (symbol, day) LEFT JOIN nw USING (day)
"""


def run_headline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol over the range: article count, volume, last price and last forecast."""
    return dashboard.headline_metrics(read_table(spark, root, "forecasts"), read_table(spark, root, "articles"),
                                      *DAY_RANGE)


HEADLINE_METRICS_SQL = """
WITH f AS (SELECT * FROM forecasts
           WHERE ts >= TIMESTAMPTZ '2024-01-08 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-22 00:00:00+00'),
v AS (SELECT symbol, CAST(round(sum(CAST(volume AS DECIMAL(38,10))), 4) AS DECIMAL(38,4)) AS volume
      FROM (SELECT DISTINCT symbol, ts, trade_date, volume FROM f) GROUP BY 1),
l AS (SELECT symbol, arg_max(price, (ts, trade_date, forecast_id)) AS last_price FROM f GROUP BY 1),
t AS (SELECT symbol, arg_max(predicted_price, (prediction_time, forecast_id)) AS last_forecast FROM forecasts
      WHERE prediction_time >= TIMESTAMPTZ '2024-01-08 00:00:00+00'
        AND prediction_time < TIMESTAMPTZ '2024-01-22 00:00:00+00' GROUP BY 1),
n AS (SELECT count(DISTINCT news_id) AS news FROM articles
      WHERE date_time >= TIMESTAMPTZ '2024-01-08 00:00:00+00' AND date_time < TIMESTAMPTZ '2024-01-22 00:00:00+00')
SELECT v.symbol, n.news, v.volume, l.last_price, t.last_forecast
FROM v JOIN l USING (symbol) LEFT JOIN t USING (symbol) CROSS JOIN n
"""


def run_align_actual_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The tracked symbol's daily close and forecasts on one date axis."""
    return dashboard.align_actual_forecast(read_table(spark, root, "forecasts"))


ALIGN_ACTUAL_FORECAST_SQL = """
WITH f AS (SELECT * FROM forecasts WHERE symbol = 'KORVA:ZEN-USD'),
a AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, arg_max(price, (ts, trade_date)) AS close FROM f GROUP BY 1),
p AS (SELECT CAST(prediction_time AT TIME ZONE 'UTC' AS DATE) AS day,
             arg_min(predicted_price, (ts, forecast_id)) AS forecast FROM f GROUP BY 1)
SELECT coalesce(a.day, p.day) AS day, a.close, p.forecast FROM a FULL OUTER JOIN p ON a.day = p.day
"""


def run_range_report_v1(spark: SparkSession, root: str) -> DataFrame:
    """The minute-range API response as named result sets."""
    from tickvane.plans import reports

    return reports.as_records(reports.report_v1(read_table(spark, root, "forecasts"),
                                                read_table(spark, root, "articles"), *V1_RANGE))


def run_range_report_v2(spark: SparkSession, root: str) -> DataFrame:
    """The day-range API response with separate actual and forecast series."""
    from tickvane.plans import reports

    return reports.as_records(reports.report_v2(read_table(spark, root, "forecasts"),
                                                read_table(spark, root, "articles"), *DAY_RANGE))


def run_range_report_v3(spark: SparkSession, root: str) -> DataFrame:
    """The day-range API response with one combined daily series."""
    from tickvane.plans import reports

    return reports.as_records(reports.report_v3(read_table(spark, root, "forecasts"),
                                                read_table(spark, root, "articles"), *DAY_RANGE))


def run_bar_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars from trades scored with the fixed seven-price weights, as forecast records."""
    from tickvane.operators import models, series
    from tickvane.streaming.forecasts import WEIGHTS

    b = bars.trade_bars(read_table(spark, root, "trades"))
    scored = series.trailing_windows(b, keep=("price", "volume")).withColumn(
        "predicted_price", models.fixed_weight_forecast([F.col(f"p{i}") for i in range(1, 8)], WEIGHTS))
    return prices.forecast_records(scored, keys=("trade_date",)).select(
        "symbol", "ts", "trade_date", "price", "volume", "prediction_time", "predicted_price")


BAR_FORECASTS_SQL = f"""
WITH b AS ({TRADE_BARS_SQL}),
w AS (SELECT *, row_number() OVER p AS n, lag(price, 6) OVER p AS p1, lag(price, 5) OVER p AS p2,
             lag(price, 4) OVER p AS p3, lag(price, 3) OVER p AS p4, lag(price, 2) OVER p AS p5,
             lag(price, 1) OVER p AS p6 FROM b WINDOW p AS (PARTITION BY symbol ORDER BY ts, trade_date))
SELECT symbol, ts, trade_date, price, volume, ts + INTERVAL 7 DAY AS prediction_time,
       (p1 * 1.0 + p2 * 1.0 + p3 * 2.0 + p4 * 4.0 + p5 * 8.0 + p6 * 16.0 + price * 32.0) / 64.0 AS predicted_price
FROM w WHERE n >= 7
"""


def run_symbol_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and UTC day: distinct bar hours, out of 24, in the forecast table."""
    return prices.day_coverage(read_table(spark, root, "forecasts"))


SYMBOL_DAY_COVERAGE_SQL = """
SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT hour(ts AT TIME ZONE 'UTC')) AS hours,
       24 - count(DISTINCT hour(ts AT TIME ZONE 'UTC')) AS missing_hours
FROM forecasts GROUP BY 1, 2
"""


def run_network_forecasts(spark: SparkSession, root: str, network: networks.Network) -> DataFrame:
    """Every stored bar scored by a recurrent network from its symbol's last seven prices.

    The weights are saved to the model store, and the loaded model scores.
    """
    path = f"{run_folder(spark, 'network-forecasts')}/model"
    networks.save_network(spark, network, path)
    stored = distinct_bars(read_table(spark, root, "forecasts"))
    return networks.network_forecasts(stored, series.trailing_windows(stored), networks.load_network(spark, path))
