"""The whole service rebuilt from its raw captures: stores first, then the dashboard from the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.operators import bars, models, series
from tickvane.plans.dashboard import whole_dashboard
from tickvane.plans.model_jobs import capture_news
from tickvane.session import run_folder
from tickvane.sources.json_messages import parse_trade_frames
from tickvane.sources.tables import read_table
from tickvane.streaming.forecasts import WEIGHTS


def run_dashboard_from_captures(spark: SparkSession, root: str) -> DataFrame:
    """Trade frames and news responses to bars, forecasts, labelled articles and the daily dashboard.

    Unreadable frames and responses go to quarantines with a reason.
    """
    work = run_folder(spark, "dashboard-from-captures")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    trades, rejected = parse_trade_frames(read_table(spark, root, "trade_frames"))
    rejected.write.parquet(f"{work}/rejected-frames")
    hourly = stored(bars.frame_trade_bars(stored(trades, "trades")), "bars")
    prices = [F.col(f"p{i}") for i in range(1, len(WEIGHTS) + 1)]
    made = series.trailing_windows(hourly, len(WEIGHTS), keep=("price", "volume")).select(
        F.unix_date("trade_date").cast("bigint").alias("forecast_id"),  # orders the two bars that a midnight window can have
        "symbol", "ts", "trade_date", "price", "volume", (F.col("ts") + F.expr("INTERVAL 7 DAYS")).alias("prediction_time"),
        models.fixed_weight_forecast(prices, WEIGHTS).alias("predicted_price"))
    forecasts = stored(made, "forecasts")
    return whole_dashboard(hourly, forecasts, capture_news(spark, root, forecasts, f"{work}/articles"))
