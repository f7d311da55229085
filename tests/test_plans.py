"""Plan shape: filters reach the Parquet scan, scans are pruned, and no Python runs over raw rows."""

from pyspark.sql import functions as F

from tests.support import data_dir
from tickvane.operators import bars, prices
from tickvane.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_is_pushed_to_the_scan(spark):
    df = prices.daily_close(read_table(spark, data_dir("sf0.01"), "forecasts"), "2024-01-08", "2024-01-21")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan


def test_bars_read_only_needed_columns_and_stay_on_the_jvm(spark):
    df = bars.trade_bars(read_table(spark, data_dir("sf0.01"), "trades"))
    plan = _plan(df)
    assert "frame_id" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SortAggregate" not in plan


def test_serving_range_reads_prune_day_partitions(spark, tmp_path):
    from datetime import datetime, timezone

    from tickvane.sources import stores

    path = str(tmp_path / "serving")
    stores.merge_serving(spark, read_table(spark, data_dir("sf0.01"), "forecasts"), path)
    lo = datetime(2024, 1, 8, tzinfo=timezone.utc)
    hi = datetime(2024, 1, 10, tzinfo=timezone.utc)
    df = stores.read_serving(spark, path, lo, hi)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(day" in plan and "day#" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert df.count() == read_table(spark, data_dir("sf0.01"), "forecasts").filter(
        (F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi))).select("symbol", "ts", "trade_date").distinct().count()
