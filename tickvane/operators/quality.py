"""Data-quality and distribution reports over raw trades and articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvane.functions.timeparse import utc_day
from tickvane.operators.common import balanced_bounds, block_number, broadcast_if_small, distinct_articles

LATE_MINUTES = 10


ROWS_PER_BLOCK = 1_000_000
# The bounds of blocks are literals in the plan, so their number stays limited and blocks grow beyond it.
MAX_BLOCKS = 10_000


def running_max_before(df: DataFrame, order: str, value: str, blocks: int,
                       rows_per_block: int = ROWS_PER_BLOCK, by: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``prior_max``: the greatest ``value`` over all rows with a smaller ``order`` (NULL for the first).

    With ``by`` only rows with the same values there count. The running maximum is
    computed without moving all rows, or all rows of a frequent key, into one task:
    ``order`` is cut at its quantiles into blocks of about ``rows_per_block`` rows
    (at least ``blocks``), each block's maximum (one small row) is
    prefix-maximised over the blocks and combined with the running maximum inside
    the block.
    """
    n_blocks = min(MAX_BLOCKS, max(1, blocks, -(-df.count() // rows_per_block)))
    b = df.withColumn("_block", block_number(F.col(order), balanced_bounds(df, order, n_blocks)))
    prefix = (b.groupBy(*by, "_block").agg(F.max(value).alias("_bmax"))
              .select(*[F.col(c).alias(f"_by_{c}") for c in by], F.col("_block").alias("_own"),
                      F.max("_bmax").over(Window.partitionBy(*by).orderBy("_block")
                                          .rowsBetween(Window.unboundedPreceding, -1)).alias("_before_block")))
    inner = Window.partitionBy(*by, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = b.withColumn("_in_block", F.max(value).over(inner))
    same = [F.col("_block") == F.col("_own"), *[F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by]]
    return (within.join(broadcast_if_small(prefix), same)
            .withColumn("prior_max", F.greatest("_before_block", "_in_block")).select(*df.columns, "prior_max"))


def trade_quality_report(trades: DataFrame, late_minutes: int = LATE_MINUTES, blocks: int | None = None) -> DataFrame:
    """Per symbol and UTC day: rows, repeats, NULL prices and volumes, zero volumes and late arrivals.

    A trade is late when its ts is more than ``late_minutes`` earlier than the
    greatest ts among all trades with a smaller trade_id.
    """
    spark = trades.sparkSession
    n_blocks = blocks or max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    raw = trades.groupBy("symbol", utc_day("ts").alias("day")).agg(F.count("*").alias("rows"))
    distinct = trades.select("trade_id", "ts", "symbol", "price", "volume").distinct()
    flagged = running_max_before(distinct, "trade_id", "ts", n_blocks)
    late = F.col("ts") < F.col("prior_max") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(late_minutes))
    per = flagged.groupBy("symbol", utc_day("ts").alias("day")).agg(
        F.count("*").alias("trades"), F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("volume").isNull()).alias("null_volume"),
        F.count_if(F.col("volume") == 0).alias("zero_volume"), F.count_if(late).alias("late"))
    return (raw.join(per, ["symbol", "day"])
            .select("symbol", "day", "rows", (F.col("rows") - F.col("trades")).alias("repeats"),
                    "null_price", "null_volume", "zero_volume", "late"))


def approx_price_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol and UTC day: exact count, approximate median and 95th percentile of prices."""
    t = trades.select("trade_id", "ts", "symbol", "price").distinct().filter(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (t.groupBy("symbol", utc_day("ts").alias("day")).agg(F.count("*").alias("n"), q.alias("q"))
            .select("symbol", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def approx_distinct_titles(articles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source and UTC day: an estimate of distinct titles (HyperLogLog++) and the exact article count."""
    a = distinct_articles(articles, "date_time", "source", "title").filter(
        F.col("date_time").isNotNull() & F.col("source").isNotNull())
    return a.groupBy("source", utc_day("date_time").alias("day")).agg(
        F.approx_count_distinct("title", rsd).alias("titles"), F.count("*").alias("articles"))
