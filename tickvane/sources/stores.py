"""Keyed stores: the day-partitioned forecast serving table, the news table and the run history.

Each merge reads only the partitions a batch touches, reduces old and new
rows to one row per key, writes the result whole beside the table, and then
overwrites just those partitions (dynamic partition overwrite). Replaying a
batch leaves the table unchanged, and the next merge first completes one that
was interrupted while it overwrote.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.functions.timeparse import utc_day

SERVING_SCHEMA = ("symbol STRING, ts TIMESTAMP, trade_date DATE, day DATE, forecast_id BIGINT, price DOUBLE, "
                  "volume DOUBLE, prediction_time TIMESTAMP, predicted_price DOUBLE")
NEWS_SCHEMA = ("news_id BIGINT, title STRING, date_time TIMESTAMP, source STRING, retrieved_at TIMESTAMP, "
               "sentiment STRING, lang STRING, description STRING, description_hash STRING, merged_ids ARRAY<BIGINT>, "
               "day DATE")
SERVING_KEY = ["symbol", "ts", "trade_date"]
SERVING_COLUMNS = ["symbol", "ts", "trade_date", "day", "forecast_id", "price", "volume", "prediction_time",
                   "predicted_price"]


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, or an empty frame of ``schema`` when nothing has been written there yet."""
    df = _read_or_none(spark, path)
    return df if df is not None else spark.createDataFrame([], schema)


def _read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def _touched(existing: DataFrame, batch: DataFrame, part: str) -> DataFrame:
    """Existing rows of the partitions the batch touches.

    The batch's distinct partition values (days: a short list) become an
    ``IN`` filter on the partition column, which prunes the scan to those folders.
    """
    values = [r[0] for r in batch.select(part).distinct().collect()]
    cond = F.col(part).isin([v for v in values if v is not None])
    if any(v is None for v in values):
        cond = cond | F.col(part).isNull()
    return existing.filter(cond)


def _overwrite_partitions(spark: SparkSession, merged: DataFrame, path: str, part: str) -> None:
    merged.write.mode("overwrite").parquet(f"{path}.staged")
    complete_merge(spark, path, part)


def complete_merge(spark: SparkSession, path: str, part: str) -> None:
    """Bring staged partitions, if any, into the table; then empty the stage.

    The stage holds whole partitions, old rows included, so doing this again
    after a failure half-way gives the same table.
    """
    staged = _read_or_none(spark, f"{path}.staged")
    if staged is None or staged.isEmpty():
        return
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part).parquet(path))
    spark.createDataFrame([], staged.schema).write.mode("overwrite").parquet(f"{path}.staged")


def merge_serving(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Merge forecast rows into the serving table: one row per bar, the greatest ``forecast_id`` wins."""
    complete_merge(spark, path, "day")
    rows = batch.select(*[c for c in SERVING_COLUMNS if c != "day"]).withColumn("day", utc_day("ts"))
    existing = _read_or_none(spark, path)
    if existing is not None:
        rows = rows.unionByName(_touched(existing.select(*SERVING_COLUMNS), rows, "day"))
    merged = (rows.groupBy(*SERVING_KEY, "day")
              .agg(F.max_by(F.struct(*[c for c in SERVING_COLUMNS if c not in SERVING_KEY and c != "day"]),
                            "forecast_id").alias("r"))
              .select(*SERVING_KEY, "day", "r.*"))
    _overwrite_partitions(spark, merged.select(*SERVING_COLUMNS), path, "day")


def read_serving(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Scan the serving table; with bounds, the ``day`` filter prunes partitions before ``ts`` is tested."""
    df = read_or_empty(spark, path, SERVING_SCHEMA)
    if start is not None:
        from tickvane.functions.timeparse import in_range

        df = df.filter((F.col("day") >= F.lit(start.date())) & (F.col("day") <= F.lit(end.date()))
                       & in_range("ts", start, end))
    return df.select(*SERVING_COLUMNS)


NEWS_IDENTITY = ["title", "date_time", "source", "description_hash"]
NEWS_COLUMNS = ["news_id", "title", "date_time", "source", "retrieved_at", "sentiment", "lang", "description",
                "description_hash", "merged_ids", "day"]


def merge_news(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Merge scored articles into the news table on article identity.

    An article is (title, description, date_time, source), NULLs equal; the
    description enters as its SHA-256 so the shuffle key stays short. Articles are
    stored whole, with description and language. The row
    with the latest ``retrieved_at`` (then the greatest ``news_id``) is kept, and
    the ids merged into it are remembered so a replay does not count twice.
    Partitioned by publication day; re-retrievals share their article's day.
    """
    complete_merge(spark, path, "day")
    lang = F.col("lang") if "lang" in batch.columns else F.lit(None).cast("string")
    rows = batch.select(
        "news_id", "title", "date_time", "source", "retrieved_at", "sentiment", lang.alias("lang"), "description",
        F.sha2(F.col("description"), 256).alias("description_hash"),
        F.array(F.col("news_id")).alias("merged_ids"), utc_day("date_time").alias("day"))
    existing = _read_or_none(spark, path)
    if existing is not None:
        rows = rows.unionByName(_touched(existing.select(*NEWS_COLUMNS), rows, "day"))
    merged = (rows.groupBy(*NEWS_IDENTITY, "day")
              .agg(F.max_by(F.struct("news_id", "retrieved_at", "sentiment", "lang", "description"),
                            F.struct("retrieved_at", "news_id")).alias("r"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("merged_ids")))).alias("merged_ids"))
              .select("r.news_id", "title", "date_time", "source", "r.retrieved_at", "r.sentiment", "r.lang",
                      "r.description", "description_hash", "merged_ids", "day"))
    _overwrite_partitions(spark, merged, path, "day")


def read_news(spark: SparkSession, path: str) -> DataFrame:
    """The news table with the number of ids merged into each article."""
    return read_or_empty(spark, path, NEWS_SCHEMA).select(
        "news_id", "title", "date_time", "source", "retrieved_at", "sentiment",
        F.size("merged_ids").cast("bigint").alias("copies"))


SNAPSHOT_SCHEMA = ("symbol STRING, last_ts TIMESTAMP, close DOUBLE, predicted_price DOUBLE, prediction_time TIMESTAMP, "
                   "volume DOUBLE, batch_id BIGINT, day DATE")


def merge_snapshot(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Merge updated snapshot rows into the snapshot table: per symbol and day the latest batch's row stays."""
    complete_merge(spark, path, "day")
    columns = [part.split()[0] for part in SNAPSHOT_SCHEMA.split(", ")]
    rows = batch.select(*columns)
    existing = _read_or_none(spark, path)
    if existing is not None:
        rows = rows.unionByName(_touched(existing.select(*columns), rows, "day"))
    latest = F.max_by(F.struct(*[c for c in columns if c not in ("symbol", "day")]), "batch_id").alias("r")
    merged = rows.groupBy("symbol", "day").agg(latest).select("symbol", "r.*", "day")
    _overwrite_partitions(spark, merged, path, "day")


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """The news table as articles, whole and once each, for listings and search."""
    return read_or_empty(spark, path, NEWS_SCHEMA).select(
        "news_id", "lang", "title", "description", "date_time", "source", "retrieved_at", "sentiment")


RUN_COLUMNS = ["run_id", "dataset", "run_date", "model_path", "scaler_path", "train_samples", "rmse"]


def record_runs(spark: SparkSession, runs: DataFrame, path: str) -> None:
    """Append runs to the run history, idempotent on ``run_id`` (a run already present is not added again)."""
    new = runs.select(*RUN_COLUMNS)
    existing = _read_or_none(spark, path)
    if existing is not None:
        new = new.join(existing.select("run_id"), "run_id", "left_anti").select(*RUN_COLUMNS)
    new.dropDuplicates(["run_id"]).write.mode("append").parquet(path)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*RUN_COLUMNS)
