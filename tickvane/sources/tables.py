"""Reading the stored tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvane.session import use_utc


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as a stream; the order of its rows is not kept."""
    use_utc(spark)
    schema = read_table(spark, root, name).schema
    # A pattern, unlike a plain path, may match a table that is a single file.
    return spark.readStream.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` (``<root>/<name>.parquet``)."""
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
