"""Topics as folders of JSON-line files: one message per line, written by Spark's exactly-once file sink.

With a broker on the classpath, ``readStream.format("kafka")`` and
``writeStream.format("kafka")`` take the place of the folder; the message
value is the same JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_topic(df: DataFrame, value: Column, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Publish each row of a stream as one message (``value``) to the topic folder ``path``.

    The file sink records committed batches under ``path/_spark_metadata``, so a
    restart never publishes a batch twice.
    """
    w = (df.select(value.alias("value")).writeStream.format("text").outputMode("append")
         .option("path", path).option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_topic(spark: SparkSession, path: str, schema) -> DataFrame:
    """Messages of a topic folder as a stream, parsed with a fixed schema (``m``) next to the raw ``value``."""
    raw = spark.readStream.format("text").load(path)
    return raw.select("value", F.from_json("value", schema).alias("m"))
