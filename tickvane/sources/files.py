"""File sources and sinks: history CSV, labelled text CSV, run log, forecast archive, bar topic files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane import schemas
from tickvane.sources.json_messages import archive_json, bar_message_json, parse_archive_lines, parse_bar_topic

LATIN_1 = "ISO-8859-1"
# Read-side NULL marker: an unquoted empty field is NULL, a quoted empty field ("") an empty string.
_NULL_MARK = "\u0000"


HISTORY_HEADER = {"date": "Date", "open": "Open", "high": "High", "low": "Low", "close": "Close", "volume": "Volume"}


def write_history_files(history: DataFrame, path: str) -> None:
    """Daily history as one headed CSV file per symbol; the symbol stands only in the name of the file's folder."""
    named = history.select(F.concat(F.lit("of-"), F.url_encode("symbol")).alias("history"),
                           *[F.col(c).alias(name) for c, name in HISTORY_HEADER.items()])
    named.repartition("history").write.partitionBy("history").csv(path, header=True)


def read_history_files(spark: SparkSession, path: str) -> DataFrame:
    """Daily history files written per symbol: the symbol from the name, columns by header name, every line kept."""
    lines = spark.read.csv(path, header=True, inferSchema=False)
    numbers = [F.col(name).try_cast("double").alias(c) for c, name in HISTORY_HEADER.items() if c != "date"]
    return lines.select(F.url_decode(F.substr("history", F.lit(4))).alias("symbol"), F.col("Date").alias("date"), *numbers)


def read_labelled_text(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """A headerless Latin-1 ``sentiment,text`` CSV (quoted fields may hold commas, quotes and newlines)."""
    schema = schemas.LABELLED_TEXT_NUMBERED if numbered else schemas.LABELLED_TEXT
    return spark.read.csv(path, schema=schema, header=False, encoding=LATIN_1, quote='"', escape='"',
                          multiLine=True, mode="PERMISSIVE", nullValue=_NULL_MARK)


def write_labelled_text(df: DataFrame, path: str, numbered: bool = False) -> None:
    """Write labelled text as a headerless Latin-1 CSV with double-quote quoting."""
    cols = ["line_no", "sentiment", "text"] if numbered else ["sentiment", "text"]
    (df.select(*cols).write.mode("overwrite")
     .csv(path, header=False, encoding=LATIN_1, quote='"', escape='"', ignoreLeadingWhiteSpace=False,
          ignoreTrailingWhiteSpace=False))


def parse_run_log(lines: DataFrame, line: str = "line") -> DataFrame:
    """Training-log lines to run rows; lines without a date or a finite RMSE give no row."""
    c = F.col(line)

    def field(name: str, pattern: str):
        return F.when(c.rlike(name + ": "), F.regexp_extract(c, name + ": " + pattern, 1))

    rmse = F.regexp_extract(c, r"RMSE:\s*([-+]?(?:\d+\.?\d*|\.\d+))(?![\w.])", 1).try_cast("double")
    run_date = F.try_to_date(F.regexp_extract(c, r"Date:\s*(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    out = lines.select(
        *[x for x in lines.columns if x != line], run_date.alias("run_date"),
        field("Model", "([^,]*)").alias("model_path"), field("Scaler", "([^,]*)").alias("scaler_path"),
        field("Train Samples", r"(\d+)").try_cast("bigint").alias("train_samples"), rmse.alias("rmse"))
    finite = F.col("rmse").isNotNull() & ~F.isnan("rmse") & (F.abs("rmse") < F.lit(float("inf")))
    return out.filter(F.col("run_date").isNotNull() & finite)


def append_archive(forecasts: DataFrame, path: str) -> None:
    """Append forecasts to the archive as JSON lines; the folder is created when absent."""
    forecasts.select(archive_json(forecasts).alias("value")).write.mode("append").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive's JSON lines, skipping blank and malformed lines."""
    return parse_archive_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def write_bar_topic(bars: DataFrame, path: str, batch_id: int = 0) -> None:
    """Write bars as one JSON message per line into a topic folder.

    Each batch has a folder of its own, so writing a batch again replaces its messages.
    """
    bars.select(bar_message_json(bars).alias("value")).write.mode("overwrite").text(f"{path}/batch={batch_id}")


def read_bar_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a bar topic folder back to bars."""
    return parse_bar_topic(spark.read.text(path))
