"""Fixed schemas of the raw messages and stored records."""

from __future__ import annotations

from pyspark.sql import types as T

# One captured websocket frame: trades under "data".
TRADE_FRAME = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("p", T.DoubleType()), T.StructField("s", T.StringType()), T.StructField("v", T.DoubleType()),
    ]))),
    T.StructField("type", T.StringType()),
])

# One message of the hourly bar topic.
BAR_MESSAGE = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()), T.StructField("@timestamp", T.StringType()),
    T.StructField("trade_date", T.StringType()),
])

# One article-search response.
NEWS_RESPONSE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("articles", T.ArrayType(T.StructType([
        T.StructField("source", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("title", T.StringType()), T.StructField("description", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
    ]))),
])

# One line of the forecast archive (times are naive ISO text, UTC).
ARCHIVE_LINE = T.StructType([
    T.StructField("timestamp", T.StringType()), T.StructField("price", T.DoubleType()),
    T.StructField("prediction_time", T.StringType()), T.StructField("predicted_price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()), T.StructField("symbol", T.StringType()),
])

TRADES = "frame_id BIGINT, pos INT, ts TIMESTAMP, symbol STRING, price DOUBLE, volume DOUBLE"
BARS = "symbol STRING, ts TIMESTAMP, trade_date DATE, price DOUBLE, volume DOUBLE"
LABELLED_TEXT = "sentiment STRING, text STRING"
LABELLED_TEXT_NUMBERED = "line_no BIGINT, sentiment STRING, text STRING"
