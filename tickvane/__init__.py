"""tickvane: market-tick and news analytics on Spark.

Raw trades are rolled into hourly bars, bars are scored into forecasts, news
articles are labelled and related to price moves, forecasters and sentiment
classifiers are trained and promoted, and date-range questions (daily close,
volume, forecast, sentiment ratio) are answered, all as DataFrame plans that
Catalyst optimises, MLlib jobs, and Structured Streaming queries.

Every operator takes DataFrames and returns a DataFrame; jobs that read a
folder of tables take the folder as an argument.
"""

__all__ = ["session"]
