"""Jobs over the stored news (and, for price links, the forecast table) of a data folder.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvane.operators import filters, listings, news
from tickvane.operators.prices import date_axis
from tickvane.sources.tables import read_table

DAY_RANGE = ("2024-01-08", "2024-01-21")
SPAN_RANGE = ("2024-01-08T00:00", "2024-01-09T06:29")
MINUTE_RANGE = ("2024-01-08T06:00", "2024-01-08T18:30")
SELECT_RANGE = ("2024-02-01", "2024-02-14")
SEARCH = "rally"
KEYWORD = "token"

_IN_DAYS = ("date_time >= TIMESTAMPTZ '2024-01-08 00:00:00+00' "
            "AND date_time < TIMESTAMPTZ '2024-01-22 00:00:00+00'")
_COUNTS = """
SELECT CAST(date_time AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE sentiment IS NOT DISTINCT FROM 'Positive') AS pos,
       count(*) FILTER (WHERE sentiment IS NOT DISTINCT FROM 'Negative') AS neg,
       count(*) FILTER (WHERE sentiment IS DISTINCT FROM 'Positive' AND sentiment IS DISTINCT FROM 'Negative') AS neu
FROM (SELECT DISTINCT news_id, date_time, sentiment FROM articles WHERE date_time IS NOT NULL) GROUP BY 1
"""
_FIRST = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, arg_min(predicted_price, (ts, forecast_id)) AS p
FROM forecasts WHERE symbol = 'KORVA:ZEN-USD' GROUP BY 1
"""
_MOVES = f"""
WITH fp AS ({_FIRST}),
a AS (SELECT DISTINCT news_id, CAST(date_time AT TIME ZONE 'UTC' AS DATE) AS day FROM articles)
SELECT a.news_id, a.day, d.p AS price_day, n.p AS price_next, n.p - d.p AS move
FROM a LEFT JOIN fp d ON d.day = a.day LEFT JOIN fp n ON n.day = a.day + 1
"""


def run_sentiment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Articles per stored label over a publication range."""
    return news.sentiment_counts(read_table(spark, root, "articles"), *DAY_RANGE)


SENTIMENT_COUNTS_SQL = f"""
WITH c AS (SELECT sentiment, count(*) AS n
           FROM (SELECT DISTINCT news_id, sentiment FROM articles WHERE {_IN_DAYS})
           WHERE sentiment IS NOT NULL GROUP BY 1)
SELECT sentiment, n, CAST(row_number() OVER (ORDER BY n DESC, sentiment) AS INTEGER) AS rank FROM c
"""


def run_total_news(spark: SparkSession, root: str) -> DataFrame:
    """Articles published in a day range."""
    return news.total_news(read_table(spark, root, "articles"), *DAY_RANGE)


TOTAL_NEWS_SQL = f"SELECT count(DISTINCT news_id) AS total_news FROM articles WHERE {_IN_DAYS}"


def run_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Positive, negative and neutral counts per publication day."""
    return news.daily_sentiment(read_table(spark, root, "articles"))


DAILY_SENTIMENT_SQL = f"SELECT *, pos + neg + neu AS total FROM ({_COUNTS})"


def run_sentiment_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts with the signed sentiment ratio."""
    return news.daily_sentiment_ratio(read_table(spark, root, "articles"))


SENTIMENT_RATIO_SQL = f"""
SELECT *, CASE WHEN pos + neg + neu = 0 THEN 0.0 WHEN neg > pos THEN -neg / (pos + neg + neu)
               ELSE pos / (pos + neg + neu) END AS ratio FROM ({_COUNTS})
"""


def run_news_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct publication days."""
    return news.news_dates(read_table(spark, root, "articles"))


NEWS_DATES_SQL = """
SELECT DISTINCT CAST(date_time AT TIME ZONE 'UTC' AS DATE) AS day FROM articles WHERE date_time IS NOT NULL
"""


def run_fill_sentiment_days(spark: SparkSession, root: str) -> DataFrame:
    """Every price, forecast or news day with its news counts, zero where there is none."""
    counts = news.sentiment_day_counts(news.distinct_articles(read_table(spark, root, "articles"),
                                                               "date_time", "sentiment"))
    return news.fill_sentiment_days(date_axis(read_table(spark, root, "forecasts")), counts)


FILL_SENTIMENT_DAYS_SQL = f"""
WITH c AS ({_COUNTS}),
ax AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM forecasts
       UNION SELECT CAST(prediction_time AT TIME ZONE 'UTC' AS DATE) FROM forecasts UNION SELECT day FROM c)
SELECT ax.day, CAST(coalesce(pos, 0) AS BIGINT) AS pos, CAST(coalesce(neg, 0) AS BIGINT) AS neg,
       CAST(coalesce(neu, 0) AS BIGINT) AS neu FROM ax LEFT JOIN c USING (day)
"""


def run_news_price_move(spark: SparkSession, root: str) -> DataFrame:
    """Each article with the tracked symbol's first forecast of its day and of the next day."""
    return news.news_price_move(read_table(spark, root, "articles"), read_table(spark, root, "forecasts"))


NEWS_PRICE_MOVE_SQL = _MOVES


def run_move_probability(spark: SparkSession, root: str) -> DataFrame:
    """Each article's next-day move as a signed adjustment probability."""
    return news.news_move_probability(read_table(spark, root, "articles"), read_table(spark, root, "forecasts"))


MOVE_PROBABILITY_SQL = f"""
SELECT news_id, move, CASE WHEN move > 0 THEN move / 5983.2 * 1.25 WHEN move < 0 THEN move / 5643.4 * 1.25
                           ELSE 0.0 END AS p FROM ({_MOVES})
"""


def run_news_sentiment_adjust(spark: SparkSession, root: str) -> DataFrame:
    """Stored labels nudged toward the next-day forecast move."""
    return news.news_sentiment_adjust(read_table(spark, root, "articles"), read_table(spark, root, "forecasts"))


NEWS_SENTIMENT_ADJUST_SQL = f"""
WITH m AS (SELECT news_id, move, CASE WHEN move > 0 THEN move / 5983.2 * 1.25 WHEN move < 0 THEN move / 5643.4 * 1.25
                                      ELSE 0.0 END AS p FROM ({_MOVES})),
s AS (SELECT DISTINCT news_id, sentiment FROM articles),
j AS (SELECT s.news_id, m.move, m.p, s.sentiment,
             CAST(('0x' || substr(md5('adjust:' || CAST(s.news_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u
      FROM s JOIN m USING (news_id))
SELECT news_id, move, p AS probability,
       CASE WHEN u < abs(p) AND p > 0 AND sentiment IN ('Negative', 'Neutral') THEN 'Positive'
            WHEN u < abs(p) AND p < 0 AND sentiment IN ('Neutral', 'Positive') THEN 'Negative'
            ELSE sentiment END AS sentiment FROM j
"""


def run_sentiment_move_link(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of the daily sentiment ratio with the next-day forecast move."""
    return news.sentiment_move_link(read_table(spark, root, "articles"), read_table(spark, root, "forecasts"))


SENTIMENT_MOVE_LINK_SQL = f"""
WITH c AS ({_COUNTS}),
r AS (SELECT day, CASE WHEN pos + neg + neu = 0 THEN 0.0 WHEN neg > pos THEN -neg / (pos + neg + neu)
                       ELSE pos / (pos + neg + neu) END AS ratio FROM c),
fp AS ({_FIRST}),
m AS (SELECT d.day, n.p - d.p AS move FROM fp d JOIN fp n ON n.day = d.day + 1),
j AS (SELECT * FROM r JOIN m USING (day))
SELECT count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_pop(ratio) > 0 AND stddev_pop(move) > 0
                           THEN corr(ratio, move) END AS corr,
       count(*) FILTER (WHERE ratio > 0 AND move > 0) / nullif(count(*) FILTER (WHERE ratio > 0), 0)
         AS up_share_when_positive
FROM j
"""


def run_news_listing(spark: SparkSession, root: str) -> DataFrame:
    """Up to 1,000 articles of a day range, in order, with display defaults."""
    return listings.news_listing(read_table(spark, root, "articles"), *DAY_RANGE)


NEWS_LISTING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY date_time, news_id) AS INTEGER) AS pos, news_id,
       strftime(date_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS date_time,
       coalesce(title, 'No title') AS title, coalesce(description, 'No description') AS description,
       coalesce(source, 'No source') AS source, coalesce(sentiment, 'No sentiment') AS sentiment
FROM (SELECT DISTINCT news_id, date_time, title, description, source, sentiment FROM articles WHERE {_IN_DAYS})
ORDER BY date_time, news_id LIMIT 1000
"""


def run_news_listing_by_span(spark: SparkSession, root: str) -> DataFrame:
    """Articles retrieved in a minute range, one per minute of the range at most."""
    return listings.news_listing_by_span(read_table(spark, root, "articles"), *SPAN_RANGE)


NEWS_LISTING_BY_SPAN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY retrieved_at, news_id) AS INTEGER) AS pos, news_id, retrieved_at, title,
       sentiment
FROM (SELECT DISTINCT news_id, retrieved_at, title, sentiment FROM articles
      WHERE retrieved_at >= TIMESTAMPTZ '2024-01-08 00:00:00+00' AND retrieved_at < TIMESTAMPTZ '2024-01-09 06:30:00+00')
ORDER BY retrieved_at, news_id LIMIT 1830
"""


def run_news_page(spark: SparkSession, root: str) -> DataFrame:
    """Page 3 (ten per page) of the articles mentioning a phrase, newest first."""
    return listings.news_page(read_table(spark, root, "articles"), SEARCH, page=3, size=10)


NEWS_PAGE_SQL = """
WITH h AS (SELECT DISTINCT news_id, date_time, title, source, sentiment FROM articles
           WHERE contains(lower(title), 'rally') OR contains(lower(description), 'rally')),
r AS (SELECT CAST(row_number() OVER (ORDER BY date_time DESC NULLS LAST, news_id) AS INTEGER) AS pos, * FROM h)
SELECT pos, news_id, date_time, title, source, sentiment FROM r WHERE pos BETWEEN 21 AND 30
"""


def run_select_articles(spark: SparkSession, root: str) -> DataFrame:
    """English articles of a publication range that mention a keyword."""
    return filters.select_articles(read_table(spark, root, "articles"), KEYWORD, *SELECT_RANGE, lang="en")


SELECT_ARTICLES_SQL = """
SELECT DISTINCT news_id, title, date_time FROM articles
WHERE date_time >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND date_time < TIMESTAMPTZ '2024-02-15 00:00:00+00'
  AND lang = 'en' AND (contains(lower(title), 'token') OR contains(lower(description), 'token'))
"""


def run_filter_minute_range(spark: SparkSession, root: str) -> DataFrame:
    """Articles retrieved in a minute range, the end minute whole."""
    a = read_table(spark, root, "articles")
    return filters.filter_minute_range(a, "retrieved_at", *MINUTE_RANGE).select("news_id", "retrieved_at")


FILTER_MINUTE_RANGE_SQL = """
SELECT news_id, retrieved_at FROM articles
WHERE retrieved_at >= TIMESTAMPTZ '2024-01-08 06:00:00+00' AND retrieved_at < TIMESTAMPTZ '2024-01-08 18:31:00+00'
"""


def run_project_news(spark: SparkSession, root: str) -> DataFrame:
    """Display projection of every stored article."""
    return filters.project_news(read_table(spark, root, "articles"))


PROJECT_NEWS_SQL = """
SELECT DISTINCT news_id, coalesce(strftime(date_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S'), 'No date') AS date_time,
       coalesce(description, 'No description') AS description, coalesce(sentiment, 'No sentiment') AS sentiment,
       coalesce(source, 'No source') AS source, coalesce(title, 'No title') AS title
FROM articles
"""


def run_news_source_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Label counts and signed sentiment ratio per news source and week."""
    return news.source_week_sentiment(read_table(spark, root, "articles"))


NEWS_SOURCE_SENTIMENT_SQL = """
WITH a AS (SELECT DISTINCT news_id, date_time, source, sentiment FROM articles
           WHERE date_time IS NOT NULL AND source IS NOT NULL),
c AS (SELECT source, CAST(date_trunc('week', date_time AT TIME ZONE 'UTC') AS DATE) AS week,
             count(*) FILTER (WHERE sentiment IS NOT DISTINCT FROM 'Positive') AS pos,
             count(*) FILTER (WHERE sentiment IS NOT DISTINCT FROM 'Negative') AS neg,
             count(*) FILTER (WHERE sentiment IS DISTINCT FROM 'Positive' AND sentiment IS DISTINCT FROM 'Negative')
               AS neu FROM a GROUP BY 1, 2)
SELECT *, CASE WHEN pos + neg + neu = 0 THEN 0.0 WHEN neg > pos THEN -neg / (pos + neg + neu)
               ELSE pos / (pos + neg + neu) END AS ratio FROM c
"""
