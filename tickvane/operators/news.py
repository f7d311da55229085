"""News counts, sentiment series and the news-to-price link."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvane.functions.sentiment import adjust_sentiment, move_probability, sentiment_ratio
from tickvane.functions.keys import time_id_key
from tickvane.functions.timeparse import in_range, local_time, parse_day_bounds, utc_day
from tickvane.operators.common import distinct_articles
from tickvane.operators.prices import first_forecast_of_day
from tickvane.operators.text import Lexicon, kept_tokens, with_pairs

TRACKED_SYMBOL = "KORVA:ZEN-USD"
# Articles whose terms one task counts; more news makes more tasks, not larger ones.
ARTICLES_PER_TASK = 10_000


def articles_in_days(articles: DataFrame, start: str, end: str, *cols: str) -> DataFrame:
    """Distinct articles published in the day range (NULL times fall outside)."""
    lo, hi = parse_day_bounds(start, end)
    return distinct_articles(articles.filter(in_range("date_time", lo, hi)), "date_time", *cols)


def sentiment_counts(articles: DataFrame, start: str, end: str) -> DataFrame:
    """Articles per stored label (compared exactly) in the day range, ranked by count then label."""
    return ranked_label_counts(articles_in_days(articles, start, end, "sentiment"))


def ranked_label_counts(news: DataFrame) -> DataFrame:
    """Articles per non-NULL label, ranked by count descending, then label."""
    counts = (news.select("news_id", "sentiment").distinct()
              .filter(F.col("sentiment").isNotNull())
              .groupBy("sentiment").agg(F.count("*").alias("n")))
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("sentiment").asc()))
    return counts.select("sentiment", "n", rank.alias("rank"))


def total_news(articles: DataFrame, start: str, end: str) -> DataFrame:
    """One row: number of distinct articles published in the day range."""
    lo, hi = parse_day_bounds(start, end)
    return (articles.filter(in_range("date_time", lo, hi))
            .agg(F.count_distinct("news_id").alias("total_news")))


def sentiment_day_counts(news: DataFrame) -> DataFrame:
    """Per UTC publication day over distinct articles: Positive, Negative and everything else."""
    s = F.col("sentiment")
    return (news.filter(F.col("date_time").isNotNull())
            .groupBy(utc_day("date_time").alias("day"))
            .agg(F.count_if(s.eqNullSafe("Positive")).alias("pos"),
                 F.count_if(s.eqNullSafe("Negative")).alias("neg"),
                 F.count_if(~s.eqNullSafe("Positive") & ~s.eqNullSafe("Negative")).alias("neu")))


def daily_sentiment(articles: DataFrame) -> DataFrame:
    """Positive, negative and neutral counts per publication day over the whole table."""
    c = sentiment_day_counts(distinct_articles(articles, "date_time", "sentiment"))
    return c.withColumn("total", F.col("pos") + F.col("neg") + F.col("neu"))


def daily_sentiment_ratio(articles: DataFrame) -> DataFrame:
    """Daily counts with the signed sentiment ratio."""
    c = sentiment_day_counts(distinct_articles(articles, "date_time", "sentiment"))
    return c.withColumn("ratio", sentiment_ratio("pos", "neg", "neu"))


def news_dates(articles: DataFrame) -> DataFrame:
    """Distinct UTC publication days."""
    return (articles.filter(F.col("date_time").isNotNull())
            .select(utc_day("date_time").alias("day")).distinct())


def fill_sentiment_days(axis: DataFrame, counts: DataFrame) -> DataFrame:
    """Every axis day and every news day with its counts, zero where there is no news."""
    days = axis.select("day").union(counts.select("day")).distinct()
    return (days.join(counts.select("day", "pos", "neg", "neu"), "day", "left")
            .select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("pos", "neg", "neu")]))


def daily_first_price(forecasts: DataFrame, symbol: str = TRACKED_SYMBOL, hours: int = 0) -> DataFrame:
    """``first(d)``: the tracked symbol's first predicted price on each day.

    Days are UTC days, or days of local time ``hours`` ahead of UTC; the same
    offset must be used for the news side.
    """
    if hours == 0:
        return first_forecast_of_day(forecasts, symbol).select("day", F.col("predicted_price").alias("first_price"))
    fc = forecasts.filter(F.col("symbol") == symbol)
    return (fc.groupBy(utc_day(local_time("ts", hours)).alias("day"))
            .agg(F.min_by("predicted_price", time_id_key("ts", "forecast_id")).alias("first_price")))


def next_day_move(forecasts: DataFrame, symbol: str = TRACKED_SYMBOL) -> DataFrame:
    """Per day d with a first price: first(d), first(d + 1 day) and the move, NULL without a next-day price.

    A self-join on ``day + 1`` rather than ``lead``, so a missing day never
    pairs d with a later day.
    """
    first = daily_first_price(forecasts, symbol)
    nxt = first.select((F.col("day") - F.expr("INTERVAL 1 DAY")).cast("date").alias("day"),
                       F.col("first_price").alias("price_next"))
    return (first.join(nxt, "day", "left")
            .select("day", F.col("first_price").alias("price_day"), "price_next",
                    (F.col("price_next") - F.col("first_price")).alias("move")))


def day_prices(forecasts: DataFrame, symbol: str = TRACKED_SYMBOL, hours: int = 0) -> DataFrame:
    """One small row per day: the tracked symbol's first price of the day and of the next calendar day.

    A full outer join of the daily first prices with themselves shifted by a
    day, so a day with only a next-day price is kept; at most one row per
    calendar day, whatever the size of the news.
    """
    first = daily_first_price(forecasts, symbol, hours)
    today = first.select("day", F.col("first_price").alias("price_day"))
    tomorrow = first.select((F.col("day") - F.expr("INTERVAL 1 DAY")).cast("date").alias("day"),
                            F.col("first_price").alias("price_next"))
    return today.join(tomorrow, "day", "full_outer")


def with_moves(news: DataFrame, forecasts: DataFrame, symbol: str = TRACKED_SYMBOL, hours: int = 0,
               max_rise: float | None = None, max_fall: float | None = None) -> DataFrame:
    """Adds day, price_day, price_next, move and the signed probability ``p`` to article rows.

    One lookup join on ``day`` against the per-day table, broadcast because it
    has at most one row per calendar day, so the article side is
    neither shuffled by day nor joined with another article-sized frame.
    """
    kw = {k: v for k, v in (("max_rise", max_rise), ("max_fall", max_fall)) if v is not None}
    when = local_time("date_time", hours) if hours else F.col("date_time")
    d = news.withColumn("day", utc_day(when))
    j = d.join(F.broadcast(day_prices(forecasts, symbol, hours)), "day", "left")
    move = F.col("price_next") - F.col("price_day")
    return j.withColumn("move", move).withColumn("p", move_probability("move", **kw))


def news_price_move(articles: DataFrame, forecasts: DataFrame, symbol: str = TRACKED_SYMBOL,
                    hours: int = 0) -> DataFrame:
    """Each distinct article with the tracked symbol's first forecast of its day and of the next day
    (days shifted by ``hours`` on both sides)."""
    news = distinct_articles(articles, "date_time")
    return with_moves(news, forecasts, symbol, hours).select("news_id", "day", "price_day", "price_next", "move")


def news_move_probability(articles: DataFrame, forecasts: DataFrame, symbol: str = TRACKED_SYMBOL,
                          max_rise: float | None = None, max_fall: float | None = None, hours: int = 0) -> DataFrame:
    """Each article's move and its signed adjustment probability."""
    news = distinct_articles(articles, "date_time")
    return with_moves(news, forecasts, symbol, hours, max_rise, max_fall).select("news_id", "move", "p")


def news_sentiment_adjust(articles: DataFrame, forecasts: DataFrame, symbol: str = TRACKED_SYMBOL) -> DataFrame:
    """Stored labels nudged toward the next-day forecast move, with a reproducible draw per article."""
    news = distinct_articles(articles, "date_time", "sentiment")
    return (with_moves(news, forecasts, symbol)
            .select("news_id", "move", F.col("p").alias("probability"),
                    adjust_sentiment("sentiment", "p", F.col("news_id")).alias("sentiment")))


def sentiment_move_link(articles: DataFrame, forecasts: DataFrame, symbol: str = TRACKED_SYMBOL) -> DataFrame:
    """Correlation of the daily sentiment ratio with the next-day forecast move."""
    ratio = daily_sentiment_ratio(articles).select("day", "ratio")
    moves = next_day_move(forecasts, symbol).filter(F.col("move").isNotNull()).select("day", "move")
    j = ratio.join(moves, "day")
    # Pearson correlation; NULL (never an error) for fewer than two days or a constant series.
    corr = F.try_divide(F.covar_pop("ratio", "move"), F.stddev_pop("ratio") * F.stddev_pop("move"))
    return j.agg(
        F.count("*").alias("n"),
        corr.alias("corr"),
        (F.count_if((F.col("ratio") > 0) & (F.col("move") > 0))
         / F.nullif(F.count_if(F.col("ratio") > 0), F.lit(0))).cast("double").alias("up_share_when_positive"))


def source_week_sentiment(articles: DataFrame) -> DataFrame:
    """Per news source and week (starting Monday, UTC): label counts and the signed sentiment ratio.

    Distinct articles with a publication time and a source; other labels and NULL count as neutral.
    """
    a = distinct_articles(articles, "date_time", "source", "sentiment").filter(
        F.col("date_time").isNotNull() & F.col("source").isNotNull())
    s = F.col("sentiment")
    c = (a.groupBy("source", F.date_trunc("week", "date_time").cast("date").alias("week"))
         .agg(F.count_if(s.eqNullSafe("Positive")).alias("pos"), F.count_if(s.eqNullSafe("Negative")).alias("neg"),
              F.count_if(~s.eqNullSafe("Positive") & ~s.eqNullSafe("Negative")).alias("neu")))
    return c.withColumn("ratio", sentiment_ratio("pos", "neg", "neu"))


def trending_terms(articles: DataFrame, lex: Lexicon, top: int = 20, weeks_before: int = 4) -> DataFrame:
    """Per week (from Monday, UTC) the words and pairs of words whose share of articles gained most.

    ``share`` of the week's articles is compared with ``share_before`` of the
    ``weeks_before`` weeks before it, taken together; weeks with no articles before them
    give no rows. Each stored article counts once, and once per term. Stop words and
    signs are left out, and no pair spans title and description. Ties go by term.
    """
    identity = ["title", "description", "date_time", "source"]
    tasks = articles.count() // ARTICLES_PER_TASK + 1
    # Copies of an article share a slice, and slices are counted on their own before terms are brought together.
    once = (articles.filter("date_time IS NOT NULL").select(*identity, F.pmod(F.xxhash64(*identity), F.lit(tasks)).alias("slice"))
            .repartition(tasks, "slice").distinct().withColumn("week", F.to_date(F.date_trunc("week", "date_time"))))
    parts = kept_tokens(once.select("slice", "week", "title", "description"), lex, "title", "description")
    lowered = parts.withColumns({c: F.transform(c, F.lower) for c in ("title", "description")})
    named = lowered.select("slice", "week", F.explode(F.array_distinct(F.concat(
        with_pairs(F.col("title")), with_pairs(F.col("description"))))).alias("term"))
    counts = (named.groupBy("slice", "week", "term").agg(F.count("*").alias("n"))
              .repartition(tasks, "term").groupBy("week", "term").agg(F.sum("n").alias("n")))
    return gains(counts, once.groupBy("week").agg(F.count("*").alias("total")), top, weeks_before)


def gains(counts: DataFrame, totals: DataFrame, top: int, weeks_before: int) -> DataFrame:
    """The ``top`` terms of each week by growth of their share, compared as whole numbers so that equal gains tie."""
    shifts = F.explode(F.sequence(F.lit(0), F.lit(weeks_before)))

    def with_past(rows: DataFrame, value: str, *keys: str) -> DataFrame:
        moved = rows.withColumn("shift", shifts).withColumn("week", F.date_add("week", F.col("shift") * 7))
        now = F.coalesce(F.sum(F.when(F.col("shift") == 0, F.col(value))), F.lit(0))
        before = F.coalesce(F.sum(F.when(F.col("shift") > 0, F.col(value))), F.lit(0))
        return moved.groupBy("week", *keys).agg(now.alias(value), before.alias(f"{value}_before")).filter(F.col(value) > 0)

    joined = with_past(counts, "n", "term").join(F.broadcast(with_past(totals, "total").filter("total_before > 0")), "week")
    gain = F.col("n") * F.col("total_before") - F.col("n_before") * F.col("total")
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.col("gain").desc(), "term"))
    return (joined.withColumn("gain", gain).filter("gain > 0").withColumn("place", place).filter(F.col("place") <= top)
            .select("week", F.col("place").cast("int").alias("place"), "term", F.col("n").alias("articles"),
                    (F.col("n") / F.col("total")).alias("share"), (F.col("n_before") / F.col("total_before")).alias("share_before")))
