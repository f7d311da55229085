"""Boundary cases of single operators on small rows built here."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tickvane.functions import sentiment, timeparse
from tickvane.operators import bars, filters, models, news, prices, series, text
from tickvane.sources import files
from tickvane.sources.json_messages import parse_archive_lines, parse_trade_frames


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


def test_frame_with_two_trades_and_a_ping(spark):
    frames = spark.createDataFrame([
        (1, utc(2024, 1, 1, 9), '{"data":[{"p":1.5,"s":"A:B-C","t":1,"v":2.0},{"p":1.6,"s":"A:B-C","t":2}],"type":"trade"}'),
        (2, utc(2024, 1, 1, 9), '{"type":"ping"}'),
        (3, utc(2024, 1, 1, 9), '{"data":[{"p":1.5,'),
        (4, utc(2024, 1, 1, 9), ''),
    ], "frame_id BIGINT, received_at TIMESTAMP, payload STRING")
    trades, rejected = parse_trade_frames(frames)
    got = sorted(tuple(r) for r in trades.select("frame_id", "pos", "price", "volume").collect())
    assert got == [(1, 0, 1.5, 2.0), (1, 1, 1.6, None)]
    reasons = dict(rejected.select("frame_id", "reason").collect())
    assert reasons == {2: "no data", 3: "malformed", 4: "empty"}


def test_history_offset_is_dropped(spark):
    df = spark.createDataFrame([("2024-05-07 00:00:00+07:00",), ("2024-05-08",), ("junk",)], "d STRING")
    got = [r[0] for r in df.select(timeparse.wall_clock("d")).collect()]
    assert got == [datetime(2024, 5, 7), datetime(2024, 5, 8), None]


def test_latin1_csv_keeps_quotes_and_commas(spark, tmp_path):
    path = tmp_path / "labelled.csv"
    path.write_bytes('positive,"café, ""ok"""\n'.encode("latin-1"))
    rows = files.read_labelled_text(spark, str(path)).collect()
    assert [(r.sentiment, r.text) for r in rows] == [("positive", 'café, "ok"')]


def test_archive_skips_blank_and_malformed_lines(spark):
    lines = spark.createDataFrame([
        (1, '{"timestamp": "2024-03-16T04:04:00", "price": 1.0, "prediction_time": "2024-03-23T04:04:00", '
            '"predicted_price": 2.0, "volume": 3.0, "symbol": "A"}'),
        (2, ''), (3, '{bad')], "line_id BIGINT, line STRING")
    assert parse_archive_lines(lines).count() == 1


def test_day_range_keeps_the_whole_end_day(spark):
    df = spark.createDataFrame([(utc(2024, 5, 7, 23, 59, 59, 999999),), (utc(2024, 5, 8),)], "ts TIMESTAMP")
    kept = filters.filter_day_range(df, "ts", "2024-05-01", "2024-05-07").collect()
    assert len(kept) == 1


@pytest.mark.parametrize("start,end", [(None, "2024-01-01"), ("2024-1-1", "2024-01-02"), ("2024-01-05", "2024-01-01")])
def test_bad_bounds_raise(start, end):
    with pytest.raises(ValueError):
        timeparse.parse_day_bounds(start, end)


def test_bars_close_at_minute_four(spark):
    t = spark.createDataFrame([
        (1, utc(2024, 1, 2, 9, 10), "S", 100.0, 1.0), (2, utc(2024, 1, 2, 10, 3, 59), "S", 102.0, 2.0),
        (3, utc(2024, 1, 2, 10, 4), "S", 99.0, 4.0)], "trade_id BIGINT, ts TIMESTAMP, symbol STRING, price DOUBLE, volume DOUBLE")
    got = sorted((r.ts, r.price, r.volume) for r in bars.trade_bars(t).collect())
    assert got == [(datetime(2024, 1, 2, 10, 4), 102.0, 3.0), (datetime(2024, 1, 2, 11, 4), 99.0, 4.0)]


def test_window_across_midnight_gives_two_bars(spark):
    t = spark.createDataFrame([
        (1, utc(2024, 1, 1, 23, 50), "S", 1.0, 1.0), (2, utc(2024, 1, 2, 0, 2), "S", 2.0, 1.0)],
        "trade_id BIGINT, ts TIMESTAMP, symbol STRING, price DOUBLE, volume DOUBLE")
    got = sorted((r.ts, r.trade_date) for r in bars.trade_bars(t).collect())
    assert got == [(datetime(2024, 1, 2, 0, 4), date(2024, 1, 1)), (datetime(2024, 1, 2, 0, 4), date(2024, 1, 2))]


def _forecast_rows(spark, rows):
    return spark.createDataFrame(rows, "forecast_id BIGINT, symbol STRING, ts TIMESTAMP, price DOUBLE, volume DOUBLE, "
                                       "prediction_time TIMESTAMP, predicted_price DOUBLE, trade_date DATE")


def test_daily_forecast_buckets_on_bar_day_and_filters_on_target(spark):
    fc = _forecast_rows(spark, [(1, "S", utc(2024, 5, 1, 1, 4), 1.0, 1.0, utc(2024, 5, 8, 1, 4), 2.0, date(2024, 5, 1))])
    assert prices.daily_forecast(fc, "2024-05-08", "2024-05-08").count() == 1
    assert prices.daily_forecast(fc, "2024-05-01", "2024-05-01").count() == 0


def test_unlabelled_articles_form_no_bucket_but_count_as_neutral(spark):
    a = spark.createDataFrame([(1, utc(2024, 5, 1, 1), "Positive"), (2, utc(2024, 5, 1, 2), "Negative"),
                               (3, utc(2024, 5, 1, 3), None)], "news_id BIGINT, date_time TIMESTAMP, sentiment STRING")
    assert news.sentiment_counts(a, "2024-05-01", "2024-05-01").count() == 2
    r = news.daily_sentiment(a).first()
    assert (r.pos, r.neg, r.neu) == (1, 1, 1)


def test_move_needs_the_next_calendar_day(spark):
    fc = _forecast_rows(spark, [
        (1, news.TRACKED_SYMBOL, utc(2024, 5, 1, 1, 4), 1.0, 1.0, utc(2024, 5, 8, 1, 4), 10.0, date(2024, 5, 1)),
        (2, news.TRACKED_SYMBOL, utc(2024, 5, 3, 1, 4), 1.0, 1.0, utc(2024, 5, 10, 1, 4), 20.0, date(2024, 5, 3))])
    a = spark.createDataFrame([(7, utc(2024, 5, 1, 12))], "news_id BIGINT, date_time TIMESTAMP")
    r = news.news_move_probability(a, fc).first()
    assert r.move is None and r.p == 0.0


def _days(spark, days, symbol="S"):
    return spark.createDataFrame([(symbol, d) for d in days], "symbol STRING, day DATE")


def test_streaks_and_gate(spark):
    days = [date(2024, 1, d) for d in (1, 2, 3, 5, 6)]
    ids = [r.streak for r in series.streak_ids(_days(spark, days)).orderBy("day").collect()]
    assert ids == [0, 0, 0, 1, 1]
    hist = spark.createDataFrame([("S", d.isoformat(), 1.0) for d in days], "symbol STRING, date STRING, close DOUBLE")
    kept = sorted(r.day for r in series.keep_long_streaks(hist, min_days=3).collect())
    assert kept == days[:3]


def test_split_and_windows_on_forty_days(spark):
    base = date(2024, 1, 1).toordinal()
    daily = spark.createDataFrame([("S", date.fromordinal(base + i), float(i)) for i in range(40)],
                                  "symbol STRING, day DATE, close DOUBLE")
    split = series.chronological_split(daily)
    counts = dict(split.groupBy("split").count().collect())
    assert counts == {"train": 30, "test": 10}
    scaled = series.minmax_scale(split, series.fit_minmax(split))
    w = dict(series.supervised_windows(scaled).groupBy("split").count().collect())
    assert w == {"train": 23, "test": 3}


def test_window_features_are_the_previous_seven(spark):
    base = date(2024, 1, 1).toordinal()
    df = spark.createDataFrame([("S", "train", date.fromordinal(base + i), float(i + 1)) for i in range(9)],
                               "symbol STRING, split STRING, day DATE, x DOUBLE")
    rows = series.supervised_windows(df).orderBy("day").collect()
    assert [([r[f"f{i}"] for i in range(1, 8)], r.label) for r in rows] == [
        ([1.0, 2, 3, 4, 5, 6, 7], 8.0), ([2.0, 3, 4, 5, 6, 7, 8], 9.0)]


def test_trailing_windows_include_the_current_bar(spark):
    b = spark.createDataFrame([("S", utc(2024, 1, 1, h, 4), date(2024, 1, 1), float(h + 1)) for h in range(8)],
                              "symbol STRING, ts TIMESTAMP, trade_date DATE, price DOUBLE")
    rows = series.trailing_windows(b).orderBy("ts").collect()
    assert [[r[f"p{i}"] for i in range(1, 8)] for r in rows] == [[1.0, 2, 3, 4, 5, 6, 7], [2.0, 3, 4, 5, 6, 7, 8]]


def test_local_time_and_target(spark):
    df = spark.createDataFrame([("2024-05-07T17:04:00Z",)], "raw STRING")
    r = df.select(timeparse.local_time(timeparse.parse_iso_instant("raw"), 7).alias("t")).first()
    assert r.t == datetime(2024, 5, 8, 0, 4)
    fc = spark.createDataFrame([("S", r.t, 1.0, 1.0, 2.0)], "symbol STRING, ts TIMESTAMP, price DOUBLE, volume DOUBLE, predicted_price DOUBLE")
    assert prices.forecast_records(fc).first().prediction_time == datetime(2024, 5, 15, 0, 4)


def test_move_probability_scale(spark):
    df = spark.createDataFrame([(2991.6,), (-2821.7,), (5983.2,), (0.0,), (None,)], "m DOUBLE")
    got = [r[0] for r in df.select(sentiment.move_probability("m")).collect()]
    assert got == pytest.approx([0.625, -0.625, 1.25, 0.0, 0.0])


def test_sentiment_ratio_cases(spark):
    df = spark.createDataFrame([(3, 1, 0), (1, 2, 1), (1, 1, 2), (0, 0, 0)], "p BIGINT, n BIGINT, u BIGINT")
    got = [r[0] for r in df.select(sentiment.sentiment_ratio("p", "n", "u")).collect()]
    assert got == pytest.approx([0.75, -0.5, 0.25, 0.0])


def test_decode_takes_the_arg_max(spark):
    df = spark.createDataFrame([([0.7, 0.2, 0.1],), ([0.2, 0.4, 0.4],)], "s ARRAY<DOUBLE>")
    assert [r[0] for r in df.select(sentiment.decode_sentiment(F.col("s"))).collect()] == ["Negative", "Neutral"]


def test_adjustment_follows_the_move(spark):
    df = spark.createDataFrame([(1, "Neutral", 1.25), (2, "Neutral", -1.25), (3, "Neutral", 0.0)],
                               "id BIGINT, label STRING, p DOUBLE")
    got = [r[0] for r in df.orderBy("id").select(sentiment.adjust_sentiment("label", "p", F.col("id"))).collect()]
    assert got == ["Positive", "Negative", "Neutral"]


def test_padding_and_truncation(spark):
    docs = spark.createDataFrame([(1, "a b c")], "line_no BIGINT, cleaned STRING")
    index = spark.createDataFrame([("a", 5), ("b", 6), ("c", 7)], "word STRING, rank INT")
    five = sorted(tuple(r[1:]) for r in text.padded_sequences(docs, index, length=5).collect())
    two = sorted(tuple(r[1:]) for r in text.padded_sequences(docs, index, length=2).collect())
    assert five == [(2, 5), (3, 6), (4, 7)] and two == [(0, 6), (1, 7)]


def test_minmax_fit_on_train_is_unclipped(spark):
    df = spark.createDataFrame([("S", "train", 10.0), ("S", "train", 20.0), ("S", "train", 30.0),
                                ("S", "test", 20.0), ("S", "test", 40.0)], "symbol STRING, split STRING, close DOUBLE")
    scaled = series.minmax_scale(df, series.fit_minmax(df))
    got = [r.x for r in scaled.filter(F.col("split") == "test").orderBy("close").collect()]
    assert got == [0.5, 1.5]


def test_forecast_error_metrics(spark):
    df = spark.createDataFrame([(3.0, 0.0), (-4.0, 0.0)], "predicted_price DOUBLE, close DOUBLE")
    r = models.forecast_metrics(df).first()
    assert r.rmse == 3.54 and r.mae == 3.5


def test_macro_f1(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (2, 2)], "t INT, p INT")
    r = models.classification_metrics(df, "t", "p").first()
    assert r.accuracy == pytest.approx(0.75) and r.macro_f1 == pytest.approx(7 / 9)


def test_best_run_is_the_lowest_rmse(spark):
    rmses = [79.66, 66.7, 83.74, 3315.88, 1903.31, 2206.55, 3134.41]
    runs = spark.createDataFrame([(i, date(2024, 4, 27), f"m{i}", r) for i, r in enumerate(rmses)],
                                 "line_no BIGINT, run_date DATE, model_path STRING, rmse DOUBLE")
    assert models.best_run(runs).first().line_no == 1
    chosen = models.promote_model(runs).first()
    assert (chosen.line_no, chosen.promoted) == (1, False)


def test_correlation_of_a_constant_series_is_null(spark):
    from datetime import timedelta

    days = [utc(2024, 5, 1) + timedelta(days=i) for i in range(4)]
    a = spark.createDataFrame([(i, d, "Positive") for i, d in enumerate(days)],
                              "news_id BIGINT, date_time TIMESTAMP, sentiment STRING")
    fc = _forecast_rows(spark, [(i, news.TRACKED_SYMBOL, d, 1.0, 1.0, d, float(i), d.date())
                                for i, d in enumerate(days + [utc(2024, 5, 5)])])
    r = news.sentiment_move_link(a, fc).first()
    assert r.n == 4 and r.corr is None and r.up_share_when_positive == 1.0


def test_hour_offset_shifts_both_sides(spark):
    # A forecast at 20:04 UTC and an article at 21:00 UTC fall on the next day at UTC+7.
    fc = _forecast_rows(spark, [
        (1, news.TRACKED_SYMBOL, utc(2024, 5, 1, 20, 4), 1.0, 1.0, utc(2024, 5, 8, 20, 4), 10.0, date(2024, 5, 1)),
        (2, news.TRACKED_SYMBOL, utc(2024, 5, 2, 20, 4), 1.0, 1.0, utc(2024, 5, 9, 20, 4), 12.0, date(2024, 5, 2))])
    a = spark.createDataFrame([(7, utc(2024, 5, 1, 21))], "news_id BIGINT, date_time TIMESTAMP")
    utc_row = news.news_price_move(a, fc).first()
    local_row = news.news_price_move(a, fc, hours=7).first()
    assert (utc_row.day, utc_row.move) == (date(2024, 5, 1), 2.0)
    assert (local_row.day, local_row.price_day, local_row.price_next) == (date(2024, 5, 2), 10.0, 12.0)
