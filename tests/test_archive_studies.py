"""Ranges, drift alarms, regimes and daily summaries against plain Python."""

import itertools
import math
import random
from datetime import date, datetime, timedelta, timezone

import numpy as np

from tickvane.operators import archive_studies as st
from tickvane.operators import news, summaries, text

START = datetime(2020, 1, 1, 23, 4, tzinfo=timezone.utc)


def made_up_bars(seed, days=260, symbols=("a", "b")):
    rng = random.Random(seed)
    rows = []
    for symbol in symbols:
        price = 100.0
        for d in range(days):
            price *= math.exp(rng.gauss(0, 0.05 if 90 < d < 170 else 0.005))
            if rng.random() < 0.95:
                rows.append((symbol, START + timedelta(days=d), price, START + timedelta(days=d + 7), price * math.exp(rng.gauss(0, 0.02))))
    return rows


BAR = "symbol string, ts timestamp, price double, prediction_time timestamp, predicted_price double"


def test_ranges_use_only_errors_known_in_time(spark):
    rows = made_up_bars(1) + [("a", START + timedelta(days=400), 5.0, None, None)]
    got = st.forecast_ranges(spark.createDataFrame(rows, BAR)).collect()
    price = {(s, ts): p for s, ts, p, *_ in rows}
    error = {(s, ts): abs(math.log(f / price[s, at])) for s, ts, _, at, f in rows if (s, at) in price}
    assert len(got) == len(rows) - 1
    for r in got:
        ts = r.ts.replace(tzinfo=timezone.utc) if r.ts.tzinfo is None else r.ts
        known = sorted((made + timedelta(days=7), made, e) for (s, made), e in error.items() if s == r.symbol and made + timedelta(days=7) <= ts)
        if len(known) < 100:
            assert r.low is None and r.high is None and r.inside is None
            continue
        q = sorted(e for *_, e in known[-100:])[90]
        assert math.isclose(r.low, r.predicted_price * math.exp(-q)) and math.isclose(r.high, r.predicted_price * math.exp(q))
        assert r.inside == (error[r.symbol, ts] <= q if (r.symbol, ts) in error else None)


def test_ranges_hold_nine_times_in_ten(spark):
    rng = random.Random(5)
    rows = [(s, START + timedelta(days=d), 100.0, START + timedelta(days=d + 7), 100 * math.exp(rng.gauss(0, 0.03)))
            for s in "abcde" for d in range(900)]
    held = [r.inside for r in st.forecast_ranges(spark.createDataFrame(rows, BAR)).collect() if r.inside is not None]
    assert 0.88 < sum(held) / len(held) < 0.93


def test_a_planted_shift_is_found_and_noise_is_not():
    rng = np.random.default_rng(2)
    calm = np.abs(rng.normal(0, 0.02, 3_000))
    assert len(st.alarms(calm)) <= 1
    shifted = np.r_[calm[:500], calm[500:700] + 0.1]
    (place, n, mean), *_ = st.alarms(shifted)
    assert 500 < place < 530 and n == place + 1 and math.isclose(mean, shifted[:n].mean())


def test_change_points_cost_least_of_all():
    rng = np.random.default_rng(3)
    for size, shortest in itertools.product((5, 9, 13), (2, 3, 4)):
        for _ in range(15):
            values = np.round(rng.normal(0, 1, size) + 3 * (np.arange(size) > size // 2), rng.integers(0, 3))
            penalty = float(rng.choice([0.1, 1.0, 5.0]))
            splits = [(0, *cuts) for k in range(size) for cuts in itertools.combinations(range(1, size), k)
                      if all(b - a >= shortest for a, b in zip((0, *cuts), (*cuts, size)))]

            def cost(starts):
                parts = [values[a:b] for a, b in zip(starts, (*starts[1:], size))]
                return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts)

            found = st.change_points(values, shortest, penalty)
            assert math.isclose(cost(found), min(map(cost, splits)), rel_tol=1e-9, abs_tol=1e-9)
    assert st.change_points(np.zeros(3), 4) == [] and st.change_points(np.zeros(60)) == [0]


def test_training_windows_stay_within_a_regime(spark):
    bars = spark.createDataFrame(made_up_bars(7), BAR)
    regimes = st.price_regimes(bars)
    found = regimes.collect()
    assert max(r.regime for r in found) >= 3 and all(r.moves >= 30 for r in found)
    days = {(r.symbol, r.regime): (r.first_day, r.moves) for r in found}
    windows = st.regime_windows(bars, regimes).collect()
    assert len(windows) == sum(moves - 7 for _, moves in days.values())
    assert all(w.day >= days[w.symbol, w.regime][0] + timedelta(days=7) for w in windows)


def test_retraining_counts_the_bars_until_the_next_alarm(spark):
    bars = spark.createDataFrame(made_up_bars(9, days=400), BAR)
    found = spark.createDataFrame([("a", START + timedelta(days=d), 5, 0.1) for d in (3, 100, 250)] + [("b", START + timedelta(days=900), 5, 0.1)],
                                  "symbol string, alarm_at timestamp, n bigint, mean_error double")
    got = sorted(st.retrain_at_alarms(bars, found).collect(), key=lambda r: (r.symbol, r.alarm_at))
    times = [ts for s, ts, *_ in made_up_bars(9, days=400) if s == "a"]
    edges = [START + timedelta(days=d) for d in (3, 100, 250, 9_999)]
    assert [r.n_next for r in got] == [sum(a < t <= b for t in times) for a, b in zip(edges, edges[1:])] + [0]
    assert got[-1].rmse is None and all(r.rmse <= 1.15 * r.baseline_rmse for r in got[:-1])


def test_summaries_answer_ranges_without_the_rows(spark, tmp_path):
    rng = random.Random(4)
    trades = [(i, START + timedelta(days=rng.randrange(10), seconds=rng.randrange(3_000)), rng.choice("xy"), rng.lognormvariate(3, 1), rng.random())
              for i in range(20_000)]
    odd = [(90_000, START, "x", float("nan"), 1.0), (90_001, START, "x", 1.0, None), trades[0], trades[1]]
    articles = [(i, f"title {i % 700}", START + timedelta(days=i % 10)) for i in range(3_000)] + [(-1, "never", None)]
    t = spark.createDataFrame(trades + odd, "trade_id bigint, ts timestamp, symbol string, price double, volume double")
    a = spark.createDataFrame(articles, "news_id bigint, title string, date_time timestamp")
    day = date(2020, 1, 1)
    summaries.store_days(spark, t, a, str(tmp_path), last=day + timedelta(days=8))
    summaries.store_days(spark, t, a, str(tmp_path), day + timedelta(days=9), day + timedelta(days=9))
    spans = {"all": (day, day + timedelta(days=20)), "some": (day + timedelta(days=2), day + timedelta(days=4))}
    found = summaries.range_totals(spark, str(tmp_path), spans)
    assert found.count() == 4
    for r in found.collect():
        first, last = spans[r.span]
        inside = [x for x in trades if first <= x[1].date() <= last and x[2] == r.symbol]
        prices = sorted(x[3] for x in inside)
        assert r.n == len(inside) and math.isclose(r.volume, math.fsum(x[4] for x in inside), rel_tol=1e-12)
        for q, price in ((0.5, r.p50), (0.95, r.p95)):
            assert abs(np.searchsorted(prices, price, "right") - math.ceil(q * len(prices))) <= max(1, 0.02 * len(prices))
        titles = {x[1] for x in articles if x[2] is not None and first <= x[2].date() <= last}
        assert abs(r.titles - len(titles)) <= max(1, 0.05 * len(titles))


def test_daily_summaries_read_only_their_days(spark, tmp_path):
    t = spark.createDataFrame([(1, START, "x", 1.0, 1.0)], "trade_id bigint, ts timestamp, symbol string, price double, volume double")
    t.write.parquet(str(tmp_path / "trades"))
    stored = spark.read.parquet(str(tmp_path / "trades")).filter("ts >= timestamp'2020-01-01'")
    plan = summaries.trade_days(stored)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts" in plan


def test_trending_terms_are_counted_in_tasks_that_grow_with_the_news(spark, monkeypatch):
    first = datetime(2024, 1, 2, tzinfo=timezone.utc)
    rows = [(i, f"The rally {i % 3}", "Calm of markets" if i % 2 else None, first + timedelta(days=i // 4), "s") for i in range(60)]
    articles = spark.createDataFrame(rows + rows[:9], "news_id bigint, title string, description string, date_time timestamp, source string")
    lex = text.load_lexicon(spark.createDataFrame([("the", "DT"), ("of", "IN")], "word string, tag string"),
                            spark.createDataFrame([], "word string, pos string, lemma string"))
    whole = news.trending_terms(articles, lex).collect()
    monkeypatch.setattr(news, "ARTICLES_PER_TASK", 10)
    small = news.trending_terms(articles, lex)
    assert whole and sorted(small.collect()) == sorted(whole)
    plan = small._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert shuffles and all(", 7), REPARTITION_BY_NUM" in line for line in shuffles)


def test_stop_words_are_dropped_without_sorting_token_rows(spark):
    lex = text.load_lexicon(spark.createDataFrame([("the", "DT"), ("of", "IN")], "word string, tag string"),
                            spark.createDataFrame([], "word string, pos string, lemma string"))
    kept = text.kept_token_rows(spark.createDataFrame([(1, "The end, of Days"), (2, None)], "line_no int, text string"), lex)
    assert [tuple(r) for r in kept.orderBy("pos").collect()] == [(1, 0, "end"), (1, 1, "Days")]
    assert "Window" not in kept._jdf.queryExecution().executedPlan().toString()
