"""Queries without an exact SQL statement, checked against brute-force answers computed in pandas."""

import math

import numpy as np
import pandas as pd

from tests.support import data_dir
from tickvane.operators import quality, series, walkforward
from tickvane.plans import stream_jobs
from tickvane.sources.tables import read_table


def test_approximate_quantiles_are_within_one_percent_of_rank(spark):
    root = data_dir("sf0.01")
    got = quality.approx_price_quantiles(read_table(spark, root, "trades")).toPandas()
    t = read_table(spark, root, "trades").select("trade_id", "ts", "symbol", "price").distinct().toPandas()
    t = t[t.price.notna()]
    t["day"] = pd.to_datetime(t.ts).dt.date
    groups = {k: np.sort(g.price.to_numpy()) for k, g in t.groupby(["symbol", "day"])}
    assert len(groups) == len(got)
    for r in got.itertuples(index=False):
        prices = groups[(r.symbol, r.day)]
        n = len(prices)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            lo = np.searchsorted(prices, v, side="left") + 1
            hi = np.searchsorted(prices, v, side="right")
            assert lo <= hi, "value not in group"
            assert min(abs(k - target) for k in (lo, hi, min(max(target, lo), hi))) <= max(1, 0.01 * n)


def test_approximate_distinct_titles_are_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = quality.approx_distinct_titles(read_table(spark, root, "articles")).toPandas()
    a = read_table(spark, root, "articles").toPandas().drop_duplicates("news_id")
    a = a[a.date_time.notna() & a.source.notna()]
    a["day"] = pd.to_datetime(a.date_time).dt.date
    exact = a.groupby(["source", "day"]).agg(titles=("title", "nunique"), articles=("news_id", "nunique"))
    merged = got.set_index(["source", "day"]).join(exact, rsuffix="_exact")
    assert len(merged) == len(exact)
    assert (merged.articles == merged.articles_exact).all()
    close = (merged.titles - merged.titles_exact).abs() <= 0.05 * merged.titles_exact
    assert close.mean() >= 0.95


def test_walk_forward_fit_equals_least_squares(spark):
    root = data_dir("sf0.01")
    daily = series.daily_closes(read_table(spark, root, "price_history"))
    result = walkforward.walk_forward(daily).toPandas()
    w = walkforward.raw_windows(daily).toPandas()
    sym = result.symbol.iloc[0]
    row = result[result.symbol == sym].iloc[len(result[result.symbol == sym]) // 2]
    s = w[w.symbol == sym]
    train = s[s.month <= row.cutoff]
    month_after = (pd.Timestamp(row.cutoff) + pd.offsets.MonthBegin(1)).date()
    test = s[s.month == month_after]
    x = np.column_stack([np.ones(len(train)), train[walkforward.LAGS].to_numpy()])
    b, *_ = np.linalg.lstsq(x, train.y.to_numpy(), rcond=None)
    pred = np.column_stack([np.ones(len(test)), test[walkforward.LAGS].to_numpy()]) @ b
    rmse = float(np.sqrt(np.mean((pred - test.y.to_numpy()) ** 2)))
    assert row.n_train == len(train) and row.n_test == len(test)
    assert abs(rmse - row.rmse) <= 1e-4 * max(1.0, rmse)


def test_streamed_news_has_one_row_per_article_and_known_labels(spark):
    root = data_dir("sf0.01")
    got = stream_jobs.run_stream_news_sentiment(spark, root).toPandas()
    a = read_table(spark, root, "articles").toPandas()
    identities = a.drop_duplicates("news_id")[["title", "description", "date_time", "source"]]
    assert len(got) == len(identities.drop_duplicates())
    scored = got[got.sentiment.notna()]
    assert set(scored.sentiment) <= {"Negative", "Neutral", "Positive"} | set(a.sentiment.dropna())
