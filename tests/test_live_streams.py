"""Streams that correct, retrain and replay, over small tables made for the test."""

import json
import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tickvane.operators import bars
from tickvane.plans import stream_jobs
from tickvane.streaming import news, retrained

START = datetime(2024, 1, 10, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    """Hourly bars of three symbols around two month ends, one of them first seen after all training."""
    rng, rows = random.Random(1), []
    price = {"a": 100.0, "b": 5.0, "late": 40.0}
    for hour in range(0, 24 * 60, 6):
        ts = START + timedelta(hours=hour, minutes=4)
        for symbol in price:
            price[symbol] *= math.exp(rng.gauss(0, 0.01))
            if symbol != "late" or hour > 24 * 53:
                message = {"symbol": symbol, "price": price[symbol], "volume": 1.0, "@timestamp": ts.strftime("%Y-%m-%dT%H:%M:%SZ")}
                rows.append((ts + timedelta(minutes=rng.randrange(5)), json.dumps(message)))
    rows += rows[40:43] + [(START, "{cut")]
    folder = tmp_path_factory.mktemp("topic")
    rng.shuffle(rows)  # offsets are not in time order
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "msg_offset bigint, published_at timestamp, value string")
    table.write.parquet(f"{folder}/bar_messages.parquet")
    return str(folder)


def test_a_restarted_service_forecasts_the_same(spark, topic):
    once = stream_jobs.run_stream_retrained_forecasts(spark, topic, chunks=1).collect()
    often = stream_jobs.run_stream_retrained_forecasts(spark, topic, chunks=5).collect()
    key = F.col("msg_offset")
    assert {r.msg_offset for r in once} == {r.msg_offset for r in often} and len(once) == len(often) == len({r.msg_offset for r in once})
    other = {r.msg_offset: r for r in often}
    assert all(r.run == other[r.msg_offset].run and math.isclose(r.predicted_price, other[r.msg_offset].predicted_price, rel_tol=1e-9) for r in once)
    published = {r.msg_offset: r.published_at for r in spark.read.parquet(f"{topic}/bar_messages.parquet").where(key.isNotNull()).collect()}
    first = stream_jobs.TRAIN_AT[0].replace(tzinfo=None)
    assert all((r.run == 0) == (published[r.msg_offset].replace(tzinfo=None) < first) for r in once)
    assert all((r.run_rmse is None) == (r.run == 0) for r in once) and {r.symbol for r in once} == {"a", "b", "late"}


def test_only_better_runs_are_served(spark, tmp_path):
    path = str(tmp_path / "versions")
    for run, rmse in enumerate([None, 3.0, 4.0, 3.0, 2.0], 1):
        retrained.add_version(spark, path, run, START + timedelta(days=run), f"model-{run}", rmse)
    retrained.add_version(spark, path, 2, START + timedelta(days=2), "model-2", 3.0)  # trained once more after a failure
    assert [v.served for v in retrained.read_versions(spark, path)] == [False, True, False, False, True]


def test_late_trades_revise_bars_and_repeated_ones_do_not(spark, tmp_path):
    def trade(i, minutes, price, volume=0.1):
        return i, START + timedelta(minutes=minutes), "x", price, volume

    trades = [trade(i, 10 * i, 10.0 + i) for i in range(60)]
    late = [trade(100, 31, 99.0, 0.7), trade(101, 3, 1.0)]  # changes the second bar's volume, then the first one's
    clock = [trade(200 + i, 700 + 10 * i, 50.0) for i in range(40)]
    rows = trades + late + [trades[7], late[0]] + clock
    table = spark.createDataFrame(rows, "trade_id bigint, ts timestamp, symbol string, price double, volume double")
    table.write.parquet(str(tmp_path / "trades.parquet"))
    got = {(r.ts, r.trade_date): r for r in stream_jobs.run_stream_bar_revisions(spark, str(tmp_path)).collect()}
    whole = {(r.ts, r.trade_date): r for r in bars.trade_bars(table).collect()}
    assert len(got) >= len(whole) - 2
    assert all((r.price, r.volume) == (whole[k].price, pytest.approx(whole[k].volume, rel=1e-12)) for k, r in got.items())
    assert sorted(r.revision for r in got.values())[-2:] == [1, 1] and sum(r.revision for r in got.values()) == 2


def test_replayed_articles_are_scored_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(news.text, "clean_text", lambda df, lex, text, key: seen.append(df.count()) or df.withColumn("cleaned", F.col(text)))
    monkeypatch.setattr(news.models, "predict_sentiment", lambda df, model: df.withColumn("predicted", F.lit("Positive")))
    rows = [(i, "words here", START, "Neutral") for i in range(5)] + [(9, None, START, "Neutral")]
    batch = spark.createDataFrame(rows * 3, "news_id bigint, description string, date_time timestamp, sentiment string")
    forecasts = spark.createDataFrame([], "forecast_id bigint, symbol string, ts timestamp, trade_date date, predicted_price double, "
                                          "price double, volume double, prediction_time timestamp")
    scored = news.score_batch(batch, forecasts, None, None).collect()
    assert seen == [5] and sorted((r.news_id, r.sentiment) for r in scored) == [(i, "Positive") for i in range(5)] + [(9, None)]
