"""Training, promotion, news and report jobs checked against independently computed values."""

import json
import math

from pyspark.sql import functions as F

from tests.support import data_dir, duck
from tickvane.operators import models
from tickvane.plans import market_jobs, model_jobs, reports, retraining
from tickvane.sources import files, stores
from tickvane.sources.tables import read_table
from tickvane.streaming import forecasts as sfc


def planted_windows(spark, slope, n=60):
    """Windows of a symbol whose next price is ``slope`` times the last, with their scaling."""
    rows = [("S", "train" if i < n * 3 // 4 else "test", 0.0, 1.0, *[0.1 * (i + j) % 1 for j in range(7)]) for i in range(n)]
    names = ", ".join(f"f{i} DOUBLE" for i in range(1, 8))
    df = spark.createDataFrame(rows, f"symbol STRING, split STRING, lo DOUBLE, hi DOUBLE, {names}")
    df = df.withColumn("label", F.col("f7") * slope).withColumn("close", F.col("label"))
    return df, spark.createDataFrame([("S", 0.0, 1.0)], "symbol STRING, lo DOUBLE, hi DOUBLE")


def logged(spark, rmse):
    return spark.createDataFrame([(1, retraining.DATASET, None, "/old/model", None, 5, rmse)],
                                 "run_id BIGINT, dataset STRING, run_date DATE, model_path STRING, scaler_path STRING, "
                                 "train_samples BIGINT, rmse DOUBLE")


def test_only_a_better_model_is_promoted_and_scorers_follow(spark, tmp_path):
    windows, stats = planted_windows(spark, 2.0)
    worse, _ = retraining.train_and_promote(spark, windows, stats, logged(spark, -1.0), str(tmp_path / "a"))
    assert not worse.first().promoted
    assert spark.read.parquet(str(tmp_path / "a/served")).first().model_path == "/old/model"
    better, _ = retraining.train_and_promote(spark, windows, stats, logged(spark, 5.0), str(tmp_path / "b"))
    assert better.first().promoted
    assert stores.read_runs(spark, str(tmp_path / "b/runs")).count() == 2
    # A stream scores each batch with what is served then.
    prices = ", ".join(f"{0.1 * i} AS p{i}" for i in range(1, 8))
    batch = spark.sql(f"SELECT 1L AS msg_offset, 'S' AS symbol, TIMESTAMP '2024-01-01 01:04:00' AS ts, 1.0D AS price, "
                      f"1.0D AS volume, {prices}")
    served = str(tmp_path / "b/served")
    first = sfc.model_forecasts(batch, *retraining.served_forecaster(spark, served)).first()
    half, _ = planted_windows(spark, 0.5)
    again, _ = retraining.train_and_promote(spark, half, stats, logged(spark, 5.0), str(tmp_path / "c"))
    again.select("model_path").write.mode("overwrite").parquet(served)
    second = sfc.model_forecasts(batch, *retraining.served_forecaster(spark, served)).first()
    assert math.isclose(first.predicted_price, 1.4, rel_tol=1e-3) and math.isclose(second.predicted_price, 0.35, rel_tol=1e-3)


def test_history_files_give_back_symbols_and_windows(spark, tmp_path):
    odd = [("A:B/C-D e%f=ü", "2024-01-01", 1.0, 2.0, 0.5, 1.5, None), ("007", "2024-01-02", 1.0, 2.0, 0.5, None, 3.0)]
    schema = "symbol STRING, date STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE"
    history = spark.createDataFrame(odd, schema)
    files.write_history_files(history, str(tmp_path / "h"))
    assert sorted(map(tuple, files.read_history_files(spark, str(tmp_path / "h")).collect())) == sorted(odd)
    root = data_dir("sf0.01")
    got = {r.symbol: r for r in model_jobs.run_train_from_history_files(spark, root).collect()}
    want = {r.symbol: r for r in model_jobs.run_train_forecaster(spark, root).collect()}
    assert got.keys() == want.keys()
    for symbol, row in want.items():
        assert (got[symbol].n_test, got[symbol].baseline_rmse) == (row.n, row.baseline_rmse)
        assert row.rmse <= 1.05 * row.baseline_rmse


def test_archive_retraining_keeps_to_long_runs(spark):
    start = "SELECT id FROM range(0, 200)"
    lines = spark.sql(f"""SELECT id AS line_id, IF(id < 120, 'LONG', 'SHORT') AS symbol,
        TIMESTAMP '2024-01-01 05:04:00' + make_dt_interval(CAST(id AS INT)) AS ts, 1.0D + id % 7 AS price FROM ({start})""")
    windows, _, longest = retraining.archive_windows(lines.unionByName(lines.filter("line_id = 3")))
    assert {r.symbol: r.longest_run for r in longest.collect()} == {"LONG": 120, "SHORT": 80}
    counts = retraining.window_counts(windows).collect()
    assert [(r.symbol, r.n_train + r.n_test) for r in counts] == [("LONG", 120 - 14)]


def test_captured_news_is_stored_whole_and_once(spark):
    root = data_dir("sf0.01")
    got = model_jobs.run_news_capture_to_store(spark, root).collect()
    rows = read_table(spark, root, "news_responses")
    from tickvane.sources.json_messages import parse_news_responses

    articles = parse_news_responses(rows)[0].filter("description IS NOT NULL AND date_time IS NOT NULL").collect()
    groups = {}
    for a in articles:
        groups.setdefault((a.title, a.description, a.date_time, a.source), []).append((a.retrieved_at, a.response_id, a.pos))
    assert {(r.title, r.description, r.date_time, r.source): ((r.retrieved_at, r.response_id, r.pos), r.copies) for r in got} == {
        k: (max(v), len(v)) for k, v in groups.items()}
    assert {r.sentiment for r in got} <= {"Negative", "Neutral", "Positive"}


def test_sentiment_training_meets_its_thresholds(spark):
    root = data_dir("sf0.01")
    report = model_jobs.run_train_sentiment(spark, root).first()
    split = models.random_split(models.encode_labels(read_table(spark, root, "labelled_text")))
    assert report.n_test == split.filter("split = 'test'").count()
    assert report.accuracy >= 0.6 and report.macro_f1 >= 0.45


def test_saved_models_predict_the_same(spark):
    assert all(r.max_difference == 0 and r.rmse_saved == r.rmse_loaded
               for r in model_jobs.run_model_store(spark, data_dir("sf0.01")).collect())


def test_reports_repeat_the_single_queries(spark):
    root = data_dir("sf0.01")
    con = duck(root)

    def parts(report):
        out = {}
        for r in report.collect():
            out.setdefault(r.part, []).append(json.loads(r.record))
        return out

    v2, v3 = parts(market_jobs.run_range_report_v2(spark, root)), parts(market_jobs.run_range_report_v3(spark, root))
    lo, hi = market_jobs.LATEST_RANGE
    v1 = parts(reports.as_records(reports.report_v1(read_table(spark, root, "forecasts"),
                                                    read_table(spark, root, "articles"), lo, hi)))
    assert set(v1) == {"sentiments", "total_news", "news", "latest"} and len(v1["latest"]) <= 10
    window = f"BETWEEN TIMESTAMPTZ '{lo}:00+00' AND TIMESTAMPTZ '{hi}:59.999999+00'"
    news = con.execute(f"SELECT count(DISTINCT news_id) FROM articles WHERE retrieved_at {window}").fetchone()[0]
    volume = con.execute(f"SELECT sum(volume) FROM (SELECT DISTINCT symbol, ts, trade_date, volume FROM forecasts WHERE ts {window})").fetchone()[0]
    assert v1["total_news"] == [{"total_news": news}]
    assert all(math.isclose(r["total_volume"], volume, rel_tol=1e-9) for r in v1["latest"])
    start, end = market_jobs.DAY_RANGE
    days = f"BETWEEN TIMESTAMPTZ '{start} 00:00:00+00' AND TIMESTAMPTZ '{end} 23:59:59.999999+00'"
    labels = dict(con.execute(f"SELECT sentiment, count(DISTINCT news_id) FROM articles WHERE date_time {days} AND sentiment IS NOT NULL GROUP BY 1").fetchall())
    closes = con.execute(f"SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE), arg_max(price, (ts, trade_date)) FROM forecasts WHERE ts {days} GROUP BY 1, 2").fetchall()
    for report, part in ((v2, "latest_financial_real"), (v3, "financial")):
        assert {r["sentiment"]: r["n"] for r in report["sentiments"]} == labels
        got = {(r["symbol"], r["day"]): r["close"] for r in report[part] if r.get("close") is not None}
        assert got == {(s, str(d)): c for s, d, c in closes}
    assert len({tuple(r) for r in v2["news"]}) == 1  # every record has the same fields


def test_walk_forward_keeps_months_without_a_fit(spark):
    from tickvane.operators import walkforward

    daily = spark.sql("SELECT 'S' AS symbol, date_add(DATE '2024-01-20', CAST(id AS INT)) AS day, 10.0D + id % 5 AS close FROM range(0, 90)")
    rows = sorted(walkforward.walk_forward(daily).collect(), key=lambda r: r.cutoff)
    assert rows[0].n_train < 16 and rows[0].rmse is None and not rows[0].promoted and rows[0].served_cutoff is None
    assert rows[1].rmse is not None and rows[1].promoted and rows[1].served_cutoff == rows[1].cutoff
