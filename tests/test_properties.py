"""Laws that hold for any input: conservation, inversion, bounds, disjointness, partition independence."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import data_dir, rows_equal, spark_rows
from tickvane.functions.sentiment import sentiment_ratio
from tickvane.operators import bars, models, series
from tickvane.operators.common import distinct_trades
from tickvane.plans import series_jobs
from tickvane.sources.tables import read_table


def test_bars_conserve_volume(spark):
    t = read_table(spark, data_dir("sf0.01"), "trades")
    clean = distinct_trades(t.filter(F.col("price").isNotNull() & F.col("volume").isNotNull()))
    want = clean.agg(F.sum(F.col("volume").cast("decimal(38,10)"))).first()[0]
    got = bars.trade_bars(t).agg(F.sum(F.col("volume").cast("decimal(38,10)"))).first()[0]
    assert abs(float(got) - float(want)) < 1e-6


def test_bars_do_not_depend_on_partitioning(spark):
    t = read_table(spark, data_dir("sf0.01"), "trades")
    a = spark_rows(bars.trade_bars(t.repartition(3)))
    b = spark_rows(bars.trade_bars(t.repartition(17, "symbol")))
    ok, msg = rows_equal(a, b, rel=0, abs_tol=0)
    assert ok, msg


def test_scaling_inverts(spark):
    s = series_jobs.scaled_history(spark, data_dir("sf0.01"))
    bad = s.filter((F.col("hi") > F.col("lo")) & (F.abs(series.minmax_inverse("x") - F.col("close")) > 1e-6))
    assert bad.count() == 0


def test_splits_are_disjoint_and_ordered(spark):
    s = series_jobs.history_series(spark, data_dir("sf0.01"))
    per = s.groupBy("symbol").agg(F.max(F.when(F.col("split") == "train", F.col("day"))).alias("t"),
                                  F.min(F.when(F.col("split") == "test", F.col("day"))).alias("u"))
    assert per.filter(F.col("t") >= F.col("u")).count() == 0


def test_random_split_is_stable_across_partitionings(spark):
    t = read_table(spark, data_dir("sf0.01"), "labelled_text")
    a = spark_rows(models.random_split(t.repartition(2)).select("line_no", "split"))
    b = spark_rows(models.random_split(t.repartition(11)).select("line_no", "split"))
    assert sorted(a) == sorted(b)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(0, 50), st.integers(0, 50)), min_size=1, max_size=20))
def test_ratio_is_bounded(spark, counts):
    df = spark.createDataFrame(counts, "p BIGINT, n BIGINT, u BIGINT")
    for (r,) in df.select(sentiment_ratio("p", "n", "u")).collect():
        assert -1.0 <= r <= 1.0


def test_cleaned_text_equals_a_word_by_word_lookup(spark):
    from tickvane.operators import text

    tags = {"the": "DT", "cats": "NNS", "ran": "VBD", "better": "JJ"}
    lemma = {("cats", "n"): "cat", ("ran", "v"): "run", ("better", "a"): "good", ("better", "r"): "well"}
    lex = text.load_lexicon(spark.createDataFrame(list(tags.items()), "word STRING, tag STRING"),
                            spark.createDataFrame([(w, p, x) for (w, p), x in lemma.items()], "word STRING, pos STRING, lemma STRING"))
    texts = ["The cats ran, the BETTER cats!", "", None, "...", "Unknown words the stay", "cats cats"]
    docs = spark.createDataFrame(list(enumerate(texts)), "line_no BIGINT, text STRING")
    got = {r.line_no: r.cleaned for r in text.clean_text(docs, lex).collect()}
    assert got == {0: "cat run good cat", 1: "", 2: "", 3: "", 4: "Unknown words stay", 5: "cat cat"}


def test_blocked_running_maximum_equals_a_global_window(spark):
    from pyspark.sql import Window

    from tickvane.operators.quality import running_max_before

    t = read_table(spark, data_dir("sf0.01"), "trades").select("trade_id", "ts").distinct()
    blocked = running_max_before(t, "trade_id", "ts", blocks=1, rows_per_block=100)
    w = Window.orderBy("trade_id").rowsBetween(Window.unboundedPreceding, -1)
    exact = t.withColumn("prior_max", F.max("ts").over(w))
    ok, msg = rows_equal(spark_rows(blocked.select("trade_id", "prior_max")),
                         spark_rows(exact.select("trade_id", "prior_max")), rel=0, abs_tol=0)
    assert ok, msg


def test_blocks_are_balanced_for_uneven_ids(spark):
    from tickvane.operators.common import balanced_bounds, block_number

    ids = spark.range(9000).select(F.when(F.col("id") % 9 == 0, F.col("id") * 10**12).otherwise(F.col("id")).alias("k"))
    sizes = [r["count"] for r in ids.groupBy(block_number(F.col("k"), balanced_bounds(ids, "k", 20))).count().collect()]
    assert len(sizes) == 20 and max(sizes) < 2 * 9000 / 20


def test_sums_keep_small_and_odd_volumes(spark):
    from tickvane.functions.keys import exact_sum

    rows = [("a", 3e-11), ("a", 4e-11), ("b", 0.1), ("b", 0.2), ("b", None), ("c", float("nan")), ("c", 1.0),
            ("d", float("inf")), ("d", 1.0), ("e", None)]
    got = {r.k: r.v for r in spark.createDataFrame(rows, "k STRING, v DOUBLE").groupBy("k").agg(exact_sum("v").alias("v")).collect()}
    assert math.isclose(got["a"], 7e-11) and math.isclose(got["b"], 0.3) and got["e"] is None
    assert math.isnan(got["c"]) and got["d"] == math.inf
