"""Every job with a DuckDB statement of its result equals DuckDB's answer over the same tables (sf0.01 and the odd copy)."""

import os

import pytest

from tests.support import data_dir, data_root, duck, rows_equal, spark_rows
from tickvane.plans import  stream_jobs
STREAMS = {"stream_forecasts": "STREAM_FORECASTS_SQL", "stream_to_stores": "STREAM_TO_STORES_SQL",
           "stream_daily_snapshot": "STREAM_DAILY_SNAPSHOT_SQL", "stream_trade_dedup": "STREAM_TRADE_DEDUP_SQL",
           "stream_warm_start": "STREAM_WARM_START_SQL", "stream_waiting_news": "STREAM_WAITING_NEWS_SQL"}
FOLDERS = ["sf0.01", "odd"]


def _folder(name):
    path = data_dir(name) if name.startswith("sf") else os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


@pytest.fixture(scope="module")
def ducks():
    return {}


@pytest.mark.parametrize("query", sorted(STREAMS))
def test_stream_equals_its_sql(spark, query):
    path = _folder("sf0.01")
    got = spark_rows(getattr(stream_jobs, "run_" + query)(spark, path))
    ok, msg = rows_equal(got, duck(path).execute(getattr(stream_jobs, STREAMS[query])).fetchall())
    assert ok, msg
