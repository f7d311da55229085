"""Test helpers: data folders, DuckDB views over the same tables, and row-set comparison."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = ["trades", "trade_frames", "bar_messages", "forecasts", "archive_lines", "news_responses", "articles",
          "price_history", "labelled_text", "run_log", "lexicon_tags", "lexicon_lemmas", "orders", "documents",
          "labels", "events"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_equal(got, want, rel=1e-9, abs_tol=1e-9):
    """Compare two row multisets, floats within tolerance. Returns (ok, message)."""
    g = sorted([tuple(_norm(x) for x in r) for r in got], key=_sort_key)
    w = sorted([tuple(_norm(x) for x in r) for r in want], key=_sort_key)
    if len(g) != len(w):
        return False, f"row count {len(g)} != {len(w)}; first got {g[:3]} want {w[:3]}"
    for a, b in zip(g, w):
        if len(a) != len(b):
            return False, f"width {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{a} != {b}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
