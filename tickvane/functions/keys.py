"""Ordering keys, reproducible draws and exact sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal(digits: str) -> Column:
    return F.expr(f"CAST({digits} AS DECIMAL(38,0))")


def time_id_key(ts: Column | str, ident: Column | str) -> Column:
    """One fixed-width key that orders rows by (ts, id).

    Microseconds since the epoch times 10^20 plus the id moved to [0, 2^64).
    A DECIMAL(38,0) key keeps ``max_by`` / ``min_by`` on the hash aggregate,
    where a struct key would force a sort-based aggregate over raw rows.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    i = F.col(ident) if isinstance(ident, str) else ident
    shift, bias = _decimal("100000000000000000000"), _decimal("9223372036854775808")
    return F.unix_micros(t).cast("decimal(38,0)") * shift + (i.cast("decimal(38,0)") + bias)


def bar_key(ts: Column | str = "ts", trade_date: Column | str = "trade_date") -> Column:
    """Fixed-width key ordering bars by (ts, trade_date): the date enters as days since the epoch."""
    d = F.col(trade_date) if isinstance(trade_date, str) else trade_date
    return time_id_key(ts, F.unix_date(d))


def uniform(*parts: Column | str) -> Column:
    """A reproducible draw in [0, 1): the first 8 hex digits of md5 of the joined parts over 2^32."""
    text = F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def exact_sum(col: Column | str) -> Column:
    """Sum of a fractional column that does not depend on partitioning or shuffle order, as a double.

    Each value is split into a part with ten decimal places and a remainder below
    that; both are summed as decimals, which is exact. Values that are not finite
    are summed as doubles: NaN makes the sum NaN, one infinity makes it infinite.
    """
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    odd = F.isnan(c) | (F.abs(c) == float("inf"))
    coarse = F.when(~odd, c).cast("decimal(38,10)")
    fine = F.when(~odd, c - coarse.cast("double")).cast("decimal(38,30)")
    return F.coalesce(F.sum(F.when(odd, c)), F.sum(coarse).cast("double") + F.sum(fine).cast("double"))
