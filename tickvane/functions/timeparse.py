"""Time ranges, UTC days and ISO-8601 parsing as column expressions."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_MINUTE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$")


def parse_day_bounds(start: str, end: str) -> tuple[datetime, datetime]:
    """Validate ``yyyy-MM-dd`` bounds; return [start 00:00, end + 1 day) as UTC instants.

    A missing, malformed or reversed bound raises ``ValueError``.
    """
    lo, hi = _parse(start, _DAY, "%Y-%m-%d"), _parse(end, _DAY, "%Y-%m-%d")
    if hi < lo:
        raise ValueError(f"reversed day range: {start} > {end}")
    return lo, hi + timedelta(days=1)


def parse_minute_bounds(start: str, end: str) -> tuple[datetime, datetime]:
    """Validate ``yyyy-MM-ddTHH:mm`` bounds; return [start, end + 1 minute) as UTC instants."""
    lo, hi = _parse(start, _MINUTE, "%Y-%m-%dT%H:%M"), _parse(end, _MINUTE, "%Y-%m-%dT%H:%M")
    if hi < lo:
        raise ValueError(f"reversed minute range: {start} > {end}")
    return lo, hi + timedelta(minutes=1)


def _parse(text: str | None, pattern: re.Pattern, fmt: str) -> datetime:
    if not isinstance(text, str) or not pattern.match(text):
        raise ValueError(f"malformed bound: {text!r}")
    try:
        return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
    except ValueError as exc:
        raise ValueError(f"malformed bound: {text!r}") from exc


def in_range(col: Column | str, lo: datetime, hi: datetime) -> Column:
    """``lo <= col < hi`` on a timestamp column; literal bounds so Parquet can skip row groups."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def utc_day(col: Column | str) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(col)


def parse_iso_instant(col: Column | str) -> Column:
    """ISO-8601 text to a timestamp; a trailing ``Z`` or an offset is honoured, no zone means UTC.

    Unparseable text gives NULL, never an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")),
    )


def local_time(ts: Column | str, hours: int = 7) -> Column:
    """Shift an instant by a fixed number of hours (local wall-clock time)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c + F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(0), F.lit(0))


def wall_clock(text: Column | str) -> Column:
    """History date text (``yyyy-MM-dd[ HH:mm:ss][+HH:MM]``) to its wall-clock time, offset dropped."""
    c = F.col(text) if isinstance(text, str) else text
    bare = F.regexp_replace(F.trim(c), r"([+-]\d{2}:?\d{2}|Z)$", "")
    return F.coalesce(
        F.try_to_timestamp(bare, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(bare, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
        F.try_to_timestamp(bare, F.lit("yyyy-MM-dd")),
    )


def iso_text(ts: Column | str) -> Column:
    """Timestamp as ``yyyy-MM-ddTHH:mm:ss`` text (UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
