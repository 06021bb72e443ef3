"""Date handling: wall-clock bar dates, load windows and the next trading weekday."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.functions.text import strip_ws


def wall_date(col: Column | str) -> Column:
    """Calendar date of a wall-clock (timestamp_ntz) value, with no zone conversion."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def utc_date(col: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def leading_date(col: Column | str) -> Column:
    """The yyyy-mm-dd date written at the start of a text value.

    A following time and zone offset are ignored, so '2024-01-02 00:00:00+09:00'
    gives 2024-01-02 in any session time zone. Null when the text does not start
    with a valid date.
    """
    head = F.regexp_extract(strip_ws(col), r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.try_to_date(head, "yyyy-MM-dd")


def next_weekday(col: Column | str) -> Column:
    """The next Monday-to-Friday date after a date (Friday and Saturday give Monday)."""
    c = F.col(col) if isinstance(col, str) else col
    dow = F.dayofweek(c)  # 1 = Sunday ... 7 = Saturday
    return F.date_add(c, F.when(dow == 6, 3).when(dow == 7, 2).otherwise(1))


def ntz_literal(day: _dt.date) -> Column:
    """Midnight of a date as a timestamp_ntz literal, comparable with bar_date in scans."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def backfill_bounds(as_of: _dt.date, years: int = 3) -> tuple[_dt.date, _dt.date]:
    """Inclusive [start, end] dates of a backfill: 365-day years back, as_of included."""
    return as_of - _dt.timedelta(days=365 * years), as_of


def daily_bounds(ds: _dt.date, lookback_days: int = 1) -> tuple[_dt.date, _dt.date]:
    """Inclusive [start, end] dates a daily run loads: the days before ds, ds excluded."""
    return ds - _dt.timedelta(days=lookback_days), ds - _dt.timedelta(days=1)
