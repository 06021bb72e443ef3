"""Helpers shared by the job plans: scalar defaults and warehouse set-up."""

from __future__ import annotations

import datetime as _dt
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions import wall_date
from barwise.sources import Warehouse, read_table

STORED_TABLES = ["tickers", "ohlcv_daily", "training_dataset", "predictions_daily"]


def newest(df: DataFrame, expr: Column) -> _dt.date | None:
    """The largest value of an expression: one scalar brought to the driver."""
    return df.agg(F.max(expr)).first()[0]


def newest_delivered_date(feed: DataFrame) -> _dt.date:
    return newest(feed, wall_date("bar_date"))


def newest_stored_date(bars: DataFrame) -> _dt.date:
    return newest(bars, F.col("dt"))


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def midnight_utc(day: _dt.date) -> Column:
    """Midnight UTC of a date as a timestamp literal, independent of the session zone."""
    return as_timestamp(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc))


def as_timestamp(value) -> Column:
    """A run timestamp parameter as a timestamp column.

    Accepts a Column, a datetime (naive ones are read as UTC) or ISO text
    (read as UTC unless it carries an offset). Built from epoch microseconds,
    so the session time zone does not matter.
    """
    if isinstance(value, Column):
        return value
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime.fromisoformat(str(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = round(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def warehouse_from(spark: SparkSession, tables_dir: str, names: list[str], label: str) -> Warehouse:
    """A fresh warehouse whose stored tables ``names`` start as the files of a tables folder.

    Nothing is copied up front: a table is read from the folder until the job
    first writes it.
    """
    return Warehouse.scratch(spark, label, base=tables_dir, base_tables=names)


def given(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


_SQL_DIRS = (Path(__file__).parent, Path(__file__).parent.parent / "streaming")


def _sql_path(name: str) -> Path:
    for folder in _SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    raise KeyError(name)


def reference_sql(name: str) -> str:
    """The reference SQL kept beside a query's code, as DuckDB text.

    It states what the query returns (with its default parameters) over the
    tables registered as views under their names; tests compare the Spark plan
    against it.
    """
    return _sql_path(name).read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for folder in _SQL_DIRS for p in folder.glob("*.sql"))
