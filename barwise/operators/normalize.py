"""Vendor bar normalisation: from any delivered layout to the canonical bar shape.

A vendor frame may hold two-level measure columns, repeated column names and
vendor spellings (``Open`` ... ``Adj Close``). Normalising flattens, drops
repeats, renames, derives the bar date and fills missing measures, in that
order. Column names are resolved on the driver from the schema and applied by
position, so ``Close`` and ``close`` never clash under Spark's
case-insensitive resolution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions import (
    MEASURES,
    is_missing,
    leading_date,
    truncate_volume,
    wall_date,
    zero_if_missing,
)

# Vendor measure names and their stored snake-case names, matched exactly.
VENDOR_COLUMNS = {
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}


def flatten_two_level_columns(df: DataFrame) -> DataFrame:
    """Replace every struct or map column by its first field, under the parent's name.

    A struct fits a frame of one symbol; maps hold any number of symbols in one frame.

    Columns are addressed by position, so repeated names survive for the next step.
    """
    positional = [f"_c{i}" for i in range(len(df.columns))]
    cols = []
    for pos, f in zip(positional, df.schema.fields):
        if isinstance(f.dataType, T.StructType) and f.dataType.fields:
            cols.append(F.col(pos).getField(f.dataType.fields[0].name).alias(f.name))
        elif isinstance(f.dataType, T.MapType):
            cols.append(F.get(F.map_values(pos), F.lit(0)).alias(f.name))
        else:
            cols.append(F.col(pos).alias(f.name))
    return df.toDF(*positional).select(cols)


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Keep the first of several columns with exactly the same name."""
    names = df.columns
    positional = [f"_c{i}" for i in range(len(names))]
    seen: set[str] = set()
    keep = []
    for i, name in enumerate(names):
        if name not in seen:
            seen.add(name)
            keep.append(F.col(positional[i]).alias(name))
    return df.toDF(*positional).select(keep)


def rename_vendor_columns(df: DataFrame) -> DataFrame:
    """Rename vendor measure columns to the stored names by exact match; others keep theirs."""
    return df.toDF(*[VENDOR_COLUMNS.get(n, n) for n in df.columns])


def bar_date_column(df: DataFrame, name: str) -> F.Column:
    """The calendar date of a delivered time column, by its type, never zone-converted.

    Wall-clock timestamps give their date; text gives the date written at its
    start; an instant (timestamp with zone) gives its date in the session zone.
    """
    dtype = df.schema[name].dataType
    col = F.col(f"`{name}`")
    if isinstance(dtype, T.StringType):
        return leading_date(col)
    if isinstance(dtype, T.DateType):
        return col
    return wall_date(col)


def fill_missing_measures(bars: DataFrame) -> DataFrame:
    """Measures with null or NaN replaced by 0, and ``filled`` = how many were replaced."""
    filled = sum(F.when(is_missing(m), 1).otherwise(0) for m in MEASURES)
    return bars.select(
        "symbol",
        wall_date("bar_date").alias("dt"),
        "fetched_at",
        *[zero_if_missing(m).alias(m) for m in MEASURES],
        filled.cast("int").alias("filled"),
    )


def normalize_vendor_bars(df: DataFrame, time_column: str = "Date") -> DataFrame:
    """Canonical bars from a vendor frame: symbol, dt, six measures, fetched_at.

    Flatten, drop repeated columns, rename, derive dt from ``time_column``, add
    an absent measure as 0 and replace null and NaN by 0 (infinities stay).
    Volume stays double here; other columns are dropped. An empty input keeps
    the schema and gives no rows.
    """
    df = rename_vendor_columns(drop_duplicate_columns(flatten_two_level_columns(df)))
    present = set(df.columns)
    measures = [
        (zero_if_missing(m) if m in present else F.lit(0.0)).alias(m) for m in MEASURES
    ]
    return df.select(
        "symbol",
        bar_date_column(df, time_column).alias("dt"),
        *measures,
        "fetched_at",
    )


def to_bar_rows(feed: DataFrame, tickers: DataFrame, source: str = "yfinance") -> DataFrame:
    """Stored-bar rows from delivered bars of registered symbols (exact, case-sensitive).

    Columns: ticker_id, dt, the five prices (null or NaN as 0), volume truncated
    toward zero, source. Repeats are kept; dividends and splits are dropped.
    """
    return feed.join(tickers.select("symbol", "ticker_id"), "symbol", "inner").select(
        F.col("ticker_id").cast("bigint"),
        wall_date("bar_date").alias("dt"),
        *[zero_if_missing(m).alias(m) for m in MEASURES[:-1]],
        truncate_volume("volume").alias("volume"),
        F.lit(source).alias("source"),
    )
