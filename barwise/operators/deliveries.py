"""Vendor delivery analytics: repeated deliveries, revisions, lateness and staleness.

A bar is keyed by symbol and dt, the wall-clock date of bar_date. The feed
delivers a bar many times (daily look-back fetches, catch-up runs, intraday
partial bars of a hot symbol), so "which delivery wins" is always an
aggregate per key: ``max_by``/``min_by`` over a struct of the measures. These
are partially aggregated on each map task before the shuffle, so a symbol
holding a large share of the rows does not overload one reducer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions import MEASURES, ntz_literal, utc_date, wall_date


def in_date_window(feed: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Feed rows whose wall-clock bar date lies in [first, last], both included.

    Expressed on bar_date itself, so the bounds reach the Parquet scan as
    pushed filters.
    """
    return feed.where(
        (F.col("bar_date") >= ntz_literal(first))
        & (F.col("bar_date") < ntz_literal(last + _dt.timedelta(days=1)))
    )


def _measures_struct() -> F.Column:
    return F.struct(*[F.col(m) for m in MEASURES])


def pick_delivery(feed: DataFrame, latest: bool = True) -> DataFrame:
    """One row per (symbol, dt): the measures of the latest (or earliest) fetched_at.

    Equal fetched_at with differing values: any of them. Columns: symbol, dt,
    six raw measures, fetched_at (of the chosen delivery).
    """
    pick = F.max_by if latest else F.min_by
    chosen = pick(F.struct(_measures_struct().alias("m"), F.col("fetched_at")), F.col("fetched_at"))
    return (
        feed.select("symbol", wall_date("bar_date").alias("dt"), *MEASURES, "fetched_at")
        .groupBy("symbol", "dt")
        .agg(chosen.alias("c"))
        .select("symbol", "dt", *[F.col(f"c.m.{m}").alias(m) for m in MEASURES], F.col("c.fetched_at").alias("fetched_at"))
    )


def latest_delivery_per_bar(feed: DataFrame) -> DataFrame:
    """The latest delivery of each bar, raw, with delivery counts and first/last fetch times."""
    latest = F.max_by(_measures_struct(), F.col("fetched_at"))
    return (
        feed.select("symbol", wall_date("bar_date").alias("dt"), *MEASURES, "fetched_at")
        .groupBy("symbol", "dt")
        .agg(
            latest.alias("m"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .select(
            "symbol", "dt", *[F.col(f"m.{c}").alias(c) for c in MEASURES],
            "deliveries", "first_fetched_at", "last_fetched_at",
        )
    )


def bar_revisions(feed: DataFrame) -> DataFrame:
    """Bars delivered with more than one distinct set of measures.

    A version is a distinct (open, high, low, close, adj_close, volume) tuple,
    null equal to null and NaN to NaN (Spark normalises both in grouping
    keys). Two aggregation levels: versions per key first, then keys; both are
    pre-aggregated map-side.
    """
    keyed = feed.select("symbol", wall_date("bar_date").alias("dt"), *MEASURES, "fetched_at")
    per_version = keyed.groupBy("symbol", "dt", *MEASURES).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.min_by("adj_close", "fetched_at").alias("adj_first"),
        F.max_by("adj_close", "fetched_at").alias("adj_last"),
    )
    return (
        per_version.groupBy("symbol", "dt")
        .agg(
            F.sum("n").alias("deliveries"),
            F.count(F.lit(1)).alias("versions"),
            F.min("first_at").alias("first_fetched_at"),
            F.max("last_at").alias("last_fetched_at"),
            F.min_by("adj_first", "first_at").alias("adj_close_first"),
            F.max_by("adj_last", "last_at").alias("adj_close_last"),
        )
        .where(F.col("versions") > 1)
    )


def late_deliveries(feed: DataFrame, min_lag_days: int = 3) -> DataFrame:
    """Rows fetched more than ``min_lag_days`` calendar days (UTC) after their bar date."""
    lag = F.datediff(utc_date("fetched_at"), wall_date("bar_date"))
    return feed.select(
        "symbol",
        wall_date("bar_date").alias("dt"),
        "fetched_at",
        lag.cast("int").alias("lag_days"),
        "source_file",
    ).where(F.col("lag_days") > min_lag_days)


def stale_adjusted_closes(bars: DataFrame, tickers: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored bars whose adj_close differs from the latest delivered value for that bar.

    Only bars with a delivery and a known ticker; a stored null counts as stale
    when the delivery holds a number.
    """
    latest = pick_delivery(feed.select("symbol", "bar_date", *MEASURES, "fetched_at"), latest=True)
    stored = bars.select("ticker_id", "dt", F.col("adj_close").alias("stored_adj_close")).join(
        tickers.select("ticker_id", "symbol"), "ticker_id", "inner"
    )
    joined = stored.join(
        latest.select(
            "symbol", "dt",
            F.col("adj_close").alias("latest_adj_close"),
            F.col("fetched_at").alias("latest_fetched_at"),
        ),
        ["symbol", "dt"],
        "inner",
    )
    is_number = F.col("latest_adj_close").isNotNull() & ~F.isnan("latest_adj_close")
    differs = F.col("stored_adj_close").isNull() | (F.col("stored_adj_close") != F.col("latest_adj_close"))
    return joined.where(is_number & differs).select(
        "symbol", "ticker_id", "dt", "stored_adj_close", "latest_adj_close", "latest_fetched_at"
    )


def approx_distinct_symbols_per_day(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct symbols per bar date.

    The sketch is mergeable, so each map task sketches its rows and only
    sketches are shuffled; repeated deliveries never inflate it.
    """
    return (
        feed.select(wall_date("bar_date").alias("dt"), "symbol")
        .groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("symbol", rsd).cast("bigint").alias("symbols_est"),
        )
    )


def corporate_action_events(feed: DataFrame) -> DataFrame:
    """Dividend and split events as delivered: one row per (symbol, dt) with a non-zero action.

    Values are those of the latest delivery of the bar (a revised delivery
    wins); null and NaN count as no action. These are the dates from which
    stored adjusted closes of earlier bars should have been refreshed.
    """
    action = F.struct(F.col("dividends"), F.col("stock_splits"))
    latest = (
        feed.select("symbol", wall_date("bar_date").alias("dt"), "dividends", "stock_splits", "fetched_at")
        .groupBy("symbol", "dt")
        .agg(
            F.max_by(action, F.col("fetched_at")).alias("a"),
            F.count(F.lit(1)).alias("deliveries"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .select("symbol", "dt", F.col("a.dividends").alias("dividends"), F.col("a.stock_splits").alias("stock_splits"),
                "deliveries", "last_fetched_at")
    )
    def real(c):
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) != 0)

    return latest.where(real("dividends") | real("stock_splits"))
