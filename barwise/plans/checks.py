"""Runs of the integrity checks and coverage reports over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import quality as q
from barwise.operators import universe as uni
from barwise.plans.common import as_date, given
from barwise.plans.ingest import default_as_of

_FACTS = ("ohlcv_daily", "training_dataset", "predictions_daily")


def find_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values held by more than one row, for every key of the stored tables and the feed."""
    t = {n: given(spark, tables_dir, n) for n in ("tickers", *_FACTS, "bar_feed")}
    return q.find_duplicate_keys(t["tickers"], t["ohlcv_daily"], t["training_dataset"], t["predictions_daily"], t["bar_feed"])


def find_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of every required column of the stored tables."""
    return q.find_null_violations({n: given(spark, tables_dir, n) for n in ("tickers", *_FACTS)})


def find_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose ticker_id is unknown."""
    return q.find_orphans(given(spark, tables_dir, "tickers"), {n: given(spark, tables_dir, n) for n in _FACTS})


def bar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspicious stored bars per ticker_id."""
    return q.bar_quality_report(given(spark, tables_dir, "ohlcv_daily"))


def ticker_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's stored history: bars, span, zero closes and missed market dates."""
    return q.ticker_coverage(given(spark, tables_dir, "tickers"), given(spark, tables_dir, "ohlcv_daily"))


def thin_coverage_dates(spark: SparkSession, tables_dir: str, min_share: float = 0.5) -> DataFrame:
    """Market dates on which many trading tickers have no stored bar."""
    return q.thin_coverage_dates(given(spark, tables_dir, "ohlcv_daily"), min_share)


def stale_symbols(spark: SparkSession, tables_dir: str, as_of=None, max_age_days: int = 5) -> DataFrame:
    """Universe symbols whose newest stored or delivered bar is too old (default as of the newest delivery)."""
    as_of = as_date(as_of) if as_of is not None else default_as_of(spark, tables_dir)
    return q.stale_symbols(
        uni.clean_universe(given(spark, tables_dir, "ticker_list")),
        given(spark, tables_dir, "tickers"),
        given(spark, tables_dir, "ohlcv_daily"),
        given(spark, tables_dir, "bar_feed"),
        as_of,
        max_age_days,
    )


def approx_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: approximate median, 90th and 99th percentile of volume."""
    return q.approx_volume_quantiles(given(spark, tables_dir, "ohlcv_daily"))


def tickers_with_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered ticker with whether it has a stored bar."""
    return uni.tickers_with_bars(given(spark, tables_dir, "tickers"), given(spark, tables_dir, "ohlcv_daily"))


def tickers_to_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe symbols that still need a backfill."""
    return uni.tickers_to_backfill(
        uni.clean_universe(given(spark, tables_dir, "ticker_list")),
        given(spark, tables_dir, "tickers"),
        given(spark, tables_dir, "ohlcv_daily"),
    )


def resolve_ticker_ids(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """The ticker id of every universe symbol (null when unregistered)."""
    return uni.resolve_ticker_ids(
        uni.clean_universe(given(spark, tables_dir, "ticker_list")), given(spark, tables_dir, "tickers"), strict
    )


def assign_ticker_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids new universe symbols would get."""
    return uni.assign_ticker_ids(
        uni.clean_universe(given(spark, tables_dir, "ticker_list")), given(spark, tables_dir, "tickers")
    )


def symbol_registry_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols to register, listed no more, or differing only by case."""
    return uni.symbol_registry_diff(
        uni.clean_universe(given(spark, tables_dir, "ticker_list")), given(spark, tables_dir, "tickers")
    )
