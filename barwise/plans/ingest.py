"""Ingest jobs: register the universe, backfill history, apply daily and text deliveries.

The per-symbol loops of a single-machine loader become joins over one scan of
the landed feed: the universe is joined to the feed, the winning delivery per
bar is an aggregate, and the stored table is merged once per job, touching
only the year partitions that the batch holds.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions import MEASURES, PRICES, backfill_bounds, daily_bounds, truncate_volume, zero_if_missing
from barwise.operators import universe as uni
from barwise.operators.deliveries import in_date_window, pick_delivery
from barwise.operators.merge import dedupe_by, insert_absent, ticker_date_id, upsert, upsert_few
from barwise.operators.text_feed import text_feed_batch
from barwise.plans.common import (
    as_date,
    given,
    newest_delivered_date,
    newest_stored_date,
    warehouse_from,
)
from barwise.schemas import OHLCV_DAILY
from barwise.sources import Warehouse

BAR_KEYS = ["ticker_id", "dt"]
BAR_VALUES = MEASURES + ["source"]


@dataclass
class LoadResult:
    """What an ingest job did: the batch it applied, its per-symbol report and totals."""

    batch: DataFrame
    report: DataFrame
    rows_attempted: int
    wrote: bool


# ---- building blocks ------------------------------------------------------


def register_universe(wh: Warehouse, universe: DataFrame) -> DataFrame:
    """Add unseen universe symbols to the stored tickers; returns the ticker table.

    The table is rewritten only when there is something to add.
    """
    tickers = wh.read("tickers")
    if not uni.assign_ticker_ids(universe, tickers).isEmpty():
        wh.replace("tickers", uni.register_tickers(universe, tickers))
    return wh.read("tickers")


def as_stored_bars(delivered: DataFrame, source: str | Column) -> DataFrame:
    """Delivered bars (with ticker_id) as stored-bar rows plus a conversion flag.

    Prices: null or NaN as 0. Volume: truncated toward zero; ``failed`` marks a
    volume that cannot be stored as a whole number (infinite or out of range).
    """
    src = source if isinstance(source, Column) else F.lit(source)
    volume = truncate_volume("volume")
    return delivered.select(
        "symbol",
        F.col("ticker_id").cast("bigint"),
        "dt",
        *[zero_if_missing(p).alias(p) for p in PRICES],
        volume.alias("volume"),
        src.alias("source"),
        volume.isNull().alias("failed"),
    )


def quarantine_failed(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split converted rows, already written, into (rows of clean symbols, symbols held back)."""
    held = rows.where("failed").select("symbol").distinct()
    if held.isEmpty():
        return rows.drop("failed"), held
    return rows.join(held, "symbol", "left_anti").drop("failed"), held


def storable_bars(wh: Warehouse, rows: DataFrame, label: str) -> DataFrame:
    """Converted rows without the bars whose volume can't be stored, which are recorded as ``unstorable_bars``.

    Only those bars are held back; the symbol's others load.
    """
    staged = wh.materialize(rows, label)
    failed = staged.where("failed").select("symbol", "ticker_id", "dt")
    if not failed.isEmpty():
        wh.write_report("unstorable_bars", failed)
    return staged.where("not failed").drop("failed")


def merge_bars(wh: Warehouse, batch: DataFrame, mode: str, note: str | None = None) -> bool:
    """Merge a keyed batch of bars into the stored table, rewriting only touched years.

    ``mode='upsert'`` replaces measures and source of stored keys;
    ``mode='insert'`` keeps stored keys as they are. Returns False (and writes
    nothing) for an empty batch. ``batch`` must be materialised and unique on
    (ticker_id, dt). The new version of the table keeps ``note``.
    """
    years = [r[0] for r in batch.select(F.year("dt")).distinct().collect()]
    if not years:
        return False
    stored, new_id = wh.read("ohlcv_daily", years=years), ticker_date_id()
    rows = batch.select(*BAR_KEYS, *BAR_VALUES)
    if mode == "insert":
        merged = insert_absent(stored, rows, BAR_KEYS, OHLCV_DAILY, new_id)
    else:
        merged = upsert_few(stored, rows, BAR_KEYS, BAR_VALUES, OHLCV_DAILY, new_id)
    wh.replace_years("ohlcv_daily", merged, years, note)
    return True


def add_bars(wh: Warehouse, batch: DataFrame, most: int = 8) -> None:
    """Upsert one of many small keyed batches of bars, writing no stored bar again.

    Readers merge the added batches. A year that has ``most`` of them is rewritten once
    with all, so reading stays cheap. ``batch`` must be unique on (ticker_id, dt).
    """
    added = wh.add("ohlcv_daily", batch.select(*BAR_KEYS, *BAR_VALUES, ticker_date_id().alias("id")))
    if full := [year for year, batches in added.items() if batches >= most]:
        wh.replace_years("ohlcv_daily", wh.read("ohlcv_daily", years=full), full)


def upsert_days(wh: Warehouse, batch: DataFrame, keep: int) -> None:
    """Upsert a keyed batch day by day, each day a version noted with its run date, rewriting only these days.

    Days share no keys, so all of them are merged in one pass over the stored
    bars. ``batch`` must be materialised and unique on (ticker_id, dt).
    """
    days = sorted(r[0] for r in batch.select("dt").distinct().collect())
    if not days:
        return
    stored = wh.read("ohlcv_daily", years=sorted({day.year for day in days})).where(F.col("dt").isin(days))
    merged = upsert(stored, batch.select(*BAR_KEYS, *BAR_VALUES), BAR_KEYS, BAR_VALUES, OHLCV_DAILY, ticker_date_id())
    wh.replace_days("ohlcv_daily", merged, {day: str(day + _dt.timedelta(days=1)) for day in days}, keep)


def bars_with_symbols(wh: Warehouse) -> DataFrame:
    """The stored bars of known tickers with their symbol (bars of unknown ids are not shown)."""
    return wh.read("ohlcv_daily").join(wh.read("tickers").select("ticker_id", "symbol"), "ticker_id", "inner").select(
        "symbol", "ticker_id", "dt", *MEASURES, "source"
    )


# ---- jobs -----------------------------------------------------------------


def backfill(
    wh: Warehouse,
    ticker_list: DataFrame,
    feed: DataFrame,
    as_of: _dt.date,
    years: int = 3,
    source: str = "yfinance",
) -> LoadResult:
    """Register the universe and load history for every universe ticker without bars.

    Window: bar dates in [as_of - 365*years days, as_of]. Per bar the earliest
    delivery is loaded (what a first download would have seen). Keys already
    stored are left untouched, and a ticker with any stored bar is skipped.
    """
    universe = uni.clean_universe(ticker_list)
    tickers = register_universe(wh, universe)
    bars = wh.read("ohlcv_daily")
    targets = uni.tickers_to_backfill(universe, tickers, bars).where(F.col("ticker_id").isNotNull())
    first, last = backfill_bounds(as_of, years)
    window = in_date_window(feed, first, last).join(targets.select("symbol"), "symbol", "left_semi")
    earliest = pick_delivery(window, latest=False).join(targets, "symbol", "inner")
    converted = wh.materialize(as_stored_bars(earliest, source), "backfill-batch")
    batch, held = quarantine_failed(converted)
    # Reports are written before the merge: afterwards the stored files they read are replaced.
    planned = load_report_of(universe, tickers, bars, converted.withColumnRenamed("dt", "bar_date"))
    flagged = planned.join(held.withColumn("failed", F.lit(True)), "symbol", "left")
    report = wh.write_report(
        "backfill_report",
        flagged.withColumn("status", F.when(F.col("failed"), F.lit("failed")).otherwise(F.col("status"))).drop("failed"),
    )
    attempted = batch.count()
    wh.write_report("backfill_totals", wh.spark.createDataFrame([(as_of, attempted)], "as_of date, rows_attempted bigint"))
    wrote = merge_bars(wh, batch, mode="insert")
    return LoadResult(batch, report, attempted, wrote)


def daily_upsert(
    wh: Warehouse,
    ticker_list: DataFrame,
    feed: DataFrame,
    ds: _dt.date,
    source: str = "yfinance",
    lookback_days: int = 1,
    last_ds: _dt.date | None = None,
) -> LoadResult:
    """Register the universe and upsert the bars dated in the daily window of ``ds``.

    The window is [ds - lookback_days, ds - 1]; with ``last_ds`` it extends to
    last_ds - 1, which equals running the daily job for every run date from
    ``ds`` to ``last_ds`` in order (their windows are disjoint by date, and per
    bar the latest delivery wins in both). A symbol whose batch fails
    conversion is held back while the others load; an empty batch writes
    nothing.
    """
    universe = uni.clean_universe(ticker_list)
    tickers = register_universe(wh, universe)
    first, last = daily_bounds(ds, lookback_days)
    if last_ds is not None:
        last = last_ds - _dt.timedelta(days=1)
    window = in_date_window(feed, first, last).join(universe.select("symbol"), "symbol", "left_semi")
    latest = pick_delivery(window, latest=True).join(tickers.select("symbol", "ticker_id"), "symbol", "inner")
    batch, held = quarantine_failed(wh.materialize(as_stored_bars(latest, source), "daily-batch"))
    loaded = batch.groupBy("symbol").agg(
        F.lit("loaded").alias("status"),
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_list("dt")).alias("dates"),
    )
    quarantined = held.select(
        "symbol", F.lit("quarantined").alias("status"), F.lit(0).cast("bigint").alias("rows"),
        F.array().cast("array<date>").alias("dates"),
    )
    delivered = loaded.unionByName(quarantined)
    empty = universe.join(delivered, "symbol", "left_anti").select(
        "symbol", F.lit("empty").alias("status"), F.lit(0).cast("bigint").alias("rows"),
        F.array().cast("array<date>").alias("dates"),
    )
    report = wh.write_report("daily_report", delivered.unionByName(empty).withColumn("ds", F.lit(ds)))
    attempted = batch.count()
    wh.write_report(
        "daily_totals",
        wh.spark.createDataFrame([(ds, attempted)], "ds date, rows_attempted bigint"),
    )
    wrote = merge_bars(wh, batch, mode="upsert")
    return LoadResult(batch, report, attempted, wrote)


def load_days(
    wh: Warehouse, ticker_list: DataFrame, feed: DataFrame, from_ds: _dt.date, to_ds: _dt.date, keep: int = 3, source: str = "yfinance"
) -> dict[int, str | None]:
    """The daily upsert for every run date of a range, each a version of its own, while old versions are removed.

    All days' deliveries are reduced, staged and merged in one pass; then each day is
    committed by itself, and a day without bars makes no version. The newest ``keep`` versions stay
    readable. Returns them with the run date that each was written by. A load that stops
    leaves neither staged nor half-written files.
    """
    universe = uni.clean_universe(ticker_list)
    tickers = register_universe(wh, universe)
    days = [from_ds - _dt.timedelta(days=1), to_ds - _dt.timedelta(days=1)]
    window = in_date_window(feed, *days).join(universe.select("symbol"), "symbol", "left_semi")
    latest = pick_delivery(window, latest=True).join(tickers.select("symbol", "ticker_id"), "symbol", "inner")
    try:
        bars = storable_bars(wh, as_stored_bars(latest, source), "days-batch")
        upsert_days(wh, bars, keep)
    finally:
        left = wh.expire("ohlcv_daily", keep)
        wh.clear_staging("days-batch")
    return left


def load_text_feed(wh: Warehouse, lines: DataFrame, source: str = "yfinance") -> LoadResult:
    """Parse text-delivered bars, hold back symbols with unreadable values, upsert the rest.

    Every symbol seen is registered, held-back ones included. Per bar the
    latest received line wins.
    """
    bars, quarantined, first_seen = text_feed_batch(lines)
    # New symbols are numbered in order of first arrival; the ordering runs over
    # distinct symbols only, a dimension-sized set.
    universe = first_seen.select(
        "symbol", F.row_number().over(Window.orderBy("first_at", "symbol")).cast("bigint").alias("position")
    )
    tickers = register_universe(wh, universe)
    wh.write_report("text_feed_quarantine", quarantined)
    latest = dedupe_by(bars, ["symbol", "dt"], "received_at", keep="last").join(
        tickers.select("symbol", "ticker_id"), "symbol", "inner"
    )
    batch, _ = quarantine_failed(wh.materialize(as_stored_bars(latest, source), "text-batch"))
    report = wh.write_report("text_feed_report", batch.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows")))
    wrote = merge_bars(wh, batch, mode="upsert")
    return LoadResult(batch, report, batch.count(), wrote)


def load_report_of(
    universe: DataFrame, tickers: DataFrame, bars: DataFrame, window: DataFrame
) -> DataFrame:
    """What a backfill does per universe symbol: skipped, loaded (dates) or empty."""
    with_bars = uni.tickers_with_bars(tickers, bars).where("has_bars").select("symbol", F.lit(True).alias("skip"))
    dated = (
        window.select("symbol", F.to_date("bar_date").alias("dt"))
        .groupBy("symbol")
        .agg(
            F.count_distinct("dt").alias("n_dates"),
            F.min("dt").alias("min_dt"),
            F.max("dt").alias("max_dt"),
        )
    )
    joined = universe.select("symbol").join(with_bars, "symbol", "left").join(dated, "symbol", "left")
    status = F.when(F.col("skip"), "skipped").when(F.col("n_dates") > 0, "loaded").otherwise("empty")
    loaded = status == "loaded"
    return joined.select(
        "symbol",
        status.alias("status"),
        F.when(loaded, F.col("n_dates")).otherwise(0).cast("bigint").alias("rows"),
        F.when(loaded, F.col("min_dt")).alias("first_dt"),
        F.when(loaded, F.col("max_dt")).alias("last_dt"),
    )


# ---- runs over a tables folder ---------------------------------------------

_INGEST_TABLES = ["tickers", "ohlcv_daily"]


def default_as_of(spark: SparkSession, tables_dir: str) -> _dt.date:
    """The newest delivered bar date: the as-of date of a backfill run."""
    return newest_delivered_date(given(spark, tables_dir, "bar_feed"))


def default_ds(spark: SparkSession, tables_dir: str) -> _dt.date:
    """The run date that loads the newest delivered bar date."""
    return default_as_of(spark, tables_dir) + _dt.timedelta(days=1)


def default_catch_up(spark: SparkSession, tables_dir: str) -> tuple[_dt.date, _dt.date]:
    """Run dates from the one reloading the newest stored date to the one loading the newest delivery."""
    start = newest_stored_date(given(spark, tables_dir, "ohlcv_daily")) + _dt.timedelta(days=1)
    return start, default_ds(spark, tables_dir)


def backfill_bars(spark: SparkSession, tables_dir: str, as_of=None, years: int = 3) -> DataFrame:
    """Backfill job over a tables folder; returns the bar table after it, with symbols."""
    as_of = as_date(as_of) if as_of is not None else default_as_of(spark, tables_dir)
    wh = warehouse_from(spark, tables_dir, _INGEST_TABLES, "backfill")
    backfill(wh, given(spark, tables_dir, "ticker_list"), given(spark, tables_dir, "bar_feed"), as_of, years)
    return bars_with_symbols(wh)


def daily_upsert_bars(spark: SparkSession, tables_dir: str, ds=None, source: str = "yfinance") -> DataFrame:
    """Daily upsert job over a tables folder; returns the bar table after it, with symbols."""
    ds = as_date(ds) if ds is not None else default_ds(spark, tables_dir)
    wh = warehouse_from(spark, tables_dir, _INGEST_TABLES, "daily")
    daily_upsert(wh, given(spark, tables_dir, "ticker_list"), given(spark, tables_dir, "bar_feed"), ds, source)
    return bars_with_symbols(wh)


def daily_upsert_range(
    spark: SparkSession, tables_dir: str, from_ds=None, to_ds=None, source: str = "yfinance"
) -> DataFrame:
    """Catch-up of every run date in [from_ds, to_ds] as one batched upsert; returns the bars after it."""
    start, end = default_catch_up(spark, tables_dir)
    from_ds = as_date(from_ds) if from_ds is not None else start
    to_ds = as_date(to_ds) if to_ds is not None else end
    wh = warehouse_from(spark, tables_dir, _INGEST_TABLES, "catch-up")
    result = daily_upsert(
        wh, given(spark, tables_dir, "ticker_list"), given(spark, tables_dir, "bar_feed"),
        from_ds, source, last_ds=to_ds,
    )
    per_date = result.batch.groupBy(F.date_add("dt", 1).alias("ds")).agg(
        F.count(F.lit(1)).alias("rows_attempted"), F.count_distinct("symbol").alias("symbols")
    )
    wh.write_report("catch_up_totals", per_date)
    return bars_with_symbols(wh)


def expire_bar_versions(spark: SparkSession, tables_dir: str, from_ds=None, to_ds=None, keep: int = 3) -> DataFrame:
    """Day-by-day catch-up that keeps the newest versions of the bar table only; returns what each of them holds."""
    start, end = default_catch_up(spark, tables_dir)
    from_ds = as_date(from_ds) if from_ds is not None else start
    to_ds = as_date(to_ds) if to_ds is not None else end
    wh = warehouse_from(spark, tables_dir, _INGEST_TABLES, "versions")
    left = load_days(wh, given(spark, tables_dir, "ticker_list"), given(spark, tables_dir, "bar_feed"), from_ds, to_ds, keep)
    held = [
        wh.read("ohlcv_daily", version=version)
        .agg(F.count("*").alias("rows"), F.max("dt").alias("last_dt"))
        .select(F.lit(version).cast("bigint").alias("version"), F.lit(ds).cast("date").alias("ds"), "rows", "last_dt")
        for version, ds in left.items()
    ]
    return reduce(DataFrame.unionByName, held)


def load_text_feed_bars(spark: SparkSession, tables_dir: str, source: str = "yfinance") -> DataFrame:
    """Text-feed load over a tables folder; returns the bar table after it, with symbols."""
    wh = warehouse_from(spark, tables_dir, _INGEST_TABLES, "text-feed")
    load_text_feed(wh, given(spark, tables_dir, "bar_text_feed"), source)
    return bars_with_symbols(wh)


def register_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the universe into the ticker table; returns the ticker table after it."""
    wh = warehouse_from(spark, tables_dir, ["tickers"], "register")
    register_universe(wh, uni.clean_universe(given(spark, tables_dir, "ticker_list")))
    return wh.read("tickers")


def _feed_bars(spark: SparkSession, tables_dir: str, source: str, keep: str) -> tuple[Warehouse, DataFrame]:
    wh = warehouse_from(spark, tables_dir, _INGEST_TABLES, f"feed-{keep}")
    tickers = wh.read("tickers")
    feed = given(spark, tables_dir, "bar_feed")
    attempted = feed.join(tickers.select("symbol"), "symbol", "left_semi").agg(F.count("*").alias("rows_attempted"))
    wh.write_report("feed_totals", attempted)
    picked = pick_delivery(feed, latest=(keep == "last")).join(tickers.select("symbol", "ticker_id"), "symbol", "inner")
    return wh, storable_bars(wh, as_stored_bars(picked, source), "feed-batch")


def insert_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert the earliest delivery of every unstored key of registered symbols; returns the bars.

    The rows attempted, repeats included, are written as the report ``feed_totals``.
    """
    wh, batch = _feed_bars(spark, tables_dir, "yfinance", keep="first")
    merge_bars(wh, batch, mode="insert")
    return wh.read("ohlcv_daily").drop("id")


def upsert_bars(spark: SparkSession, tables_dir: str, source: str = "yfinance") -> DataFrame:
    """Upsert the latest delivery of every key of registered symbols; returns the bars with ids."""
    wh, batch = _feed_bars(spark, tables_dir, source, keep="last")
    merge_bars(wh, batch, mode="upsert")
    return wh.read("ohlcv_daily")


def load_report(spark: SparkSession, tables_dir: str, as_of=None, years: int = 3) -> DataFrame:
    """Per universe symbol, what a backfill as of ``as_of`` would do (nothing is written)."""
    as_of = as_date(as_of) if as_of is not None else default_as_of(spark, tables_dir)
    first, last = backfill_bounds(as_of, years)
    return load_report_of(
        uni.clean_universe(given(spark, tables_dir, "ticker_list")),
        given(spark, tables_dir, "tickers"),
        given(spark, tables_dir, "ohlcv_daily"),
        in_date_window(given(spark, tables_dir, "bar_feed"), first, last),
    )


def load_total(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """What one daily run attempts: symbols with rows, bars, and new versus stored keys."""
    ds = as_date(ds) if ds is not None else default_ds(spark, tables_dir)
    first, last = daily_bounds(ds)
    universe = uni.clean_universe(given(spark, tables_dir, "ticker_list"))
    keys = (
        in_date_window(given(spark, tables_dir, "bar_feed"), first, last)
        .join(universe.select("symbol"), "symbol", "left_semi")
        .select("symbol", F.to_date("bar_date").alias("dt"))
        .distinct()
    )
    stored = (
        given(spark, tables_dir, "ohlcv_daily").select("ticker_id", "dt").where(F.col("dt").between(first, last))
        .join(given(spark, tables_dir, "tickers").select("ticker_id", "symbol"), "ticker_id", "inner")
        .select("symbol", "dt", F.lit(True).alias("stored"))
    )
    flagged = keys.join(stored, ["symbol", "dt"], "left")
    return flagged.agg(
        F.count_distinct("symbol").alias("symbols_with_rows"),
        F.count(F.lit(1)).alias("rows_attempted"),
        F.count_if(F.col("stored").isNotNull()).alias("existing_keys"),
    ).select(
        F.lit(ds).alias("ds"),
        "symbols_with_rows",
        "rows_attempted",
        "existing_keys",
        (F.col("rows_attempted") - F.col("existing_keys")).alias("new_keys"),
    )
