"""Training-table jobs: full rebuild, nightly refresh and incremental refresh.

The rebuild recomputes features and labels over all stored bars and upserts
them on (ticker_id, asof_date): rebuilt rows replace all eight values (nulls
included) and keep their id and created_at; new rows are stamped with the run
time; stored rows that are not rebuilt stay.

The incremental refresh recomputes only what changed bars can affect. A bar
changed at position p of its ticker alters the label of row p-1 and the
features of rows p to p+19, and a new bar shifts later frames the same way.
So per changed ticker the plan reads bars from 20 bars before its earliest
change and keeps the rebuilt rows from the bar just before that change;
tickers without a changed bar are not touched.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions import MEASURES
from barwise.operators.adjustments import adjustment_factors, restated_bars
from barwise.operators.features import daily_returns as _daily_returns
from barwise.operators.features import features_daily as _features_daily
from barwise.operators.features import trainable_rows as _trainable_rows
from barwise.operators.indicators import technical_indicators as _technical_indicators
from barwise.operators.merge import ticker_date_id, upsert
from barwise.operators.point_in_time import point_in_time_rows
from barwise.plans.common import as_date, as_timestamp, given, midnight_utc, newest_stored_date, warehouse_from
from barwise.plans.ingest import daily_upsert, default_ds
from barwise.schemas import FEATURES, FEATURES_DAILY, TRAINING_DATASET, conform
from barwise.sources import Warehouse

TRAIN_KEYS = ["ticker_id", "asof_date"]
TRAIN_VALUES = FEATURES + ["y_price_next"]


def upsert_training_rows(wh: Warehouse, rows: DataFrame, run_ts: Column, years: list[int] | None = None) -> None:
    """Upsert rebuilt rows into the stored training table.

    With ``years`` only those year partitions are read and rewritten; ``rows``
    must then lie inside them.
    """
    new_id = ticker_date_id("ticker_id", "asof_date")
    stored = wh.read("training_dataset") if years is None else wh.read("training_dataset", years=years)
    merged = upsert(
        stored, rows, TRAIN_KEYS, TRAIN_VALUES, TRAINING_DATASET, new_id, defaults={"created_at": run_ts}
    )
    if years is None:
        wh.replace("training_dataset", merged)
    else:
        wh.replace_years("training_dataset", merged, years)


def rebuild_training(wh: Warehouse, run_ts: Column) -> None:
    """Recompute every training row from the stored bars and upsert them."""
    upsert_training_rows(wh, _trainable_rows(wh.read("ohlcv_daily")), run_ts)


def changed_tickers(before: DataFrame, batch: DataFrame) -> DataFrame:
    """``ticker_id`` of the tickers for which a batch adds a bar or alters a measure of a stored one."""
    stored = before.select("ticker_id", "dt", F.struct(*MEASURES).alias("_stored"))
    found = batch.join(stored, ["ticker_id", "dt"], "left")
    return found.where(~F.struct(*MEASURES).eqNullSafe(F.col("_stored"))).select("ticker_id").distinct()


def refresh_training(wh: Warehouse, tickers: DataFrame, run_ts: Column) -> DataFrame:
    """Rebuild all training rows of the given tickers (``ticker_id``) and upsert them; returns those rows.

    The stored rows may be older than the bars in any year, so a ticker's whole
    history is rebuilt. Rows of other tickers stay as stored.
    """
    bars = wh.read("ohlcv_daily").join(tickers.select("ticker_id").distinct(), "ticker_id", "left_semi")
    rows = wh.materialize(_trainable_rows(bars), "training-refresh")
    years = [r[0] for r in rows.select(F.year("asof_date")).distinct().collect()]
    if years:
        upsert_training_rows(wh, rows, run_ts, years=years)
    return rows


def restate_history(wh: Warehouse, feed: DataFrame, run_ts: Column) -> DataFrame:
    """Carry dividends and splits back through the stored bars and rebuild the training rows of the tickers they touch.

    Bars, training rows and the list of applied factors change together or not at
    all, and a rerun finds nothing left to do. Returns one row per ticker: symbol,
    ticker_id, events, restated (bars), first_dt, last_dt and training_rows.
    """
    wh.create("price_adjustments")
    bars, tickers, applied = wh.read("ohlcv_daily"), wh.read("tickers"), wh.read("price_adjustments")
    factors = wh.materialize(adjustment_factors(feed), "adjustment-factors")
    changed = wh.materialize(restated_bars(bars, tickers, feed, factors, applied), "restated-bars")
    years = [r[0] for r in changed.select(F.year("dt")).distinct().collect()]
    new = changed.select("ticker_id", "dt", F.col("adj_close").alias("restated"))
    restate = lambda rows: rows.join(new, ["ticker_id", "dt"], "left").withColumn("adj_close", F.coalesce("restated", "adj_close")).drop("restated")
    touched = changed.select("ticker_id").distinct()
    rows = wh.materialize(_trainable_rows(restate(bars.join(touched, "ticker_id", "left_semi"))), "restated-training")
    if years:
        listed = factors.join(tickers.select("symbol", "ticker_id"), "symbol").select("ticker_id", "ex_date", "factor")
        listed = listed.unionByName(applied.join(listed, ["ticker_id", "ex_date"], "left_anti"))
        training_years = [r[0] for r in rows.select(F.year("asof_date")).distinct().collect()]
        training = upsert(
            wh.read("training_dataset", years=training_years), rows, TRAIN_KEYS, TRAIN_VALUES, TRAINING_DATASET,
            ticker_date_id("ticker_id", "asof_date"), defaults={"created_at": run_ts},
        )
        wh.replace_together({
            "ohlcv_daily": (restate(wh.read("ohlcv_daily", years=years)), years),
            "training_dataset": (training, training_years),
            "price_adjustments": (listed, None),
        })
    events = factors.groupBy("symbol").agg(F.count("*").alias("events"))
    report = changed.groupBy("symbol", "ticker_id").agg(F.count("*").alias("restated"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    report = report.join(events, "symbol").join(rows.groupBy("ticker_id").agg(F.count("*").alias("training_rows")), "ticker_id", "left")
    return wh.write_report("restated_history", report.select("symbol", "ticker_id", "events", "restated", "first_dt", "last_dt", F.coalesce("training_rows", F.lit(0)).alias("training_rows")))


# ---- runs over a tables folder ---------------------------------------------

_TRAIN_TABLES = ["tickers", "ohlcv_daily", "training_dataset"]


def trainable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows computed from the stored bars, written nowhere."""
    return _trainable_rows(given(spark, tables_dir, "ohlcv_daily"))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close and adjusted-close returns of every stored bar, with the gap since the previous bar."""
    return _daily_returns(given(spark, tables_dir, "ohlcv_daily"))


def technical_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponential averages, their convergence and relative strength of every stored bar."""
    return _technical_indicators(given(spark, tables_dir, "ohlcv_daily"))


def features_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven features of every stored bar, written as a feature table keyed by (ticker_id, dt)."""
    from barwise.sources import Warehouse

    wh = Warehouse.scratch(spark, "features")
    path = f"{wh.root}/features_daily"
    feats = conform(_features_daily(given(spark, tables_dir, "ohlcv_daily")), FEATURES_DAILY)
    (
        feats.withColumn("year", F.year("dt"))
        .repartitionByRange("year", "ticker_id", "dt")
        .sortWithinPartitions("year", "ticker_id", "dt")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(path)
    )
    return spark.read.parquet(path).drop("year")


def point_in_time_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows from deliveries as known on each bar's arrival day, written as a table of their own."""
    rows = point_in_time_rows(given(spark, tables_dir, "bar_feed"), given(spark, tables_dir, "tickers"))
    return Warehouse.scratch(spark, "point-in-time").write_report("point_in_time_training_set", rows)


def build_training_dataset(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Full rebuild of the training table; returns it after the upsert (without ids)."""
    bars = given(spark, tables_dir, "ohlcv_daily")
    ts = as_timestamp(run_ts) if run_ts is not None else midnight_utc(newest_stored_date(bars) + _dt.timedelta(days=1))
    wh = warehouse_from(spark, tables_dir, ["ohlcv_daily", "training_dataset"], "training")
    rebuild_training(wh, ts)
    return wh.read("training_dataset").drop("id")


def restate_adjusted_history(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """What restating the stored history after all delivered dividends and splits changed, by ticker."""
    ts = as_timestamp(run_ts) if run_ts is not None else midnight_utc(default_ds(spark, tables_dir))
    return restate_history(warehouse_from(spark, tables_dir, _TRAIN_TABLES, "restate"), given(spark, tables_dir, "bar_feed"), ts)


def nightly_refresh(spark: SparkSession, tables_dir: str, ds=None, run_ts=None, source: str = "yfinance") -> DataFrame:
    """Daily upsert for ``ds``, then a full training rebuild once the bar write succeeded."""
    ds = as_date(ds) if ds is not None else default_ds(spark, tables_dir)
    ts = as_timestamp(run_ts) if run_ts is not None else midnight_utc(ds)
    wh = warehouse_from(spark, tables_dir, _TRAIN_TABLES, "nightly")
    daily_upsert(wh, given(spark, tables_dir, "ticker_list"), given(spark, tables_dir, "bar_feed"), ds, source)
    rebuild_training(wh, ts)
    return wh.read("training_dataset").drop("id")


def incremental_training_refresh(spark: SparkSession, tables_dir: str, ds=None, run_ts=None, source: str = "yfinance") -> DataFrame:
    """Daily upsert for ``ds``, then a rebuild of the training rows of every ticker with a changed bar."""
    ds = as_date(ds) if ds is not None else default_ds(spark, tables_dir)
    ts = as_timestamp(run_ts) if run_ts is not None else midnight_utc(ds)
    wh = warehouse_from(spark, tables_dir, _TRAIN_TABLES, "incremental")
    before = wh.read("ohlcv_daily")  # stays readable after the upsert
    result = daily_upsert(wh, given(spark, tables_dir, "ticker_list"), given(spark, tables_dir, "bar_feed"), ds, source)
    if result.wrote:
        refresh_training(wh, changed_tickers(before, result.batch), ts)
    return wh.read("training_dataset").drop("id")


__all__ = [
    "build_training_dataset",
    "daily_returns",
    "features_daily",
    "incremental_training_refresh",
    "nightly_refresh",
    "point_in_time_training_set",
    "rebuild_training",
    "refresh_training",
    "restate_adjusted_history",
    "restate_history",
    "technical_indicators",
    "trainable_rows",
    "upsert_training_rows",
]
