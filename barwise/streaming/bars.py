"""Streaming upserts of vendor bars into the stored bar table.

The stream aggregates deliveries per bar (symbol, dt) into the latest one by
fetched_at, held in the state store across micro-batches and restarts. Each
micro-batch hands the bars whose latest delivery changed to ``foreachBatch``,
which adds them to the stored table; no batch rewrites what is stored.
Because the state, not the arrival order, decides which delivery wins, the
result does not depend on how the input is cut into batches, and replaying
input changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions import MEASURES, truncate_volume, wall_date, zero_if_missing
from barwise.operators import universe as uni
from barwise.plans.ingest import add_bars, as_stored_bars, bars_with_symbols, merge_bars, register_universe
from barwise.sources import Warehouse
from barwise.streaming.common import bar_feed_stream, feed_glob, run_to_completion, upsert_keyed_folder


def latest_per_bar(feed: DataFrame) -> DataFrame:
    """Streaming: per (symbol, dt), the measures of the latest delivery that can be stored.

    ``unstorable`` counts those that can't, for an infinite or too large volume.
    Leaving them out here makes the result independent of how batches are cut.
    """
    storable = truncate_volume("volume").isNotNull()
    latest = F.max_by(F.struct(*[F.col(m) for m in MEASURES], F.col("fetched_at")), F.when(storable, F.col("fetched_at")))
    return (
        feed.select("symbol", wall_date("bar_date").alias("dt"), *MEASURES, "fetched_at")
        .groupBy("symbol", "dt")
        .agg(latest.alias("m"), F.count_if(~storable).alias("unstorable"))
        .select("symbol", "dt", *[F.col(f"m.{c}").alias(c) for c in MEASURES], F.col("m.fetched_at").alias("fetched_at"), "unstorable")
    )


def upsert_bar_stream(
    wh: Warehouse,
    ticker_list: DataFrame,
    source_path: str,
    checkpoint: str,
    source: str = "yfinance",
    max_files: int | None = None,
    after_batch: Callable[[Warehouse, DataFrame], None] | None = None,
    processing_time: str | None = None,
):
    """Keep the stored bar table current with the landed feed at ``source_path``.

    Unregistered universe symbols are registered before the stream starts
    (keyed by symbol, so restarts register nothing twice). Only universe
    symbols count. ``after_batch(wh, changed)`` runs after each bar write with
    the (ticker_id, dt) keys it changed. With ``processing_time`` the stream
    keeps running and its query handle is returned.
    """
    spark = wh.spark
    universe = uni.clean_universe(ticker_list)
    register_universe(wh, universe)
    members = universe.select("symbol")
    stream = latest_per_bar(bar_feed_stream(spark, source_path, max_files))

    def apply(updates: DataFrame, epoch_id: int) -> None:
        fresh = wh.materialize(updates.join(members, "symbol", "left_semi"), f"stream-updates-{epoch_id}")
        unstorable = fresh.where("unstorable > 0").select("symbol", "dt", "unstorable")
        if not unstorable.isEmpty():
            wh.write_report("unstorable_deliveries", unstorable, run_id=f"batch-{epoch_id}")
        tickers = wh.read("tickers").select("symbol", "ticker_id")
        keyed = fresh.where(F.col("fetched_at").isNotNull()).join(tickers, "symbol", "inner")
        bars = as_stored_bars(keyed, source).drop("failed")
        if after_batch is None:
            add_bars(wh, bars)
            return
        # What runs after the batch reads the stored bars several times, so they are merged once before it.
        batch = wh.materialize(bars, f"stream-batch-{epoch_id}")
        if merge_bars(wh, batch, mode="upsert"):
            after_batch(wh, batch.select("ticker_id", "dt"))

    return run_to_completion(stream, checkpoint, apply, processing_time=processing_time)


def latest_bar_stream(wh: Warehouse, source_path: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """The newest delivered bar per symbol, kept in a table keyed by symbol.

    State keyed by symbol holds the row with the largest (dt, fetched_at), so
    a late delivery of an older date never replaces a newer bar. Each batch
    replaces the rows of the symbols it updated, all at once: a stopped write
    leaves the table as it was, and the restarted stream applies the batch again.
    """
    spark = wh.spark
    feed = bar_feed_stream(spark, source_path, max_files).select(
        "symbol", wall_date("bar_date").alias("dt"), *[zero_if_missing(m).alias(m) for m in MEASURES], "fetched_at"
    )
    order = F.struct(F.col("dt"), F.col("fetched_at"))
    newest = F.max_by(F.struct("dt", *MEASURES, "fetched_at"), order)
    stream = feed.groupBy("symbol").agg(newest.alias("b")).select("symbol", "b.*")
    wh.create("latest_bars")

    def apply(updates: DataFrame, epoch_id: int) -> None:
        fresh = wh.materialize(updates, f"latest-{epoch_id}")
        wh.replace("latest_bars", wh.read("latest_bars").join(fresh.select("symbol"), "symbol", "left_anti").unionByName(fresh))

    run_to_completion(stream, checkpoint, apply)
    return wh.read("latest_bars")


def load_count_stream(wh: Warehouse, source_path: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Deliveries per symbol: rows, distinct bar dates, first/last date, newest fetch time.

    The stream keeps per (symbol, dt) its row count and newest fetch time in
    state; each batch upserts those rows into a year-partitioned table
    (rewriting only the years it touched), and the per-symbol figures are an
    aggregate over it, so distinct dates are exact.
    """
    spark = wh.spark
    feed = bar_feed_stream(spark, source_path, max_files)
    stream = (
        feed.select("symbol", wall_date("bar_date").alias("dt"), "fetched_at")
        .groupBy("symbol", "dt")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("fetched_at").alias("last_fetched_at"))
    )
    path = f"{wh.root}/delivery_counts"

    def apply(updates: DataFrame, epoch_id: int) -> None:
        fresh = wh.materialize(updates, f"counts-{epoch_id}")
        upsert_keyed_folder(spark, path, fresh, ["symbol", "dt"], year_of="dt")

    run_to_completion(stream, checkpoint, apply)
    return spark.read.parquet(path).groupBy("symbol").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("dates"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


# ---- runs over a tables folder ---------------------------------------------


def _scratch(spark: SparkSession, tables_dir: str, names: list[str], label: str) -> Warehouse:
    from barwise.plans.common import warehouse_from

    return warehouse_from(spark, tables_dir, names, label)


def stream_upsert_bars(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream the folder's bar feed into its bar table; returns the bars with symbols."""
    wh = _scratch(spark, tables_dir, ["tickers", "ohlcv_daily"], "stream-upsert")
    from barwise.plans.common import given

    upsert_bar_stream(
        wh, given(spark, tables_dir, "ticker_list"), feed_glob(tables_dir, "bar_feed"),
        f"{wh.root}/_checkpoints/bars", max_files=max_files,
    )
    return bars_with_symbols(wh)


def stream_latest_bars(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """The newest delivered bar of every symbol, from the streamed feed."""
    from barwise.sources import Warehouse

    wh = Warehouse.scratch(spark, "stream-latest")
    return latest_bar_stream(wh, feed_glob(tables_dir, "bar_feed"), f"{wh.root}/_checkpoints/latest", max_files)


def stream_load_counts(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Per symbol delivery counts from the streamed feed."""
    from barwise.sources import Warehouse

    wh = Warehouse.scratch(spark, "stream-counts")
    return load_count_stream(wh, feed_glob(tables_dir, "bar_feed"), f"{wh.root}/_checkpoints/counts", max_files)
