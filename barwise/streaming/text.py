"""Streaming over text-delivered bar lines: rejects and upserts.

Lines are judged one by one (a readable ticker, a valid leading date and
readable measures); rejected lines go to a quarantine folder with their
reason, readable ones are reduced per bar to the latest received line in
state and upserted into the stored bar table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions import MEASURES, truncate_volume
from barwise.operators import universe as uni
from barwise.operators.text_feed import parse_text_lines
from barwise.plans.ingest import add_bars, as_stored_bars, bars_with_symbols
from barwise.sources import Warehouse
from barwise.streaming.common import feed_glob, run_to_completion, text_feed_stream


def reject_stream(wh: Warehouse, source_path: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Append unreadable lines with their reason to ``quarantine``; returns that folder."""
    spark = wh.spark
    parsed = parse_text_lines(text_feed_stream(spark, source_path, max_files))
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "received_at", "ticker", "trade_date", "reason"
    )
    path = f"{wh.root}/quarantine"
    run_to_completion(rejected, checkpoint, sink_path=path)
    return spark.read.schema(rejected.schema).parquet(path)


def text_upsert_stream(
    wh: Warehouse, source_path: str, checkpoint: str, source: str = "yfinance", max_files: int | None = None
) -> None:
    """Upsert readable text lines into the stored bars; unreadable lines are skipped one by one.

    State per (symbol, dt) keeps the latest received line and the first
    arrival; each batch registers its unseen symbols (numbered by first
    arrival) and upserts the bars whose latest line changed.
    """
    spark = wh.spark
    parsed = parse_text_lines(text_feed_stream(spark, source_path, max_files)).where(F.col("reason").isNull())
    parsed = parsed.where(truncate_volume("volume_value").isNotNull())  # a number, but too large to store
    latest = F.max_by(F.struct(*[F.col(f"{m}_value").alias(m) for m in MEASURES]), F.col("received_at"))
    stream = (
        parsed.groupBy("symbol", "dt")
        .agg(latest.alias("m"), F.min("received_at").alias("first_at"))
        .select("symbol", "dt", *[F.col(f"m.{m}").alias(m) for m in MEASURES], "first_at")
    )

    def apply(updates: DataFrame, epoch_id: int) -> None:
        fresh = wh.materialize(updates, f"text-stream-{epoch_id}")
        seen = fresh.groupBy("symbol").agg(F.min("first_at").alias("first_at"))
        # Ordering runs over the distinct symbols of one batch, a dimension-sized set.
        universe = seen.select(
            "symbol", F.row_number().over(Window.orderBy("first_at", "symbol")).cast("bigint").alias("position")
        )
        tickers = wh.read("tickers")
        if not uni.assign_ticker_ids(universe, tickers).isEmpty():
            wh.replace("tickers", uni.register_tickers(universe, tickers))
        keyed = fresh.join(wh.read("tickers").select("symbol", "ticker_id"), "symbol", "inner")
        add_bars(wh, as_stored_bars(keyed, source).drop("failed"))

    run_to_completion(stream, checkpoint, apply)


# ---- runs over a tables folder ---------------------------------------------


def stream_reject_bad_lines(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Rejected text lines with the first failing column, from the streamed text feed."""
    wh = Warehouse.scratch(spark, "stream-rejects")
    return reject_stream(wh, feed_glob(tables_dir, "bar_text_feed"), f"{wh.root}/_checkpoints/rejects", max_files)


def stream_text_feed_upsert(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream the folder's text feed into its bar table; returns the bars with symbols."""
    from barwise.plans.common import warehouse_from

    wh = warehouse_from(spark, tables_dir, ["tickers", "ohlcv_daily"], "stream-text")
    text_upsert_stream(wh, feed_glob(tables_dir, "bar_text_feed"), f"{wh.root}/_checkpoints/text", max_files=max_files)
    return bars_with_symbols(wh)
