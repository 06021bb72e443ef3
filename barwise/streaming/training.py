"""Keeping the training table consistent with a streamed bar table.

A stream with a new checkpoint first rebuilds the training table from the stored
bars, so that it agrees with them. After every micro-batch only the rows of the
tickers in it are rebuilt (``plans.training.refresh_training``), also after a
restart. The final table therefore equals one full rebuild over the final bars.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from barwise.plans.common import as_timestamp, given, midnight_utc, newest_delivered_date, warehouse_from
from barwise.plans.training import rebuild_training, refresh_training
from barwise.sources import Warehouse
from barwise.sources.workspace import folder_exists
from barwise.streaming.bars import upsert_bar_stream
from barwise.streaming.common import feed_glob


def training_refresh_stream(
    wh: Warehouse, ticker_list: DataFrame, source_path: str, checkpoint: str, run_ts, max_files: int | None = None
) -> None:
    """Stream bars into the bar table and keep the training table up to date after each batch."""
    if not folder_exists(wh.spark, checkpoint):
        rebuild_training(wh, run_ts)
    upsert_bar_stream(
        wh, ticker_list, source_path, checkpoint, max_files=max_files,
        after_batch=lambda w, changed: refresh_training(w, changed, run_ts),
    )


def stream_training_refresh(spark: SparkSession, tables_dir: str, run_ts=None, max_files: int | None = None) -> DataFrame:
    """Streamed bar upserts with training refreshes; returns the training table (without ids).

    ``run_ts`` defaults to midnight UTC after the newest delivered bar date.
    """
    ts = (
        as_timestamp(run_ts)
        if run_ts is not None
        else midnight_utc(newest_delivered_date(given(spark, tables_dir, "bar_feed")) + _dt.timedelta(days=1))
    )
    wh = warehouse_from(spark, tables_dir, ["tickers", "ohlcv_daily", "training_dataset"], "stream-training")
    training_refresh_stream(
        wh, given(spark, tables_dir, "ticker_list"), feed_glob(tables_dir, "bar_feed"),
        f"{wh.root}/_checkpoints/training", ts, max_files,
    )
    return wh.read("training_dataset").drop("id")
