"""Reading the tables of a folder holding one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables a bar-store folder may hold: the universe, the stored tables and the
# two vendor feeds still to be loaded.
TABLE_NAMES = (
    "ticker_list",
    "tickers",
    "ohlcv_daily",
    "bar_feed",
    "bar_text_feed",
    "training_dataset",
    "predictions_daily",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table; column pruning and filters push down into the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))
