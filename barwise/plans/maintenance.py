"""Table maintenance: create the stored tables, lay bars out by year, delete tickers."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators import universe as uni
from barwise.plans.common import STORED_TABLES, given, warehouse_from
from barwise.schemas import OHLCV_DAILY, STORED, conform
from barwise.sources import Warehouse, work_root


def create_missing_tables(wh: Warehouse) -> list[str]:
    """Create each stored table that is absent, empty with its columns; existing ones are untouched."""
    return [name for name in STORED_TABLES if wh.create(name)]


def describe_tables(wh: Warehouse) -> DataFrame:
    """One row per stored table and column: ordinal, type name and the table's row count."""
    parts = []
    for name in STORED_TABLES:
        spec = STORED[name]
        columns = wh.spark.createDataFrame(
            [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(spec.schema.fields)],
            "table_name string, ordinal int, column_name string, data_type string",
        )
        count = wh.read(name).agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name))
        parts.append(columns.join(count, "table_name", "inner"))
    return reduce(DataFrame.unionByName, parts)


def write_by_year(bars: DataFrame, path: str) -> DataFrame:
    """Write bars to ``path`` split by calendar year of dt, files sorted by ticker and date.

    Range partitioning on (year, ticker_id, dt) gives balanced files that never
    span two years, with disjoint ticker ranges; the folder is replaced, and the
    input must not be read from it. Returns the folder read back.
    """
    (
        conform(bars, OHLCV_DAILY)
        .withColumn("year", F.year("dt"))
        .repartitionByRange("year", "ticker_id", "dt")
        .sortWithinPartitions("year", "ticker_id", "dt")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(path)
    )
    schema = T.StructType(OHLCV_DAILY.fields + [T.StructField("year", T.IntegerType())])
    return bars.sparkSession.read.schema(schema).parquet(path)


def remove_delisted(wh: Warehouse, universe: DataFrame) -> DataFrame:
    """Delete tickers absent from the universe with their bars, training rows and predictions.

    Every table is rewritten in full, so no emptied partition survives. Rows of
    ticker ids unknown to the ticker table stay. Returns rows before and after.
    """
    before = {name: wh.read(name).count() for name in STORED_TABLES}
    removed = wh.materialize(uni.removed_tickers(universe, wh.read("tickers")), "removed-tickers")
    for name in STORED_TABLES:
        wh.replace(name, uni.without_tickers(wh.read(name), removed))
    after = {name: wh.read(name).count() for name in STORED_TABLES}
    return wh.spark.createDataFrame(
        [(name, before[name], after[name]) for name in STORED_TABLES],
        "table_name string, rows_before bigint, rows_after bigint",
    )


# ---- runs over a tables folder ---------------------------------------------


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create absent stored tables in a warehouse seeded from the folder; describe them."""
    wh = warehouse_from(spark, tables_dir, STORED_TABLES, "create")
    create_missing_tables(wh)
    return describe_tables(wh)


def write_bars_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the stored bars out by year in the work folder and read them back."""
    path = f"{work_root(spark)}/bars-by-year-{uuid.uuid4().hex[:12]}"
    return write_by_year(given(spark, tables_dir, "ohlcv_daily"), path)


def delete_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove tickers no longer listed, with all their rows; rows before and after per table."""
    wh = warehouse_from(spark, tables_dir, STORED_TABLES, "delete")
    return remove_delisted(wh, uni.clean_universe(given(spark, tables_dir, "ticker_list")))
