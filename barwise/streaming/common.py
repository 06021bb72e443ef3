"""Stream sources, sinks and the run-to-completion helper."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.schemas import BAR_FEED, BAR_TEXT_FEED


def feed_glob(tables_dir: str, name: str) -> str:
    """A stream path for a table of a tables folder, whether it is one file or a folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet*"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Landed Parquet files as a stream; ``max_files`` bounds the files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def bar_feed_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return read_stream(spark, path, BAR_FEED, max_files)


def text_feed_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return read_stream(spark, path, BAR_TEXT_FEED, max_files)


def run_to_completion(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "update",
    sink_path: str | None = None,
    processing_time: str | None = None,
):
    """Run a stream with its progress kept in ``checkpoint``.

    By default everything landed so far is processed and the query stops
    (``availableNow``), so the job can be scheduled like a batch job. With
    ``processing_time`` (for example ``"1 minute"``) the query keeps running
    and its handle is returned. With ``on_batch`` each micro-batch goes to
    that function (``foreachBatch``); otherwise rows are appended to the
    Parquet folder ``sink_path``, whose file sink commits each batch once.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    if on_batch is not None:
        query = writer.outputMode(output_mode).foreachBatch(on_batch).start()
    else:
        query = writer.outputMode("append").format("parquet").option("path", sink_path).start()
    if processing_time:
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder written by an earlier micro-batch, or None before the first one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def upsert_keyed_folder(spark: SparkSession, path: str, fresh: DataFrame, keys: list[str], year_of: str) -> None:
    """Replace the rows of ``keys`` present in ``fresh`` in a Parquet folder; insert the others.

    The folder is split by the year of a date column, and only the years present
    in ``fresh`` are read and replaced, by dynamic partition overwrite.
    """
    fresh = fresh.withColumn("year", F.year(year_of))
    years = [r[0] for r in fresh.select("year").distinct().collect()]
    kept = read_if_exists(spark, path)
    if kept is not None:
        kept = kept.where(F.col("year").isin(years)).join(fresh.select(*keys), keys, "left_anti")
    merged = fresh if kept is None else kept.unionByName(fresh)
    # Dynamic partition overwrite swaps the touched years at commit, so the
    # plan may read them without a staged copy.
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)
