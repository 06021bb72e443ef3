"""Stored tables in an existing relational database, through Spark's JDBC source.

Reads are split into ``num_partitions`` parallel range queries on a numeric
column (ticker_id by default), so a large bar table is not pulled through one
connection; writes go in batches of ``batch_size`` rows per statement. The
database's JDBC driver must be on the cluster's classpath. Keyed merges are
done in Spark (see ``operators.merge``) and written back whole, or to a
staging table that the database merges itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from barwise.schemas import STORED, conform


def read_options(
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 1,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """Options of a (possibly parallel) JDBC read."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size), **(properties or {})}
    if partition_column and bounds and num_partitions > 1:
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(bounds[0]),
            upperBound=str(bounds[1] + 1),
            numPartitions=str(num_partitions),
        )
    return opts


def read_stored_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str = "ticker_id",
    num_partitions: int = 1,
    table: str | None = None,
) -> DataFrame:
    """A stored table read over JDBC in its declared schema.

    With ``num_partitions > 1`` the bounds of ``partition_column`` are read
    first (one small query) and the table is split into that many ranges.
    """
    source = table or name
    bounds = None
    if num_partitions > 1:
        probe = spark.read.format("jdbc").options(
            **read_options(url, f"(SELECT min({partition_column}) AS lo, max({partition_column}) AS hi FROM {source}) b", properties)
        ).load().first()
        if probe is not None and probe["lo"] is not None:
            bounds = (int(probe["lo"]), int(probe["hi"]))
    df = spark.read.format("jdbc").options(
        **read_options(url, source, properties, partition_column, bounds, num_partitions)
    ).load()
    return conform(df, STORED[name].schema)


def write_options(url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 1000) -> dict[str, str]:
    """Options of a batched JDBC write."""
    return {"url": url, "dbtable": table, "batchsize": str(batch_size), **(properties or {})}


def write_stored_jdbc(
    df: DataFrame,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    mode: str = "append",
    batch_size: int = 1000,
    table: str | None = None,
    num_connections: int | None = None,
) -> None:
    """Write rows of a stored table over JDBC in batches (``mode`` as in ``DataFrameWriter``).

    ``num_connections`` caps the parallel connections by coalescing the rows
    first; each task writes its rows in batches of ``batch_size``.
    """
    rows = conform(df, STORED[name].schema)
    if num_connections:
        rows = rows.coalesce(num_connections)
    rows.write.format("jdbc").options(**write_options(url, table or name, properties, batch_size)).mode(mode).save()
