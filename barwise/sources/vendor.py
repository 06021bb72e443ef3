"""Landed vendor deliveries in Parquet, CSV or JSON.

Deliveries keep the vendor's own column names and layout; they are read as
they are and brought to the bar shape by ``operators.normalize``. CSV and
JSON are read with an explicit schema when one is given, else every column
as text (never by sampling types), so a junk value cannot change a column's
type between files; the normaliser and the text parser decide what is
readable. The symbol of a per-symbol file can be taken from its path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_landed(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    symbol_from_path: str | None = None,
) -> DataFrame:
    """Vendor files under ``path`` (a folder, file or glob) as one DataFrame.

    ``symbol_from_path`` is a regular expression with one group that extracts
    the symbol from each file's path (for per-symbol files such as
    ``.../AAPL_2025-11-03.csv``); it fills a ``symbol`` column.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        df = reader.option("header", "true").option("inferSchema", "false").csv(path)
    elif fmt == "json":
        df = reader.option("primitivesAsString", "true").json(path) if schema is None else reader.json(path)
    else:
        df = reader.parquet(path)
    if symbol_from_path:
        df = df.withColumn("symbol", F.regexp_extract(F.col("_metadata.file_path"), symbol_from_path, 1))
    return df
