"""Reading a symbol list file: a YAML sequence under ``tickers:`` or one symbol per line.

The file is read as text by Spark, so it may live on any cluster file system.
Each list item (``- SYMBOL``) or plain line becomes a (position, symbol) row in
file order; comments, blank lines and the ``tickers:`` key are skipped. Values
are taken as written, so unquoted ``ON`` or ``null`` stay the strings 'ON' and
'null'; quotes around a value are removed. Cleaning (trimming, blanks, repeats)
is left to ``operators.universe.clean_universe``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_symbol_list(spark: SparkSession, path: str) -> DataFrame:
    """Symbols of a list file as ``position bigint, symbol string`` in file order."""
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("position"), F.col("value").alias("line")
    )
    item = F.regexp_extract("line", r"^\s*-\s?(.*)$", 1)
    is_item = F.col("line").rlike(r"^\s*-")
    plain = ~F.col("line").rlike(r"^\s*(#|$)") & ~F.col("line").rlike(r"^\s*[A-Za-z_]+:\s*$")
    raw = F.when(is_item, item).when(plain, F.col("line"))
    unquoted = F.regexp_replace(raw, r"^\s*(['\"])(.*)\1\s*$", "$2")
    return lines.select(F.col("position").cast("bigint"), unquoted.alias("symbol")).where(F.col("symbol").isNotNull())
