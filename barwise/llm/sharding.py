"""Sharding by rendezvous hashing of stable keys over weighted shards.

Every shard draws a number for a key from a hash of both, and the key goes to
the shard with the smallest draw. Draws are exponential with the shard's weight
as their rate, so a shard's share of the keys is its share of the weights. A
shard added later takes a key only where its own draw is smaller; no key moves
between the shards that were there before.

All expressions are column functions: one scan, one exchange of narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.sources.tables import read_table

ROWS_PER_RANGE = 100_000


def shard_of(key: Column, weights: list[float]) -> Column:
    """The number of the shard that a key belongs to; a null key has a shard too."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")
    draws = []
    for shard, weight in enumerate(weights):
        # The upper 53 bits of the hash as a number above 0 and below 1.
        part = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        draws.append(F.struct((-F.log(part) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_rows(rows: DataFrame, group: str, order: list[str], name: str, per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Numbers the rows of each group from 0 without gaps, in no task more than a part of a group.

    A group is split by a hash of the ``order`` columns into ranges of about
    ``per_range`` rows; rows are numbered within their range, and the ranges
    before it give the offset. Rows that agree in all ``order`` columns share a
    range.
    """
    ranges = max(1, -(-rows.count() // per_range))
    split = rows.withColumn("_range", F.pmod(F.xxhash64(*order), F.lit(ranges)).cast("int"))
    sizes = split.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_of")).agg(F.count("*").alias("_rows"))
    offsets = sizes.select(
        "_group",
        "_of",
        (F.sum("_rows").over(Window.partitionBy("_group").orderBy("_of")) - F.col("_rows")).alias("_before"),
    )
    placed = split.withColumn("_at", F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)))
    found = placed.join(offsets, (F.col(group) == F.col("_group")) & (F.col("_range") == F.col("_of")))
    return found.withColumn(name, F.col("_before") + F.col("_at") - 1).drop("_range", "_group", "_of", "_before", "_at")


def shard_documents(docs: DataFrame, weights: list[float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The shard and place of every document.

    Columns: the id column, ``size`` (bytes of the text and 8 more), ``text_crc32``,
    ``shard``, ``slot`` (from 0 without gaps in each shard) and ``grown_shard``,
    the shard if one more of weight 1 were added. A null text has no bytes. A
    null id is a key like any other, and repeated ids go to one shard, each row
    with a slot of its own. Other columns are left out.
    """
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    rows = docs.select(
        F.col(id_column).alias("key"),
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col(id_column), weights).alias("shard"),
        shard_of(F.col(id_column), [*weights, 1.0]).alias("grown_shard"),
    )
    return number_rows(rows, "shard", ["key", "text_crc32"], "slot").withColumnRenamed("key", id_column)


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """All documents over equal shards, by document id and shard count alone."""
    found = shard_documents(read_table(spark, tables_dir, "documents"), [1.0] * shards)
    return found.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
