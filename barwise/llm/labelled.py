"""Labelled documents for fitting a classifier: a bounded sample, and what is held out of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True for the documents, a fixed share by their id, whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``bound`` labelled documents, all if there are fewer.

    The sample is a fixed share by a hash of the id. Rows without an id or label
    are left out, and of repeated ids the highest label counts. Its ids and
    labels are broadcast, which ``bound`` keeps to a few hundred kilobytes.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    share = max(1, -(-known.count() // bound))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    chosen = chosen.groupBy(F.col("doc_id").alias("_id")).agg(F.max(F.col(label).cast("int")).alias("_label"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", F.col("_label").alias("label"))
