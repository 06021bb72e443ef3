"""From raw documents to training sequences: filter, remove copies, pack.

Each stage takes what the one before kept and returns the columns of
``documents``; the last returns the packed pieces. Every stage's result is
written before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.near_duplicates import drop_near_duplicates
from barwise.llm.packing import pack_table
from barwise.llm.quality import drop_poor, fit_quality
from barwise.llm.repeated_passages import remove_repeated_word_runs
from barwise.llm.toxicity import drop_toxic, fit_toxicity
from barwise.sources.tables import read_table
from barwise.sources.workspace import stage


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the pattern grammar, taught by the toxicity labels, doesn't reject."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def without_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the factorisation machine, taught by the quality labels, doesn't reject."""
    return drop_poor(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    return drop_near_duplicates(docs, words=5, percent=80)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, less the passages of more than 50 words that occur more than once."""
    left = remove_repeated_word_runs(docs, words=51)
    text = F.when(F.size("spans") == 0, F.col("document.text")).otherwise(F.col("kept").cast("string"))
    changed = {"text": text, "n_chars": F.coalesce(F.length(text), F.lit(0)).cast("long")}
    return left.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 1,024 tokens."""
    return pack_table(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality", without_poor),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
