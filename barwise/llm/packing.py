"""Packing documents into training sequences by the binary digits of their length.

A document of n tokens is cut into pieces whose lengths are powers of two: as
many full pieces as fit, then one piece for each binary digit of the rest, the
longest first. Every piece is a sequence of its own, so no sequence crosses
documents and none has padding. Batches are drawn from sequences of one length,
which ``write_buckets`` stores together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.batches import by_size
from barwise.llm.byte_bpe import SPLIT_PATTERN, parse_ranks, rank_file_of
from barwise.sources.tables import read_table

SEQUENCE_TOKENS = 1024


def binary_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """The piece lengths of a document: powers of two up to ``longest`` (one itself), the longest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(
    docs: DataFrame,
    rank_path: str,
    end_id: int = 0,
    longest: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece, which is one sequence.

    Columns: the id column; ``start``, the document's tokens before the piece;
    ``length``, a power of two; ``doc_tokens``; ``ids``, the packed little-endian
    unsigned 32-bit ids; and ``sequence_id``, unique in the result. Each document
    ends with ``end_id``, so a null or empty text gives one piece of length 1.
    Repeated rows are packed once each; other columns are left out.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    ranks = rank_file_of(docs.sparkSession, rank_path)
    rows = docs.select(F.col(id_column).alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    key = rows.schema["key"].dataType.simpleString()
    schema = f"key {key}, start long, length long, doc_tokens long, ids binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks.value), special_tokens={})
        for batch in by_size(batches, "text"):
            owners, starts, lengths, totals, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = np.append(coder.encode_to_numpy(text.as_py(), disallowed_special=()), end_id).astype("<u4")
                start, packed = 0, tokens.tobytes()
                for length in binary_lengths(len(tokens), longest):
                    owners.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(len(tokens))
                    ids.append(packed[4 * start : 4 * (start + length)])
                    start += length
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(owners, pa.int64())),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(totals, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["key", "start", "length", "doc_tokens", "ids"],
            )

    pieces = rows.mapInArrow(pack, schema).withColumnRenamed("key", id_column)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Stores the sequences of each length in a folder of their own, ``length=<n>``, for batches of one shape."""
    pieces.write.partitionBy("length").parquet(path)


def _with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def pack_table(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of the given documents lies, with a checksum of its ids."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return _with_checksums(pack_documents(docs, ranks))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Packs every document into sequences of at most 1,024 tokens."""
    return pack_table(read_table(spark, tables_dir, "documents"), tokenizer_dir)
