"""Text quality by a factorisation machine.

A document is a vector of hashed word counts, statistics of its structure and its
length. The machine weighs each feature and, through a short vector per feature,
each pair of features. The sum over all pairs is half of the square of the summed
vectors less the sum of their squares, so a score costs one pass over the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm.batches import by_size
from barwise.llm.labelled import held_out, labelled_sample
from barwise.sources.tables import read_table

LABELLED_DOCUMENTS = 8_000  # at most about so many teach the model
WORD_BUCKETS = 1024
FACTORS = 8

# Kinds of bytes: letters of lower and upper case, digits, white space, sentence marks, other marks, beyond ASCII.
_KINDS = np.full(256, 6, np.uint8)
_KINDS[:128] = 5
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58] = 0, 1, 2
_KINDS[[9, 10, 11, 12, 13, 32]] = 3
_KINDS[[ord(c) for c in ".,;:'-"]] = 4


class WordBuckets(dict):
    """The bucket of a lower-cased word, remembered for words seen before."""

    def __missing__(self, word: bytes) -> int:
        bucket = crc32(word) % WORD_BUCKETS
        if len(self) < 1_000_000:
            self[word] = bucket
        return bucket


def text_features(text: str, buckets: WordBuckets) -> np.ndarray:
    """Word counts damped and scaled to length 1, then the structure and length of the text."""
    raw = text.encode("utf-8", "replace")
    words = np.fromiter(map(buckets.__getitem__, raw.lower().split()), np.int64)
    counts = np.log1p(np.bincount(words, minlength=WORD_BUCKETS))
    lines, n, size = raw.split(b"\n"), max(1, len(words)), max(1, len(raw))
    kinds = np.bincount(_KINDS[np.frombuffer(raw, np.uint8)], minlength=7)
    structure = [
        *(kinds / size),
        *np.minimum(kinds[[1, 2, 5]] / n, 3) / 3,
        np.mean(words[1:] == words[:-1]) if n > 1 else 0,
        np.count_nonzero(counts) / min(n, WORD_BUCKETS),
        1 - len(set(lines)) / len(lines),
        np.log1p(len(raw)) / 10,
        np.log1p(len(lines)) / 5,
        min(size / n, 40) / 40,
    ]
    return np.concatenate((counts / max(1e-9, np.linalg.norm(counts)), structure)).astype(np.float32)


@dataclass
class FactorisationMachine:
    """``base``, one ``weight`` per feature and one short ``vector`` per feature."""

    base: float
    weights: np.ndarray
    vectors: np.ndarray
    taught: bool = False  # by good and by poor documents

    def margin(self, x: np.ndarray) -> np.ndarray:
        pairs = np.square(x @ self.vectors) - np.square(x) @ np.square(self.vectors)
        return self.base + x @ self.weights + pairs.sum(1) / 2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit_machine(x: np.ndarray, labels: np.ndarray, passes: int = 25, batch: int = 128, rate: float = 0.02) -> FactorisationMachine:
    """Logistic loss by Adam steps over shuffled batches, from a fixed seed."""
    drawn = np.random.default_rng(0)
    model = FactorisationMachine(0.0, np.zeros(x.shape[1], np.float32), drawn.normal(0, 0.05, (x.shape[1], FACTORS)).astype(np.float32))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (np.zeros(1, np.float32), model.weights, model.vectors)]
    step = 0
    for _ in range(passes):
        for rows in np.array_split(drawn.permutation(len(x)), -(-len(x) // batch)):
            part, step = x[rows], step + 1
            error = (model.score(part) - labels[rows]).astype(np.float32) / len(rows)
            slopes = (
                error.sum(keepdims=True),
                part.T @ error + 1e-5 * model.weights,
                part.T @ (error[:, None] * (part @ model.vectors)) - model.vectors * (np.square(part).T @ error)[:, None] + 1e-5 * model.vectors,
            )
            moves = []
            for slope, (mean, square) in zip(slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                moves.append(rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8))
            model.base -= float(moves[0][0])
            model.weights -= moves[1]
            model.vectors -= moves[2]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, bound: int = LABELLED_DOCUMENTS) -> FactorisationMachine:
    """Learns from ``labels`` (doc_id, quality) over at most about ``bound`` documents.

    Their features, 4 kB each, are gathered on the driver. Without any label,
    every text scores one half.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = WordBuckets()
        for batch in by_size(batches, "text"):
            rows = [text_features(text.as_py(), buckets).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "features"])

    rows = labelled_sample(docs, labels, "quality", bound).mapInArrow(featurise, "label int, features binary").toArrow()
    width = len(text_features("", WordBuckets()))
    x = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, width)
    if not len(x):
        return FactorisationMachine(0.0, np.zeros(width, np.float32), np.zeros((width, FACTORS), np.float32))
    labels = np.array(rows["label"].to_pylist())
    model = fit_machine(x, labels)
    model.taught = len(np.unique(labels)) == 2
    return model


def _scored(rows: DataFrame, model: FactorisationMachine) -> DataFrame:
    """The columns of ``rows`` with ``score`` in place of ``text``."""
    schema = T.StructType([*(f for f in rows.schema if f.name != "text"), T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = WordBuckets()
        for batch in by_size(batches, "text"):
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                x = np.stack([text_features(text.as_py(), buckets) for text in part.column("text")])
                columns = [*part.drop_columns("text").columns, pa.array(model.score(x).astype(float))]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(score, schema)


def score_quality(docs: DataFrame, model: FactorisationMachine, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1, higher is better) of every document.

    A null text scores as an empty one. Repeated rows are scored alike; other
    columns are left out.
    """
    rows = docs.select(F.col(id_column).alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return _scored(rows, model).withColumnRenamed("key", id_column)


def drop_poor(docs: DataFrame, model: FactorisationMachine, threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns.

    A model that was not taught by both good and poor documents can't tell them apart and rejects none.
    """
    if not model.taught:
        return docs
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return _scored(rows, model).where(F.col("score") >= threshold).select("document.*")


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Scores every document; a third of the labels, by document id, is held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"), 3, 1)))
    return score_quality(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id"), 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
