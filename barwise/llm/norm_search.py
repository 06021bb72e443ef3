"""Exact search for the largest inner products, by buckets of vectors of similar length.

The longest vectors are searched first, which gives every query a score that its
k-th best reaches at least. For any later bucket, that score over the lengths
of the query and of the bucket's longest vector is the cosine that a candidate
must have. Above 1, the query skips the bucket. If it is high, a candidate must
also agree with the query in its largest components, and only those that do are
multiplied (coordinate pruning). If it is low, candidates that are too short are
left out (length pruning). What remains is verified by its product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.vectors import BLOCK_ROWS, best_of_all, best_of_block, in_blocks, matrix, usable_vectors
from barwise.sources.tables import read_table
from barwise.sources.workspace import stage

MOST_BUCKETS = 64
COORDINATES = 3  # compared per query under coordinate pruning
HIGH_COSINE = 0.7  # from here on coordinates tell more than lengths

FOUND = "query_id long, vec_id long, score double"


def agreeing(q: np.ndarray, c: np.ndarray, cosine: float) -> np.ndarray:
    """The unit vectors ``c`` whose cosine with the unit vector ``q`` can reach ``cosine``, judged by few components."""
    kept, apart = np.arange(len(c)), np.arccos(np.clip(cosine, -1, 1))
    for i in np.argsort(-np.abs(q))[:COORDINATES]:
        angle = np.arccos(np.clip(q[i], -1, 1))
        most, least = np.cos(max(0, angle - apart)), np.cos(min(np.pi, angle + apart))
        kept = kept[(c[kept, i] <= most + 1e-9) & (c[kept, i] >= least - 1e-9)]
    return kept


def search_bucket(query_ids: np.ndarray, q: np.ndarray, least: np.ndarray, ids: np.ndarray, c: np.ndarray, k: int) -> pa.Table:
    """The candidates of one bucket that can be among a query's ``k`` best, given the score ``least`` it has already."""
    order = np.argsort(-np.linalg.norm(c, axis=1), kind="stable")
    ids, c = ids[order], c[order]
    lengths, of_query = np.linalg.norm(c, axis=1), np.linalg.norm(q, axis=1)
    cosine = least / np.maximum(of_query * lengths[0], 1e-300)
    parts = []
    for i in np.flatnonzero((cosine >= HIGH_COSINE) & (cosine <= 1 + 1e-9)):
        kept = agreeing(q[i] / of_query[i], c / np.maximum(lengths, 1e-300)[:, None], min(1.0, cosine[i]))
        if len(kept):
            parts.append(best_of_block(query_ids[i : i + 1], q[i : i + 1], ids[kept], c[kept], least[i : i + 1], k))
    if (low := np.flatnonzero(cosine < HIGH_COSINE)).size:
        shortest = np.min(np.where(least[low] > 0, least[low] / np.maximum(of_query[low], 1e-300), 0)) * (1 - 1e-9)
        n = max(1, int(np.searchsorted(-lengths, -shortest, side="right")))
        parts.append(best_of_block(query_ids[low], q[low], ids[:n], c[:n], least[low], k))
    return pa.concat_tables(parts) if parts else best_of_block(query_ids[:0], q[:0], ids, c, least[:0], k)


def largest_products(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Exact, with ties to the smaller id. Vectors that ``usable_vectors`` leaves
    out take no part; a query never finds a row with its own id.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    rows = usable_vectors(vectors, id_column, vector_column).withColumn("length", length)
    asked = usable_vectors(queries, id_column, vector_column).select(F.col("vec_id").alias("query_id"), "v", length.alias("length"))
    total, asking = rows.count(), asked.count()
    buckets = min(MOST_BUCKETS, -(-total // BLOCK_ROWS))
    cuts = sorted(set(rows.approxQuantile("length", [i / buckets for i in range(1, buckets)], 0.2 / buckets)), reverse=True) if buckets > 1 else []
    cell = sum((F.col("length") < cut).cast("long") for cut in cuts) if cuts else F.lit(0).cast("long")
    rows = rows.select(cell.alias("cell"), "vec_id", "v", "length")
    stats = {r.cell: (r.n, r.most) for r in rows.groupBy("cell").agg(F.count("*").alias("n"), F.max("length").alias("most")).collect()}
    sizes = {found: n for found, (n, _) in stats.items()}
    first = min(sizes, default=0)

    def search(q: pa.Table, c: pa.Table) -> pa.Table:
        if not q.num_rows or not c.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return search_bucket(
            q["query_id"].to_numpy(), matrix(q["v"], q.num_rows), q["least"].to_numpy(), c["vec_id"].to_numpy(), matrix(c["v"], c.num_rows), k
        )

    def searched(visits: DataFrame, candidates: DataFrame) -> DataFrame:
        q, c = in_blocks(visits.select("cell", "query_id", "v", "least"), candidates.drop("length"), sizes, asking)
        return q.groupBy("block").cogroup(c.groupBy("block")).applyInArrow(search, FOUND)

    opening = asked.withColumns({"cell": F.lit(first).cast("long"), "least": F.lit(float("-inf"))})
    best = best_of_all(searched(opening, rows.where(F.col("cell") == first)), k)
    if len(sizes) < 2:
        return best
    best = stage(best, "longest-vectors")
    reached = best.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    known = asked.join(reached, "query_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    others = F.array(*[F.struct(F.lit(c).cast("long").alias("cell"), F.lit(most).alias("most")) for c, (_, most) in stats.items() if c != first])
    visits = known.withColumn("other", F.explode(others)).where(F.col("length") * F.col("other.most") * (1 + 1e-9) >= F.col("least"))
    later = searched(visits.withColumn("cell", F.col("other.cell")), rows.where(F.col("cell") != first))
    return best_of_all(later.unionByName(best.drop("rank")), k)


def largest_integer_products(spark: SparkSession, tables_dir: str, k: int = 20, scale: int = 64) -> DataFrame:
    """For every twentieth embedding, by id, the largest inner products after rounding down ``scale`` times each component."""
    vectors = read_table(spark, tables_dir, "embeddings")
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * scale).cast("double")))
    vectors = vectors.select("vec_id", whole.alias("embedding"))
    found = largest_products(vectors, vectors.where(F.col("vec_id") % 20 == 0), k)
    return found.withColumn("score", F.col("score").cast("long"))
