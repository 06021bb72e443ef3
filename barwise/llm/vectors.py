"""Vectors and the scoring of queries against candidates, in blocks of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192  # of candidates, and of queries, that meet in one call


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id`` and ``v`` (doubles) of the rows that can be compared.

    Rows without an id or vector, with a null or non-finite component, or with
    another number of components than most rows have, take no part.
    """
    rows = table.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & finite & (F.size("v") > 0))
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (common.n if common else 0))


def matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def in_blocks(queries: DataFrame, candidates: DataFrame, sizes: dict[int, int], query_rows: int) -> tuple[DataFrame, DataFrame]:
    """Splits both sides of each ``cell`` into blocks and pairs every block with every other by ``block``.

    ``sizes`` has the candidates of each cell. A cell that holds a large part of
    all rows becomes many blocks, so no task gets more than a bounded number of
    rows from either side.
    """
    pieces = {cell: -(-rows // BLOCK_ROWS) for cell, rows in sizes.items()}
    several = {cell: n for cell, n in pieces.items() if n > 1}
    shares = max(1, -(-query_rows // BLOCK_ROWS))
    of_cell = F.lit(1)
    if several:
        known = F.create_map(*[F.lit(x) for item in several.items() for x in item])
        of_cell = F.coalesce(F.element_at(known, F.col("cell")), F.lit(1))

    def block(piece: Column, share: Column) -> Column:
        return F.concat_ws("/", "cell", piece, share).alias("block")

    piece, share = F.pmod(F.xxhash64("vec_id"), of_cell), F.pmod(F.xxhash64("query_id"), F.lit(shares))
    every_piece, every_share = F.explode(F.sequence(F.lit(0), of_cell - 1)), F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))
    q = queries.select("*", every_piece.alias("_other")).select("*", block(F.col("_other"), share)).drop("_other", "cell")
    c = candidates.select("*", every_share.alias("_other")).select("*", block(piece, F.col("_other"))).drop("_other", "cell")
    return q, c


def best_of_block(query_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, c: np.ndarray, least: np.ndarray, k: int) -> pa.Table:
    """Each query's ``k`` highest inner products of at least ``least``, ties to the smaller id, without its own row.

    Products found by matrix multiplication may differ in the last digits with a
    row's place, so those near the k-th are summed again in one fixed order.
    """
    found_queries, found_ids, found_scores = [], [], []
    for start in range(0, len(q), 256):
        part = slice(start, start + 256)
        products = q[part] @ c.T
        products[query_ids[part, None] == ids[None]] = -np.inf
        edge = np.partition(products, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(products), -np.inf)
        edge = np.maximum(edge, least[part])
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(edge), edge, 0)))
        rows, columns = np.nonzero((products >= (edge - slack)[:, None]) & (products > -np.inf))
        scores = (q[part][rows] * c[columns]).sum(1)
        order = np.lexsort((ids[columns], -scores, rows))
        rows, columns, scores = rows[order], columns[order], scores[order]
        first = np.searchsorted(rows, np.arange(len(products)))
        kept = np.arange(len(rows)) - first[rows] < k
        found_queries.append(query_ids[part][rows[kept]])
        found_ids.append(ids[columns[kept]])
        found_scores.append(scores[kept])
    parts = [np.concatenate(x) for x in (found_queries, found_ids, found_scores)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), parts, strict=True)))


def best_of_all(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of what the blocks found, ranked; a candidate found twice counts once."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score").dropDuplicates(["query_id", "rank"])
