"""Approximate nearest neighbours by a forest of random-projection trees.

Each node splits space by a plane between two vectors drawn from a sample. A
query walks all trees through one priority queue, always going on at the node
whose planes it has overstepped least, and so collects leaves until they hold
the wanted share of all rows. The rows of those leaves are scored exactly.

Nearness is the inner product. One more component makes all rows equally long
without changing products, so that the nearest rows also lie in the direction of
the query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.vectors import best_of_all, best_of_block, in_blocks, matrix, usable_vectors
from barwise.sources.tables import read_table

SAMPLE_ROWS = 20_000  # at most about so many vectors shape the trees; every row is indexed


@dataclass
class Forest:
    """Nodes with a plane each: below it, go to ``children[node, 0]``, else to ``[node, 1]``; ``~leaf`` marks a leaf."""

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: list[int]
    longest: float
    leaves: int = 0

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        """Rows as points of one length."""
        scaled = vectors / self.longest
        return np.column_stack((scaled, np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(1)))))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree."""
        points = self.lengthened(vectors)
        found = np.empty((len(points), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            waiting = [(root, np.arange(len(points)))]
            while waiting:
                node, rows = waiting.pop()
                if node < 0 or not len(rows):
                    found[rows, tree] = ~node
                    continue
                above = (points[rows] * self.planes[node]).sum(1) >= self.offsets[node]
                waiting += [(self.children[node, 0], rows[~above]), (self.children[node, 1], rows[above])]
        return found

    def search(self, query: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
        """The leaves nearest to a query that together hold ``wanted`` rows, counting a row in each tree."""
        sides = self.planes[:, :-1] @ (query / max(np.linalg.norm(query), 1e-300)) - self.offsets
        queue, leaves = [(-np.inf, root) for root in self.roots], []
        heapify(queue)
        while queue and wanted > 0:
            overstepped, node = heappop(queue)
            if node < 0:
                leaves.append(~node)
                wanted -= sizes[~node]
                continue
            below, above = self.children[node]
            heappush(queue, (max(overstepped, sides[node]), int(below)))
            heappush(queue, (max(overstepped, -sides[node]), int(above)))
        return leaves


def grow_forest(sample: np.ndarray, longest: float, trees: int, leaf_rows: int) -> Forest:
    """Splits the sample at the median of each plane until a leaf has ``leaf_rows`` or can't be split."""
    drawn = np.random.default_rng(0)
    forest = Forest(np.empty(0), np.empty(0), np.empty(0), [], longest)
    points = forest.lengthened(sample)
    planes, offsets, children, leaves = [], [], [], 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        for _ in range(5 if len(rows) > leaf_rows else 0):
            plane = np.subtract(*points[drawn.choice(rows, 2, replace=False)])
            if not plane.any():
                continue
            plane = plane / np.linalg.norm(plane)
            sides = (points[rows] * plane).sum(1)
            offset = np.median(sides)
            if (above := sides >= offset).all():
                continue
            node = len(planes)
            planes.append(plane)
            offsets.append(offset)
            children.append((0, 0))
            children[node] = grow(rows[~above]), grow(rows[above])
            return node
        leaves += 1
        return ~(leaves - 1)

    forest.roots = [grow(np.arange(len(points))) for _ in range(trees)]
    forest.leaves = leaves
    forest.planes, forest.offsets = np.array(planes).reshape(-1, points.shape[1]), np.array(offsets)
    forest.children = np.array(children, int).reshape(-1, 2)
    return forest


def search_forest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    share: float = 1.2,
    trees: int = 4,
    leaf_rows: int = 600,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``share`` is how many rows a query's leaves hold, as a share of all rows,
    counting a row once for each tree. Vectors in random directions need about 1
    for a recall of 0.95, clustered ones a fraction of it; ``trees`` reaches all
    rows. Zero vectors, and those that ``usable_vectors`` leaves out, take no
    part. A query never finds a row with its own id.
    """
    nonzero = F.exists("v", lambda x: x != 0)
    rows = usable_vectors(vectors, id_column, vector_column).where(nonzero)
    asked = usable_vectors(queries, id_column, vector_column).where(nonzero).withColumnRenamed("vec_id", "query_id")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    total, longest = rows.agg(F.count("*"), F.max(length)).first()
    if not total:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    chosen = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(-(-total // SAMPLE_ROWS))) == 0) if total > SAMPLE_ROWS else rows
    sample = chosen.select("v").toArrow()
    grown = grow_forest(matrix(sample["v"], sample.num_rows), longest, trees, leaf_rows)
    forest = vectors.sparkSession.sparkContext.broadcast(grown)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.value.leaves_of(matrix(batch.column("v"), batch.num_rows))
            repeated = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), leaves.shape[1])))
            yield pa.RecordBatch.from_arrays([pa.array(leaves.ravel()), *repeated.columns], ["cell", "vec_id", "v"])

    indexed = rows.mapInArrow(index, "cell long, vec_id long, v array<double>")
    counts = dict(map(tuple, indexed.groupBy("cell").count().collect()))  # one row for each leaf of the sample's trees
    sizes = np.array([counts.get(leaf, 0) for leaf in range(grown.leaves)])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [forest.value.search(q, sizes, share * total) for q in matrix(batch.column("v"), batch.num_rows)]
            repeated = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), [len(x) for x in found])))
            leaves = np.concatenate([np.array(x, np.int64) for x in found]) if found else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(leaves), *repeated.columns], ["cell", "query_id", "v"])

    visits = asked.mapInArrow(visit, "cell long, query_id long, v array<double>")

    def score(q: pa.Table, c: pa.Table) -> pa.Table:
        if not q.num_rows or not c.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        least = np.full(q.num_rows, -np.inf)
        return best_of_block(q["query_id"].to_numpy(), matrix(q["v"], q.num_rows), c["vec_id"].to_numpy(), matrix(c["v"], c.num_rows), least, k)

    asked_blocks, row_blocks = in_blocks(visits, indexed, counts, asked.count())
    found = asked_blocks.groupBy("block").cogroup(row_blocks.groupBy("block")).applyInArrow(score, "query_id long, vec_id long, score double")
    return best_of_all(found, k)


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The nearest embeddings of every twentieth one, by id, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return search_forest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k)
