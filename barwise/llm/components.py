"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.sources.workspace import stage


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for all nodes but the roots.

    ``edges`` has two columns of numbers, in either order and with repeats. Each
    round links every node's neighbours to the smallest of them, first those
    above the node, then those below it, which shortens all paths until only
    stars are left. The smallest neighbour is a partial aggregation and the rest
    a join, so a node with very many neighbours has no task of its own.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    links, before = stage(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links
        before = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy(F.col("node").alias("of")).agg(F.least(F.min("root"), F.first("node")).alias("least"))
        above = both.where(F.col("root") > F.col("node")).join(smallest, F.col("node") == F.col("of"))
        above = above.select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        smallest = above.groupBy(F.col("node").alias("of")).agg(F.min("root").alias("least"))
        below = above.join(smallest, F.col("node") == F.col("of"))
        ends = F.explode(F.array("node", "root"))
        links = stage(below.select(ends.alias("node"), F.col("least").alias("root")).where("node != root").distinct(), "links")
