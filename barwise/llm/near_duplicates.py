"""Near-duplicate documents by MinHash with tensored banding, verified on full shingle sets.

Two small collections of hashes are taken of each document's shingle set, every
hash combining a few minima. A table key is a pair of one hash from each
collection, so 2m hashes serve m * m tables, and similar documents share a pair
once they agree anywhere in both collections.

Documents that share keys form candidate groups. Inside a group, sets are
compared in full, block by block, and only enough links are passed on to connect
what belongs together. Documents with equal sets are one from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from barwise.llm.batches import by_size
from barwise.llm.components import connected
from barwise.sources.tables import read_table
from barwise.sources.workspace import stage

MINIMA = 4  # combined in each hash, so that texts with little in common hardly ever meet
MISSED = 1e-4  # chance at most that a pair at the threshold shares no key
BLOCK_SETS = 128
REMEMBERED = 400_000
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def hashes_per_collection(threshold: float, missed: float = MISSED) -> int:
    """How many hashes each collection needs, as a pair must agree in one of either."""
    return max(1, math.ceil(math.log(missed / 2) / math.log(1 - threshold**MINIMA)))


class WordHashes(dict):
    """64-bit hashes of words, remembered for words seen before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = xxh3_64_intdigest(word)
        return found


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX[0]
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of ``words`` words; a shorter text is one run.

    Only A-Z are lower-cased, and ASCII white space separates words.
    """
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    run = min(words, len(each))
    mixed = np.full(len(each) - run + 1, run, np.uint64)
    for i in range(run):
        mixed = _mixed(mixed * _MIX[1] + each[i : len(each) - run + 1 + i])
    return np.unique(mixed)


@cache
def _drawn(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers to flip bits with and odd ones to multiply by, one of each for every minimum."""
    flips, factors = np.random.default_rng(11).integers(0, 2**32, (2, size), dtype=np.uint32)
    return flips, factors | np.uint32(1)


def collection_hashes(shingles: np.ndarray, count: int) -> np.ndarray:
    """Both collections' hashes, ``count`` each, every one of ``MINIMA`` minima.

    Minima are taken over 32 bits of each shingle's hash, which processors do several at a time.
    """
    flips, factors = _drawn(2 * count * MINIMA)
    minima, short = np.full(len(flips), np.iinfo(np.uint32).max, np.uint32), shingles.astype(np.uint32)
    for start in range(0, len(short), 1024):
        part = short[start : start + 1024, None] ^ flips
        part *= factors
        np.minimum(minima, part.min(0), out=minima)
    minima, found = minima.reshape(-1, MINIMA).astype(np.uint64), np.zeros(2 * count, np.uint64)
    for i in range(MINIMA):
        found = _mixed(found * _MIX[1] + minima[:, i])
    return found


def linked(sets: list[np.ndarray], percent: int, split: int = 0, sides_linked: bool = False) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity reaches ``percent``, no more than a tree of them.

    With ``split``, only pairs with one set on either side of that place are
    returned. With ``sides_linked``, what is similar on one side counts as linked
    already, so two sides of near copies need a single link.
    """
    sizes = np.array([len(s) for s in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(counts > 1)  # what one set has alone is in no intersection
    place = np.full(len(values), -1)
    place[shared] = np.arange(len(shared))
    column, row = place[column], np.repeat(np.arange(len(sets)), sizes)
    row, column = row[column >= 0], column[column >= 0]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(shared), 8192):
        inside = (column >= start) & (column < start + 8192)
        part = np.zeros((len(sets), min(8192, len(shared) - start)), np.float32)
        part[row[inside], column[inside] - start] = 1
        common += part @ part.T
    similar = 100 * common >= percent * (sizes[:, None] + sizes - common)
    across = np.zeros(similar.shape, bool)
    across[:split, split:] = True
    similar = np.triu(similar, 1)
    root = list(range(len(sets)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def join(pairs: np.ndarray) -> Iterator[tuple[int, int]]:
        for i, j in zip(*(x.tolist() for x in np.nonzero(pairs))):
            if (a := top(i)) != (b := top(j)):
                root[a] = b
                yield i, j

    if not split:
        return list(join(similar))
    if sides_linked:
        list(join(similar & ~across))
    return list(join(similar & across))


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's group of near duplicates.

    Columns: the id column, ``n_shingles``, ``component_id`` (the smallest id of
    the group) and ``kept`` (true for that document). Documents are linked when
    the shared part of their shingle sets is at least ``percent`` of the union.
    A text without words is linked with nothing. Rows with a repeated id are
    grouped by their own texts; a null id counts as larger than any other, and a
    group of them alone has none.
    """
    count = hashes_per_collection(percent / 100)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("id", "text"))  # never null, unlike the id
    kind = rows.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in by_size(batches, "text"):
            sizes, sets, keys = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words, hashes)
                sizes.append(len(shingles))
                sets.append(np.int64(np.uint64(xxh3_64_intdigest(shingles.tobytes())).view(np.int64)) if len(shingles) else None)
                keys.append(collection_hashes(shingles, count).view(np.int64) if len(shingles) else None)
            columns = [batch.column("id"), batch.column("row"), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "row", "n_shingles", "node", "hashes"])

    signed = stage(rows.mapInArrow(sign, f"id {kind}, row long, n_shingles long, node long, hashes array<long>"), "signatures")
    nodes = signed.where(F.col("node").isNotNull()).select("node", "hashes").dropDuplicates(["node"])
    pairs = F.flatten(
        F.transform(F.slice("hashes", 1, count), lambda a, i: F.transform(F.slice("hashes", count + 1, count), lambda b, j: F.xxhash64(a, b, i, j)))
    )
    keys = nodes.select("node", F.explode(pairs).alias("key"))
    # Keys are exchanged once. A set has hundreds of keys, so even one that every set had would be a small part of all rows.
    meetings = keys.select("node", F.min("node").over(Window.partitionBy("key")).alias("hub")).where("node != hub")
    # Linking a set's hubs, no more than it has keys, to the least of them leaves about one link for each set of a large group.
    hubs = meetings.groupBy("node").agg(F.collect_set("hub").alias("hubs"))
    groups = connected(hubs.select(F.explode(F.array_append("hubs", F.col("node"))).alias("node"), F.array_min("hubs").alias("hub")))
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    verified = connected(_verified_links(rows, signed, groups, words, percent))

    placed = signed.join(verified, "node", "left").withColumn("group", F.coalesce("root", "node"))
    firsts = placed.where(F.col("group").isNotNull()).groupBy(F.col("group").alias("of")).agg(F.min("id").alias("first"))
    found = placed.join(firsts, F.col("group") == F.col("of"), "left").withColumn("component_id", F.coalesce("first", "id"))
    return found.select(F.col("id").alias(id_column), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _verified_links(rows: DataFrame, signed: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between ``node`` and ``other`` whose full sets are similar enough, connecting all that are.

    A group is dealt into blocks, and every two blocks meet in one task, so that
    no task gets more than two blocks of a group. Links inside a block come from
    the task that has it alone; the others only add what connects two blocks.
    """
    sizes = groups.groupBy(F.col("root").alias("of")).agg(F.count("*").alias("members"))
    members = groups.join(sizes, F.col("root") == F.col("of")).select("node", "root", F.ceil(F.col("members") / BLOCK_SETS).cast("int").alias("blocks"))
    carriers = signed.groupBy("node").agg(F.min("row").alias("carrier"))  # one document for each set
    carriers = carriers.join(members, "node")
    texts = rows.join(carriers, F.col("row") == F.col("carrier")).select("node", "root", "blocks", "text")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in by_size(batches, "text"):
            # A document that occurs several times comes several times; each task passes on its set once.
            batch = batch.filter(pa.array([not (node in seen or seen.add(node)) for node in batch.column("node").to_pylist()], pa.bool_()))
            sets = [shingle_set(text.as_py(), words, hashes).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns("text").columns, pa.array(sets, pa.binary())], ["node", "root", "blocks", "shingles"])

    sets = texts.mapInArrow(expand, "node long, root long, blocks int, shingles binary")
    own, every = F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = sets.select("node", "root", "shingles", own, every)
    met = met.select("node", "root", "shingles", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def verify(group: pa.Table) -> pa.Table:
        group = group.sort_by([("own", "ascending"), ("node", "ascending")])
        node = group["node"].to_numpy()
        group = group.take(np.flatnonzero(np.append(True, node[1:] != node[:-1])))
        node, own = group["node"].to_numpy(), group["own"].to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        split = int(np.searchsorted(own, high)) if low != high else 0
        links = linked([np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()], percent, split, sides_linked=True) if low == high or 0 < split < len(own) else []
        pairs = np.array(links, int).reshape(-1, 2)
        return pa.table({"node": node[pairs[:, 0]], "other": node[pairs[:, 1]]})

    return met.groupBy("root", "low", "high").applyInArrow(verify, "node long, other long")


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates, that of the smallest ``doc_id``; all columns stay.

    Rows are numbered and written first, so that one of several equal rows can be told from the others.
    """
    rows = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id"), F.col("_row").alias("row"))
    groups = near_duplicate_groups(rows.select(key.alias("key"), "text"), words, percent, "key")
    kept = groups.where("kept").select(F.col("key.row").alias("_kept"))
    return rows.join(kept, F.col("_row") == F.col("_kept"), "left_semi").select(docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups all documents that share at least 85 % of their runs of three words."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), 3, 85)
