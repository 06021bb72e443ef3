"""Later copies of word windows removed: the first occurrence of every passage stays, whatever follows it goes.

Each window of ``words`` words has a Rabin-Karp hash, a polynomial of its words
taken from running sums, so its cost doesn't depend on the window's length. Spark
counts the hashes; repeated windows are then traced to their first place, and the
words under all later ones merge into maximal intervals.

Texts are dealt into groups of about 8 MB. A group passes on each of its hashes
once, so a window that a third of all texts share costs no more than one entry a
group. Two rounds keep the exchanges small. In the first, four bytes of every hash
are counted inside a bucket that further bits of it choose, and each group learns
which of its windows may repeat. Only those take part in the second, where 128 bits
and the window's place decide which of them comes first.
"""

from __future__ import annotations

from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from barwise.llm.periodic_runs import Numbers
from barwise.sources.tables import read_table

WINDOW_WORDS = 20
GROUP_BYTES = 1 << 23  # of texts that a task holds at a time
BUCKET_HASHES = 1 << 21  # counted together, at most
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_MIX = np.uint64(0xD6E8FEB86659FD93)


class Windows:
    """The words of a group of texts in a fixed order, and the place and first hash of each window."""

    def __init__(self, texts: pa.Table, words: int):
        self.texts, self.words = texts.sort_by([("id", "ascending"), ("row", "ascending")]), words
        self.split = [raw.as_py().split() for raw in self.texts["raw"]]
        self.edges, numbers = np.cumsum([0, *map(len, self.split)]), Numbers()
        each = np.fromiter(map(numbers.__getitem__, chain.from_iterable(self.split)), np.int64, self.edges[-1])
        self.codes = np.fromiter(map(xxh3_64_intdigest, numbers), np.uint64, len(numbers))[each]
        sizes = np.diff(self.edges)
        self.text = np.repeat(np.arange(len(sizes)), np.maximum(sizes - words + 1, 0))
        before = np.cumsum(np.minimum(sizes, words - 1)) - np.minimum(sizes, words - 1)
        self.place = np.arange(len(self.text)) + before[self.text]
        self.hashes = self.hashed(0)

    def hashed(self, which: int) -> np.ndarray:
        """The Rabin-Karp hash of every window, by one of two bases, modulo 2^64."""
        base, back = (np.full(len(self.codes) + 1, x, np.uint64) for x in (BASES[which], pow(BASES[which], -1, 1 << 64)))
        base[:1] = back[:1] = 1
        sums = np.append(np.uint64(0), np.cumsum(self.codes * np.cumprod(base)[:-1]))
        found = (sums[self.place + self.words] - sums[self.place]) * np.cumprod(back)[self.place]
        found = (found ^ (found >> np.uint64(32))) * _MIX
        return found ^ (found >> np.uint64(32))

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different hashes in order, the first window that has each, and how many do."""
        order = np.argsort(self.hashes, kind="stable")
        hashes = self.hashes[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
        return hashes[first], order[first], np.diff(np.append(first, len(hashes)))


def bucket_count(size: int) -> int:
    """Into how many buckets the hashes of all words in ``size`` bytes of text are dealt."""
    return max(size // 6 // BUCKET_HASHES, 255) + 1


def in_buckets(hashes: np.ndarray, buckets: int) -> tuple[list[int], np.ndarray]:
    """Which buckets sorted hashes fall into by their upper half, and where those begin and end."""
    of = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.flatnonzero(np.append(True, of[1:] != of[:-1])[: len(of)])
    return of[cuts].astype(np.int64).tolist(), np.append(cuts, len(of))


def as_lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of the values between each two neighbouring cuts."""
    return pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())


def remove_repeated_windows(docs: DataFrame, words: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text without the words under any window that also starts earlier.

    Columns: the id column, ``n_words``, ``n_removed`` and ``kept`` (the words
    left, joined by one space). Earlier means in a text with a smaller id, or
    nearer to the start of the same one; a null id comes after all others, and rows
    with one id are in a fixed order of their texts. Of equal rows one keeps its
    words. Windows are judged on the given texts. ASCII white space separates
    words; a text shorter than a window, empty or null stays as it is.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("raw"))
    kind = rows.schema["id"].dataType.simpleString()
    size = rows.agg(F.sum(F.octet_length("raw"))).first()[0] or 0
    groups, buckets = size // GROUP_BYTES + 1, bucket_count(size)
    row = F.xxhash64("id", "raw")
    rows = rows.select("id", "raw", row.alias("row"), F.pmod(row, F.lit(groups)).alias("part"))  # one exchange, read three times

    def fingerprints(texts: pa.Table) -> pa.Table:
        hashes = Windows(texts, words).distinct()[0]
        bucket, cuts = in_buckets(hashes, buckets)
        return pa.table({"part": pa.array([texts["part"][0].as_py()] * len(bucket), pa.int64()), "bucket": pa.array(bucket, pa.int64()), "prints": as_lists(hashes.astype(np.uint32), cuts)})

    def counted(prints: pa.Table) -> pa.Table:
        each = [np.frombuffer(x, np.uint32) for x in prints["prints"].to_pylist()]
        values = np.sort(np.concatenate(each))
        values = values[1:][values[1:] == values[:-1]]
        marks = []
        for x in each:
            at = np.minimum(np.searchsorted(values, x), max(len(values) - 1, 0))
            marks.append(np.packbits(values[at] == x).tobytes() if len(values) else b"")
        found = pa.table({"part": prints["part"], "bucket": prints["bucket"], "marks": pa.array(marks, pa.binary())})
        return found.filter(pc.greater(pc.binary_length(found["marks"]), 0))

    def candidates(texts: pa.Table, marks: pa.Table) -> pa.Table:
        named = [("part", pa.int64()), ("bucket", pa.int64()), ("hashes", pa.binary()), ("others", pa.binary()), ("ids", pa.list_(texts.schema.field("id").type)), ("places", pa.binary())]
        if not texts.num_rows or not marks.num_rows:
            return pa.schema(named).empty_table()
        windows = Windows(texts, words)
        hashes, first, _ = windows.distinct()
        bucket, cuts = in_buckets(hashes, buckets)
        wanted, marked = np.zeros(len(hashes), bool), dict(zip(marks["bucket"].to_pylist(), marks["marks"].to_pylist()))
        for of, a, b in zip(bucket, cuts, cuts[1:]):
            if of in marked:
                wanted[a:b] = np.unpackbits(np.frombuffer(marked[of], np.uint8), count=b - a).astype(bool)
        hashes, first = hashes[wanted], first[wanted]
        bucket, cuts = in_buckets(hashes, buckets)
        order = np.lexsort((first, np.repeat(np.arange(len(bucket)), np.diff(cuts))))  # by place, so that ids follow each other
        hashes, first = hashes[order], first[order]
        ids = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), windows.texts["id"].combine_chunks().take(pa.array(windows.text[first])))
        columns = [pa.array([texts["part"][0].as_py()] * len(bucket), pa.int64()), pa.array(bucket, pa.int64())]
        columns += [as_lists(hashes, cuts), as_lists(windows.hashed(1)[first], cuts), ids, as_lists(windows.place[first].astype(np.int32), cuts)]
        return pa.table([x.cast(kind) for x, (_, kind) in zip(columns, named)], schema=pa.schema(named))

    def later(found: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(found[name].to_pylist()), kind)
        hashes, others, place = joined("hashes", np.uint64), joined("others", np.uint64), joined("places", np.int32)
        part = np.repeat(found["part"].to_numpy(), [len(x) // 4 for x in found["places"].to_pylist()])
        age = pc.rank(pc.list_flatten(found["ids"]), sort_keys="ascending", null_placement="at_end", tiebreaker="dense").to_numpy()
        order = np.lexsort((place, part, age, others, hashes))
        repeats = np.append(False, (hashes[order[1:]] == hashes[order[:-1]]) & (others[order[1:]] == others[order[:-1]]))
        order = order[repeats[: len(order)]]
        order = order[np.lexsort((place[order], part[order]))]
        cuts = np.append(np.flatnonzero(np.append(True, np.diff(part[order]) != 0)[: len(order)]), len(order))
        return pa.table({"part": part[order][cuts[:-1]], "places": as_lists(place[order], cuts)})

    def remove(texts: pa.Table, found: pa.Table) -> pa.Table:
        windows = Windows(texts, words) if texts.num_rows else None
        if windows is None:
            return pa.table({"id": texts["id"], "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "kept": pa.array([], pa.string())})
        _, first, times = windows.distinct()
        here = np.ones(len(windows.place), bool)  # all but the first in this group
        here[first] = False
        covered = np.zeros(len(windows.codes) + 1, np.int64)
        for place in (windows.place[here], *(np.frombuffer(x, np.int32) for x in found["places"].to_pylist())):
            np.add.at(covered, place, 1)
            np.add.at(covered, place + words, -1)
        kept, edges = np.cumsum(covered) == 0, windows.edges
        left = [b" ".join(compress(text, kept[a:b].tolist())) for text, a, b in zip(windows.split, edges, edges[1:])]
        removed = np.diff(np.append(0, np.cumsum(~kept))[edges])
        return pa.table({"id": windows.texts["id"], "n_words": np.diff(edges), "n_removed": removed, "kept": pa.array(left, pa.binary()).cast(pa.string())})

    texts = rows.groupBy("part")
    marks = texts.applyInArrow(fingerprints, "part long, bucket long, prints binary").groupBy("bucket")
    marks = marks.applyInArrow(counted, "part long, bucket long, marks binary").groupBy("part")
    found = texts.cogroup(marks).applyInArrow(candidates, f"part long, bucket long, hashes binary, others binary, ids array<{kind}>, places binary")
    found = found.groupBy("bucket").applyInArrow(later, "part long, places binary").groupBy("part")
    return texts.cogroup(found).applyInArrow(remove, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_column)


def document_first_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without windows of 20 words that start earlier."""
    left = remove_repeated_windows(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
