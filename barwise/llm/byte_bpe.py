"""Byte-level BPE: texts to token ids by a table of merge ranks, and ids back to bytes.

Pre-tokens start as single bytes in a linked list. Every neighbouring pair that
the vocabulary knows waits in the bucket of its merge rank, and a bitmap of
three levels over the ranks tells the lowest filled bucket in three find-first-set
steps. Merging a pair changes its two neighbours; their old entries stay behind
and are skipped when they come up. The cost per byte does not depend on the
length of the pre-token, so a text without any word break is no special case.

All pre-tokens that a worker meets for the first time share one linked list, in
which no pair crosses from one to the next. A bucket then holds positions from
many of them, and its merges are one array operation. That is exact as long as
the merges of a bucket don't touch each other and don't bring up a lower rank;
the few pre-tokens where that happens are merged one pair at a time instead.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from heapq import heappop, heappush
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.batches import by_size
from barwise.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000  # pre-tokens that a worker keeps, about 100 MB


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and their merge ranks, from lines of base64 and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}


class RankQueue:
    """Places in buckets by merge rank, with a bitmap of three levels over the filled buckets."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list] = {}
        self.words = [0] * ((ranks >> 6) + 1)
        self.groups = [0] * ((ranks >> 12) + 1)
        self.top = 0  # zero when the queue is empty

    def push(self, rank: int, place) -> None:
        """Adds a position (kept as a heap, leftmost first) or an array of positions."""
        if bucket := self.buckets.get(rank):
            heappush(bucket, place) if isinstance(place, int) else bucket.append(place)
            return
        self.buckets[rank] = [place]
        word, group = rank >> 6, rank >> 12
        self.words[word] |= 1 << (rank & 63)
        self.groups[group] |= 1 << (word & 63)
        self.top |= 1 << group

    def lowest(self) -> int:
        """The lowest rank with a filled bucket."""
        group = (self.top & -self.top).bit_length() - 1
        bits = self.groups[group]
        word = (group << 6) + (bits & -bits).bit_length() - 1
        bits = self.words[word]
        return (word << 6) + (bits & -bits).bit_length() - 1

    def settle(self, rank: int) -> None:
        """Clears the bits of a bucket that has run empty."""
        if self.buckets[rank]:
            return
        del self.buckets[rank]
        word, group = rank >> 6, rank >> 12
        self.words[word] &= ~(1 << (rank & 63))
        if not self.words[word]:
            self.groups[group] &= ~(1 << (word & 63))
            if not self.groups[group]:
                self.top &= ~(1 << group)

    def take(self, rank: int) -> list:
        """All that a bucket holds."""
        places, self.buckets[rank] = self.buckets[rank], []
        self.settle(rank)
        return places


class ByteBpe:
    """Encodes and decodes with one vocabulary, and remembers the ids of the pre-tokens it has seen."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)])
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.forget()

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of tokens that make a third, as one sorted number each, and the rank of the third."""
        keys, ranks = array("q"), array("q")
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left * (self.size + 1) + right)
                    ranks.append(rank)
        order = np.argsort(keys)
        return np.array(keys)[order], np.array(ranks)[order]

    def forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)  # of pre-tokens, in order of appearance
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def merge(self, piece: bytes) -> list[int]:
        """The token ids of one pre-token, merging one pair at a time."""
        ranks, known, n = self.ranks, self.ranks.get, len(piece)
        if (whole := known(piece)) is not None:
            return [whole]
        queue = RankQueue(self.size)
        end = list(range(1, n + 1))  # a token is named by its first byte; the next one starts at its end
        before = list(range(-1, n - 1))
        waits = [-1] * n  # rank of the pair that starts here
        for i in range(n - 1):
            if (rank := known(piece[i : i + 2])) is not None:
                waits[i] = rank
                queue.push(rank, i)
        while queue.top:
            rank = queue.lowest()
            i = heappop(queue.buckets[rank])
            queue.settle(rank)
            if waits[i] != rank:
                continue
            j = end[i]
            end[i] = k = end[j]
            waits[i] = waits[j] = -1
            if k < n:
                before[k] = i
            for h, stop in ((i, end[k] if k < n else 0), (before[i], k)):
                if h >= 0 and stop:
                    rank = known(piece[h:stop], -1)
                    waits[h] = rank
                    if rank >= 0:
                        queue.push(rank, h)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def _rank_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, (known, ranks) = left * (self.size + 1) + right, self.pairs
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[at] == keys, ranks[at], -1)

    def merge_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of many pre-tokens, end to end, and how many each has."""
        lengths = np.array([len(piece) for piece in pieces])
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
        n = len(owner)
        token = np.append(self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], self.size)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        last = np.cumsum(lengths) - 1
        after[last] = after[n] = before[last - lengths + 1] = n  # the place n stands for "none"
        waits = self._rank_of_pairs(token, token[after])
        alone = np.zeros(len(pieces), bool)  # to be merged one pair at a time
        queue = RankQueue(self.size)

        def push(places: np.ndarray, ranks: np.ndarray) -> None:
            order = np.argsort(ranks, kind="stable")
            ranks, places = ranks[order], places[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, start, stop in zip(ranks[np.append(0, cuts)].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(ranks)]):
                queue.push(rank, places[start:stop])

        if (known := np.flatnonzero(waits >= 0)).size:
            push(known, waits[known])
        while queue.top:
            rank = queue.lowest()
            places = queue.take(rank)
            at = places[0] if len(places) == 1 else np.unique(np.concatenate(places))
            at = at[waits[at] == rank]
            touching = waits[after[at]] == rank
            if touching.any():
                alone[owner[at[touching]]] = True
            at = at[~alone[owner[at]]]
            if not at.size:
                continue
            right = after[at]
            beyond = after[right]
            token[at], token[right] = rank, -1
            after[at], before[beyond] = beyond, at
            waits[right] = -1
            changed = np.concatenate((at, before[at]))
            ranks = self._rank_of_pairs(token[changed], token[after[changed]])
            waits[changed] = ranks
            new = ranks >= 0
            if new.any():
                changed, ranks = changed[new], ranks[new]
                alone[owner[changed[ranks < rank]]] = True
                push(changed, ranks)
        kept = token[:n] >= 0
        counts = np.bincount(owner[kept], minlength=len(pieces))
        ids = token[:n][kept]
        if alone.any():
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in np.flatnonzero(alone):
                parts[i] = np.array(self.merge(pieces[i]))
                counts[i] = len(parts[i])
            ids = np.concatenate(parts)
        return ids.astype(np.uint32), counts

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        if len(self.numbers) > REMEMBERED or len(self.ids) > 8 * REMEMBERED:
            self.forget()
        number, seen = self.numbers.__getitem__, len(self.numbers)
        texts = [np.fromiter(map(number, self.split(text)), np.int32) for text in texts]
        if new := [piece.encode("utf-8", "replace") for piece in islice(self.numbers, seen, None)]:
            ids, counts = self.merge_all(new)
            self.ids = np.concatenate((self.ids, ids))
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(counts)))
        return [self._ids_of(pieces).astype("<u4").tobytes() for pieces in texts]

    def _ids_of(self, pieces: np.ndarray) -> np.ndarray:
        starts = self.starts[pieces]
        counts = self.starts[pieces + 1] - starts
        ends = np.cumsum(counts)
        return self.ids[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_loaded: dict[int, ByteBpe] = {}


def _coder(rank_file: bytes) -> ByteBpe:
    """This worker's coder for a rank file; the last one is kept between tasks."""
    key = hash(rank_file)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = ByteBpe(parse_ranks(rank_file))
    return _loaded[key]


def rank_file_of(spark: SparkSession, path: str):
    """The rank file, a fixed vocabulary of about a megabyte, for all executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text: the id column, and ``ids`` (binary, little-endian unsigned 32-bit).

    A null or empty text has no ids. Other columns are left out; repeated rows
    give repeated results.
    """
    ranks = rank_file_of(docs.sparkSession, rank_path)
    rows = docs.select(F.col(id_column).alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks.value)
        for batch in by_size(batches, "text"):
            ids = coder.encode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["key", "ids"])

    key = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {key}, ids binary").withColumnRenamed("key", id_column)


def decode_ids(encoded: DataFrame, rank_path: str, id_column: str = "doc_id") -> DataFrame:
    """The bytes that packed ids stand for: the id column, ``ids`` and ``decoded`` (binary; null ids give null)."""
    ranks = rank_file_of(encoded.sparkSession, rank_path)
    rows = encoded.select(F.col(id_column).alias("key"), "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks.value)
        for batch in by_size(batches, "ids"):
            texts = [None if (x := ids.as_py()) is None else coder.decode(x) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["key", "ids", "decoded"])

    key = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(decode, f"key {key}, ids binary, decoded binary").withColumnRenamed("key", id_column)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document and decodes it again: its token count and digests of the ids and the decoded bytes."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
