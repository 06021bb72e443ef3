"""Stretches of a text that repeat with a period, such as looping generations, found by recursive frequency splitting.

A word of a run occurs again one period away. So a word that occurs only once in
its segment belongs to no run inside it, and splits the segment there. The parts
are shorter, which makes more words single, until nothing splits any more. What
survives is scanned for lags at which the words equal themselves.

The scan takes lags from k to 2k - 1 at a time. Words that stay equal over such a
lag do so for k words or more and therefore cover a whole block of a grid of k/2
words: comparing the digest of each block with those one lag further costs two
comparisons a word, whatever k is. Blocks that match are then extended.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.batches import by_size

SHORTEST = 12  # words of a run, which also has two periods or more
SETTLED = 32  # a segment that loses less than this part of its words in a round is scanned rather than split again
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Numbers(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = len(self)
        return found


def surviving_segments(words: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What is left of the given segments of ``words`` once single words have split them; no run crosses its edges."""
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    before, after = np.full(len(words), -1), np.full(len(words), len(words))
    before[order[1:][same]], after[order[:-1][same]] = order[:-1][same], order[1:][same]
    found = []
    while len(starts):
        sizes = stops - starts
        low, high = np.repeat(starts, sizes), np.repeat(stops, sizes)
        at = low + np.arange(len(low)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        single = (before[at] < low) & (after[at] >= high)
        first = ~single & (np.append(True, single[:-1]) | (at == low))
        last = ~single & (np.append(single[1:], True) | (at == high - 1))
        starts, stops, whole = at[first], at[last] + 1, (high - low)[first]
        long = stops - starts >= SHORTEST
        settled = long & ((whole - stops + starts) * SETTLED < whole)
        found.append((starts[settled], stops[settled]))
        starts, stops = starts[long & ~settled], stops[long & ~settled]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (starts, stops)


def runs_in(words: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and smallest period of all runs inside the given segments, by start, then period."""
    if not len(starts):
        return (np.empty(0, np.int64),) * 3
    longest_first = np.argsort(starts - stops, kind="stable")
    starts, sizes = starts[longest_first], (stops - starts)[longest_first]
    ends = np.cumsum(sizes + 1)  # a symbol of its own follows each segment
    place = np.arange(ends[-1]) - np.repeat(ends - sizes - 1 - starts, sizes + 1)
    digest = words[np.minimum(place, len(words) - 1)].astype(np.uint64)
    digest[ends - 1] = len(words) + words.max() + np.arange(len(ends), dtype=np.uint64) + 1
    digests, found = [_mixed(digest + _MIX[1])], []  # of runs of 1, 2, 4... words; none is 0
    lag = 1
    while 2 * lag <= sizes[0]:
        size = int(ends[np.searchsorted(-sizes, -2 * lag, side="right") - 1])
        power = max(1, lag.bit_length() - 2)
        block = 1 << power
        while len(digests) <= power:
            half, table = 1 << (len(digests) - 1), digests[-1][:size]
            digests.append(_mixed(table[:-half] * _MIX[1] + table[half:]))
        grams = digests[power][: size - block + 1]
        ahead = sliding_window_view(np.concatenate((grams[lag:], np.zeros(2 * lag, np.uint64))), lag)[::block]
        grid = grams[::block]
        at, by = np.nonzero(ahead[: len(grid)] == grid[: len(ahead), None])
        order = np.lexsort((at, by))
        at, by = at[order], by[order] + lag
        first = np.append(True, (np.diff(by) != 0) | (np.diff(at) != 1))[: len(at)]
        start, stop, by = at[first] * block, (at[np.append(first[1:], True)[: len(at)]] + 1) * block, by[first]
        for step in range(power - 1, -1, -1):
            width, table = 1 << step, digests[step]
            left = np.maximum(start - width, 0)
            start = np.where((start >= width) & (table[left] == table[left + by]), left, start)
            right = np.minimum(stop + by, len(table) - 1)
            stop = np.where((stop + by < len(table)) & (table[right - by] == table[right]), stop + width, stop)
        long = (stop - start >= by) & (stop - start + by >= SHORTEST)
        found.append((start[long], (stop + by)[long], by[long]))
        lag *= 2
    start, stop, period = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((period, stop, start))  # a run also matches at multiples of its period
    start, stop, period = start[order], stop[order], period[order]
    first = np.append(True, (np.diff(start) != 0) | (np.diff(stop) != 0))[: len(start)]
    start, length, period = place[start[first]], (stop - start)[first], period[first]
    order = np.lexsort((period, start))
    return start[order], (start + length)[order], period[order]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX[0]
    return x ^ (x >> np.uint64(29))


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All periodic runs of each text, and the text with each run cut down to its first period.

    Columns: the id column, ``runs`` (``start`` and ``length`` in words and
    ``period``, by start, then period) and ``collapsed`` (the words left, joined
    by one space). ASCII white space separates words. A run has at least 12 words
    and two periods, and reaches as far as its period goes on; ``period`` is its
    smallest one. Null and empty texts have no runs and an empty ``collapsed``.
    Each row stands for itself, whether or not its id or text is repeated.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("raw"))
    kind = rows.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "raw"):
            texts = [raw.as_py().split() for raw in batch.column("raw")]
            edges, numbers = np.cumsum([0, *map(len, texts)]), Numbers()
            words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, edges[-1])
            full = np.flatnonzero(np.diff(edges) >= SHORTEST)
            start, stop, period = runs_in(words, *surviving_segments(words, edges[full], edges[full + 1]))
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, start + period, 1)
            np.add.at(dropped, stop, -1)
            kept = np.cumsum(dropped) == 0
            text = np.searchsorted(edges, start, side="right") - 1
            found = pa.StructArray.from_arrays([pa.array(start - edges[text]), pa.array(stop - start), pa.array(period)], fields=list(RUN))
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), found)
            left = [b" ".join(compress(t, kept[a:b].tolist())) for t, a, b in zip(texts, edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), runs, pa.array(left, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    found = rows.mapInArrow(search, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_column)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of what is left of the text.

    Of equally long runs the first counts, and of those the one with the shortest
    period. ``exponent_milli`` is a run's length in thousandths of its period.
    """
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), -run["start"], -run["period"])))
    found = periodic_runs(docs).withColumn("longest", longest)
    start, length, period = -F.col("longest")["col2"], F.col("longest")["length"], -F.col("longest")["col3"]
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
