"""Removal of passages that occur more than once, found by building a Burrows-Wheeler transform column by column.

A passage is any string of ``length`` bytes that also starts somewhere else. The
method sorts the suffixes of many strings at once: each round puts one more
symbol in front of every string's current suffix, moves the suffixes into their
new order by that symbol alone, and derives the common prefixes of neighbours
from those of the round before. Wherever neighbours share ``length`` bytes, a
passage repeats.

Over whole texts there would be as many rounds as the longest has bytes, each
over the full collection. So the texts are cut first: every window of ``length``
bytes has an anchor, the least of its short substrings by hash, and windows with
equal bytes have equal anchors at equal places. Stretches of windows with one
anchor go to one place, lined up at it, and a round then needs no more than the
order of the column before. Only stretches whose anchor occurs twice are looked
at, equal ones once, and the exchanges between the steps hold them in sorted
files that are read in sequence. Where very many different texts surround one
passage, its stretches don't fit into one task; their windows are found by
counting digests.

Passages can also be measured in words. Each word then stands as a code of four
bytes, and a run of words is a string of codes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from barwise.llm.batches import by_size
from barwise.llm.near_duplicates import WordHashes
from barwise.sources.tables import read_table
from barwise.sources.workspace import stage

PASSAGE_BYTES = 400
GRAM = 16  # bytes of an anchor
CODE_BYTES = 4  # of a word
PART_BYTES = 1 << 23  # of a text that is cut at a time
COLLECTION_BYTES = 1 << 22  # of stretches that are sorted together
CROWD_BYTES = 1 << 24  # of stretches around one anchor, beyond which they are not sorted in one task
BLOCK = 16  # windows that are looked up together in a crowd
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_PLACE = np.uint64((1 << 24) - 1)
_WORDS = re.compile(rb"\S+").finditer


def stretches(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor's hash and place, the first window and the one after the last."""
    found = []
    for start in range(0, max(1, len(raw) - length + 1), PART_BYTES):
        part = raw[start : start + PART_BYTES + length - 1]
        if len(part) < length:
            break
        eight = np.empty(len(part) - 7, np.uint64)
        for i in range(min(8, len(eight))):
            eight[i::8] = np.frombuffer(part, "<u8", (len(part) - i) // 8, i)
        gram = (eight[:-8] ^ (eight[:-8] >> np.uint64(29))) * _MIX[0] + eight[8:] * _MIX[1]
        gram = (gram ^ (gram >> np.uint64(32))) * _MIX[0]
        gram ^= gram >> np.uint64(31)
        least, width, wanted = (gram & ~_PLACE) | np.arange(len(gram), dtype=np.uint64), 1, length - GRAM + 1
        while 2 * width <= wanted:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < wanted:
            least = np.minimum(least[: width - wanted], least[wanted - width :])
        place = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        place = place[first]
        found.append((gram[place].view(np.int64), place + start, first + start, np.append(first[1:], len(least)) + start))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 4


def repeated_windows(strings: list[bytes], left: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which windows of ``length`` bytes two strings share: the string, its first such window and the one after the last.

    ``left`` is each string's place that is lined up with that of the others.
    """
    sizes = np.array([len(s) for s in strings])
    first = left.max() - left  # each string's first column
    last = first + sizes - 1
    text = np.zeros((int(last.max()) + 1, len(strings)), np.uint8)
    row = np.repeat(np.arange(len(strings)), sizes)
    text[np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes - first, sizes), row] = np.frombuffer(b"".join(strings), np.uint8)
    repeated = np.zeros((len(text) + 1, len(strings)), bool)
    entering = np.argsort(-last, kind="stable")
    entered = np.searchsorted(-last[entering], -np.arange(len(text)), side="right")
    order, common, before = np.empty(0, np.int64), np.empty(0, np.int16), 0
    for column in range(len(text) - 1, -1, -1):
        # Strings that end here come in with an empty suffix, which shares nothing with the next one.
        new = entering[before : entered[column]]
        before = entered[column]
        order, common = np.concatenate((new, order)), np.concatenate((np.zeros(len(new), np.int16), common))
        going_on = np.flatnonzero(first[order] <= column)
        if not len(going_on):
            order, common = order[:0], common[:0]
            continue
        symbols = text[column, order[going_on]]
        moved = np.argsort(symbols, kind="stable")
        place, symbols = going_on[moved], symbols[moved]
        shared = np.zeros(len(place), np.int16)
        same = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        shared[same] = 1 + least_between(common, place[same - 1] + 1, place[same])
        order, common = order[place], shared
        long = shared >= length
        repeated[column, order[long | np.append(long[1:], False)]] = True
    edges = np.diff(repeated.T.astype(np.int8), axis=1, prepend=0)
    string, start = np.nonzero(edges == 1)
    return string, start - first[string], np.nonzero(edges == -1)[1] - first[string]


def least_between(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The least of ``values[start..stop]``, ends included, for many ranges."""
    level = np.frexp((stop - start + 1).astype(float))[1] - 1
    found, table = np.empty(len(start), values.dtype), values
    for power in range(int(level.max(initial=0)) + 1):
        at = np.flatnonzero(level == power)
        found[at] = np.minimum(table[start[at]], table[stop[at] - (1 << power) + 1])
        if len(table) > 1 << power:
            table = np.minimum(table[: -(1 << power)], table[1 << power :])
    return found


def merged_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans joined."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    first = np.flatnonzero(np.append(True, starts[1:] > reach[:-1])) if len(starts) else np.empty(0, int)
    return starts[first], reach[np.append(first[1:], len(starts)) - 1] if len(starts) else reach


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``row`` and its ``starts`` and ``stops`` of repeated windows, for the rows of ``texts`` (row, raw) that have any."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "raw"):
            found = [_once_or_twice(stretches(raw.as_py(), length)[0]) for raw in batch.column("raw")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.list_(pa.int64()))], ["row", "anchors"])

    all_anchors = stage(texts.mapInArrow(anchors, "row long, anchors array<long>"), "anchors").select("row", F.explode("anchors").alias("anchor"))
    twice = all_anchors.groupBy(F.col("anchor").alias("of")).agg(F.count("*").alias("n")).where("n > 1")
    wanted = all_anchors.join(twice, F.col("anchor") == F.col("of")).groupBy(F.col("row").alias("_row")).agg(F.collect_set("anchor").alias("anchors"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("content", pa.binary()), ("anchor", pa.int64()), ("left", pa.int32()), ("bytes", pa.binary()), ("copy", pa.int32()), ("row", pa.int64()), ("starts", pa.list_(pa.int64()))])
        seen: dict[bytes, int] = {}
        for batch in by_size(batches, "raw", 1 << 21):
            found = []
            for row, raw, kept in zip(*(batch.column(name) for name in ("row", "raw", "anchors")), strict=True):
                row, raw = row.as_py(), raw.as_py()
                hashes, places, firsts, stops = stretches(raw, length)
                at, own = np.flatnonzero(np.isin(hashes, kept.values.to_numpy())), {}
                for anchor, place, first, stop in zip(*(x[at].tolist() for x in (hashes, places, firsts, stops)), strict=True):
                    piece = raw[first : stop + length - 1]
                    content = xxh3_128_digest((place - first).to_bytes(4, "little") + piece)
                    if content in own:
                        own[content].append(first)
                        continue
                    own[content] = starts = [first]
                    seen[content] = copies = seen.get(content, 0) + 1
                    found.append((content, anchor, place - first, piece if copies == 1 else None, copies, row, starts))
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*found), schema)] if found else [pa.array([], f.type) for f in schema], schema=schema)

    # Of equal stretches, each task passes on the bytes of the first and a mark for the second, which tells that they repeat.
    cuts = texts.join(wanted, F.col("row") == F.col("_row")).select("row", "raw", "anchors")
    cuts = stage(cuts.mapInArrow(cut, "content binary, anchor long, left int, bytes binary, copy int, row long, starts array<long>"), "stretches")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _collections(batches):
            contents, pieces = group["content"].to_pylist(), group["bytes"].to_pylist()
            own = {content: i for i, (content, piece) in enumerate(zip(contents, pieces)) if piece is not None}
            kept, times = list(own.values()), Counter()
            for content, n in zip(contents, group["n"].to_pylist()):
                times[content] += n
            strings = [pieces[i] for i in kept]
            spans: list[list[dict[str, int]]] = [[] for _ in kept]
            for i, start, stop in zip(*(x.tolist() for x in repeated_windows(strings, group["left"].to_numpy()[kept].astype(np.int64), length))):
                spans[i].append({"from": start, "to": stop})
            for i, content in enumerate(own):
                if times[content] > 1:  # as a whole, so all its windows are repeated
                    spans[i] = [{"from": 0, "to": len(strings[i]) - length + 1}]
            found = [(content, x) for content, x in zip(own, spans) if x]
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in found], pa.binary()), pa.array([x for _, x in found], windows)], ["content", "windows"])

    windows = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
    strings = cuts.where("copy <= 2").select("content", "anchor", "left", "bytes", F.size("starts").alias("n"))
    crowds = strings.groupBy("anchor").agg(F.sum(F.octet_length("bytes")).alias("size")).where(F.col("size") > CROWD_BYTES)
    crowds = stage(crowds.select("anchor"), "crowded-anchors")
    ranges = strings.join(crowds, "anchor", "left_anti").select(strings.columns).repartition("anchor").sortWithinPartitions("anchor")
    ranges = ranges.mapInArrow(sort, "content binary, windows array<struct<from: long, to: long>>")
    if not crowds.isEmpty():
        ranges = ranges.unionByName(windows_in_crowds(strings.join(crowds, "anchor", "left_semi"), length))
    ranges = ranges.withColumnRenamed("content", "_content")
    places = cuts.select("content", "row", "starts").join(ranges, F.col("content") == F.col("_content"))
    span = lambda start, x: F.struct((start + x["from"]).alias("start"), (start + x["to"] + length - 1).alias("stop"))
    spans = F.flatten(F.transform("starts", lambda start: F.transform("windows", lambda x: span(start, x))))
    return places.groupBy("row").agg(F.flatten(F.collect_list(spans)).alias("spans"))


def windows_in_crowds(strings: DataFrame, length: int) -> DataFrame:
    """``content`` and its repeated ``windows``, for stretches whose anchor has too many others to sort them in one task.

    Digests are counted instead, first over blocks of neighbouring windows, at
    equal distances from the anchor. If no other block has the bytes that all
    windows of a block share, none of them repeats; if another block is equal,
    all do. What is left, one of each kind of equal blocks, is counted window by
    window.
    """
    pieces = strings.groupBy("content").agg(F.max("left").alias("left"), F.max("bytes").alias("bytes"), F.sum("n").alias("n"))
    pieces = stage(pieces.withColumn("count", F.octet_length("bytes") - length + 1), "crowded-stretches")

    def digest(start: Column, size: Column | int) -> Column:
        return F.unhex(F.md5(F.substring("bytes", start + 1, size)))

    def block(at: Column) -> Column:
        first, stop = F.greatest(at, F.lit(0)), F.least(at + BLOCK, F.col("count"))
        shared = digest(at + BLOCK - 1, length - BLOCK + 1)
        return F.struct(first.alias("from"), stop.alias("to"), shared.alias("shared"), digest(first, stop - first + length - 1).alias("whole"))

    places = F.sequence(-F.pmod(-F.col("left"), F.lit(BLOCK)), F.col("count") - 1, F.lit(BLOCK))
    blocks = stage(pieces.select("content", F.inline(F.transform(places, block))), "window-blocks")
    shared = blocks.groupBy("shared").agg(F.count("*").alias("sharing")).where("sharing > 1")
    equal = blocks.groupBy("whole").agg(F.count("*").alias("times"), F.min("content").alias("one"))
    blocks = stage(blocks.join(shared, "shared").join(equal, "whole").select("content", "from", "to", "times", "one"), "shared-blocks")

    ranges = blocks.where("content = one").groupBy("content").agg(F.collect_list(F.struct("from", "to")).alias("ranges"))
    single = F.flatten(F.transform("ranges", lambda x: F.sequence(x["from"], x["to"] - 1)))
    single = F.transform(single, lambda at: F.struct(at.alias("from"), (at + 1).alias("to"), digest(at, length).alias("window")))
    single = stage(pieces.join(ranges, "content").select("content", F.inline(single)), "single-windows")
    twice = single.groupBy("window").agg(F.count("*").alias("times")).where("times > 1")

    found = pieces.where("n > 1").select("content", F.lit(0).alias("from"), F.col("count").alias("to"))
    found = found.unionByName(blocks.where("times > 1").select("content", "from", "to"))
    found = found.unionByName(single.join(twice, "window").select("content", "from", "to"))
    window = F.struct(F.col("from").cast("long").alias("from"), F.col("to").cast("long").alias("to"))
    return found.groupBy("content").agg(F.collect_list(window).alias("windows"))


def _once_or_twice(anchors: np.ndarray) -> np.ndarray:
    """The different anchors of a text, twice if it has them more often than once."""
    values, counts = np.unique(anchors, return_counts=True)
    return np.repeat(values, np.minimum(counts, 2))


def _collections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``anchor``, in tables of about ``COLLECTION_BYTES`` that never part an anchor's rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in by_size(batches, "bytes", COLLECTION_BYTES):
        anchors = batch.column("anchor").to_numpy()
        before = waiting[-1].column("anchor")[-1].as_py() if waiting else anchors[0]
        cuts = np.flatnonzero(anchors != np.append(before, anchors[:-1]))
        if len(cuts):
            if ready := [x for x in (*waiting, batch.slice(0, cuts[-1])) if x.num_rows]:
                yield pa.Table.from_batches(ready)
            waiting, batch = [], batch.slice(cuts[-1])
        waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of each document's text outside passages that start more than once.

    Columns: ``document`` (all given columns as one struct), ``kept`` (binary,
    the remaining bytes) and ``spans`` (the removed ones: ``start`` and ``stop``
    of maximal runs). Every copy of a passage goes, overlaps included, and
    passages are judged on the given texts. A null text counts as empty. A row
    that occurs twice repeats as a whole if it is long enough.
    """
    if length < 2 * GRAM:
        raise ValueError(f"a passage has at least {2 * GRAM} bytes")
    row = F.xxhash64(id_column, text_column).alias("row")
    texts = docs.select(row, F.col(text_column).cast("binary").alias("raw")).where(F.octet_length("raw") >= length)
    return _without_spans(docs, row, repeated_spans(texts, length), text_column)


def remove_repeated_word_runs(docs: DataFrame, words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of each document's text outside runs of ``words`` words that start more than once.

    Columns and rules are those of ``remove_repeated_passages``, but only whole
    words go, each with the white space after it. ASCII white space separates
    words, and how much of it makes no difference.
    """
    length = CODE_BYTES * words
    if length < 2 * GRAM:
        raise ValueError(f"a run has at least {2 * GRAM // CODE_BYTES} words")
    row = F.xxhash64(id_column, text_column).alias("row")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in by_size(batches, "raw"):
            found = []
            for raw in batch.column("raw"):
                each = raw.as_py().split()
                found.append(np.fromiter(map(hashes.__getitem__, each), np.uint64, len(each)).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.binary())], ["row", "raw"])

    texts = docs.select(row, F.col(text_column).cast("binary").alias("raw")).where(F.octet_length("raw") >= 2 * words - 1)
    codes = stage(texts.mapInArrow(encode, "row long, raw binary").where(F.octet_length("raw") >= length), "word-codes")
    return _without_spans(docs, row, repeated_spans(codes, length), text_column, coded=True)


def _without_spans(docs: DataFrame, row: Column, found: DataFrame, text_column: str, coded: bool = False) -> DataFrame:
    """``document``, ``kept`` and ``spans`` for the spans in ``found``, which count bytes of the text or, if ``coded``, of its words' codes."""
    found = found.withColumnRenamed("row", "_row")
    joined = docs.select(row, F.struct(*docs.columns).alias("document")).join(found, F.col("row") == F.col("_row"), "left").select("document", "spans")
    schema = T.StructType([joined.schema["document"], T.StructField("kept", T.BinaryType()), joined.schema["spans"]])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch.column("document").field(text_column), batch.column("spans"), strict=True):
                raw = (text.as_py() or "").encode("utf-8", "replace")
                values = spans.values or pa.array([], batch.schema.field("spans").type.value_type)
                starts, stops = merged_spans(values.field("start").to_numpy(), values.field("stop").to_numpy())
                if coded and len(starts):
                    words = np.array([*(word.start() for word in _WORDS(raw)), len(raw)])
                    starts, stops = words[-(-starts // CODE_BYTES)], words[stops // CODE_BYTES]
                edges = zip([0, *stops.tolist()], [*starts.tolist(), len(raw)], strict=True)
                kept.append(b"".join(raw[stop:start] for stop, start in edges))
                removed.append([{"start": a, "stop": b} for a, b in zip(starts.tolist(), stops.tolist(), strict=True)])
            columns = [batch.column("document"), pa.array(kept, pa.binary()), pa.array(removed, batch.schema.field("spans").type)]
            yield pa.RecordBatch.from_arrays(columns, ["document", "kept", "spans"])

    return joined.mapInArrow(remove, schema)


def document_remains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that start anywhere else."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("document.text"), F.lit(0))
    return remove_repeated_passages(docs).select(
        "document.doc_id",
        size.cast("long").alias("n_bytes"),
        (size - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
