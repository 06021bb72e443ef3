"""Phrases whose words occur together far more often than apart, by relational mining of frequent sequences.

An occurrence relation holds where in a text each phrase of k words starts. It is
kept on disk, sorted by place, in blocks of texts, with each block's different
phrases and their counts beside it. One length follows from the one before:

* merge-join: two phrases that start at neighbouring places of one piece of text
  make one that is a word longer;
* group and count: the blocks' counts add up to those of the whole table;
* semi-join: only occurrences of frequent phrases are written and extended further.

Most phrases are rare, and none of those is ever written out. Blocks first exchange
four bytes of each phrase's hash with its count, once a block and not for each
occurrence, and learn which hashes reach the least count. What passes is counted
exactly, so phrases that share a hash do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from barwise.llm.batches import by_size
from barwise.llm.periodic_runs import Numbers
from barwise.llm.repeated_windows import as_lists, bucket_count, in_buckets
from barwise.sources.tables import read_table
from barwise.sources.workspace import stage

LEAST_COUNT = 100
LONGEST = 5  # words
BLOCK_BYTES = 1 << 24  # of texts, at most, unless one is longer
TOP = 2000
BREAK = b"\xff"  # between pieces; no UTF-8 text has this byte
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t.,;:!?\n\v\f\r", bytes(range(97, 123)) + b" " + 10 * BREAK)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

RELATION = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("at", pa.binary()), ("which", pa.binary()), ("phrases", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])
SCHEMA = "block long, lang string, at binary, which binary, phrases array<string>, counts array<long>"


def _block(number: int, lang: str, at: np.ndarray, which: np.ndarray, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    """One row of the relation: sorted places as steps from one to the next, and the number of the phrase at each."""
    packed = [zstandard.compress(x.astype(np.int32).tobytes(), 1) for x in (np.diff(at, prepend=0), which)]
    one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
    return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([lang]), *(pa.array([x], pa.binary()) for x in packed), one(phrases), one(pa.array(counts, pa.int64()))], schema=RELATION)


def word_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The occurrence relation of single words, from ``lang`` and ``raw`` texts."""
    number = TaskContext.get().partitionId() << 32
    for batch in by_size(batches, "raw", BLOCK_BYTES):
        for lang in pc.unique(batch.column("lang")).to_pylist():
            texts = batch.column("raw").filter(pc.equal(batch.column("lang"), lang))
            words = [(text.as_py().translate(_PLAIN) + BREAK).replace(BREAK, b" \xff ").split() for text in texts]
            numbers = Numbers({BREAK: 0})
            codes = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, sum(map(len, words)))
            at = np.flatnonzero(codes)
            yield _block(number, lang, at, codes[at] - 1, pa.array(list(numbers)[1:], pa.binary()).cast(pa.string()), np.bincount(codes)[1:])
            number += 1


class Candidates:
    """A block's occurrences of phrases one word longer than its relation's, or of the same ones for single words."""

    def __init__(self, row: dict[str, pa.Scalar], words: int):
        self.at, self.which = (np.frombuffer(zstandard.decompress(row[name].as_py()), np.int32).astype(np.int64) for name in ("at", "which"))
        self.at, self.phrases, lang = np.cumsum(self.at), row["phrases"].values, row["lang"].as_py().encode()
        self.hashes = np.fromiter((xxh3_64_intdigest(phrase.as_py().encode()) for phrase in self.phrases), np.uint64, len(self.phrases))
        self.parts = None
        if words > 1:
            next_to = np.flatnonzero(self.at[1:] == self.at[:-1] + 1)
            pairs, made = np.unique(self.which[next_to] * len(self.phrases) + self.which[next_to + 1], return_inverse=True)
            self.parts = first, second = np.divmod(pairs, max(len(self.phrases), 1))
            self.at, self.which, self.hashes = self.at[next_to], made, self.hashes[first] * _MIX[0] + self.hashes[second]
        self.hashes = (self.hashes ^ (self.hashes >> np.uint64(32)) ^ np.uint64(xxh3_64_intdigest(lang))) * _MIX[1]
        self.hashes ^= self.hashes >> np.uint64(32)
        self.counts, self.order = np.bincount(self.which, minlength=len(self.hashes)), np.argsort(self.hashes, kind="stable")

    def named(self, chosen: np.ndarray) -> pa.Array:
        """The words of the chosen phrases."""
        if self.parts is None:
            return self.phrases.take(pa.array(chosen))
        first, second = (self.phrases.take(pa.array(x[chosen])) for x in self.parts)
        return pc.binary_join_element_wise(first, pc.replace_substring_regex(second, r"(?s)^.* ", ""), " ")


def frequent_occurrences(relation: DataFrame, words: int, least: int, buckets: int) -> DataFrame:
    """The occurrence relation of phrases of ``words`` words that may occur ``least`` times, from that of shorter ones."""
    enough = np.min_scalar_type(least)  # a block's count matters up to the least one

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = Candidates({name: batch.column(name)[i] for name in batch.schema.names}, words)
                hashes, counts = found.hashes[found.order], np.minimum(found.counts[found.order], least).astype(enough)
                bucket, cuts = in_buckets(hashes, buckets)
                columns = [pa.array(bucket, pa.int64()), pa.array([batch.column("block")[i].as_py()] * len(bucket), pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, as_lists(hashes.astype(np.uint32), cuts), as_lists(counts, cuts)], ["bucket", "block", "prints", "counts"])

    def reached(group: pa.Table) -> pa.Table:
        each, counts = ([np.frombuffer(x, kind) for x in group[name].to_pylist()] for name, kind in (("prints", np.uint32), ("counts", enough)))
        values, place = np.unique(np.concatenate(each), return_inverse=True)
        frequent = (np.bincount(place, np.concatenate(counts)) >= least)[place]
        parts = np.split(frequent, np.cumsum([len(x) for x in each])[:-1])
        marks = [np.packbits(x).tobytes() if x.any() else None for x in parts]
        found = pa.table({"bucket": group["bucket"], "block": group["block"], "marks": pa.array(marks, pa.binary())})
        return found.filter(pc.is_valid(found["marks"]))

    def keep(blocks: pa.Table, marks: pa.Table) -> pa.Table:
        if not blocks.num_rows or not marks.num_rows:
            return RELATION.empty_table()
        row = {name: blocks[name][0] for name in RELATION.names}
        found = Candidates(row, words)
        bucket, cuts = in_buckets(found.hashes[found.order], buckets)
        wanted, marked = np.zeros(len(found.hashes), bool), dict(zip(marks["bucket"].to_pylist(), marks["marks"].to_pylist()))
        for of, a, b in zip(bucket, cuts, cuts[1:]):
            if of in marked:
                wanted[found.order[a:b]] = np.unpackbits(np.frombuffer(marked[of], np.uint8), count=b - a).astype(bool)
        chosen, there = np.flatnonzero(wanted), wanted[found.which]
        which = (np.cumsum(wanted) - 1)[found.which[there]]
        return pa.Table.from_batches([_block(row["block"].as_py(), row["lang"].as_py(), found.at[there], which, found.named(chosen), found.counts[chosen])])

    marks = relation.mapInArrow(prints, "bucket long, block long, prints binary, counts binary").groupBy("bucket")
    marks = marks.applyInArrow(reached, "bucket long, block long, marks binary").groupBy("block")
    return stage(relation.groupBy("block").cogroup(marks).applyInArrow(keep, SCHEMA), "occurrences")


def phrase_counts(relation: DataFrame, buckets: int) -> DataFrame:
    """How often each phrase of an occurrence relation occurs in all blocks: ``lang``, ``phrase`` and ``f``.

    A block sends its phrases in lists, one for each bucket, rather than in a row each.
    """

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, phrases, counts in zip(*(batch.column(name) for name in ("lang", "phrases", "counts"))):
                hashes = np.fromiter((xxh3_64_intdigest(phrase.as_py().encode()) for phrase in phrases.values), np.uint64, len(phrases))
                order = np.argsort(hashes)
                bucket, cuts = in_buckets(hashes[order], buckets)
                lists = [pa.ListArray.from_arrays(pa.array(cuts if len(bucket) else [0], pa.int32()), x.values.take(pa.array(order))) for x in (phrases, counts)]
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(bucket), pa.string()), pa.array(bucket, pa.int64()), *lists], ["lang", "bucket", "phrases", "counts"])

    def added(group: pa.Table) -> pa.Table:
        each = pa.table({"phrase": pc.list_flatten(group["phrases"]), "f": pc.list_flatten(group["counts"])})
        sums = each.group_by("phrase").aggregate([("f", "sum")])
        return pa.table({"lang": pa.array([group["lang"][0].as_py()] * len(sums), pa.string()), "phrase": sums["phrase"], "f": sums["f_sum"]})

    lists = relation.select("lang", "phrases", "counts").mapInArrow(dealt, "lang string, bucket long, phrases array<string>, counts array<long>")
    return lists.groupBy("lang", "bucket").applyInArrow(added, "lang string, phrase string, f long")


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times (``lang``, ``words``, ``phrase``, ``f``), and all words' number by ``lang``."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("raw"))
    buckets = bucket_count(texts.agg(F.sum(F.octet_length("raw"))).first()[0] or 0)
    relation, found = stage(texts.mapInArrow(word_occurrences, SCHEMA), "occurrences"), []
    totals = relation.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    for words in range(1, longest + 1):
        relation = frequent_occurrences(relation, words, least, buckets)
        counts = phrase_counts(relation, buckets).where(F.col("f") >= least)
        found.append(stage(counts.select("lang", F.lit(words).alias("words"), "phrase", "f"), "frequent-phrases"))
    return reduce(DataFrame.unionByName, found), totals


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP, percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than by chance.

    Columns: ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its occurrences),
    ``l`` and ``r`` (those of its two parts), ``n`` (all words of the language) and
    ``score``, 1000 * a * n / (l * r) rounded down. Of all ways to cut a phrase in
    two, the one with the lowest score counts, and of equal ones the first.

    Phrases have two to ``longest`` words, occur ``least`` times or more and don't
    cross punctuation or line ends. Only A-Z are lower-cased. A phrase inside a
    longer one is left out if ``percent`` of its occurrences belong to that one.
    Texts without a language count as ``und``; null texts are empty; repeated rows
    count as often as they occur.
    """
    phrases, totals = frequent_phrases(docs, least, longest)
    several = phrases.where("words > 1").withColumnRenamed("f", "a")
    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),"
        " start -> array_join(slice(split(phrase, ' '), start, size), ' '))))"
    )
    longer = several.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = several.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a")))

    cuts = free.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    part = lambda side, count: phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = lambda name: f"cast({name} as decimal(19, 0))"
    score = F.expr(f"(1000BD * {exact('a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    scored = scored.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2,000 collocations of each language in all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
