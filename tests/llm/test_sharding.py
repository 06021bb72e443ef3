import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barwise.llm.sharding import number_rows, shard_documents, shard_of


def test_shares_follow_the_weights_and_growth_moves_rows_only_to_the_new_shard(spark):
    keys = spark.range(40_000)
    rows = keys.select("id", shard_of(F.col("id"), [1, 2, 5]).alias("old"), shard_of(F.col("id"), [1, 2, 5, 1]).alias("new")).collect()
    share = Counter(r.old for r in rows)
    assert abs(share[0] / 5000 - 1) < 0.06 and abs(share[1] / 10_000 - 1) < 0.06 and abs(share[2] / 25_000 - 1) < 0.06
    moved = [r for r in rows if r.old != r.new]
    assert {r.new for r in moved} == {3}
    assert abs(len(moved) / (40_000 / 9) - 1) < 0.1
    with pytest.raises(ValueError):
        shard_of(F.col("id"), [1, 0])


def test_documents_with_odd_rows(spark):
    # Made up for the test: null and repeated ids, null and empty texts, columns with clashing names.
    given = [(i, "text é" * (i % 5), 1, "x") for i in range(300)] + [(None, "a", 1, "x"), (None, None, 1, "x"), (7, "b", 1, "x"), (7, "b", 1, "x")]
    docs = spark.createDataFrame(given, "doc_id long, text string, shard int, slot string")
    rows = shard_documents(docs, [1.0] * 4).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in given
    )
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len({r.shard for r in rows if r.doc_id == 7}) == 1
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    assert shard_documents(docs.limit(0), [1.0]).count() == 0


def test_numbers_have_no_gaps_over_many_ranges(spark):
    rows = spark.range(1000).withColumn("part", F.col("id") % 3)
    numbered = number_rows(rows, "part", ["id"], "n", per_range=50).collect()
    assert {p: sorted(r.n for r in numbered if r.part == p) for p in range(3)} == {0: list(range(334)), 1: list(range(333)), 2: list(range(333))}
