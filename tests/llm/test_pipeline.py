import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


def test_stages_keep_the_columns_and_pack_what_is_left(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    kept = docs
    for name, apply in corpus_pipeline.STAGES[:-1]:
        before, kept = {r.doc_id for r in kept.select("doc_id").collect()}, apply(spark, kept, small_dir).cache()
        after = {r.doc_id for r in kept.select("doc_id").collect()}
        assert after <= before and kept.columns == docs.columns
        if name == "toxicity":
            toxic, gone = {i for i, r in labels.items() if r.toxic}, {i for i in before - after if i in labels}
            assert gone <= toxic and len(gone) > 0.7 * len(toxic)
        if name == "repeated passages":
            assert after == before
    packed = corpus_pipeline.run(spark, small_dir)
    assert {r.doc_id for r in packed.collect()} == after
    assert packed.agg(F.max("length")).first()[0] <= 1024


def test_odd_and_empty_documents(spark, small_dir):
    # Made up for the test.
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (2, "", "en", "s", 0), (3, "é" * 900, "fr", "s", 900), (4, "é" * 900 + " fin", "fr", "s", 904)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for given in (docs, docs.limit(0)):
        for _, apply in corpus_pipeline.STAGES:
            apply(spark, given, small_dir).collect()


def test_passages_of_51_short_words_go_and_those_of_50_stay(spark, small_dir):
    # Made up for the test.
    drawn = random.Random(4)
    words = lambda n: " ".join("".join(drawn.choices("abcdefgé", k=3)) for _ in range(n))
    long, short, halves = words(51), words(50), [words(30), words(30)]
    own = [words(40) for _ in range(9)]
    texts = [f"{own[0]} {long} {own[1]}", f"{own[2]} {long.replace(' ', '  ')}", f"{own[3]} {short} {own[4]}", f"{short} {own[5]}"]
    texts += [f"{own[6]} {' '.join(halves)}", f"{own[7]} {halves[0]}", f"{halves[1]} {own[8]}"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r for r in corpus_pipeline.without_repeated_passages(spark, docs, small_dir).collect()}
    assert [left[i].text for i in range(7)] == [f"{own[0]} {own[1]}", f"{own[2]} ", *texts[2:]]
    assert all(r.n_chars == len(r.text) for r in left.values())


def test_one_of_several_equal_rows_keeps_its_text(spark, small_dir):
    # Made up for the test.
    drawn = random.Random(5)
    one, two, three = (" ".join("".join(drawn.choices("abcdefg", k=5)) for _ in range(120)) for _ in range(3))
    rows = [(1, one), (1, one), (None, two), (None, two), (None, three), (None, three + " end"), (7, three)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, small_dir)
    left = corpus_pipeline.without_repeated_passages(spark, kept, small_dir).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted([(1, one), (0, two), (7, three)])


@pytest.mark.parametrize("labels", [[], [(1, None), (None, 1)], [(99, 1)], [(1, 1), (2, 1)]])
def test_without_labels_of_both_kinds_no_document_is_toxic(spark, tmp_path, labels):
    # Made up for the test.
    docs = spark.createDataFrame([(1, "a b c"), (2, "we will destroy you"), (3, None)], "doc_id long, text string")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.without_toxic(spark, docs, str(tmp_path)).collect()} == {1, 2, 3}


@pytest.mark.parametrize("labels", [[], [(1, None)], [(1, 0), (2, 0)]])
def test_without_labels_of_both_kinds_no_document_is_poor(spark, tmp_path, labels):
    # Made up for the test.
    docs = spark.createDataFrame([(1, "a b c"), (2, "one two"), (3, None)], "doc_id long, text string")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.without_poor(spark, docs, str(tmp_path)).collect()} == {1, 2, 3}
