import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import norm_search, vectors
from barwise.llm.forest_search import search_forest
from barwise.llm.norm_search import agreeing, largest_integer_products, largest_products


def brute_force(ids, x, query_ids, k):
    found = {}
    for q in query_ids:
        scores = [(-float((x[ids.index(q)] * v).sum()), i) for i, v in zip(ids, x, strict=True) if i != q]
        found[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return found


def as_lists(rows):
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


@pytest.fixture(scope="module")
def table(spark):
    drawn = np.random.default_rng(7)
    x = np.floor(drawn.normal(size=(700, 12)) * 9 * drawn.lognormal(0, 0.8, (700, 1)))
    x[300:420] = x[0]  # one vector many times, for ties
    ids = drawn.permutation(5000)[:700].tolist()
    rows = [(i, v.tolist(), "x") for i, v in zip(ids, x, strict=True)]
    # Made up for the test: vectors that can't be compared.
    rows += [(9001, None, "x"), (9002, [1.0, None] * 6, "x"), (9003, [float("nan")] * 12, "x"), (9004, [float("inf")] * 12, "x"), (9005, [1.0], "x"), (None, [1.0] * 12, "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string"), ids, x


def test_exact_search_equals_brute_force(table, monkeypatch):
    monkeypatch.setattr(norm_search, "BLOCK_ROWS", 100)  # several buckets
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 60)  # and several blocks in each
    df, ids, x = table
    asked = [i for i in ids if i % 5 == 0]
    found = as_lists(largest_products(df, df.where(F.col("vec_id") % 5 == 0), 7).collect())
    assert found == brute_force(ids, x, asked, 7)


def test_coordinates_never_exclude_a_vector_that_reaches_the_cosine():
    drawn = np.random.default_rng(3)
    c = drawn.normal(size=(5000, 4))
    c /= np.linalg.norm(c, axis=1)[:, None]
    for q in c[:50]:
        for cosine in (0.7, 0.9, 0.999):
            kept = agreeing(q, c, cosine)
            assert set(np.flatnonzero(c @ q >= cosine)) <= set(kept)
            assert len(kept) < len(c)


def test_forest_finds_most_neighbours_with_exact_scores(table):
    df, ids, x = table
    asked = [i for i in ids if i % 5 == 0]
    truth = brute_force(ids, x, asked, 10)
    found = as_lists(search_forest(df, df.where(F.col("vec_id") % 5 == 0), 10, share=1.5, leaf_rows=40).collect())
    assert set(found) == set(asked)
    recall = np.mean([len({i for i, _ in found[q]} & {i for i, _ in truth[q]}) / 10 for q in asked])
    assert recall > 0.9
    by_id = dict(zip(ids, x, strict=True))
    assert all(s == (by_id[q] * by_id[i]).sum() for q, pairs in found.items() for i, s in pairs)


def test_empty_and_tiny_tables(spark, table):
    df = table[0]
    for search in (largest_products, search_forest):
        assert search(df.limit(0), df.limit(0)).count() == 0
        two = df.where(F.col("vec_id").isin(table[1][:2]))
        assert search(two, two).count() == 2


def test_rounded_products_of_given_embeddings(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    ids, x = [r.vec_id for r in rows], np.floor(64 * np.array([r.embedding for r in rows], float))
    assert as_lists(largest_integer_products(spark, small_dir).collect()) == brute_force(ids, x, [i for i in ids if i % 20 == 0], 20)
