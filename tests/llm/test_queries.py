"""Each query over the stored documents or embeddings against a plain version of what it returns."""

import base64
import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

from barwise.llm import byte_bpe, forest_search, near_duplicates, norm_search, quality, repeated_passages, sharding, token_counts, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def vectors(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    name = next(f.name for f in rows.schema if f.dataType.typeName() == "array")
    found = {r.vec_id: r[name] for r in rows.collect()}
    return {i: np.array(v, float) for i, v in found.items() if v is not None and None not in v and np.isfinite(v).all()}


def sha256(raw):
    return hashlib.sha256(raw).hexdigest()


def test_token_ids_are_those_of_the_public_tokenizer(spark, small_dir, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.token_digests(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = known.encode_ordinary(texts[r.doc_id])
        assert tuple(r)[1:4] == (len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(texts[r.doc_id].encode()))


def test_every_document_has_a_token_count(spark, small_dir, texts):
    rows = token_counts.document_token_counts(spark, small_dir).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)


def test_shards_hold_every_document_once(spark, small_dir, texts):
    rows = sharding.document_shards(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        raw = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law) == (len(raw) + 8, zlib.crc32(raw), "key")
        assert 0 <= r.shard < 24 and r.grown_shard in (r.shard, 24)
    for shard, n in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))


def nearest(vectors, queries, score):
    for q in queries:
        ranked = sorted((-score(vectors[q], v), i) for i, v in vectors.items() if i != q)
        yield q, [(i, -s) for s, i in ranked[:20]]


def test_exact_search_equals_brute_force(spark, small_dir, vectors):
    whole = {i: np.floor(64 * v).astype(np.int64) for i, v in vectors.items()}
    expected = {(q, n): x for q, found in nearest(whole, [i for i in whole if i % 20 == 0], lambda a, b: int(a @ b)) for n, x in enumerate(found, 1)}
    rows = norm_search.largest_integer_products(spark, small_dir).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in rows} == expected and len(rows) == len(expected)


def test_approximate_search_finds_nine_in_ten(spark, small_dir, vectors):
    usable = {i: v for i, v in vectors.items() if v.any()}
    expected = {(q, i) for q, found in nearest(usable, [i for i in usable if i % 20 == 0], lambda a, b: float(a @ b)) for i, _ in found}
    rows = forest_search.nearest_embeddings(spark, small_dir).collect()
    assert len(rows) == len(expected) and len({(r.query_id, r.vec_id) for r in rows} & expected) >= 0.9 * len(expected)
    assert all(r.score == pytest.approx(usable[r.query_id] @ usable[r.vec_id], rel=1e-12) for r in rows)


def test_repeated_passages_of_400_bytes_go(spark, small_dir, texts):
    raws = {i: text.encode() for i, text in texts.items()}
    seen = Counter(hash(raw[i : i + 400]) for raw in raws.values() for i in range(len(raw) - 399))
    for r in repeated_passages.document_remains(spark, small_dir).collect():
        raw = raws[r.doc_id]
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - 399):
            if seen[hash(raw[i : i + 400])] > 1:
                gone[i : i + 400] = True
        kept = np.frombuffer(raw, np.uint8)[~gone[:-1]].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert tuple(r)[1:] == (len(raw), int(gone.sum()), spans, sha256(kept))


@pytest.mark.parametrize("query, parts, part, threshold", [(toxicity.document_toxicity, 4, 2, 0.3), (quality.document_quality, 3, 1, 0.5)])
def test_scores_flags_and_thresholds(spark, small_dir, texts, query, parts, part, threshold):
    rows = query(spark, small_dir).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == part)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= threshold)


def test_groups_are_those_of_all_pairs(spark, small_dir, texts):
    sets = {}
    for i, text in texts.items():
        words = bytes(c + 32 if 65 <= c <= 90 else c for c in text.encode()).split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    rows = near_duplicates.document_groups(spark, small_dir).collect()
    assert {tuple(r) for r in rows} == {(i, len(sets[i]), root[i], root[i] == i) for i in sets}
