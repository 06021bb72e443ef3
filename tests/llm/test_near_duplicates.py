import random

import pytest

from barwise.llm import near_duplicates
from barwise.llm.components import connected
from barwise.llm.near_duplicates import drop_near_duplicates, hashes_per_collection, linked, near_duplicate_groups


def shingles(text, words):
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute_force(rows, words, percent):
    sets = [shingles(t, words) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return {(rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows))}


@pytest.fixture(scope="module")
def rows():
    # Made up for the test: chains of edited copies, exact copies and texts without words.
    drawn, texts = random.Random(6), []
    for _ in range(40):
        words = ["".join(drawn.choices("abcdefgh", k=4)) for _ in range(drawn.randint(30, 120))]
        for _ in range(drawn.choice([1, 1, 2, 6, 12])):
            texts.append(" ".join(words))
            words = list(words)
            words[drawn.randrange(len(words))] = "".join(drawn.choices("xyz", k=5))
    texts += ["", " \t", None, "one", "ONE", "one two", "one  two", "É x", "é x"] + texts[:10]
    drawn.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr("barwise.llm.near_duplicates.BLOCK_SETS", 5)  # groups of several blocks
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, id int")
    found = near_duplicate_groups(docs, 3, 85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == brute_force(rows, 3, 85)
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_dropping_keeps_columns_and_one_document_of_each_group(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, _, c in brute_force(rows, 5, 80)}


def test_odd_tables(spark):
    odd = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (5, "a b c d"), (5, "other words here now"), (5, None)], "doc_id long, text string")
    found = near_duplicate_groups(odd, 3, 85).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 5, False)] * 2 + [(5, 5, True)] * 3
    assert near_duplicate_groups(odd.limit(0)).count() == 0


def test_near_copies_without_an_id_or_with_a_repeated_one_are_linked(spark):
    # Made up for the test.
    one, two, three = ([f"{letter}{i}" for i in range(100)] for letter in "abc")
    text = lambda words, end="": " ".join([*words, end])
    rows = [(3, text(one)), (None, text(one, "x")), (None, text(one, "x")), (4, text(two)), (5, text(two, "x")), (5, text(three)), (6, text(three, "x"))]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 3), (0, 3), (3, 3), (4, 4), (5, 4), (5, 5), (6, 5)]


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 499), (499, 500)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {500: 499}


def test_number_of_hashes_meets_the_chance_to_miss():
    for threshold in (0.5, 0.8, 0.85):
        m = hashes_per_collection(threshold)
        one = threshold**near_duplicates.MINIMA
        assert 2 * (1 - one) ** m <= 1e-4 < 2 * (1 - one) ** (m - 1)


def test_links_across_a_split_only():
    import numpy as np

    same = np.arange(10, dtype=np.uint64)
    assert linked([same, same, same], 85) == [(0, 1), (0, 2)]
    assert linked([same, same, same], 85, split=2) == [(0, 2), (1, 2)]
    assert linked([same, same, same], 85, split=2, sides_linked=True) == [(0, 2)]


def test_links_of_a_large_group_grow_with_its_members(spark, monkeypatch):
    # Made up for the test: 200 copies of one text, each with changes of its own.
    drawn, counts = random.Random(8), []
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(f"x{drawn.randrange(10**6)}" if drawn.random() < 0.01 else w for w in words) for _ in range(200)]

    def watched(edges):
        counts.append(edges.where(edges[0] != edges[1]).distinct().count())
        return connected(edges)

    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 20)
    monkeypatch.setattr(near_duplicates, "connected", watched)
    groups = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85)
    assert {(r.doc_id, r.component_id) for r in groups.collect()} == {(i, c) for i, _, c in brute_force(list(enumerate(texts)), 3, 85)}
    assert max(counts) < 2 * len(texts)


def test_texts_with_a_shared_opening_are_not_compared(spark, monkeypatch):
    # Made up for the test: all texts begin alike, a seventh of every two is shared.
    drawn, met = random.Random(3), []
    opening = " ".join(f"o{i}" for i in range(42))
    texts = [opening + " " + " ".join(f"w{drawn.randrange(10**6)}" for _ in range(130)) for _ in range(1200)]
    verified = near_duplicates._verified_links

    def watched(rows, signed, groups, *args):
        met.append(groups.count())
        return verified(rows, signed, groups, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", watched)
    groups = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85)
    assert groups.where("kept").count() == len(texts)
    assert met[0] < len(texts) / 20
