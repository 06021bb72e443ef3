import random

import numpy as np

from barwise.llm import periodic_runs as runs


def brute_force(words):
    """All runs as (start, length, period), trying every period at every place."""
    found = {}
    for period in range(len(words) // 2, 0, -1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i >= period and j - i + period >= 12:
                found[i, j - i + period] = period  # the smallest comes last
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(count, seed=3):
    """Random words with loops of all kinds, nested ones too."""
    drawn = random.Random(seed)
    texts = []
    for _ in range(count):
        letters = "ab" if drawn.random() < 0.3 else "abcdefghijklmnopqrstuvwxyzé"
        text = []
        for _ in range(drawn.randint(0, 5)):
            piece = drawn.choices(letters, k=drawn.randint(1, 30))
            if drawn.random() < 0.3:
                piece = piece[:4] * drawn.randint(2, 5) + piece[4:]
            times = drawn.choice([1, 1, 2, 3, 7])
            text += (piece * times)[: len(piece) * times - drawn.randint(0, 3)]
        texts.append(" ".join(text))
    return texts


def test_runs_and_rests_equal_brute_force(spark):
    texts = made_up_texts(300) + [None, "", " \t\n", "a " * 500, "a b " * 6, "a b c " * 3, "x  y\tx\ny x y x y x y x y", " ".join(map(str, range(99)))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, raw int")
    rows = {r.doc_id: r for r in runs.periodic_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected = brute_force(words)
        assert [tuple(r) for r in rows[i].runs] == expected, text
        assert rows[i].collapsed == collapsed(words, expected)


def test_long_periods_and_nested_splits():
    drawn = np.random.default_rng(1)
    once, chain = drawn.integers(0, 50, 5000), np.repeat(np.arange(3000), 2)
    chain[2::2], chain[1:-2:2] = chain[2::2] - 1, chain[1:-2:2] + 1  # each cut makes the next word single
    for words in (np.concatenate([once[:900], *[once] * 3, once[:77]]), chain, np.array([0, 1] * 4000)):
        found = runs.runs_in(words, *runs.surviving_segments(words, np.array([0]), np.array([len(words)])))
        whole = runs.runs_in(words, np.array([0]), np.array([len(words)]))
        assert [x.tolist() for x in found] == [x.tolist() for x in whole]
        for start, stop, period in zip(*found):
            assert (words[start : stop - period] == words[start + period : stop]).all()
    assert [x.tolist() for x in found] == [[0], [8000], [2]]


def test_digests_of_odd_rows(spark):
    # Made up for the test.
    rows = [(1, "so " * 14), (1, "so " * 14), (None, "a b c d " * 3 + "e " * 12), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(runs.run_digests(docs).collect(), key=lambda r: r.doc_id or 0)
    assert [tuple(r)[1:6] for r in found] == [(2, 0, 12, 4, 3000), (1, 0, 14, 1, 14000), (1, 0, 14, 1, 14000), (0, None, None, None, None)]
    assert found[3].runs_sha256 == found[3].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert runs.run_digests(docs.limit(0)).count() == 0
