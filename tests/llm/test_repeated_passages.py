import random
from collections import Counter

import numpy as np
import pytest

from barwise.llm.repeated_passages import least_between, merged_spans, remove_repeated_passages, repeated_windows, stretches


def brute_force(texts, length):
    """What is left of each text, and how many runs went."""
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    found = []
    for r in raws:
        gone = np.zeros(len(r) + 1, bool)
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                gone[i : i + length] = True
        found.append((bytes(b for b, g in zip(r, gone) if not g), int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return found


def made_up_texts(count, seed=5):
    drawn = random.Random(seed)
    letters = lambda n: "".join(drawn.choices("abcé ", k=n))
    passages = [letters(drawn.randint(30, 150)) for _ in range(8)]
    texts = []
    for _ in range(count):
        text = letters(drawn.randint(0, 120))
        for _ in range(drawn.randint(0, 3)):
            text += drawn.choice(passages)[drawn.randint(0, 20) :] + letters(drawn.randint(0, 60))
        texts.append(text)
    return texts + ["a" * 300, "ab" * 70, "", None, "x" * 39, texts[3], "b" * 41, "Z" + "q" * 40]


def test_rest_equals_brute_force(spark):
    texts = made_up_texts(150)
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, spans string, row int")
    rows = sorted(remove_repeated_passages(docs, 40).collect(), key=lambda r: r.document.doc_id)
    assert [(bytes(r.kept), len(r.spans)) for r in rows] == brute_force(texts, 40)
    assert rows[0].document.asDict() == {"doc_id": 0, "text": texts[0], "spans": "s", "row": 1}


def test_crowds_around_one_anchor_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("barwise.llm.repeated_passages.CROWD_BYTES", 300)
    texts = made_up_texts(150, seed=6)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(remove_repeated_passages(docs, 40).collect(), key=lambda r: r.document.doc_id)
    assert [(bytes(r.kept), len(r.spans)) for r in rows] == brute_force(texts, 40)


def test_repeated_rows_and_empty_tables(spark):
    drawn = random.Random(1)
    text, other = ("".join(drawn.choices("abcdef", k=90)) for _ in range(2))
    docs = spark.createDataFrame([(1, text), (1, text), (None, other), (1, other[:50]), (2, None)], "doc_id long, text string")
    left = sorted((r.document.doc_id or 0, bytes(r.kept).decode()) for r in remove_repeated_passages(docs, 40).collect())
    assert left == sorted([(1, ""), (1, ""), (0, other[50:]), (1, ""), (2, "")])
    assert remove_repeated_passages(docs.limit(0), 40).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_passages(docs, 20)


def test_stretches_cover_each_window_once_whatever_the_part_size(monkeypatch):
    raw = bytes(random.Random(2).choices(b"abcd", k=3000))
    whole = stretches(raw, 64)
    assert np.array_equal(np.concatenate([np.arange(a, b) for a, b in zip(*whole[2:])]), np.arange(3000 - 63))
    monkeypatch.setattr("barwise.llm.repeated_passages.PART_BYTES", 500)
    anchor = lambda found: np.concatenate([np.full(b - a, p) for _, p, a, b in zip(*found)])
    assert np.array_equal(anchor(stretches(raw, 64)), anchor(whole))


def test_shared_windows_of_lined_up_strings():
    strings, left = [b"xxABCDEFyy", b"ABCDEFyz", b"qABCDE"], np.array([2, 0, 1])
    string, start, stop = repeated_windows(strings, left, 5)
    assert list(zip(string, start, stop)) == [(0, 2, 5), (1, 0, 3), (2, 1, 2)]


def test_range_minima_and_spans():
    drawn = np.random.default_rng(0)
    values = drawn.integers(0, 99, 50)
    start = drawn.integers(0, 50, 200)
    stop = np.minimum(start + drawn.integers(0, 50, 200), 49)
    assert least_between(values, start, stop).tolist() == [values[a : b + 1].min() for a, b in zip(start, stop)]
    found = merged_spans(np.array([7, 0, 2, 5]), np.array([9, 4, 3, 7]))
    assert [x.tolist() for x in found] == [[0, 5], [4, 9]]
