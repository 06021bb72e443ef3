import hashlib
import random

from barwise.llm import repeated_windows


def brute_force(rows, length):
    """``n_words``, ``n_removed`` and what is left of each text, for rows in order of age."""
    seen, found = set(), []
    for _, text in rows:
        words = (text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        found.append((len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return found


def made_up_texts(count, seed=8):
    drawn = random.Random(seed)
    word = lambda: drawn.choice("abcdefé") + drawn.choice("xyz")
    passages = [[word() for _ in range(drawn.randint(4, 40))] for _ in range(10)]
    texts = []
    for _ in range(count):
        text = [word() for _ in range(drawn.randint(0, 20))]
        for _ in range(drawn.randint(0, 3)):
            text += drawn.choice(passages)[drawn.randint(0, 3) :] + [word() for _ in range(drawn.randint(0, 9))]
        texts.append(drawn.choice([" ", "  ", "\t\n"]).join(text))
    return texts + ["a b " * 60, "a " * 100, "", None, " ", texts[0], texts[1]]


def test_rest_equals_brute_force_however_texts_are_dealt(spark, monkeypatch):
    rows = list(enumerate(made_up_texts(300)))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in random.Random(0).sample(rows, len(rows))], "doc_id long, text string, part int, kept string")
    for group_bytes, bucket_hashes in ((1 << 23, 1 << 21), (1500, 200)):
        monkeypatch.setattr(repeated_windows, "GROUP_BYTES", group_bytes)
        monkeypatch.setattr(repeated_windows, "BUCKET_HASHES", bucket_hashes)
        left = sorted(repeated_windows.remove_repeated_windows(docs, 6).collect(), key=lambda r: r.doc_id)
        assert [tuple(r)[1:] for r in left] == brute_force(rows, 6)


def test_odd_rows(spark):
    # Made up for the test.
    text = " ".join(map(str, range(30)))
    rows = [("b", text), ("a", text + " end"), (None, "so " + text), ("a", text + " end"), ("c", None)]
    docs = spark.createDataFrame(rows, "name string, body string")
    left = repeated_windows.remove_repeated_windows(docs, 10, "name", "body").collect()
    assert sorted((r.name or "", r.n_removed, r.kept) for r in left) == [("", 30, "so"), ("a", 0, text + " end"), ("a", 31, ""), ("b", 30, ""), ("c", 0, "")]
    assert repeated_windows.remove_repeated_windows(docs.limit(0), 10, "name", "body").count() == 0


def test_query_over_stored_documents(spark, small_dir):
    rows = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    left = sorted(repeated_windows.document_first_copies(spark, small_dir).collect(), key=lambda r: r.doc_id)
    expected = [(i, n, removed, hashlib.sha256(kept.encode()).hexdigest()) for (i, _), (n, removed, kept) in zip(rows, brute_force(rows, 20))]
    assert [tuple(r) for r in left] == expected and sum(r.n_removed for r in left) > 0
