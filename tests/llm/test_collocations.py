import random
import re
from collections import Counter, defaultdict

from barwise.llm.collocations import collocations, document_collocations


def brute_force(rows, least, top, longest=5):
    """Counts every run of words, then applies the rules one by one."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        text, lang = re.sub("[A-Z]", lambda x: x[0].lower(), text or ""), "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        n, ranked = totals[lang], []
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = defaultdict(int)
        for p, a in known.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i : i + size]] = max(covered[p[i : i + size]], a)
        for p, a in known.items():
            if covered[p] < a:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, p.decode(), -a, l, r, n, -score))
    return sorted(found)


def test_phrases_equal_brute_force(spark):
    # Made up for the test.
    drawn = random.Random(2)
    phrases = ["New York City", "à la carte", "ab ab", "\U0001f600 ￮", "of the"]
    rows = []
    for i in range(400):
        words = [drawn.choice(phrases) if drawn.random() < 0.3 else drawn.choice("abcdefghÀ") for _ in range(drawn.randint(0, 40))]
        rows.append((drawn.choice(["en", "fr", None, "und"]), "".join(w + drawn.choice([" ", " ", "  ", "\t", ", ", ".", "\x0b", "\n"]) for w in words)))
    rows += [("de", None), ("de", ""), ("en", rows[0][1]), ("it", "x y " * 60), ("", "a b. " * 30)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, block int, phrase string")
    for least, top in ((5, 1000), (12, 7)):
        assert sorted(tuple(r) for r in collocations(docs, least, top=top).collect()) == brute_force(rows, least, top)


def test_empty_table_and_scores_beyond_64_bits(spark):
    docs = spark.createDataFrame([("en", "x y")], "lang string, text string")
    assert collocations(docs.limit(0)).count() == 0 and collocations(docs).count() == 0
    big = spark.sql("select (1000BD * cast(9000000000000000 as decimal(19,0)) * cast(9000000000000001 as decimal(19,0))) div (cast(9000000000000000 as decimal(19,0)) * cast(8999999999999 as decimal(19,0))) x")
    assert big.first().x == 1000 * 9000000000000001 // 8999999999999


def test_query_over_stored_documents(spark, small_dir):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in document_collocations(spark, small_dir).collect()) == brute_force(rows, 100, 2000)
