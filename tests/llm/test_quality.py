import random

import numpy as np
from pyspark.sql import functions as F

from barwise.llm.labelled import held_out
from barwise.llm.quality import FactorisationMachine, WordBuckets, fit_machine, fit_quality, score_quality, text_features


def test_pairs_equal_the_sum_over_all_pairs():
    drawn = np.random.default_rng(1)
    model = FactorisationMachine(0.3, drawn.normal(size=6), drawn.normal(size=(6, 3)))
    x = drawn.normal(size=6)
    pairs = sum(model.vectors[i] @ model.vectors[j] * x[i] * x[j] for i in range(6) for j in range(i + 1, 6))
    assert np.isclose(model.margin(x[None])[0], 0.3 + model.weights @ x + pairs)


def test_learns_what_only_a_pair_of_features_tells():
    x = np.random.default_rng(2).integers(0, 2, (2000, 3)).astype(np.float32) * 2 - 1
    labels = (x[:, 0] * x[:, 1] > 0).astype(int)
    assert ((fit_machine(x, labels).score(x) > 0.5) == labels).all()


def test_scores_held_out_documents(spark):
    # Made up for the test: good texts are varied, poor ones repeat a word or shout.
    drawn, rows = random.Random(4), []
    for i in range(800):
        words = ["".join(drawn.choices("aeioulnrst", k=drawn.randint(2, 9))) for _ in range(drawn.randint(20, 80))]
        poor = i % 4 == 0
        text = " ".join(words[:3] * 20) if poor and i % 8 else " ".join(w.upper() + "!!" for w in words) if poor else " ".join(words) + "."
        rows.append((i, text, int(not poor)))
    corpus = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    kept_back = held_out(F.col("doc_id"), 3, 1)
    model = fit_quality(corpus, corpus.where(~kept_back))
    scored = score_quality(corpus, model).join(corpus, "doc_id").where(kept_back).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in scored]) > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "a"), (None, "\x00\n" * 9, "b"), (3, "x" * 500_000, None)], "doc_id long, text string, score string")
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in score_quality(docs, model).collect()] == [0.5] * 4
    assert np.isfinite(text_features("", WordBuckets())).all()
    assert score_quality(docs.limit(0), model).count() == 0
