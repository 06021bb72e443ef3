import random

import pytest
from pyspark.sql import functions as F

from barwise.llm.labelled import held_out, labelled_sample
from barwise.llm.toxicity import GRAMMAR, INSULT, NEGATION, ToxicityModel, WordClasses, clause_weights, fit_toxicity, score_toxicity

# Made up for the test: "grolb" with any ending is the insult to learn.
ENDINGS = ["", "er", "ish", "ed", "ling"]


@pytest.fixture(scope="module")
def corpus(spark):
    drawn = random.Random(3)
    words = ["".join(drawn.choices("aeioulnrst", k=drawn.randint(3, 8))) for _ in range(400)]
    rows = []
    for i in range(600):
        text = drawn.choices(words, k=drawn.randint(5, 60))
        if toxic := i % 5 == 0:
            for _ in range(3):
                text.insert(drawn.randrange(len(text)), "Grolb" + drawn.choice(ENDINGS))
        rows.append((i, " ".join(text) + ".", int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()


def test_modifiers_change_the_weight_of_an_insult():
    classes = WordClasses({"grolb": 4.0})
    weigh = lambda text: clause_weights(text, classes)[0]
    assert weigh("you grolber") > weigh("a grolber") > weigh("not a grolber") > 0
    assert weigh("a grolber") > weigh("X wrote: a nice day") == 0
    assert weigh("not good. a grolber") == weigh("so good. a grolber")
    assert weigh("we will destroy you") > weigh("we will destroy") == 0
    after, factor, hit = GRAMMAR[0, NEGATION]
    assert (factor, hit) == (0.0, False) and GRAMMAR[after, INSULT][1] < 1


def test_learns_inflected_insults_and_scores_held_out_documents(corpus):
    kept_back = held_out(F.col("doc_id"), 4, 2)
    model = fit_toxicity(corpus.select("doc_id", "text"), corpus.where(~kept_back).select("doc_id", "toxic"))
    assert list(model.beginnings) == ["grolb"]
    scored = score_toxicity(corpus, model).join(corpus, "doc_id").where(kept_back).collect()
    assert scored and all((r.score >= 0.3) == bool(r.toxic) for r in scored)


def test_odd_rows(spark, corpus):
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, "", "b"), (3, "x " * 200_000, None)], "doc_id long, text string, score string")
    scored = score_toxicity(docs, ToxicityModel({"grolb": 1.0}, (-2.0, 1.0, 1.0))).collect()
    assert len(scored) == 4 and {round(r.score, 3) for r in scored} == {0.119}
    nothing = spark.createDataFrame([], "doc_id long, toxic int")
    assert fit_toxicity(corpus, nothing) == ToxicityModel()
    assert labelled_sample(docs, spark.createDataFrame([(1, 0), (1, 1), (None, 1), (3, None)], "doc_id long, toxic int"), "toxic", 10).count() == 2


def test_threats_count_in_all_their_forms():
    # Made up for the test.
    classes = WordClasses({})
    for text in ("we are destroying you", "he killed them", "kill yourself", "ich töte dich"):
        assert clause_weights(text, classes)[0] > 0, text
    for text in ("we are painting you", "he skilled them", "the storm destroyed a barn. you saw it"):
        assert clause_weights(text, classes)[0] == 0, text
