"""Toxicity by a weighted finite-state pattern grammar.

A first transducer turns words into the classes insult, threat, target, negation
and reported speech. Insults are recognised by their beginning, so that inflected
forms count; which beginnings, and what each weighs, is learned from labelled
documents. Four small transducers then read the classes of a clause: an insult
weighs more once a target is named and less after a negation or inside reported
speech, and a threat counts when its target follows. They are composed into one
table of states. A document's score comes from its matched clauses, never from
words alone, through a logistic curve fitted to the same labels.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm.batches import by_size
from barwise.llm.labelled import held_out, labelled_sample
from barwise.sources.tables import read_table
from barwise.sources.workspace import stage

LABELLED_DOCUMENTS = 30_000  # at most about so many teach the model
LEAST_SURPRISE = 30.0  # chance alone gives one beginning in ten million so uneven a share
LEAST_SHARE = 0.5  # of a beginning's contexts that are in toxic documents
SHORTEST = 4  # letters of a learned beginning
THREAT_WEIGHT = 3.0

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, BREAK = range(7)

#: Function words and verbs of English, German, French and Spanish by class.
WORDS = {
    THREAT: "tue tues tuons tuez mato matas matamos",
    TARGET: "you your yourself yourselves him her themselves he she they them these those du dich ihr euch sie diese tu toi vous ils elles ces tú te usted ellos estos",
    NEGATION: "not never no isn aren don nicht nie kein keine pas jamais aucun nunca jamás ningún",
    REPORT: "said says wrote called quoted claims sagte sagt schrieb nannte dit écrit appelé dijo dice escribió llamó",
}
#: How threatening verbs begin, in all their forms.
THREATS = tuple("kill hurt destroy punish murder töte getöte umbring vernicht schlag tuer détrui frapp matar golpe destru".split())
#: What each transducer does: the class that arms it, and the factor for an insult while it is armed.
MODIFIERS = ((TARGET, 1.25), (NEGATION, 0.5), (REPORT, 0.5))

_TOKENS = re.compile(r"[^\W\d_]+|[.!?;:\n]").findall


def compose() -> dict[tuple[int, int], tuple[int, float, bool]]:
    """The table of the composed grammar.

    A state has one bit for each modifier and one for a threat without a target
    yet. State and class give the next state, the factor for an insult, and
    whether a threat has found its target.
    """
    threat = 1 << len(MODIFIERS)
    table = {}
    for state, symbol in product(range(2 * threat), range(7)):
        factor, after, hit = 1.0, state, False
        for bit, (arms, weight) in enumerate(MODIFIERS):
            if symbol == arms:
                after |= 1 << bit
            if state >> bit & 1:
                factor *= weight
        if symbol == THREAT:
            after |= threat
        elif symbol == TARGET and state & threat:
            after, hit = after & ~threat, True
        elif symbol == BREAK:
            after = 0
        table[state, symbol] = after, factor if symbol == INSULT else 0.0, hit
    return table


GRAMMAR = compose()


class WordClasses(dict):
    """The first transducer: a word's class and weight, remembered for words seen before."""

    def __init__(self, beginnings: dict[str, float]):
        super().__init__()
        self.beginnings = beginnings
        self.longest = max(map(len, beginnings), default=0)
        self.fixed = {word: (kind, 0.0) for kind, words in WORDS.items() for word in words.split()}
        self.fixed |= {mark: (BREAK, 0.0) for mark in ".!?;:\n"}

    def __missing__(self, word: str) -> tuple[int, float] | None:
        found = self.fixed.get(word) or ((THREAT, 0.0) if word.startswith(THREATS) else None)
        for n in range(SHORTEST, min(len(word), self.longest) + 1):
            if weight := self.beginnings.get(word[:n]):
                found = INSULT, weight
        if len(self) < 1_000_000:
            self[word] = found
        return found


@dataclass
class ToxicityModel:
    """Learned beginnings of insults with their weights, and the curve from clause weights to a score."""

    beginnings: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)
    taught: bool = False  # by toxic and by clean documents

    def score(self, clauses: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(clauses @ np.array(self.curve[1:]) + self.curve[0], -30, 30)))


def clause_weights(text: str, classes: WordClasses) -> tuple[float, float]:
    """What a text's matched clauses weigh together, and for each root of its length."""
    words = _TOKENS(text.lower())
    state, total = 0, 0.0
    for found in filter(None, map(classes.__getitem__, words)):
        state, factor, hit = GRAMMAR[state, found[0]]
        total += factor * found[1] + THREAT_WEIGHT * hit
    return math.log1p(total), total / math.sqrt(len(words) + 10)


def _weigh(rows: DataFrame, beginnings: dict[str, float]) -> DataFrame:
    """Adds ``whole`` and ``dense``, the clause weights of ``text``, to the other columns and drops the text."""
    others = [f for f in rows.schema if f.name != "text"]
    schema = T.StructType([*others, T.StructField("whole", T.DoubleType()), T.StructField("dense", T.DoubleType())])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = WordClasses(beginnings)
        for batch in by_size(batches, "text"):
            found = [clause_weights(text.as_py(), classes) for text in batch.column("text")]
            whole, dense = np.array(found, float).reshape(-1, 2).T
            columns = [*batch.drop_columns("text").columns, pa.array(whole), pa.array(dense)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(weigh, schema)


def learn_beginnings(sample: DataFrame) -> dict[str, float]:
    """Word beginnings that stand mostly in toxic documents, with their log-odds.

    Contexts are the different words before it: a word inserted into text has
    many, while one from a passage that copies share has few.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)
    pairs = sample.select("label", F.explode(F.arrays_zip(F.slice(words, 2, 1 << 30).alias("word"), words.alias("before"))).alias("p"))
    pairs = pairs.select("label", "p.word", "p.before").where(F.length("word") >= SHORTEST).distinct()
    toxic, clean = F.sum("label"), F.sum(1 - F.col("label"))
    by_word = stage(pairs.groupBy("word").agg(toxic.alias("toxic"), clean.alias("clean")), "word-contexts")
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(16)))
    parts = by_word.select("toxic", "clean", F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("part"))
    sums = parts.groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    all_toxic, all_clean = by_word.agg(F.sum("toxic"), F.sum("clean")).first()
    if not all_toxic or not all_clean:
        return {}
    share = all_toxic / (all_toxic + all_clean)
    seen = F.col("toxic") + F.col("clean")
    # How far the counts are from the usual share of toxic contexts, as a likelihood ratio.
    surprise = F.col("toxic") * F.log(F.col("toxic") / (share * seen))
    surprise += F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / ((1 - share) * seen))).otherwise(0)
    strong = sums.where((F.col("toxic") > LEAST_SHARE * seen) & (2 * surprise >= LEAST_SURPRISE)).withColumn("surprise", surprise)
    kept: dict[str, float] = {}
    for part, toxic, clean, _ in sorted(map(tuple, strong.collect()), key=lambda row: (-row[3], -len(row[0]), row[0])):
        if not any(part.startswith(other) or other.startswith(part) for other in kept):
            kept[part] = math.log((toxic + 0.5) / (clean + 0.5) * (1 - share) / share)
    return kept


def fit_curve(features: np.ndarray, labels: np.ndarray, rounds: int = 40) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a small penalty."""
    x, weights = np.column_stack((np.ones(len(features)), features)), np.zeros(features.shape[1] + 1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 0.01 * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(x.shape[1]), slope)
        weights += np.clip(step, -3, 3)
    return tuple(weights.tolist())


def fit_toxicity(docs: DataFrame, labels: DataFrame, bound: int = LABELLED_DOCUMENTS) -> ToxicityModel:
    """Learns from ``labels`` (doc_id, toxic) over at most about ``bound`` documents.

    Without any label, every text scores one half.
    """
    sample = labelled_sample(docs, labels, "toxic", bound)
    beginnings = learn_beginnings(sample)
    rows = np.array(_weigh(sample.select("label", "text"), beginnings).collect(), float).reshape(-1, 3)
    if not len(rows):
        return ToxicityModel()
    return ToxicityModel(beginnings, fit_curve(rows[:, 1:], rows[:, 0]), taught=len(np.unique(rows[:, 0])) == 2)


def _scored(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """The columns of ``rows`` with ``score`` in place of ``text``."""
    base, whole, dense = model.curve
    margin = F.lit(base) + F.lit(whole) * F.col("whole") + F.lit(dense) * F.col("dense")
    return _weigh(rows, model.beginnings).withColumn("score", 1 / (1 + F.exp(-margin))).drop("whole", "dense")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1) of every document.

    A null text scores as an empty one. Repeated rows are scored alike; other
    columns are left out.
    """
    rows = docs.select(F.col(id_column).alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return _scored(rows, model).withColumnRenamed("key", id_column)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_column: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with all their columns.

    A model that was not taught by both toxic and clean documents can't tell them apart and rejects none.
    """
    if not model.taught:
        return docs
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return _scored(rows, model).where(F.col("score") < threshold).select("document.*")


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Scores every document; a quarter of the labels, by document id, is held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"), 4, 2)))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id"), 4, 2).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
