import os
import random

import regex

from barwise.llm.byte_bpe import SPLIT_PATTERN, parse_ranks
from barwise.llm.token_counts import MatchCounter, count_tokens


def greedy(word, vocabulary):
    count = 0
    while word:
        n = max(n for n in range(1, len(word) + 1) if n == 1 or word[:n] in vocabulary)
        word, count = word[n:], count + 1
    return count


def test_counts_equal_greedy_matching():
    drawn = random.Random(1)
    for _ in range(60):
        vocabulary = {bytes(drawn.choices(b"abc", k=drawn.randint(2, 7))) for _ in range(12)}
        counter = MatchCounter(vocabulary)
        for _ in range(60):
            word = bytes(drawn.choices(b"abcd", k=drawn.randint(0, 25)))
            assert counter[word] == greedy(word, vocabulary)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, "", 1), (None, "a b", 1), (2, "a" * 100_000, 1)], "doc_id long, text string, n_words int")
    found = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).collect()
    assert sorted(r.n_words for r in found) == [0, 0, 1, 2]


def test_white_space_is_counted_with_the_words_it_precedes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        vocabulary = parse_ranks(file.read())
    texts = ["the cat  sat\n\n on unbelievable mats", " ", "été à 12 345 €"]
    found = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: sum(greedy(p.encode(), vocabulary) for p in regex.findall(SPLIT_PATTERN, t)) for i, t in enumerate(texts)}
