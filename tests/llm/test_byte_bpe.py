import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from barwise.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, RankQueue, decode_ids, encode_texts, parse_ranks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
# Made up for the test: scripts, runs without breaks, controls and odd spacing.
TEXTS = [
    "", " ", "a", "It's   the\n\n end ", "naïve Überprüfung señor 漢字かな交じり文 мир 🙂🙂", "aaaaaaaaaaaaaaaaaaaaa" * 50,
    "ab" * 3000 + "ba" * 777, "x1y2 33,333.00 $$$ --- ===\t\t\r\n\x00\x07", "<|endoftext|> isn't special", "é" * 999, "  　 \xa0x",
]


@pytest.fixture(scope="module")
def ranks():
    with open(RANKS, "rb") as file:
        return parse_ranks(file.read())


def test_queue_finds_the_lowest_rank():
    queue = RankQueue(50_000)
    given = [(49_999, 1), (3, 9), (3, 2), (64, 0), (4096, 5), (0, 7)]
    for entry in given:
        queue.push(*entry)
    found = []
    while queue.top:
        found.append((rank := queue.lowest(), sorted(queue.take(rank))))
    assert found == [(0, [7]), (3, [2, 9]), (64, [0]), (4096, [5]), (49_999, [1])]


def test_ids_equal_those_of_tiktoken(ranks):
    theirs = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ours = ByteBpe(ranks)
    drawn = random.Random(5)
    texts = TEXTS + ["".join(drawn.choices("aaabthers no1.,é漢", k=200)) for _ in range(300)]
    for text, ids in zip(texts, ours.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == theirs.encode_ordinary(text)
        assert ours.decode(ids) == text.encode()
        for piece in ours.split(text):
            assert ours.merge(piece.encode()) == theirs.encode_ordinary(piece)


def test_round_trip_of_rows_with_nulls_repeats_and_extra_columns(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(99, None, "extra"), (1, " ", "extra"), (None, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = decode_ids(encode_texts(docs, RANKS), RANKS).collect()
    assert len(found) == len(rows)
    assert sorted(hashlib.md5(r.decoded).hexdigest() for r in found) == sorted(hashlib.md5((t or "").encode()).hexdigest() for _, t, _ in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(docs, RANKS).count() == 0
