import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from barwise.llm.packing import binary_lengths, pack_documents, pack_table, write_buckets

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
# Made up for the test.
TEXTS = ["", None, "one", "It's a <|endoftext|> test,  isn't it?\n\n" * 150, "ünï 漢字 🙂 " * 400, "z" * 5000, "one", " \t\n x"]


def test_lengths_are_powers_of_two_and_add_up():
    for n in [*range(1, 300), 1023, 1024, 1025, 5000]:
        lengths = binary_lengths(n)
        assert sum(lengths) == n and lengths == sorted(lengths, reverse=True)
        assert all(x & (x - 1) == 0 and x <= 1024 for x in lengths)
    with pytest.raises(ValueError):
        pack_documents(None, RANKS, longest=1000)


def test_pieces_hold_every_id_once(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    pieces = pack_documents(docs, RANKS)
    found = pieces.collect()
    theirs = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    theirs.encode_special_tokens = True
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in found if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == theirs.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    assert len({r.sequence_id for r in found}) == len(found)
    write_buckets(pieces, str(tmp_path / "buckets"))
    assert spark.read.parquet(str(tmp_path / "buckets")).count() == len(found)
    first = next(r for r in pack_table(docs, FOLDER).collect() if r.doc_id == 0)
    assert (first.length, first.ids_crc32, first.offset) == (1, zlib.crc32(bytes(4)), 0)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
