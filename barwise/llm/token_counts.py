"""Token counts by greedy longest match, in linear time and without building the pieces.

Texts are cut by the split pattern first. A word keeps the space before it, as
most tokens begin with one, and other white space counts too.

The vocabulary is a trie. Where a word can't go on from a node, its failure link
leads to the node of what is left after the longest tokens are taken off, and
the number of those tokens is stored with the link. No byte is read twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.batches import by_size
from barwise.llm.byte_bpe import SPLIT_PATTERN, parse_ranks, rank_file_of
from barwise.sources.tables import read_table

REMEMBERED = 400_000


class MatchCounter(dict):
    """Counts the tokens of a word; as a dict, it remembers words seen before. Every single byte is a token."""

    def __init__(self, vocabulary: Iterable[bytes]):
        super().__init__()
        self.next: dict[int, int] = {}  # by node * 256 + byte
        tokens, level = {0}, []
        for token in {*vocabulary, *(bytes([i]) for i in range(256))} - {b""}:
            node = 0
            for byte in token:
                node = self.next.setdefault(node * 256 + byte, len(self.next) + 1)
            tokens.add(node)
        self.fail, self.popped = [0] * (len(self.next) + 1), [0] * (len(self.next) + 1)
        children: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.next.items():
            children.setdefault(key >> 8, []).append((key & 255, node))
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in children.get(parent, ()):
                    below.append(node)
                    if node in tokens:
                        self.popped[node] = 1
                        continue
                    left, count = self.fail[parent], self.popped[parent]
                    while left * 256 + byte not in self.next:
                        left, count = self.fail[left], count + self.popped[left]
                    self.fail[node], self.popped[node] = self.next[left * 256 + byte], count
            level = below

    def __missing__(self, word: bytes) -> int:
        node = count = 0
        for byte in word:
            while (after := self.next.get(node * 256 + byte)) is None:
                count += self.popped[node]
                node = self.fail[node]
            node = after
        while node:
            count += self.popped[node]
            node = self.fail[node]
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count
        return count


def count_tokens(docs: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column, ``n_words`` (between ASCII white space) and ``n_tokens`` of every text; null and empty ones have none."""
    ranks = rank_file_of(docs.sparkSession, rank_path)
    rows = docs.select(F.col(id_column).alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, split = MatchCounter(parse_ranks(ranks.value)), regex.compile(SPLIT_PATTERN).findall
        for batch in by_size(batches, "text"):
            texts = batch.column("text").to_pylist()
            words = [len(text.encode().split()) for text in texts]
            tokens = [sum(map(counter.__getitem__, map(str.encode, split(text)))) for text in texts]
            columns = [batch.column("key"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_words", "n_tokens"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_words long, n_tokens long").withColumnRenamed("key", id_column)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Greedy token counts of all documents."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, tables_dir, "documents"), ranks)
