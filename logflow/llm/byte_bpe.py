"""Byte-level BPE encoding and decoding.

Texts are split into words, and each distinct word that a task meets is encoded once: its bytes are
merged by the ranks of the vocabulary, and the ids are remembered for the word's next occurrence.
Decoding concatenates the binary pieces of the ids. Nothing is shuffled.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.common import SPLIT_PATTERN, parse_ranks, read_bytes, schema_with, slices, texts_of, with_columns


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: of all neighbouring pieces the pair of lowest rank is merged, the leftmost first, until none is left."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > 256:
        return merge_long(word, ranks)
    rank_of, none = ranks.get, len(ranks) + 256
    cuts = list(range(len(word) + 1))
    pairs = [rank_of(word[at : at + 2], none) for at in range(len(word) - 1)]
    while pairs and (lowest := min(pairs)) < none:
        at = pairs.index(lowest)
        del pairs[at], cuts[at + 1]
        if at:
            pairs[at - 1] = rank_of(word[cuts[at - 1] : cuts[at + 1]], none)
        if at < len(pairs):
            pairs[at] = rank_of(word[cuts[at] : cuts[at + 2]], none)
    return [ranks[word[start:end]] for start, end in pairwise(cuts)]


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same ids with a queue of pairs, so a word of millions of bytes takes little more than linear time."""
    size = len(word)
    ends, before = list(range(1, size + 1)), list(range(-1, size - 1))  # of the piece that starts at each byte; a merged one ends at 0
    pairs = [(ranks[word[at : at + 2]], at) for at in range(size - 1) if word[at : at + 2] in ranks]
    heapify(pairs)
    while pairs:
        rank, at = heappop(pairs)
        middle = ends[at]
        # An entry is out of date if one of its pieces has been merged with another since.
        if middle in (0, size) or ranks.get(word[at : ends[middle]]) != rank:
            continue
        end = ends[at] = ends[middle]
        ends[middle] = 0
        if end < size:
            before[end] = at
            if (joined := word[at : ends[end]]) in ranks:
                heappush(pairs, (ranks[joined], at))
        if at and (joined := word[before[at] : end]) in ranks:
            heappush(pairs, (ranks[joined], before[at]))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at : ends[at]]])
        at = ends[at]
    return ids


class WordIds(dict):
    """Ids of each word as packed 32-bit integers; a missing word is encoded and remembered."""

    def __init__(self, ranks: dict[bytes, int], limit: int = 300_000):
        super().__init__()
        self.ranks, self.limit = ranks, limit

    def __missing__(self, word: str) -> bytes:
        ids = array("i", merge_bytes(word.encode(), self.ranks)).tobytes()
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids


class ByteBpe:
    """Encoder and decoder of one rank file."""

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.ranks = spark.sparkContext.broadcast(parse_ranks(read_bytes(spark, ranks_path)))

    def encode(self, docs: DataFrame, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
        """``docs`` with the token ids of each whole text (array of int) as the column ``ids_col``.

        Each match of the split pattern is encoded on its own, without special tokens. A null or empty
        text has no ids. A column that has the new name already is replaced. Repeated rows give repeated
        results.
        """
        ranks, pattern = self.ranks, self.pattern

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, ids = regex.compile(pattern).findall, WordIds(ranks.value)
            for batch in slices(batches, text_col):
                packed = [b"".join(map(ids.__getitem__, words(text))) for text in texts_of(batch.column(text_col))]
                ends = np.cumsum([0, *(len(x) // 4 for x in packed)]).astype(np.int32)
                column = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), np.int32))
                yield with_columns(batch, **{ids_col: column})

        return docs.mapInArrow(run, schema_with(docs, f"`{ids_col}` array<int>"))

    def decode(self, encoded: DataFrame, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
        """``encoded`` with the bytes that its ids stand for (binary) as the column ``bytes_col``.

        Null ids give null; an id outside the vocabulary is an error.
        """
        ranks = self.ranks

        def join(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
            pieces = {rank: token for token, rank in ranks.value.items()}
            for column in columns:
                yield column.map(lambda ids: None if ids is None else b"".join(map(pieces.__getitem__, ids.tolist())))

        return encoded.withColumn(bytes_col, F.pandas_udf(join, "binary")(F.col(ids_col)))
