"""Token sequences written in the order in which a training run reads them.

All texts are packed into sequences of one length. A keyed Feistel network permutes the numbers of the
sequences; where it leaves their range it is applied again, so every sequence gets a slot of its own
without a table of random numbers. Ranges of slots become files of fixed stride: the sequence of slot s
lies at a known place, and a reader can stop and go on anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.byte_bpe import WordIds
from logflow.llm.common import SPLIT_PATTERN, mix, parse_ranks, read_bytes, slices, texts_of

# Up to this many file names, about 10 MB, go to every executor; more are joined by a shuffle.
_BROADCAST_FILES = 100_000


def permute(numbers: np.ndarray, count: int, key: int, rounds: int = 4) -> np.ndarray:
    """A keyed permutation of 0 .. count-1, applied to ``numbers``."""
    half = max(1, -(-max(1, count - 1).bit_length() // 2))
    low = np.uint64((1 << half) - 1)
    out = numbers.astype(np.uint64)
    open_ = np.ones(len(out), bool)
    while open_.any():
        left, right = out[open_] >> np.uint64(half), out[open_] & low
        for turn in range(rounds):
            left, right = right, left ^ (mix(right + np.uint64((key * 1_000_003 + turn) % 2**63)) & low)
        out[open_] = (left << np.uint64(half)) | right
        open_[open_] = out[open_] >= count
    return out.astype(np.int64)


class TextIds:
    """Token ids of whole texts.

    The tokenizer library's splitter runs out of stack on very long runs of white space, so texts that
    could hold one are split into words here; both ways give the same ids.
    """

    def __init__(self, ranks: dict[bytes, int], long_text: int = 100_000):
        self.library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.words, self.word_ids, self.long_text = regex.compile(SPLIT_PATTERN).findall, WordIds(ranks), long_text

    def of(self, text: str) -> np.ndarray:
        if len(text) < self.long_text:
            return np.array(self.library.encode_ordinary(text), np.uint16)
        return np.frombuffer(b"".join(map(self.word_ids.__getitem__, self.words(text))), np.int32).astype(np.uint16)


def pack_sequences(docs: DataFrame, ranks_path: str, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_ids, n_tokens, tokens): the texts of each partition as sequences of ``length`` 16-bit ids.

    An end mark, the first id after the vocabulary, follows every text and fills a partition's last sequence.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(parse_ranks(read_bytes(docs.sparkSession, ranks_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = TextIds(ranks.value), max(ranks.value.values()) + 1
        if end >= 2**16:
            raise ValueError("the vocabulary does not fit 16-bit ids")
        held, owners, starts = np.zeros(0, np.uint16), [], []  # tokens not yet written, their documents and where each starts

        def cut(count: int, used: int) -> pa.RecordBatch:
            rows, first = [], 0
            for at in range(count):
                while first + 1 < len(starts) and starts[first + 1] <= at * length:
                    first += 1
                last = int(np.searchsorted(starts, (at + 1) * length, side="left"))
                rows.append(owners[first:last])
            sizes = [min(length, used - at * length) for at in range(count)]
            tokens = [held[at * length : (at + 1) * length].tobytes() for at in range(count)]
            columns = [pa.array(rows, pa.list_(pa.int64())), pa.array(sizes, pa.int32()), pa.array(tokens, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["doc_ids", "n_tokens", "tokens"])

        for batch in slices(batches, "text"):
            parts, size = [held], len(held)
            for doc, text in zip(batch.column("id").to_pylist(), texts_of(batch.column("text")), strict=True):
                own = ids.of(text)
                owners.append(doc)
                starts.append(size)
                parts += [own, np.array([end], np.uint16)]
                size += len(own) + 1
            held = np.concatenate(parts)
            count = len(held) // length
            if count:
                yield cut(count, len(held))
                done = count * length
                held = held[done:]
                first = int(np.searchsorted(starts, done, side="right")) - 1 if len(held) else len(starts)
                owners, starts = owners[first:], [max(0, x - done) for x in starts[first:]]
        if len(held):
            used = len(held)
            held = np.concatenate([held, np.full(-used % length, end, np.uint16)])
            yield cut(1, used)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_ids array<long>, n_tokens int, tokens binary")


def write_shards(
    docs: DataFrame, ranks_path: str, path: str, length: int = 512, shard_rows: int = 8192, key: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write all texts' tokens in a shuffled order under ``path`` and return (slot, doc_ids, n_tokens).

    ``path`` must not exist yet. ``path/shards/shard=N`` holds slots N * shard_rows and on, each as ``length``
    little-endian 16-bit ids and one line feed. The same input files and key give the same order. A null or
    empty text is an end mark alone. Repeated rows are written each time. An empty table writes no shard.
    """
    spark = docs.sparkSession
    pack_sequences(docs, ranks_path, length, id_col, text_col).write.option("compression", "zstd").parquet(f"{path}/packed")
    packed = spark.read.schema("doc_ids array<long>, n_tokens int, tokens binary").parquet(f"{path}/packed")
    packed = packed.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    # One row per file of the table above: its first number.
    files = packed.groupBy("file").count().orderBy("file").collect()
    total = sum(row["count"] for row in files)
    firsts = [(row.file, first) for row, first in zip(files, accumulate((row["count"] for row in files), initial=0), strict=False)]
    starts = spark.createDataFrame(firsts, "file string, first long")
    if len(firsts) <= _BROADCAST_FILES:
        starts = F.broadcast(starts)

    def slot_of(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, key))

    numbered = packed.join(starts, "file").withColumn("slot", F.pandas_udf(slot_of, "long")(F.col("first") + F.col("row")))
    placed = numbered.withColumn("shard", F.floor(F.col("slot") / shard_rows).cast("long"))
    shards = max(1, -(-total // shard_rows))
    (
        placed.select("shard", "slot", F.col("tokens").cast("string").alias("tokens"))
        # One partition for each range of slots; the ids are known, so no pass over the data has to find the ranges.
        .repartitionById(shards, F.col("shard").cast("int"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", "tokens")
        .write.partitionBy("shard")
        .option("lineSep", "\n")
        .text(f"{path}/shards")
    )
    return placed.select("slot", "doc_ids", "n_tokens")


def read_shards(spark: SparkSession, path: str, length: int = 512, shard_rows: int = 8192, first: int = 0) -> DataFrame:
    """(slot, shard, tokens) of every sequence from slot ``first`` on, read from the shards that hold them.

    ``tokens`` holds ``length`` little-endian 16-bit ids, as ``numpy.frombuffer(tokens, "<u2")`` reads them.
    """
    shards = spark.read.format("binaryFile").load(f"{path}/shards").filter(F.col("shard") >= first // shard_rows)
    stride = 2 * length + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content"), strict=True):
                data = content.as_buffer().to_pybytes()
                for start in range(0, len(data), 1024 * stride):
                    tokens = [data[at : at + stride - 1] for at in range(start, min(len(data), start + 1024 * stride), stride)]
                    slots = shard * shard_rows + start // stride + np.arange(len(tokens))
                    columns = [pa.array(slots), pa.array(np.full(len(tokens), shard)), pa.array(tokens, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["slot", "shard", "tokens"])

    files = shards.select(F.col("shard").cast("long").alias("shard"), "content")
    return files.mapInArrow(cut, "slot long, shard long, tokens binary").filter(F.col("slot") >= first)
