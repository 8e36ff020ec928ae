"""Helpers shared by the training-data operators."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logflow.session import new_run_dir

# Pre-token split of the byte-level BPE vocabularies. White space is the Unicode White_Space property,
# written out so that every regular expression engine agrees on it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage for good."""
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A small file's bytes, read through Spark so that any store it knows will do."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to merge rank from a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


def texts_of(column: pa.Array) -> list[str]:
    """Texts of an Arrow column, null read as empty."""
    return [text or "" for text in column.to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str, budget: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that one slice holds about ``budget`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
        block = np.cumsum(sizes) // budget
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """A batch with columns added at its end; columns that have their names already are replaced."""
    names = [name for name in batch.schema.names if name not in columns]
    return pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), *columns.values()], [*names, *columns])


def schema_with(df: DataFrame, columns: str) -> T.StructType:
    """The schema of ``df`` after ``with_columns``."""
    added = T.StructType.fromDDL(columns)
    return T.StructType([field for field in df.schema.fields if field.name not in added.names] + added.fields)


class WordHashes(dict):
    """64-bit hash of each word, remembered until the table holds ``limit`` words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def split_words(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(_LOWER).split()


def shingle_stream(words: list[bytes], size: int, hashes: WordHashes) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` words, in text order; empty for shorter texts."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    ids, count = hashes.of(words), len(words) - size + 1
    # Word hashes are random already, so a weighted sum tells runs apart; one scramble spreads it over all bits.
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out += ids[k : k + count] * np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 2**64))
    return mix(out)


def shingle_set(text: str, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct shingles of a text; one for the whole of a text with fewer words than ``size``."""
    words = split_words(text)
    return np.unique(shingle_stream(words, min(size, len(words)) or 1, hashes))
