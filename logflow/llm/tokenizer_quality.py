"""Quality of texts by how well the vocabulary of a public tokenizer fits them.

Ordinary prose of a language takes much the same number of characters per token, few tokens that spell
out single bytes, and tokens as varied as its length allows. Tables of these measures over all documents
give a band for each language and length; a document outside one is rejected, as are texts that are too
short or repeat themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.common import read_bytes, schema_with, slices, stored, with_columns
from logflow.llm.language_id import SCRIPT_NAMES, SCRIPT_STARTS, SCRIPTS

WHITE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
SCRIPT_OF_RANGE = np.array([SCRIPTS.index(name) for name in SCRIPT_NAMES])
INSIDE_CHARACTER = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that start no character

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Least distance from the median that counts as unusual, however alike the documents are.
SLACK = {"chars_per_token": 0.1, "byte_share": 0.1, "token_entropy": 0.1}


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a run of three which the text holds twice or more, the first one included."""
    hashes = np.sort((words[:-2] * 0x9E3779B1 + words[1:-1]) * 0x85EBCA6B + words[2:])
    if not (hashes[1:] == hashes[:-1]).any():
        return 0
    pairs = np.unique(words[:-1] << 32 | words[1:], return_inverse=True)[1]
    _, places, counts = np.unique(pairs[:-1] << 32 | words[2:], return_inverse=True, return_counts=True)
    runs = np.flatnonzero(counts[places] > 1)
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[runs + k] = True
    return int(inside.sum())


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


class Words(dict):
    """A number for each word, with the tokens of a vocabulary that spell it."""

    def __init__(self, model: bytes):
        super().__init__()
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.pieces.is_byte(at) for at in range(self.pieces.vocab_size())])
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.tokens, self.starts, self.scripts = np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word.decode())
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def encode_new(self) -> None:
        """Encode the words met since the last call, all at once."""
        if not self.new:
            return
        encoded = self.pieces.encode(self.new, num_threads=1)
        ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        self.tokens = np.append(self.tokens, np.fromiter(chain.from_iterable(encoded), np.int64, ends[-1]))
        self.starts = np.append(self.starts, self.starts[-1] + ends)
        ranges = np.searchsorted(SCRIPT_STARTS, [ord(word[0]) for word in self.new], side="right") - 1
        self.scripts = np.append(self.scripts, SCRIPT_OF_RANGE[ranges])
        self.new = []

    def tokens_of(self, numbers: np.ndarray) -> np.ndarray:
        """The tokens of all these words in order."""
        lengths = self.starts[numbers + 1] - self.starts[numbers]
        ends = np.cumsum(lengths)
        return self.tokens[np.arange(ends[-1]) + np.repeat(self.starts[numbers] - ends + lengths, lengths)]


def count_text(data: bytes, table: Words) -> tuple[np.ndarray, tuple]:
    """The words of a text by number, and its counts."""
    numbers = table.numbers(data.split())
    chars = len(data.translate(None, WHITE + INSIDE_CHARACTER))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return numbers, (len(numbers), chars, symbols, repeated_lines(data), repeated_words(numbers))


def measure_text(numbers: np.ndarray, chars: int, table: Words) -> tuple:
    """The measures of a text and its main script; nulls for one without words."""
    if not len(numbers):
        return None, None, None, None
    tokens = table.tokens_of(numbers)
    shares = np.bincount(tokens)
    shares = shares[shares > 0] / len(tokens)
    script = SCRIPTS[np.bincount(table.scripts[numbers]).argmax()]
    return chars / len(tokens), float(table.is_byte[tokens].mean()), float(-(shares * np.log2(shares)).sum()), script


def measure(docs: DataFrame, vocabulary: str, text_col: str = "text", limit: int = 400_000) -> DataFrame:
    """All columns but the text, with the counts and measures of each document's whole text.

    ``vocabulary`` is the path of a sentencepiece model. Words end at ASCII white space and are encoded
    one by one; a task remembers the tokens of a word until it knows more than ``limit`` words. A null text is empty; a text
    without words has null measures. Columns that have these names already are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(docs.sparkSession, vocabulary))
    added = ", ".join([*(f"{name} long" for name in COUNTS), *(f"{name} double" for name in SLACK), "script string"])
    schema = schema_with(docs.drop(text_col), added)
    types = [*[pa.int64()] * len(COUNTS), *[pa.float64()] * len(SLACK), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Words(shared.value)
        for batch in slices(batches, text_col):
            counted = [count_text(text or b"", table) for text in batch.column(text_col).cast(pa.binary()).to_pylist()]
            table.encode_new()
            rows = [counts + measure_text(numbers, counts[1], table) for numbers, counts in counted]
            if len(table) > limit:
                table.forget()
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)]
            yield with_columns(batch.drop_columns([text_col]), **dict(zip([*COUNTS, *SLACK, "script"], columns, strict=True)))

    return docs.mapInArrow(run, schema)


def judge(
    docs: DataFrame,
    vocabulary: str,
    text_col: str = "text",
    lang_col: str = "lang",
    least_words: int = 50,
    most_repeated: int = 50,
    width: float = 4.0,
    least_documents: int = 30,
) -> DataFrame:
    """The columns of ``measure``, ``base_failed`` and ``kept``.

    Texts of fewer than ``least_words`` words, or with more than ``most_repeated`` percent of them in
    repeated runs of three, fail the base. Of the others, those of one language and of similar length
    (within a factor of two) share a band for each measure: the median and ``width`` standard deviations
    around it, taken from the quartiles. A document outside any of its bands isn't kept. Without a
    language the main script takes its place; fewer than ``least_documents`` documents set no band.
    """
    docs = docs.withColumn("_label", F.col(lang_col).cast("string"))
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = stored(measure(docs, vocabulary, text_col).withColumn("base_failed", base), "measured")
    measured = measured.withColumn("_group", F.coalesce("_label", "script", F.lit(""))).withColumn("_length", F.floor(F.log2(F.col("n_words") + 1)))
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75], 10_000).alias(f"_{name}") for name in SLACK]
    bands = stored(measured.filter("not base_failed").groupBy("_group", "_length").agg(F.count(F.lit(1)).alias("_documents"), *quartiles), "bands")
    if bands.count() <= 100_000:  # one language may hold most documents, so they shouldn't be dealt by it
        bands = F.broadcast(bands)
    outside = F.lit(False)
    for name, slack in SLACK.items():
        low, middle, high = (F.col(f"_{name}")[at] for at in range(3))
        # The quartiles of a normal distribution lie 1.349 standard deviations apart.
        outside |= F.abs(F.col(name) - middle) > F.greatest(F.lit(slack), width * (high - low) / 1.349)
    unusual = F.coalesce(outside & (F.col("_documents") >= least_documents), F.lit(False))
    judged = measured.join(bands, ["_group", "_length"], "left").withColumn("kept", ~F.col("base_failed") & ~unusual)
    return judged.select(*[name for name in measured.columns if name not in ("_label", "_group", "_length", "kept")], "kept")
