"""Count the tokens of each text without building or moving its tokens.

Most pre-tokens of a corpus are a few frequent words. Their token counts are looked up in a compact
table that every task receives; the others are encoded once per worker and remembered there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.common import SPLIT_PATTERN, read_bytes, slices, texts_of


def _frequent_words(share: int):
    """Space-led words of a task that make up at least one in ``share`` of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = Counter(), 0
        for batch in slices(batches, "text"):
            for text in texts_of(batch.column("text")):
                words = text.split(" ")[1:]
                total += len(words)
                counts.update(words)
            if len(counts) > 1_000_000:
                counts = Counter({word: n for word, n in counts.items() if n * share >= total})
        found = [(word, n) for word, n in counts.items() if n * share >= total and word.isalpha()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([" " + word for word, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["word", "n"]
        )

    return run


class PieceLengths(dict):
    """Token count of each pre-token; what is missing is encoded and remembered, up to ``limit`` entries."""

    def __init__(self, known: dict[str, int], tokenizer, limit: int = 300_000):
        super().__init__(known)
        self.known, self.tokenizer, self.limit = known, tokenizer, limit

    def __missing__(self, piece: str) -> int:
        count = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= 64:
            if len(self) >= self.limit:
                self.clear()
                self.update(self.known)
            self[piece] = count
        return count


def load_tokenizer(definition: bytes):
    """The tokenizer of a definition file, without truncation or padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(docs: DataFrame, tokenizer_path: str, table_words: int = 65_536, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens): the UTF-8 length and the token count of each whole text.

    ``tokenizer_path`` names the definition of a byte-level BPE tokenizer that splits texts by the usual
    pattern. Special tokens that occur in a text count as one token each; none are added. A null text is
    empty and has no tokens. ``table_words`` bounds the shared table of frequent words; it changes the
    speed, never a count. Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    definition = read_bytes(spark, tokenizer_path)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Each task sends only words above a fixed share of its own, so what meets here is bounded by tasks.
    words = texts.select("text").mapInArrow(_frequent_words(table_words), "word string, n long")
    top = words.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(table_words)
    tokenizer = load_tokenizer(definition)
    known = [row.word for row in top.select("word").collect()]
    lengths = [len(x.ids) for x in tokenizer.encode_batch(known, add_special_tokens=False)]
    shared = spark.sparkContext.broadcast((definition, dict(zip(known, lengths, strict=True))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, known = shared.value
        tokenizer = load_tokenizer(definition)
        lengths, pieces = PieceLengths(known, tokenizer), regex.compile(SPLIT_PATTERN).findall
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        for batch in slices(batches, "text"):
            texts = texts_of(batch.column("text"))
            counts = [
                len(tokenizer.encode(text, add_special_tokens=False).ids)
                if any(token in text for token in special)
                else sum(map(lengths.__getitem__, pieces(text)))
                for text in texts
            ]
            sizes = np.fromiter((len(text.encode("utf-8", "replace")) for text in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
