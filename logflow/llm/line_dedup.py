"""Drop lines that an earlier document already holds.

Hashes of the lines are range-partitioned and sorted by (hash, document, position), so one pass over a
partition sees the first document of each line before all others. The ranges cut through a very
common line too; the few rows at the edges of partitions are settled afterwards. Texts stay where they
are: only a compressed bitmap of the lines to keep travels back to each document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.llm.common import schema_with, slices, stored, texts_of, with_columns

WHITE = " \t\n\x0b\x0c\r"
_LAST = 2**63 - 1


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased. Text of ASCII alone takes the plain function, which is several times faster."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def _later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that are not in the first document of their line, and the rows that other partitions may decide.

    Input: (hash, doc, text_hash, position) sorted by hash and doc. Output: the same rows, with a null
    hash where the row is known to be a later copy. The first document of the first and of the last
    line of a partition keeps its hash, as an earlier partition may hold the same line.
    """
    state = {"hash": None, "doc": None, "first": True}
    last = []  # rows of the current line's first document

    for batch in batches:
        if not batch.num_rows:
            continue
        hashes, docs = batch.column("hash").to_pylist(), np.asarray(batch.column("doc"))
        later, edge = np.zeros(len(docs), bool), np.zeros(len(docs), bool)
        for row, value in enumerate(hashes):
            if value != state["hash"]:
                state = {"hash": value, "doc": docs[row], "first": state["hash"] is None}
                last = []
            if docs[row] != state["doc"]:
                later[row] = True
            elif state["first"]:
                edge[row] = True
            else:
                last = last or [batch.slice(row, 1)]
        if later.any():
            rows = batch.filter(pa.array(later))
            yield rows.set_column(0, "hash", pa.nulls(rows.num_rows, pa.binary()))
        if edge.any():
            yield batch.filter(pa.array(edge))
    yield from last


# The bitmap's name beside a document's own columns.
_BITMAP = "_lines_to_keep"


def _keep_bitmap(dropped: np.ndarray) -> bytes:
    """One bit for each line up to the last dropped one, filled up with set bits to whole bytes."""
    keep = np.ones(int(dropped.max()) // 8 * 8 + 8, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes(), 1)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = [_keep_bitmap(np.array(rows)) for rows in batch.column("dropped").to_pylist()]
        yield batch.select(["doc", "text_hash"]).append_column("keep", pa.array(maps, pa.binary()))


def _apply(text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts, counts, drops = [], [], []
            for text, bitmap in zip(texts_of(batch.column(text_col)), batch.column(_BITMAP).to_pylist(), strict=True):
                lines = text.split("\n")
                gone = set()
                if bitmap is not None:
                    flags = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[: len(lines)]
                    gone = set(np.flatnonzero(flags == 0).tolist())
                texts.append("\n".join([line for at, line in enumerate(lines) if at not in gone]) if gone else text)
                counts.append(len(lines))
                drops.append(len(gone))
            yield with_columns(
                batch.drop_columns([_BITMAP]), kept_text=pa.array(texts, pa.string()), n_lines=pa.array(counts, pa.int64()), n_dropped=pa.array(drops, pa.int64())
            )

    return run


def keep_bitmaps(docs: DataFrame, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, text_hash, keep): the lines to keep of each document that loses any, as a zlib-packed bitmap.

    Lines past the end of the bitmap are kept.
    """
    rows = docs.select(*_keys(id_col, text_col), F.posexplode(F.split(text_col, "\n")).alias("position", "line"))
    trimmed = rows.withColumn("line", F.btrim("line", F.lit(WHITE))).filter(F.char_length("line") >= min_chars)
    # 16 bytes tell lines apart at any size of the corpus.
    lines = trimmed.select(F.unhex(F.md5(ascii_lower(F.col("line")))).alias("hash"), "doc", "text_hash", "position")
    ordered = lines.repartitionByRange("hash", "doc", "text_hash", "position")
    ordered = ordered.sortWithinPartitions("hash", "doc", "text_hash", "position")
    schema = "hash binary, doc long, text_hash long, position int"
    marks = stored(ordered.mapInArrow(_later_copies, schema), "marks")
    edges = marks.filter("hash is not null")
    first = edges.groupBy("hash").agg(F.min("doc").alias("first"))
    settled = edges.join(first, "hash").filter("doc > first")
    dropped = marks.filter("hash is null").union(settled.select(marks.columns)).groupBy("doc", "text_hash")
    return dropped.agg(F.collect_set("position").alias("dropped")).mapInArrow(_bitmaps, "doc long, text_hash long, keep binary")


def _keys(id_col: str, text_col: str) -> list[Column]:
    """A row is known by its id and its text, so rows that repeat an id with another text stay apart."""
    return [
        F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("doc"),
        F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_hash"),
    ]


def dedup_lines(docs: DataFrame, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with kept_text, n_lines and n_dropped: each text without the lines that a smaller id holds.

    Lines are separated by \\n and compared without white space at their ends and without ASCII case.
    Lines of fewer than ``min_chars`` code points stay. A line that repeats inside its first document
    stays there each time. A null or empty text is one empty line. Rows that repeat an id count as one
    document; rows without an id come after all others and count as one document. Columns that have
    the new names already are replaced.
    """
    maps = keep_bitmaps(docs, min_chars, id_col, text_col)
    own = docs.drop("kept_text", "n_lines", "n_dropped")
    doc, text_hash = _keys(id_col, text_col)
    joined = own.join(maps, (doc == maps["doc"]) & (text_hash == maps["text_hash"]), "left").select(*(own[c] for c in own.columns), maps["keep"].alias(_BITMAP))
    return joined.mapInArrow(_apply(text_col), schema_with(own, "kept_text string, n_lines long, n_dropped long"))
