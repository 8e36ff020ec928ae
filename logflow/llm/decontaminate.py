"""Find short test items inside long documents.

Next to a long document a short item is tiny, so their sets hardly resemble each other. Documents are
therefore read in overlapping windows whose length follows the item's size class: a window of two
blocks holds any item of at most one block, and the resemblance that remains is large enough for
MinHash to find. Items of one or two shingles are too small for any window and are looked up by the
shingles themselves. What is found is confirmed by counting the item's shingles in the whole document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.common import WordHashes, shingle_stream, slices, split_words, texts_of

_CHUNK = 1 << 15


def _short(shingles: np.ndarray) -> np.ndarray:
    """Half of each hash: enough to find candidates, and twice as many fit a machine instruction."""
    return (shingles >> np.uint64(32)).astype(np.uint32)


class ItemIndex:
    """Minima of each item's shingles under many hash functions, by size class; the smallest items by shingle."""

    def __init__(self, items: list[tuple[int, str]], shingle: int, functions: int = 64):
        rng, hashes = np.random.default_rng(5), WordHashes()
        self.factors = rng.integers(0, 2**31, functions, np.uint32) * np.uint32(2) + np.uint32(1)
        self.items, self.shingle = [], shingle
        self.owners: dict[int, dict[tuple[int, int], list[int]]] = defaultdict(lambda: defaultdict(list))
        self.tiny: dict[int, list[int]] = defaultdict(list)
        for item_id, text in items:
            found = np.unique(shingle_stream(split_words(text or ""), shingle, hashes))
            if not len(found):
                continue
            if len(found) <= 2:
                for value in found.tolist():
                    self.tiny[value].append(len(self.items))
                self.items.append((item_id, found))
                continue
            level = max(3, int(np.ceil(np.log2(len(found)))))
            least = (_short(found)[None, :] * self.factors[:, None]).min(axis=1)
            for k, value in enumerate(least.tolist()):
                self.owners[level][k, value].append(len(self.items))
            self.items.append((item_id, found))
        self.owners = {level: dict(own) for level, own in self.owners.items()}
        self.tiny_shingles = np.array(sorted(self.tiny), np.uint64)
        # One flag for the last digits of every minimum rules out most windows at once. The leading digits
        # would not do, as all minima are small.
        bits = min(30, max(16, int(np.ceil(np.log2(64 * functions * max(1, len(self.items)))))))
        self.mask = np.uint32((1 << bits) - 1)
        self.maybe = {}
        for level, own in self.owners.items():
            self.maybe[level] = np.zeros(1 << bits, bool)
            self.maybe[level][[value & int(self.mask) for _, value in own]] = True

    def candidates(self, stream: np.ndarray) -> set[int]:
        """Items that share a minimum with a window of their size class, and the smallest that share a shingle."""
        found: set[int] = set()
        if len(self.tiny_shingles):
            for value in np.intersect1d(stream, self.tiny_shingles).tolist():
                found.update(self.tiny[value])
        if not len(stream) or not self.owners:
            return found
        level = min(self.owners)
        parts = []
        for at in range(0, len(stream), _CHUNK):
            part = _short(stream[at : at + _CHUNK])
            starts = np.arange(0, len(part), 1 << level)
            parts.append(np.minimum.reduceat(part[None, :] * self.factors[:, None], starts, axis=1))
        blocks = np.concatenate(parts, axis=1)
        while True:
            if level in self.owners:
                windows = np.minimum(blocks[:, :-1], blocks[:, 1:]) if blocks.shape[1] > 1 else blocks
                for k, at in zip(*np.nonzero(self.maybe[level][windows & self.mask]), strict=True):
                    found.update(self.owners[level].get((int(k), int(windows[k, at])), ()))
            if level >= max(self.owners):
                return found
            if blocks.shape[1] % 2:
                blocks = np.concatenate([blocks, blocks[:, -1:]], axis=1)
            blocks, level = np.minimum(blocks[:, ::2], blocks[:, 1::2]), level + 1

    def contained(self, text: str, hashes: WordHashes, threshold: int) -> list[tuple[int, float]]:
        """(item, share of its shingles) for items of which the text holds ``threshold`` percent."""
        stream = shingle_stream(split_words(text), self.shingle, hashes)
        out = []
        for at in sorted(self.candidates(stream)):
            item_id, own = self.items[at]
            held = int(np.isin(own, stream).sum())
            if 100 * held >= threshold * len(own):
                out.append((item_id, held / len(own)))
        return out


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    shingle: int = 5,
    threshold: int = 80,
    block_bytes: int = 16_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(id, item, containment) for each document that holds at least ``threshold`` percent of an item's shingles.

    Words are separated by ASCII white space and compared with A-Z lower-cased. Items with fewer words
    than a shingle, and null texts, match nothing. Items are searched in blocks of about ``block_bytes``,
    each sent to all tasks, so any number of items will do. Repeated items or rows give one result for
    each distinct pair of ids. Rows without an id are searched too and give a null id.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    tests = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).filter("text is not null")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes

    def search(block: int) -> DataFrame:
        own = tests.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([(row.item, row.text) for row in own], shingle))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for batch in slices(batches, "text"):
                found = [
                    (doc, item, share)
                    for doc, text in zip(batch.column("id").to_pylist(), texts_of(batch.column("text")), strict=True)
                    for item, share in index.value.contained(text, hashes, threshold)
                ]
                columns = zip(*found, strict=True) if found else ([], [], [])
                kinds = (pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(x), kind) for x, kind in zip(columns, kinds, strict=True)], ["id", "item", "containment"]
                )

        return texts.mapInArrow(run, "id long, item long, containment double")

    found = reduce(DataFrame.union, [search(block) for block in range(blocks)])
    return found.groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(F.max("containment").alias("containment"))
