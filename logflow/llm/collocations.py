"""Collocations: phrases whose words come together far more often than their parts would by chance.

Words get numbers by falling frequency, so the pairs that fill a text lie in a few tiles of the table
of all pairs. Each task counts a crowded tile by direct address and the rest as a sorted list; only
distinct pairs leave it. Pairs found often enough get numbers of their own by frequency, and two
overlapping ones make a phrase that is one word longer, until phrases are as long as wanted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.common import mix, slices, stored

# A byte that UTF-8 never uses marks the ends of pieces; A-Z are lower-cased.
BREAK = b"\xff"
FOLD = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
UNKNOWN = "und"

NUMBERED = 2**31  # numbers by frequency lie below
BY_KEY = 2**62  # bit of phrases that go by their key
TILE = 10  # a tile holds 2^10 by 2^10 pairs
CROWDED = 2**16  # pairs that make counting a whole tile worth while
CODEC = "zstd"  # Spark hands thousands of rows to a task at once, so rows are kept small
SLICE = 2_000_000  # bytes of text that a task splits at once


def words_of(texts: list[bytes]) -> list[bytes]:
    """Words of several texts in order, with ``BREAK`` between pieces. Only spaces and tabs part words."""
    return BREAK.join(texts).translate(FOLD).replace(BREAK, b" \xff ").split()


def texts_by_language(batch: pa.RecordBatch) -> dict[str, list[bytes]]:
    texts: dict[str, list[bytes]] = {}
    for text, lang in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("lang").to_pylist(), strict=True):
        texts.setdefault(lang, []).append(text or b"")
    return texts


def _count_words(limit: int = 200_000):
    """Partial counts of words per language; a null word stands for all of them."""

    def found(lang: str, counts: Counter) -> pa.RecordBatch:
        counts.pop(BREAK, None)
        words = [None, *counts]
        columns = [pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array([counts.total(), *counts.values()], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "a"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in slices(batches, "text", SLICE):
            for lang, texts in texts_by_language(batch).items():
                counts.setdefault(lang, Counter()).update(words_of(texts))
            if sum(map(len, counts.values())) > limit:
                yield from (found(lang, own) for lang, own in counts.items())
                counts = {}
        yield from (found(lang, own) for lang, own in counts.items())

    return run


def word_keys(lang: str, words: list[bytes]) -> np.ndarray:
    """A whole number below 2^62 for each word of a language."""
    seed = xxhash.xxh3_64_intdigest(lang)
    return np.array([xxhash.xxh3_64_intdigest(word, seed) >> 2 for word in words], np.int64)


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One whole number below 2^62 for each pair: exact for numbered parts, a hash for others."""
    keys = left << 31 | right
    far = (left | right) >= NUMBERED
    if far.any():
        parts = left[far].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + mix(right[far].astype(np.uint64))
        keys[far] = (mix(parts) >> np.uint64(2)).astype(np.int64)
    return keys


class Numbers:
    """Numbers by frequency for the most frequent phrases of one length.

    If the table holds all frequent phrases, others are of no interest (-1). Otherwise they go by
    their key, so none is lost however many there are.
    """

    def __init__(self, keys: np.ndarray, complete: bool):
        self.numbers = np.argsort(keys)
        self.keys, self.complete = keys[self.numbers], complete

    def of(self, keys: np.ndarray) -> np.ndarray:
        other = np.full(len(keys), -1) if self.complete else keys | BY_KEY
        if not len(self.keys):
            return other
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.numbers[at], other)


class WordNumbers(dict):
    """The number of each word of one language, remembered until it holds more than ``limit`` words."""

    def __init__(self, lang: str, numbers: Numbers, limit: int = 200_000):
        super().__init__({BREAK: -1})
        self.lang, self.numbers, self.limit = lang, numbers, limit

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
            self[BREAK] = -1
        new = list(set(words) - self.keys())
        self.update(zip(new, self.numbers.of(word_keys(self.lang, new)).tolist(), strict=True))
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def neighbours(codes: np.ndarray) -> np.ndarray:
    """Only the phrases of interest next to another one, with a single -1 between those that lay apart."""
    live = np.concatenate([[False], codes >= 0, [False]])
    kept = live[1:-1] & (live[:-2] | live[2:])
    return np.where(kept, codes, -1)[kept | np.append(True, kept[:-1])]


def _number_words(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, WordNumbers] = {}
        for batch in slices(batches, "text", SLICE):
            for lang, texts in texts_by_language(batch).items():
                if lang not in known:
                    known = known if len(known) < 8 else {}
                    known[lang] = WordNumbers(lang, shared.value)
                codes = neighbours(known[lang].of(words_of(texts)))
                packed = pa.compress(codes, CODEC, asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([codes.nbytes]), pa.array([packed], pa.binary())], ["size", "codes"])

    return run


def pair_up(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where two neighbours are both of interest, and these neighbours."""
    both = (codes[:-1] >= 0) & (codes[1:] >= 0)
    return both, codes[:-1][both], codes[1:][both]


def longer(codes: np.ndarray, numbers: Numbers) -> np.ndarray:
    """The phrases of the next length at each place, from those of one word less."""
    both, left, right = pair_up(codes)
    out = np.full(len(both), -1)
    out[both] = numbers.of(pair_keys(left, right))
    return neighbours(out)


def count_pairs(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct pairs with their counts: crowded tiles by direct address, the others as a sorted list."""
    near = (left | right) < 1 << 2 * TILE
    tiles = np.where(near, left >> TILE << TILE | right >> TILE, -1)
    sizes = np.bincount(tiles[near], minlength=1)
    rest = np.ones(len(left), bool)
    for tile in np.flatnonzero(sizes >= CROWDED):
        own = tiles == tile
        rest &= ~own
        inside = (1 << TILE) - 1
        counts = np.bincount((left[own] & inside) << TILE | right[own] & inside)
        cells = np.flatnonzero(counts)
        yield (tile >> TILE << TILE) + (cells >> TILE), ((tile & inside) << TILE) + (cells & inside), counts[cells]
    left, right = left[rest], right[rest]
    if not len(left):
        return
    names, places = np.unique(np.concatenate([left, right]), return_inverse=True)
    cells, counts = np.unique(places[: len(left)] * len(names) + places[len(left) :], return_counts=True)
    yield names[cells // len(names)], names[cells % len(names)], counts


def _count_phrases(shared: list, block: int = 500_000):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def found() -> Iterator[pa.RecordBatch]:
            for columns in count_pairs(*map(np.concatenate, zip(*waiting, strict=True))):
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["left", "right", "a"])

        for batch in batches:
            for nbytes, packed in zip(batch.column("size").to_pylist(), batch.column("codes"), strict=True):
                codes = np.frombuffer(pa.decompress(packed.as_buffer(), nbytes, CODEC), np.int64)
                for numbers in shared:
                    codes = longer(codes, numbers.value)
                _, left, right = pair_up(codes)
                waiting.append((left, right))
                size += len(left)
                if size >= block:
                    yield from found()
                    waiting, size = [], 0
        if size:
            yield from found()

    return run


def _with_keys(key):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key(batch), pa.int64())], [*batch.schema.names, "key"])

    return run


def _keys_of_words(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.zeros(batch.num_rows, np.int64)
    langs = np.array(batch.column("lang").to_pylist(), object)
    words = np.array(batch.column("phrase").cast(pa.binary()).to_pylist(), object)
    for lang in set(langs):
        keys[langs == lang] = word_keys(lang, words[langs == lang])
    return keys


def _keys_of_pairs(batch: pa.RecordBatch) -> np.ndarray:
    return pair_keys(np.array(batch.column("left")), np.array(batch.column("right")))


def _with_numbers(phrases: DataFrame, shared) -> DataFrame:
    """The number of each phrase in place of its key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = pa.array(shared.value.of(np.asarray(batch.column("key"))), pa.int64())
            yield pa.RecordBatch.from_arrays([numbers, batch.column("lang"), batch.column("phrase")], ["number", "lang", "phrase"])

    return phrases.select("key", "lang", "phrase").mapInArrow(run, "number long, lang string, phrase string")


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, table: int = 1_000_000, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, a, head, tail) of all phrases of up to ``longest`` words found ``least`` times, and (lang, n).

    A phrase lies within one piece of a text. ``head`` and ``tail`` are the phrase without its last
    and without its first word. ``table`` bounds the numbers by frequency that every task gets. A
    null text is empty; a null language reads ``und``.
    """
    texts = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"))
    context = docs.sparkSession.sparkContext
    words = texts.mapInArrow(_count_words(), "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    words = stored(words.filter((F.col("a") >= least) | F.col("phrase").isNull()), "words")
    totals = words.filter("phrase is null").select("lang", F.col("a").alias("n"))
    columns = "lang string, phrase string, a long, head string, tail string, key long"
    found = words.filter("phrase is not null").select("lang", "phrase", "a", F.lit(None).cast("string").alias("head"), F.lit(None).cast("string").alias("tail"))
    levels = [stored(found.mapInArrow(_with_keys(_keys_of_words), columns), "phrases")]
    shared, streams = [], None
    for _ in range(longest - 1):
        last = levels[-1]
        top = last.orderBy(F.desc("a"), "key").limit(table).select("key").toArrow()
        shared.append(context.broadcast(Numbers(top.column("key").to_numpy(), last.count() <= table)))
        if streams is None:
            streams = stored(texts.mapInArrow(_number_words(shared[0]), "size long, codes binary"), "numbered")
        counted = streams.mapInArrow(_count_phrases(shared[1:]), "left long, right long, a long")
        pairs = counted.groupBy("left", "right").agg(F.sum("a").alias("a")).filter(F.col("a") >= least)
        parts = stored(_with_numbers(last, shared[-1]), "parts")
        heads = parts.select(F.col("number").alias("left"), "lang", F.col("phrase").alias("head"))
        tails = parts.select(F.col("number").alias("right"), F.col("phrase").alias("tail"))
        named = pairs.mapInArrow(_with_keys(_keys_of_pairs), "left long, right long, a long, key long").join(heads, "left").join(tails, "right")
        phrase = F.concat_ws(" ", "head", F.substring_index("tail", " ", -1))
        levels.append(stored(named.select("lang", phrase.alias("phrase"), "a", "head", "tail", "key"), "phrases"))
    phrases = None
    for size, level in enumerate(levels, 1):
        own = level.drop("key").withColumn("size", F.lit(size))
        phrases = own if phrases is None else phrases.unionByName(own)
    return phrases, totals


def collocations(docs: DataFrame, first: int = 2000, least: int = 100, longest: int = 5, table: int = 1_000_000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``first`` phrases of each language by score.

    A phrase found a times is cut in two after each of its words; with l and r occurrences of the
    parts among n words, the lowest floor(1000 a n / (l r)) is its score, which the first such cut
    gives. A phrase found only within one longer phrase is left out. Ties go to the more frequent
    phrase, then to the smaller one in byte order. See ``frequent_phrases`` for nulls.
    """
    phrases, totals = frequent_phrases(docs, least, longest, table, text_col, lang_col)
    several = phrases.filter("size > 1")
    # A phrase inside a much longer one is as frequent as each phrase between them, so one word more will do.
    around = several.select("lang", F.explode(F.array("head", "tail")).alias("phrase"), F.col("a").alias("within")).groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    alone = several.join(around, ["lang", "phrase"], "left").filter("within is null or within < a")
    words = F.split("phrase", " ")
    cuts = alone.select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("start"), F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest")
    )
    starts = phrases.select("lang", F.col("phrase").alias("start"), F.col("a").alias("l"))
    rests = phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    score = F.expr("1000BD * cast(a as decimal(15, 0)) * cast(n as decimal(17, 0)) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = cuts.join(starts, ["lang", "start"]).join(rests, ["lang", "rest"]).join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= first)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
