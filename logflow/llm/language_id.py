"""Language of each text, word by word.

A word's letters name its script, which narrows the languages that it may belong to. Character n-grams
give the word a score for each of them, and the best path over all words, with a penalty for every
change of language, labels the spans of a mixed text. The language of most letters names the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.common import mix, schema_with, slices, texts_of, with_columns

# First code points of ranges that hold one script each; 0 marks ranges of no special script.
SCRIPT_STARTS = np.array([0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x780, 0x900, 0xE00, 0xE80, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3100, 0x3400, 0xA000, 0xAC00, 0xD7B0])
SCRIPT_NAMES = ["latin", "greek", "cyrillic", "armenian", "hebrew", "arabic", "other", "indic", "thai", "lao", "georgian", "hangul", "other", "latin", "greek", "other", "kana", "other", "han", "other", "hangul", "other"]
SCRIPTS = sorted(set(SCRIPT_NAMES))
_SCRIPT_OF = np.array([SCRIPTS.index(name) for name in SCRIPT_NAMES])
_WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
# Letters outside the first, Latin range; Latin ones in later ranges only cost a closer look.
_OTHER_LETTERS = re.compile("[\u0370-\u1fff\u2c00-\U0010ffff]")
LONGEST = 64
UNKNOWN = "und"


def _pieces() -> regex.Pattern:
    ends = [start - 1 for start in SCRIPT_STARTS[1:].tolist()] + [0x10FFFF]
    ranges: dict[str, str] = {}
    for name, start, end in zip(SCRIPT_NAMES, SCRIPT_STARTS.tolist(), ends, strict=True):
        ranges[name] = ranges.get(name, "") + f"\\U{start:08x}-\\U{end:08x}"
    return regex.compile("|".join(rf"[{own}\p{{M}}]{{1,{LONGEST}}}" for own in ranges.values()))


_PIECES = _pieces()


def words_in(text: str) -> list[str]:
    """Runs of letters, cut where the script changes and after 64 characters.

    Scripts without spaces write whole phrases as one run, which may hold several languages.
    """
    runs = _WORDS.findall(text)
    if max(map(len, runs), default=0) <= LONGEST and (text.isascii() or not _OTHER_LETTERS.search(text)):
        return runs
    return [piece for run in runs for piece in _PIECES.findall(run)]


@dataclass(frozen=True)
class Model:
    """languages: names. scores: [bucket, language] log-probabilities. scripts: [script, language] allowed."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def script_of(word: str) -> int:
    return int(_SCRIPT_OF[np.searchsorted(SCRIPT_STARTS, ord(word[0]), side="right") - 1])


def ngram_buckets(words: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of each n-gram of one to three characters, with the ends of a word marked."""
    marked = [f"<{word}>" for word in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    owners = np.repeat(np.arange(len(words)), [len(word) for word in marked])
    found, grams = [], np.zeros(len(codes), np.uint64)
    for n in (1, 2, 3):
        size = max(0, len(codes) - n + 1)
        grams = mix(grams[:size] * np.uint64(1_000_003) + codes[n - 1 :] + np.uint64(n))
        inside = owners[:size] == owners[n - 1 :]
        found.append((owners[:size][inside], (grams[inside] % np.uint64(buckets)).astype(np.int64)))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _count_ngrams(buckets: int, limit: int = 200_000):
    """N-gram and script counts per language; words are held together until there are about ``limit``."""

    def counted(words: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in words.items():
            sums, scripts = np.zeros(buckets), np.zeros(len(SCRIPTS))
            for some in batched(counts.items(), 10_000):
                owners, grams = ngram_buckets([word for word, _ in some], buckets)
                sums += np.bincount(grams, np.array([n for _, n in some])[owners], buckets)
                scripts += np.bincount([script_of(word) for word, _ in some], [n for _, n in some], len(SCRIPTS))
            found = np.flatnonzero(sums)
            keys = np.concatenate([found, -1 - np.flatnonzero(scripts)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(keys), pa.string()), pa.array(keys, pa.int64()), pa.array(np.concatenate([sums[found], scripts[scripts > 0]]))],
                ["lang", "bucket", "n"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in slices(batches, "text", 4_000_000):
            for text, lang in zip(texts_of(batch.column("text")), batch.column("lang").to_pylist(), strict=True):
                words.setdefault(lang, Counter()).update(words_in(text.lower()))
            if sum(map(len, words.values())) > limit:
                yield from counted(words)
                words = {}
        yield from counted(words)

    return run


def fit(labelled: DataFrame, rows: int | None = None, buckets: int = 32_768, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn n-gram scores from all labelled texts, or from about ``rows`` of them.

    Of ``rows``, each language gives an equal part, or all that it has. Rows without a text or a label
    are left out. A script belongs to a language if at least one in a hundred of the language's words is
    written in it; a script that no language uses leaves all open.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).filter(
        "text is not null and lang is not null"
    )
    if rows is not None:
        # The scores of every language come to the driver below, so a row for each may go to all tasks.
        sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
        share = rows / (F.col("size") * max(1, sizes.count()))
        known = known.join(F.broadcast(sizes), "lang").filter(F.pmod(F.xxhash64("text"), F.lit(2**53)) < share * 2**53).select("text", "lang")
    counts = known.mapInArrow(_count_ngrams(buckets), "lang string, bucket long, n double")
    table = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    sums, scripts = np.full((buckets, len(languages)), 0.5), np.zeros((len(SCRIPTS), len(languages)))
    for at, lang in enumerate(languages):
        own = table[table["lang"] == lang]
        grams, other = own[own["bucket"] >= 0], own[own["bucket"] < 0]
        sums[grams["bucket"], at] += grams["n"]
        scripts[-1 - other["bucket"], at] = other["n"] / max(1.0, other["n"].sum())
    allowed = scripts >= 0.01
    allowed[~allowed.any(axis=1)] = True
    return Model(languages, np.log(sums / sums.sum(axis=0)).astype(np.float32), allowed)


class WordScores:
    """Log-probabilities of words for each language, remembered for about ``limit`` words."""

    def __init__(self, model: Model, limit: int = 300_000):
        self.model, self.limit = model, limit
        self.rows: dict[str, int] = {}
        self.table = np.zeros((0, len(model.languages)), np.float32)

    def _score(self, words: list[str]) -> np.ndarray:
        owners, grams = ngram_buckets(words, len(self.model.scores))
        counts = np.bincount(owners, minlength=len(words))
        sums = [np.bincount(owners, column[grams], len(words)) for column in self.model.scores.T]
        scores = np.column_stack(sums) / counts[:, None] * np.minimum([len(word) for word in words], 12)[:, None]
        scores -= scores.max(axis=1, keepdims=True)
        return np.where(self.model.scripts[[script_of(word) for word in words]], scores, -1e4).astype(np.float32)

    def of(self, texts: list[list[str]]) -> list[np.ndarray]:
        """One row of scores for each word of each text."""
        words = set().union(*texts)
        new = words - self.rows.keys()
        if len(self.rows) + len(new) > self.limit:
            self.rows, self.table, new = {}, self.table[:0], words
        if new:
            some = list(new)
            self.rows |= zip(some, range(len(self.rows), len(self.rows) + len(some)), strict=True)
            self.table = np.concatenate([self.table, self._score(some)])
        return [self.table[np.fromiter(map(self.rows.__getitem__, text), np.int64, len(text))] for text in texts]


def best_paths(scores: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """The best language at each word of each text (Viterbi), all texts advancing together."""
    order = np.argsort([-len(x) for x in scores], kind="stable")
    lengths = np.array([len(scores[k]) for k in order])
    if not len(lengths) or not lengths[0]:
        return [np.zeros(0, np.int64) for _ in scores]
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    flat = np.concatenate([scores[k] for k in order])
    back = np.zeros(flat.shape, np.int16)
    total = flat[starts[lengths > 0]].copy()
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts longer than each position
    for at in range(1, lengths[0]):
        n = active[at]
        now, best = total[:n], total[:n].argmax(axis=1)
        switched = now[np.arange(n), best][:, None] - penalty
        stay = now >= switched
        back[starts[:n] + at] = np.where(stay, np.arange(flat.shape[1]), best[:, None])
        total[:n] = np.where(stay, now, switched) + flat[starts[:n] + at]
    paths = np.zeros(len(flat), np.int64)
    state = np.zeros(len(lengths), np.int64)
    for at in range(lengths[0] - 1, -1, -1):
        n = active[at]
        ending = lengths[:n] == at + 1
        state[:n][ending] = total[:n][ending].argmax(axis=1)
        paths[starts[:n] + at] = state[:n]
        state[:n] = back[starts[:n] + at, state[:n]]
    out: list = [None] * len(scores)
    for k, start, length in zip(order, starts, lengths, strict=True):
        out[k] = paths[start : start + length]
    return out


def spans_of(text: str, model: Model, penalty: float = 12.0) -> list[tuple[int, int, str]]:
    """(start, end, language) of each stretch of one language in a text."""
    words = [piece for run in _WORDS.finditer(text) for piece in _PIECES.finditer(text, run.start(), run.end())]
    out: list[tuple[int, int, str]] = []
    path = best_paths(WordScores(model).of([[match[0].lower() for match in words]]), penalty)[0]
    for match, lang in zip(words, path, strict=True):
        if out and out[-1][2] == model.languages[lang]:
            out[-1] = (out[-1][0], match.end(), out[-1][2])
        else:
            out.append((match.start(), match.end(), model.languages[lang]))
    return out


def identify(docs: DataFrame, model: Model, penalty: float = 12.0, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score and n_spans: the language with most letters in each whole text.

    score is that language's share of the letters. A null text, or one without a letter, gives ``und``
    with score 0 and no spans; so does any text if the model knows no language. Ties go to the language
    first in name order. Columns that have the new names already are replaced. Repeated rows give
    repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scores, width = WordScores(model), len(model.languages)
        for batch in slices(batches, text_col, 4_000_000):
            words = [words_in(text.lower()) if width else [] for text in texts_of(batch.column(text_col))]
            langs, shares, spans = [], [], []
            for own, path in zip(words, best_paths(scores.of(words), penalty), strict=True):
                letters = np.bincount(path, [len(w) for w in own], width) if own else np.zeros(1)
                langs.append(model.languages[int(letters.argmax())] if own else UNKNOWN)
                shares.append(float(letters.max() / letters.sum()) if own else 0.0)
                spans.append(int(np.count_nonzero(np.diff(path))) + 1 if own else 0)
            yield with_columns(batch, lang_pred=pa.array(langs, pa.string()), score=pa.array(shares, pa.float64()), n_spans=pa.array(spans, pa.int64()))

    return docs.mapInArrow(run, schema_with(docs, "lang_pred string, score double, n_spans long"))
