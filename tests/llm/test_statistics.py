"""Whitening, collocations and quality measures against plain statements of what they compute."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from logflow.llm import collocations, queries, tokenizer_quality, whitening

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("spread", [np.ones(40), np.linspace(1, 1.2, 40), 0.7 ** np.arange(40), np.repeat([9.0, 1.0], 20)])
def test_eigenvectors_equal_a_full_decomposition(spread):
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    matrix = (turn * spread) @ turn.T
    values, vectors = whitening.leading_eigenvectors(lambda q: matrix @ q, 40, 8)
    assert np.allclose(values, np.sort(spread)[::-1][:8], rtol=1e-10)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-9


def test_whitening_of_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((500, 12)) * np.linspace(1, 3, 12)).tolist()
    odd = [None, [], [1.0], [0.5, None] * 6, [float("nan")] * 12, [float("inf")] * 12, vectors[0], vectors[0]]
    rows = [(at, vector, "clash") for at, vector in enumerate(vectors + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, deviation string").repartition(5)
    model = whitening.fit(df, k=5)
    out = {row.vec_id: row for row in whitening.whiten(df, model).collect()}

    used = [at for at, vector, _ in rows if vector is not None and all(x is not None and np.isfinite(x) for x in vector)]
    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in rows[at][1] + [0.0] * (12 - len(rows[at][1]))] for at in used])
    assert sorted(out) == used and model.n == len(used)
    total = x.sum(axis=0)
    assert [int(out[at].deviation) for at in used] == [sum(int(d) ** 2 for d in len(used) * row - total) for row in x]
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.array([out[at].whitened for at in used])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-7)
    assert np.allclose(model.explained, values[::-1][:5] / values.sum()) and model.identity_error < 1e-9


def test_whitening_without_variance(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.fit(spark.createDataFrame(rows, "vec_id long, embedding array<double>")) is None


def expected_collocations(rows, first, least, longest):
    """All phrases counted one by one."""
    found = defaultdict(Counter)
    for text, lang in rows:
        for mark in ".,;:!?\n\x0b\x0c\r":
            text = (text or "").replace(mark, "\n")
        for piece in text.split("\n"):
            words = [w for w in piece.replace("\t", " ").translate({c: c + 32 for c in range(65, 91)}).split(" ") if w]
            for size in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[at : at + size]) for at in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        n = sum(a for phrase, a in f.items() if len(phrase) == 1)
        several = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {p[i:j] for p in several for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] <= f[p]}
        scored = []
        for p in set(several) - inside:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:first], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("table", [1_000_000, 7])
def test_collocations_equal_plain_counts(spark, table):
    # Texts made up for the test; a small table of numbers leaves most phrases to their keys.
    rng = random.Random(7)
    words = ["The", "of", "a", "É", "new", "york", "city", "\x1cx", "end", "b\xa0c"]
    marks = [" ", " ", " ", "  ", "\t", ", ", "\n", ". ", "\r"]
    made = ["".join(rng.choice(words[: rng.randint(2, 10)]) + rng.choice(marks) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    made += ["in new york city today"] * 40 + ["x x x x x x x", None, "", " \n ", "word"]
    rows = [(text, rng.choice(["en", "en", "de", None, "und"])) for text in made]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, a int").repartition(4)
    got = collocations.collocations(docs, first=50, least=8, longest=5, table=table).collect()
    assert sorted(map(tuple, got)) == expected_collocations(rows, 50, 8, 5)


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_crowded_tiles_count_like_a_list():
    rng = np.random.default_rng(2)
    left, right = (rng.geometric(0.002, 300_000).astype(np.int64) for _ in range(2))
    left[:1000] += 2**62
    got = Counter()
    parts = list(collocations.count_pairs(left, right))
    for part in parts:
        got.update({(a, b): n for a, b, n in zip(*map(np.ndarray.tolist, part), strict=True)})
    assert len(parts) > 1 and got == Counter(zip(left.tolist(), right.tolist(), strict=True))


def plain_counts(text: str | None) -> tuple:
    data = text or ""
    words = [w for w in "".join(" " if c in " \t\n\r\x0b\x0c" else c for c in data).split(" ") if w]
    runs = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
    again = {at + k for at, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = data.split("\n")
    twice = sum(1 for at, line in enumerate(lines) if line.strip(" \t\r\x0b\x0c") and line in lines[:at])
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in data), twice, len(again)


def test_quality_counts_and_verdicts(spark):
    # Texts made up for the test.
    rng = random.Random(4)
    stock = "the of and water light river house under morning people small green letter never always stone window paper".split()
    prose = [" ".join(rng.choices(stock, k=rng.randint(70, 120))) for _ in range(200)]
    odd = [None, "", " \n ", "a b c a b c\n\na b c\na b c", "é\xa0ü #5 $x\n#5", "x", "a a a a", "ab " * 100]
    junk = [" ".join(f"{w}&&&" for w in text.split()) for text in prose[:5]] + [" ".join("\U00012345\U00012346" for _ in range(80))]
    rows = [(at, text, "en" if at % 2 else None, "clash") for at, text in enumerate(prose + odd + junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string").repartition(3)
    out = {row.doc_id: row for row in tokenizer_quality.judge(docs, VOCABULARY).collect()}
    assert len(out) == len(rows)
    for at, text, _, _ in rows:
        row = out[at]
        assert tuple(row[name] for name in tokenizer_quality.COUNTS) == plain_counts(text)
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
    assert sum(out[at].kept for at in range(200)) >= 198
    assert not any(out[at].kept for at in range(200, len(rows)))


def test_queries_return_their_columns(spark, small_dir):
    assert queries.whiten_embeddings(spark, small_dir).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert queries.mine_collocations(spark, small_dir).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    judged = queries.judge_documents(spark, small_dir)
    assert judged.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert judged.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
