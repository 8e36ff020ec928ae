"""Encoding, counting and training order against the tokenizer libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logflow.llm import byte_bpe, common, token_counts, training_order

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = [
    " ", "  ", "\n", "\t", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", "᠎", "​", " ", "　", "﻿", "a", "the", " of", "'s", "'S",
    "é", "日本語", "1", "٣", "½", "_", "-", "---", "!", "😀", "ß", "<|endoftext|>", "aaaaaaa", "\x00", "\r\n", "é", "Ⅷ",
]


@pytest.fixture(scope="module")
def texts() -> list:
    # Texts made up for the test.
    rng = random.Random(3)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(400)]
    return [None, "", "   ", "a" * 30_000, "ab " * 20_000, " " * 900 + "x", *made, made[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(at, text, "clash", [1]) for at, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, ids array<int>").repartition(3)


@pytest.fixture(scope="module")
def encoding(spark):
    ranks = common.parse_ranks(common.read_bytes(spark, RANKS))
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encode_equals_library_and_decodes_again(spark, docs, texts, encoding):
    bpe = byte_bpe.ByteBpe(spark, RANKS)
    rows = bpe.decode(bpe.encode(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == encoding.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert row.n_tokens == "clash"


def test_one_word_of_a_million_bytes(spark):
    # Longer than the library's own pattern can split.
    docs = spark.createDataFrame([(1, " " * 1_000_000 + "x"), (2, "ab" * 500_000)], "doc_id long, text string")
    bpe = byte_bpe.ByteBpe(spark, RANKS)
    assert bpe.decode(bpe.encode(docs)).filter("decoded = encode(text, 'utf-8')").count() == 2


def test_counts_equal_library(docs, texts):
    tokenizer = Tokenizer.from_file(DEFINITION)
    rows = token_counts.count_tokens(docs, DEFINITION, table_words=4).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert row.n_bytes == len(text.encode())


@pytest.mark.parametrize("count", [1, 2, 3, 100, 4097])
def test_permutation_visits_every_slot_once(count):
    slots = training_order.permute(np.arange(count), count, key=7)
    assert sorted(slots.tolist()) == list(range(count))
    assert count < 100 or (slots != np.arange(count)).any()


def test_long_texts_get_the_same_ids(spark, texts):
    ranks = common.parse_ranks(common.read_bytes(spark, RANKS))
    whole, split = training_order.TextIds(ranks), training_order.TextIds(ranks, long_text=0)
    for text in texts:
        assert whole.of(text or "").tolist() == split.of(text or "").tolist()
    assert len(whole.of(" " * 1_000_000 + "x")) > 1


def test_shards_hold_every_text_once(spark, docs, texts, encoding, tmp_path):
    order = training_order.write_shards(docs, RANKS, str(tmp_path / "order"), length=64, shard_rows=100)
    back = training_order.read_shards(spark, str(tmp_path / "order"), length=64, shard_rows=100)
    total = order.count()
    rows = {row.slot: row for row in back.join(order, "slot").collect()}
    assert sorted(rows) == list(range(total)) and back.count() == total
    end = len(common.parse_ranks(common.read_bytes(spark, RANKS)))
    tokens = sum(len(encoding.encode_ordinary(text or "")) + 1 for text in texts)
    assert sum(row.n_tokens for row in rows.values()) == tokens
    short = {at: encoding.encode_ordinary(text or "") for at, text in enumerate(texts) if len(text or "") < 40}
    for row in rows.values():
        parts = [[]]
        for token in np.frombuffer(row.tokens, "<u2")[: row.n_tokens].tolist():
            if token == end:
                parts.append([])
            else:
                parts[-1].append(token)
        # The first and the last part may go on in another sequence.
        for doc, part in list(zip(row.doc_ids, parts, strict=False))[1:-1]:
            assert doc not in short or part == short[doc]
    resumed = training_order.read_shards(spark, str(tmp_path / "order"), length=64, shard_rows=100, first=150)
    assert resumed.agg(F.min("slot"), F.count("*")).first() == (150, total - 150)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    bpe = byte_bpe.ByteBpe(spark, RANKS)
    assert bpe.decode(bpe.encode(none)).count() == 0
    assert token_counts.count_tokens(none, DEFINITION).count() == 0
