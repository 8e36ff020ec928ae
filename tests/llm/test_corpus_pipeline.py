"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_stay_without_any_label(spark):
    texts = ["some words", "12 !?", None, "", "слова"]
    docs = spark.createDataFrame([(at, text, None, None, None) for at, text in enumerate(texts)], SCHEMA)
    assert {row.doc_id for row in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 4}


def test_documents_stay_whatever_their_label_is_called(spark):
    docs = spark.createDataFrame([(1, "some words", "und", None, None), (2, "12", "und", None, None)], SCHEMA)
    assert [row.doc_id for row in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_benchmark_items_go_from_rows_without_an_id_of_their_own(spark, tmp_path):
    item = "one made up question of seven words"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"before {item} after"), (None, "clean text without an id"), (7, item), (7, "clean text of a repeated id"), (8, None)]
    docs = spark.createDataFrame([(*row, None, None, None) for row in rows], SCHEMA)
    left = corpus_pipeline.without_benchmark_items(spark, docs, str(tmp_path)).collect()
    assert {(row.doc_id, row.text) for row in left} == {rows[1], rows[3], rows[4]} and len(left) == 3


def test_near_duplicates_go_by_row(spark):
    text = " ".join(f"w{at}" for at in range(60))
    other = " ".join(f"v{at}" for at in range(60))
    rows = [(1, text), (2, text), (2, other), (3, other + " x"), (4, "short"), (4, "short"), (None, text), (None, "no id"), (5, None)]
    docs = spark.createDataFrame([(*row, None, None, None) for row in rows], SCHEMA)
    left = sorted(row.text or "" for row in corpus_pipeline.without_near_duplicates(spark, docs, "").collect())
    assert len(left) == 5 and [text[:5] for text in left] == ["", "no id", "short", "v0 v1", "w0 w1"]


def test_repeated_lines_and_token_ids(spark):
    line = "a line that two documents hold"
    docs = spark.createDataFrame([(1, line, "en", "s", 1), (2, f"{line}\nown text", "en", "s", 2), (3, line, "en", "s", 3), (4, None, None, None, None)], SCHEMA)
    left = corpus_pipeline.without_repeated_lines(spark, docs, "")
    assert {row.doc_id: row.text for row in left.collect()} == {1: line, 2: "own text", 4: None}
    ids = {row.doc_id: row for row in corpus_pipeline.token_ids(spark, left, "").collect()}
    assert ids[4].n_tokens == 0 and ids[2].n_tokens == len(ids[2].ids) > 0


def test_all_stages(spark, small_dir):
    out = corpus_pipeline.run(spark, small_dir)
    assert 0 < out.count() <= spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert out.select("doc_id").distinct().count() == out.count()
