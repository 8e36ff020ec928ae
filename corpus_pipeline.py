"""From raw documents to token ids: five stages, each written to shared storage before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm import byte_bpe, decontaminate, language_id, line_dedup, near_duplicates
from logflow.session import new_run_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in some language; those without any letter go. The label is kept as it came.

    Without any label there is no language to tell, and all documents with a letter stay.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    return language_id.identify(docs, model).filter("n_spans > 0").select(*DOCUMENT_COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; those that lose all their text go."""
    kept = line_dedup.dedup_lines(docs)
    left = (F.col("n_dropped") == 0) | (F.btrim("kept_text", F.lit(line_dedup.WHITE)) != "")
    text = F.when(F.col("n_dropped") == 0, F.col("text")).otherwise(F.col("kept_text"))
    return kept.filter(left).withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(*DOCUMENT_COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all others that have none.

    Rows are told apart by id and text, as ids may be missing or repeated; of equal rows one stays.
    """
    keyed = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    repeated = keyed.groupBy("key").count().filter("count > 1").select("key")
    if not repeated.isEmpty():
        once = keyed.join(repeated, "key", "left_semi").dropDuplicates(["key"])
        keyed = keyed.join(repeated, "key", "left_anti").unionByName(once)
    copies = near_duplicates.near_duplicates(keyed, id_col="key").filter("not kept").select("key")
    return keyed.join(copies, "key", "left_anti").select(*DOCUMENT_COLUMNS)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Rows are told apart by id and text, as ids may be missing or repeated."""
    keyed = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    leaks = decontaminate.find_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="key")
    return keyed.join(leaks.select("key").distinct(), "key", "left_anti").select(*DOCUMENT_COLUMNS)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document; ids that do not decode to the text again are an error."""
    bpe = byte_bpe.ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = bpe.decode(bpe.encode(docs.select("doc_id", "lang", "source", "text")))
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "utf-8")
    ids = F.when(same, F.col("ids")).otherwise(F.raise_error(F.lit("token ids do not decode to their text")))
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), ids.alias("ids"))


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    path = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
