"""The training-data operators over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm import (
    byte_bpe,
    collocations,
    decontaminate,
    exact_search,
    language_id,
    line_dedup,
    main_text,
    near_duplicates,
    token_counts,
    tokenizer_quality,
    training_order,
    warc,
    whitening,
)
from logflow.session import new_run_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document and decode it again; digests of both let a reader verify the round trip."""
    bpe = byte_bpe.ByteBpe(spark, _tokenizer("byte_bpe_50k.tiktoken"))
    encoded = bpe.decode(bpe.encode(_table(spark, sf_dir, "documents").select("doc_id", "text")))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of each document that no smaller document holds, as a digest, with the lines dropped."""
    out = line_dedup.dedup_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a web archive, read it back and report each record."""
    path = new_run_dir(spark, "web-archive")
    warc.write_archive(_table(spark, sf_dir, "pages"), path)
    records = warc.read_records(spark, path)
    return records.select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        warc.header_field(F.col("record"), "WARC-Type").alias("record_type"),
        "refers_to",
    )


def extract_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(_table(spark, sf_dir, "pages"))


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def write_training_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize all documents, write their sequences in a shuffled global order and report where each lies."""
    path = new_run_dir(spark, "training-order")
    order = training_order.write_shards(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"), path)
    written = training_order.read_shards(spark, path)
    return order.join(written.select("slot", "shard", F.sha2("tokens", 256).alias("tokens_sha256")), "slot")


def count_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of each document, and whether it exceeds a context of 512 tokens."""
    counts = token_counts.count_tokens(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    vectors = exact_search.whole_numbers(_table(spark, sf_dir, "embeddings"))
    return exact_search.top_products(vectors, vectors.filter("id % 20 = 0"), k=20)


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of each document, by three-word shingles and a similarity of 85 percent."""
    forest = near_duplicates.Forest(shingle=3, threshold=85)
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"), forest)


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them."""
    documents = _table(spark, sf_dir, "documents")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")) % 4 == 2
    model = language_id.fit(documents.filter(~held_out))
    return language_id.identify(documents.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_spans")


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding on the 32 leading principal components of all, every component scaled to unit variance."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors, k=32)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = whitening.whiten(vectors, model).select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def mine_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(_table(spark, sf_dir, "documents"))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of each document, and whether it is kept."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    judged = tokenizer_quality.judge(documents, _tokenizer("piece_bpe_32k.model"))
    return judged.select("doc_id", *tokenizer_quality.COUNTS, "base_failed", "kept", *tokenizer_quality.SLACK)
