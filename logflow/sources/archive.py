"""Readers for archived broker records and the offset bookkeeping tables.

Every reader takes the folder (or file) that holds the data; nothing here knows a fixed location.
Each table is one Parquet dataset named after the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Broker envelope of one delivery, as archived (and as a Kafka source row, minus headers).
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

OFFSET_COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

PARTITION_BOUNDS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("earliest_offset", T.LongType()),
        T.StructField("latest_offset", T.LongType()),
        T.StructField("observed_at", T.TimestampType()),
    ]
)

ROUTE_FIELDS_SCHEMA = T.StructType(
    [
        T.StructField("route_name", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("type_value", T.StringType()),
        T.StructField("fold_case", T.BooleanType()),
        T.StructField("field_position", T.IntegerType()),
        T.StructField("field_key", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("required", T.BooleanType()),
        T.StructField("default_text", T.StringType()),
        T.StructField("output_name", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Size of a table's files."""
    fs, path = _fs_path(spark, table_path(data_dir, name))
    return fs.getContentSummary(path).getLength()


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived deliveries with the broker envelope schema."""
    return read_table(spark, data_dir, "topic_messages", ENVELOPE_SCHEMA)


def read_offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offset_commits", OFFSET_COMMITS_SCHEMA)


def read_partition_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "partition_bounds", PARTITION_BOUNDS_SCHEMA)


def read_route_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_fields", ROUTE_FIELDS_SCHEMA)


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archived deliveries read as a stream (file source with the broker envelope schema).

    ``path`` is a folder of Parquet files (each new file joins a later micro-batch) or the folder
    holding ``topic_messages.parquet``, or that file itself.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    target = path.rstrip("/")
    if not target.endswith(".parquet"):
        candidate = table_path(target, "topic_messages")
        if _exists(spark, candidate):
            target = candidate
    if target.endswith(".parquet") and _is_file(spark, target):
        # The file source watches folders; a one-name glob watches exactly this file.
        parent, name = target.rsplit("/", 1)
        return reader.option("basePath", parent).parquet(f"{parent}/{{{name}}}")
    return reader.parquet(target)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def kafka_stream_options(
    brokers: str,
    topics: list[str],
    starting_offsets: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` giving the same envelope.

    ``starting_offsets`` is ``earliest``, ``latest`` or the JSON form of per-partition positions
    (see :func:`logflow.operators.offsets.starting_offsets_json`). Retention gaps are skipped rather
    than failing the query, as a consumer resuming below the oldest retained offset would.
    """
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        "failOnDataLoss": "false",
    }
    if starting_offsets:
        opts["startingOffsets"] = starting_offsets
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka_stream(spark: SparkSession, brokers: str, topics: list[str], **kwargs) -> DataFrame:
    """Kafka topics as a stream with the envelope columns (needs the Kafka connector on the classpath)."""
    raw = spark.readStream.format("kafka").options(**kafka_stream_options(brokers, topics, **kwargs)).load()
    return raw.selectExpr(
        "topic",
        "partition",
        "offset",
        "key",
        "value",
        "timestamp",
        "timestampType AS timestamp_type",
    )


def kafka_source(spark: SparkSession, brokers: str, **kwargs) -> Callable[[str], DataFrame]:
    """A source for per-topic ingest: each call subscribes to one topic only."""
    return lambda topic: read_kafka_stream(spark, brokers, [topic], **kwargs)
