"""Table sinks: date-partitioned ORC route tables, per-topic reject locations and the raw archive.

Tables are addressed by path under one root folder, so a job run can own its tables and readers can
use partition pruning on ``c_date``. A route table is created by its first non-empty append; an
empty batch creates nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Partition column that replay-safe writes add: the batch that owns the files.
BATCH_COLUMN = "batch_id"

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def file_names(spark: SparkSession, folder: str) -> set[str]:
    """Names of the files and folders directly in ``folder``; none where it doesn't exist."""
    if not path_exists(spark, folder):
        return set()
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return {status.getPath().getName() for status in found}


def read_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a small text file, or None where there is no such file."""
    jvm = spark.sparkContext._jvm
    if not path_exists(spark, path):
        return None
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return line.strip() if line else None


def write_line(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def append(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "orc",
    rebalance: bool = False,
) -> None:
    """Append ``df`` to a path table. ``rebalance`` evens out file sizes per partition value (AQE)."""
    if rebalance and partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "orc") -> None:
    """Replace exactly the partitions present in ``df``; all other partitions keep their files."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(*partition_by)
        .save(path)
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "orc") -> DataFrame:
    """Read a path table with its declared schema (partition columns keep their declared types)."""
    return spark.read.schema(schema).format(fmt).load(path)


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Align a batch to a table schema by column name: missing columns become null, types are cast.

    A column the table does not have is an error, as an append would silently drop it.
    """
    known = {f.name for f in schema.fields}
    unknown = [c for c in df.columns if c not in known]
    if unknown:
        raise ValueError(f"columns not in the table: {unknown}")
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


@dataclass(frozen=True)
class TableLayout:
    """Where one ingest keeps its tables: ``<root>/<table>``, rejects under ``<root>/_rejects``."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def rejects(self) -> str:
        return f"{self.root}/_rejects"

    def rejects_of(self, topic: str) -> str:
        """Each topic writes its own reject location, so per-topic writers never share a folder."""
        return f"{self.rejects}/topic={topic}"

    @property
    def ledger(self) -> str:
        """Per-delivery outcomes (topic, partition, offset, outcome, reject_reason) of each batch."""
        return f"{self.root}/_ledger"

    def ledger_of(self, topic: str) -> str:
        return f"{self.ledger}/topic={topic}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    @property
    def raw(self) -> str:
        """Every delivery as decoded text, partitioned by topic and the batch that archived it."""
        return f"{self.root}/_raw"

    def status_of(self, topic: str) -> str:
        return f"{self.root}/_status/{topic}.json"

    @property
    def positions(self) -> str:
        return f"{self.root}/_positions"


def read_rejects(spark: SparkSession, layout: TableLayout) -> DataFrame:
    """The reject table: topic, partition, offset, value, reject_reason (partitioned by topic)."""
    schema = T.StructType(REJECT_SCHEMA.fields + [T.StructField("topic", T.StringType())])
    if not path_exists(spark, layout.rejects):
        return spark.createDataFrame([], schema).select("topic", "partition", "offset", "value", "reject_reason")
    df = spark.read.schema(schema).option("basePath", layout.rejects).orc(layout.rejects)
    return df.select("topic", "partition", "offset", "value", "reject_reason")
