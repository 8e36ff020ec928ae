"""Load the archive into the route tables once, and let reports read the stored tables.

Reports over the route tables and over routing outcomes do not re-judge the archive each time: the
first one backfills every route table, the rejects and an outcome ledger into the shared work root,
under a folder named by a fingerprint of the archive and route specification files (paths, sizes,
modification times). Later reports, in this session or another, read those tables. A changed
archive gets a new fingerprint and a new load.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logflow.operators.routing import RouteSet
from logflow.plans.common import deliveries_at, prepare, routes_at
from logflow.session import new_run_dir, work_root
from logflow.sinks.tables import TableLayout, path_exists, read_line, read_table, write_line
from logflow.sources.archive import table_path

# Ledger columns kept for reports: broker time and, for accepted deliveries, c_time and c_date.
LEDGER_DETAIL = ["timestamp", "c_time", "c_date"]

FULL_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("c_time", T.StringType()),
        T.StructField("c_date", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("topic", T.StringType()),
    ]
)


# Part of the fingerprint of stored tables; to be raised whenever routing gives other rows than before.
ROUTING_VERSION = "2"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def archive_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Hash of the archive and specification files: path, length and modification time of each."""
    parts = [ROUTING_VERSION]
    for name in ("topic_messages", "route_fields"):
        fs, root = _fs(spark, table_path(data_dir, name))
        it = fs.listFiles(root, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        parts.extend(sorted(entries))
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()[:24]


def stored_layout(spark: SparkSession, data_dir: str) -> TableLayout:
    """The route tables, rejects and ledger of the archive, loading them on first use."""
    from logflow.plans.loads import backfill

    prepare(spark)
    pointer = f"{work_root(spark)}/logflow-tables/{archive_fingerprint(spark, data_dir)}.current"
    current = read_line(spark, pointer)
    if current and path_exists(spark, f"{current}/_ledger"):
        return TableLayout(current)
    layout = TableLayout(new_run_dir(spark, "tables"))
    backfill(spark, deliveries_at(spark, data_dir), routes_at(spark, data_dir), layout, ledger_extra=LEDGER_DETAIL)
    # Written last: a load that failed part-way is never used.
    write_line(spark, pointer, layout.root)
    return layout


def stored_rows(
    spark: SparkSession, data_dir: str, route_name: str, routes: RouteSet | None = None, layout: TableLayout | None = None
) -> DataFrame:
    """A route table as stored (empty when the route accepted nothing).

    A caller that reads several tables passes the ``layout`` it found once.
    """
    routes = routes or routes_at(spark, data_dir)
    layout = layout or stored_layout(spark, data_dir)
    route = routes.by_name(route_name)
    schema = route.output_schema()
    path = layout.table(route.table_name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_table(spark, path, schema).select(*schema.fieldNames())


def stored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: topic, partition, offset, timestamp, c_time, c_date, outcome, reject_reason."""
    layout = stored_layout(spark, data_dir)
    cols = ["topic", "partition", "offset", "timestamp", "c_time", "c_date", "outcome", "reject_reason"]
    return spark.read.schema(FULL_LEDGER_SCHEMA).orc(layout.ledger).select(*cols)
