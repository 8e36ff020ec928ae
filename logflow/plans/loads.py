"""Batch loads: route tables, rejects, backfills, partition reloads and table exports.

Each job takes the folder holding the archive tables, writes its outputs under a fresh folder of the
shared work root and returns what it wrote, read back from storage.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logflow.functions.payload import decode_text
from logflow.operators.routing import Field, Route, route_messages, route_one
from logflow.plans.common import deliveries_at, prepare, routes_at, utc_day
from logflow.session import new_run_dir
from logflow.sinks.route_writer import batch_counts, staged, write_routed
from logflow.sinks.tables import (
    TableLayout,
    align_to,
    append,
    overwrite_partitions,
    path_exists,
    read_rejects,
    read_table,
)
from logflow.streaming.ingest import raw_rows

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("topic", T.StringType()),
    ]
)


def read_route_table(spark: SparkSession, layout: TableLayout, routes, route_name: str) -> DataFrame:
    """A route table read back with its declared schema; empty (no table) when no row was accepted."""
    route = routes.by_name(route_name)
    schema = route.output_schema()
    path = layout.table(route.table_name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_table(spark, path, schema).select(*schema.fieldNames())


def read_ledger(spark: SparkSession, layout: TableLayout) -> DataFrame:
    cols = ["topic", "partition", "offset", "outcome", "reject_reason"]
    if not path_exists(spark, layout.ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA).select(*cols)
    return spark.read.schema(LEDGER_SCHEMA).orc(layout.ledger).select(*cols)


# ---------------------------------------------------------------------------------------------
# One route table


def load_table(spark: SparkSession, data_dir: str, route_name: str, out_root: str | None = None) -> DataFrame:
    """Load one route table from the archive and return it as stored.

    Reads only the route's topic; appends accepted rows to ``<root>/<route>`` partitioned by
    ``c_date`` (no table when nothing is accepted) and the rejects the route took to its topic's
    reject location.
    """
    prepare(spark)
    routes = routes_at(spark, data_dir)
    route = routes.by_name(route_name)
    layout = TableLayout(out_root or new_run_dir(spark, route_name))
    routed = route_one(deliveries_at(spark, data_dir), routes, route_name)
    with staged(routed.where(routed.takes(route_name)).fan_out()) as taken:
        counts = batch_counts(taken)
        if counts.accepted[route_name]:
            append(taken.rows(route_name), layout.table(route.table_name), ["c_date"], rebalance=True)
        if counts.reject_topics:
            append(taken.rejects().drop("topic"), layout.rejects_of(route.topic))
    return read_route_table(spark, layout, routes, route_name)


def load_guided_learning_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guided-learning node actions (type 3); the node id splits into node and step."""
    return load_table(spark, data_dir, "guided_learning_actions")


def load_course_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-course point records (type 4)."""
    return load_table(spark, data_dir, "course_points")


def load_paper_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paper sub-question marking records with their score (type 5)."""
    return load_table(spark, data_dir, "paper_marks")


def load_answer_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer-option choice times (type 6)."""
    return load_table(spark, data_dir, "answer_choices")


def load_answer_stay_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer stay times (type 7); the question text splits into team and question ids."""
    return load_table(spark, data_dir, "answer_stay_times")


def load_edition_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Textbook edition selections (type 8)."""
    return load_table(spark, data_dir, "edition_selections")


def load_student_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student task and video actions (type 9)."""
    return load_table(spark, data_dir, "student_actions")


def load_resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource usage records (type 10)."""
    return load_table(spark, data_dir, "resource_usage")


def load_search_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved search records (type 20)."""
    return load_table(spark, data_dir, "search_saves")


def load_request_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web request logs, case kept, nested values rendered as JSON text."""
    return load_table(spark, data_dir, "request_logs")


def load_service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service call logs; every optional field must be a JSON string."""
    return load_table(spark, data_dir, "service_calls")


def daily_request_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid web requests per day and their total cost_time, read back from the stored table."""
    stored = load_table(spark, data_dir, "request_logs")
    return stored.groupBy("c_date").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("cost_time").cast("bigint").alias("total_cost_time")
    )


# ---------------------------------------------------------------------------------------------
# All routes at once


def backfill(
    spark: SparkSession,
    messages: DataFrame,
    routes,
    layout: TableLayout,
    start=None,
    end=None,
    rebalance: bool = True,
    ledger_extra: list[str] | None = None,
) -> dict:
    """Route archived deliveries with broker time in [start, end) into the route tables.

    The judged batch is stored once, and the table appends, the rejects and the ledger read it from there. ``rebalance`` lets AQE split date partitions into even files.
    """
    if start is not None:
        messages = messages.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        messages = messages.where(F.col("timestamp") < F.lit(end).cast("timestamp"))
    judged = route_messages(messages, routes)
    extra = list(ledger_extra or [])
    if "c_time" in extra:
        judged = judged.with_column("c_time", judged.accepted_text(lambda r: r.time_output()))
    if "c_date" in extra:
        judged = judged.with_column("c_date", judged.c_date())
    with staged(judged.fan_out(extra=extra)) as routed:
        return write_routed(routed, layout, rebalance=rebalance, shared_writer=True, ledger_extra=extra)


def backfill_from_archive(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """One-shot load of archived deliveries in a broker-time range into all route tables.

    Returns the ledger: one row per delivery with its outcome and reject reason.
    """
    prepare(spark)
    routes = routes_at(spark, data_dir)
    layout = TableLayout(new_run_dir(spark, "backfill"))
    backfill(spark, deliveries_at(spark, data_dir), routes, layout, start, end)
    return read_ledger(spark, layout)


def reject_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected delivery with its payload text and first failing reason, partitioned by topic."""
    prepare(spark)
    routes = routes_at(spark, data_dir)
    layout = TableLayout(new_run_dir(spark, "rejects"))
    append(route_messages(deliveries_at(spark, data_dir), routes).rejects(), layout.rejects, ["topic"])
    return read_rejects(spark, layout)


def table_creation_check(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """For a broker-time window: rows each route accepts, and whether its table was created."""
    prepare(spark)
    routes = routes_at(spark, data_dir)
    layout = TableLayout(new_run_dir(spark, "creation-check"))
    counts = backfill(spark, deliveries_at(spark, data_dir), routes, layout, start, end, rebalance=False)
    rows = []
    for r in routes:
        rows.append((r.name, counts.accepted[r.name], path_exists(spark, layout.table(r.table_name))))
    schema = "route_name STRING, rows BIGINT, created BOOLEAN"
    return spark.createDataFrame(rows, schema)


def default_reload_day(messages: DataFrame) -> str:
    """The latest UTC broker day in the archive."""
    return messages.select(F.max(utc_day(F.col("timestamp")))).first()[0]


def reload_day_partition(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Rebuild partition ``c_date = day`` of every route table from the archive, once per position.

    Starts from a full backfill, then overwrites only partition ``day`` of each route table with the
    accepted deliveries dated ``day``, each broker position once. Other partitions keep their files. Returns the row count of partition ``day`` per route.
    """
    prepare(spark)
    routes = routes_at(spark, data_dir)
    msgs = deliveries_at(spark, data_dir)
    layout = TableLayout(new_run_dir(spark, "reload"))
    backfill(spark, msgs, routes, layout)
    day = day or default_reload_day(msgs)
    reload_partition(spark, msgs, routes, layout, day)
    out = []
    for r in routes:
        path = layout.table(r.table_name)
        if not path_exists(spark, path):
            continue
        part = read_table(spark, path, r.output_schema()).where(F.col("c_date") == day)
        out.append(part.groupBy().count().select(F.lit(r.name).alias("route"), F.col("count").alias("rows")))
    result = out[0] if out else spark.createDataFrame([], "route STRING, rows BIGINT")
    for df in out[1:]:
        result = result.unionByName(df)
    return result.where(F.col("rows") > 0)


def may_be_dated(messages: DataFrame, routes, day: str) -> DataFrame:
    """The deliveries whose payload may date a row ``day``: it holds the day's text, or an escape that may hide it.

    All are kept where a route takes its time from anything but a JSON string of the payload.
    """
    times = [f for r in routes for f in r.fields if f.name == r.time_output()]
    if not all(f.kind in ("time", "str") and f.default_text is None for f in times):
        return messages
    text = decode_text(F.col("value"))
    return messages.where(F.lower(text).contains(day.lower()) | text.contains("\\"))


def reload_partition(spark: SparkSession, messages: DataFrame, routes, layout: TableLayout, day: str) -> None:
    """Overwrite partition ``day`` of each route table with its deliveries, each position once.

    Only deliveries that may be of that day are judged and compared for copies. A partition that no delivery fills any more
    is left without rows. Running it again changes nothing.
    """
    routed = route_messages(may_be_dated(messages, routes, day), routes).fan_out()
    of_day = {r.name: F.coalesce(F.col(f"_row_{i}.c_date") == day, F.lit(False)) for i, r in enumerate(routes)}
    routed.df = routed.df.where(reduce(or_, of_day.values(), F.lit(False))).dropDuplicates(["topic", "partition", "offset"])
    with staged(routed) as batch:
        found = batch.df.agg(F.lit(0).alias("none"), *[F.count_if(condition).alias(name) for name, condition in of_day.items()]).first()
        for r in routes:
            table = layout.table(r.table_name)
            rows = batch.rows(r.name).where(F.col("c_date") == day)
            if found[r.name]:
                overwrite_partitions(rows.hint("rebalance", "c_date"), table, ["c_date"])
            elif path_exists(spark, f"{table}/c_date={day}"):
                rows.drop("c_date").write.mode("overwrite").orc(f"{table}/c_date={day}")


def load_catalog_tables(spark: SparkSession, data_dir: str, cutoff: str = "2026-10-16 00:00:00", database: str | None = None) -> DataFrame:
    """Load the archive into named tables in two steps: deliveries before ``cutoff``, then all others.

    Each route fills the ORC table of its name in ``database``, partitioned by ``c_date``; the first
    rows create it and later loads append to it. Without a name, a new database is made. Returns rows
    per (table_name, c_date), read back by table name, with the rows of the first load beside them.
    """
    prepare(spark)
    routes = routes_at(spark, data_dir)
    run = new_run_dir(spark, "catalog")
    if database is None:
        database = f"logflow_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{run}/tables'")
    messages = deliveries_at(spark, data_dir)
    late = F.col("timestamp") >= F.lit(cutoff).cast("timestamp")
    append_to_catalog(messages.where(~late), routes, database)
    catalog_counts(spark, routes, database).write.parquet(f"{run}/first-load")
    append_to_catalog(messages.where(late), routes, database)
    first = spark.read.parquet(f"{run}/first-load").withColumnRenamed("rows", "first_load_rows")
    same = F.col("now.table_name").eqNullSafe(F.col("first.table_name")) & F.col("now.c_date").eqNullSafe(F.col("first.c_date"))
    return (
        catalog_counts(spark, routes, database)
        .alias("now")
        .join(first.alias("first"), same, "left")
        .select("now.table_name", "now.c_date", "now.rows", F.coalesce("first.first_load_rows", F.lit(0)).alias("first_load_rows"))
    )


def append_to_catalog(messages: DataFrame, routes, database: str) -> None:
    """Append the rows that each route accepts to its named table; a route without rows makes no table."""
    with staged(route_messages(messages, routes).fan_out()) as routed:
        accepted = batch_counts(routed).accepted
        for r in routes:
            if accepted[r.name]:
                rows = routed.rows(r.name).hint("rebalance", "c_date")
                rows.write.format("orc").partitionBy("c_date").mode("append").saveAsTable(f"{database}.{r.table_name}")


def catalog_counts(spark: SparkSession, routes, database: str) -> DataFrame:
    """Rows per (table_name, c_date) of the named tables that exist."""
    counts = spark.createDataFrame([], "table_name STRING, c_date STRING, rows BIGINT")
    for name in sorted({r.table_name for r in routes}):
        if spark.catalog.tableExists(f"{database}.{name}"):
            days = spark.table(f"{database}.{name}").groupBy("c_date").agg(F.count(F.lit(1)).alias("rows"))
            counts = counts.unionByName(days.withColumn("table_name", F.lit(name)))
    return counts


# A route that a user adds to a topic that other routes read already.
REQUEST_COSTS = Route(
    "request_costs",
    "online_requests",
    (Field("c_time", "time", required=True), Field("project_name", "text", default_text=""), Field("cost_time", "textint", required=True)),
)


def ingest_user_route(spark: SparkSession, data_dir: str, route: Route = REQUEST_COSTS) -> DataFrame:
    """Fill all route tables and that of a user's own route in one run; rows per (route_name, c_date).

    The user's route judges each delivery of its topic on its own, whatever other routes make of it.
    """
    prepare(spark)
    routes = routes_at(spark, data_dir).add(route)
    layout = TableLayout(new_run_dir(spark, "user-route"))
    backfill(spark, deliveries_at(spark, data_dir), routes, layout)
    out = spark.createDataFrame([], "route_name STRING, c_date STRING, rows BIGINT")
    for r in routes:
        days = read_route_table(spark, layout, routes, r.name).groupBy("c_date").agg(F.count(F.lit(1)).alias("rows"))
        out = out.unionByName(days.withColumn("route_name", F.lit(r.name)))
    return out


# ---------------------------------------------------------------------------------------------
# Exports and derived tables


def ordinal_column_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_logs in the legacy positional layout: columns named by two-digit position, then c_date."""
    from logflow.plans.common import route_rows_at

    rows = route_rows_at(spark, data_dir, "request_logs")
    names = [f"{i:02d}" for i in range(1, len(rows.columns))] + ["c_date"]
    positional = rows.toDF(*names)
    path = f"{new_run_dir(spark, 'ordinal-export')}/request_logs"
    append(positional, path, ["c_date"])
    return read_table(spark, path, positional.schema).select(*names)


def mask_digest(col) -> F.Column:
    """Lowercase hex SHA-256 of the UTF-8 text; the empty string stays empty, null stays null."""
    return F.when(col == "", F.lit("")).otherwise(F.sha2(col, 256))


def mask_request_logs(rows: DataFrame, columns=("ip", "session_id", "token")) -> DataFrame:
    return rows.select(*[mask_digest(F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns])


def mask_sensitive_request_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_logs with ip, session_id and token replaced by one-way digests; only the masked copy is written."""
    from logflow.plans.common import route_rows_at

    masked = mask_request_logs(route_rows_at(spark, data_dir, "request_logs"))
    path = f"{new_run_dir(spark, 'masked')}/request_logs_masked"
    append(masked, path, ["c_date"])
    return read_table(spark, path, masked.schema).select(*masked.columns)


def raw_archive_tap(spark: SparkSession, data_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Every raw delivery of the subscribed topics as decoded text, partitioned by topic."""
    prepare(spark)
    msgs = deliveries_at(spark, data_dir)
    if topics is not None:
        msgs = msgs.where(F.col("topic").isin(topics))
    raw = raw_rows(msgs)
    path = f"{new_run_dir(spark, 'raw-archive')}/raw"
    append(raw, path, ["topic"])
    return read_table(spark, path, raw.schema).select(*raw.columns)


def record_json(values: list) -> F.Column:
    """One JSON object of a route's output columns; null columns are left out."""
    return F.to_json(F.struct(*values), {"ignoreNullFields": "true"})


def serialize_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted row of every route as one JSON object text (null columns omitted)."""
    prepare(spark)
    routes = routes_at(spark, data_dir)
    routed = route_messages(deliveries_at(spark, data_dir), routes)
    element = T.StructType([T.StructField("route_name", T.StringType()), T.StructField("record", T.StringType())])
    arrays = [
        F.when(
            routed.accepts(r.name),
            F.array(F.struct(F.lit(r.name).alias("route_name"), record_json(routed.values(r.name)).alias("record"))),
        ).otherwise(F.array().cast(T.ArrayType(element)))
        for r in routes
    ]
    return routed.df.select("topic", "partition", "offset", F.inline(F.concat(*arrays))).select(
        "route_name", "topic", "partition", "offset", "record"
    )


def spec_driven_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route declared in the specification applied to the archive, values in long form.

    One row per accepted (delivery, route, output column) with the value as text.
    """
    prepare(spark)
    routes = routes_at(spark, data_dir)
    routed = route_messages(deliveries_at(spark, data_dir), routes)
    element = T.StructType(
        [
            T.StructField("route_name", T.StringType()),
            T.StructField("column", T.StringType()),
            T.StructField("value", T.StringType()),
        ]
    )
    from logflow.operators.routing import route_named_values, slot_layout

    layout = slot_layout(routes)
    arrays = []
    for r in routes:
        cells = [
            F.struct(F.lit(r.name).alias("route_name"), F.lit(name).alias("column"), col.cast("string").alias("value"))
            for name, col in route_named_values(r, layout)
        ]
        arrays.append(F.when(routed.accepts(r.name), F.array(*cells)).otherwise(F.array().cast(T.ArrayType(element))))
    return routed.df.select("topic", "partition", "offset", F.inline(F.concat(*arrays))).select(
        "route_name", "topic", "partition", "offset", "column", "value"
    )


def append_inferred(spark: SparkSession, records: DataFrame, table_path: str, stage_root: str, partition_col: str) -> None:
    """Append JSON records one ``partition_col`` value at a time to a table created by the first append.

    ``records`` has a ``record`` column (JSON object text holding ``partition_col``) and the
    ``partition_col`` itself. Each batch's schema is inferred from its records (union of keys, widened
    types, sorted by name); the batch is then aligned to the table by column name, so a batch missing
    a column still appends, while a column the table lacks is an error.
    """
    days = [r[0] for r in records.select(partition_col).distinct().orderBy(partition_col).collect()]
    for i, day in enumerate(days):
        stage = f"{stage_root}/batch-{i:05d}"
        records.where(F.col(partition_col) == day).select("record").write.mode("overwrite").text(stage)
        batch = spark.read.json(stage)
        batch = batch.withColumn(partition_col, F.col(partition_col).cast("string"))
        if path_exists(spark, table_path):
            data_schema = T.StructType([f for f in spark.read.orc(table_path).schema.fields if f.name != partition_col])
            target = T.StructType(data_schema.fields + [T.StructField(partition_col, T.StringType())])
            batch = align_to(batch, target)
        append(batch, table_path, [partition_col])


def append_inferred_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_logs serialized as JSON records and appended day by day with inferred schemas."""
    from logflow.plans.common import route_rows_at

    prepare(spark)
    routes = routes_at(spark, data_dir)
    rows = route_rows_at(spark, data_dir, "request_logs")
    records = rows.select(record_json([F.col(c) for c in rows.columns]).alias("record"), "c_date")
    run = new_run_dir(spark, "inferred-append")
    table = f"{run}/request_logs"
    # Stored once by day, so that each day's batch reads only its own records.
    records.write.partitionBy("c_date").parquet(f"{run}/_records")
    append_inferred(spark, spark.read.schema(records.schema).parquet(f"{run}/_records"), table, f"{run}/_stage", "c_date")
    schema = routes.by_name("request_logs").output_schema()
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return read_table(spark, table, schema).select(*schema.fieldNames())
