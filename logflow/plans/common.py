"""Shared steps of the jobs: session settings, the route specification and the message archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators.routing import RouteSet, Routed, route_messages, route_one, routes_from_spec, spread
from logflow.session import RECOMMENDED_CONF
from logflow.sources.archive import read_messages, read_route_fields, table_bytes

# Archive bytes that one task routes: about 70,000 deliveries, or 20 seconds of work.
TASK_BYTES = 4 * 2**20


def prepare(spark: SparkSession) -> None:
    """Broker and payload times are UTC; day texts and windows are computed in UTC."""
    for key in ("spark.sql.session.timeZone",):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def routes_at(spark: SparkSession, data_dir: str) -> RouteSet:
    return routes_from_spec(read_route_fields(spark, data_dir))


def messages_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, data_dir)


def deliveries_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive as input of routing: spread over all cores, in tasks that don't grow with the archive."""
    return spread(read_messages(spark, data_dir), -(-table_bytes(spark, data_dir, "topic_messages") // TASK_BYTES))


def routed_at(spark: SparkSession, data_dir: str, topics: list[str] | None = None) -> Routed:
    """All deliveries (of ``topics``, default all) judged by all routes of the specification."""
    prepare(spark)
    routes = routes_at(spark, data_dir).restrict(topics)
    msgs = deliveries_at(spark, data_dir)
    if topics is not None:
        msgs = msgs.where(F.col("topic").isin(topics))
    return route_messages(msgs, routes)


def route_rows_at(spark: SparkSession, data_dir: str, route_name: str) -> DataFrame:
    """Rows a route table receives from the whole archive (repeated deliveries kept)."""
    prepare(spark)
    routes = routes_at(spark, data_dir)
    return route_one(deliveries_at(spark, data_dir), routes, route_name).rows(route_name)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp as ``yyyy-MM-dd`` (the session time zone is UTC)."""
    return F.date_format(ts, "yyyy-MM-dd")


def batch_start(ts: Column, cycle_seconds: int) -> Column:
    """Start of the ``cycle_seconds`` batch holding ``ts``, counted from 1970-01-01 00:00:00 UTC."""
    micros = F.unix_micros(ts)
    step = F.lit(cycle_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def exact_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text that names a real calendar time, as a UTC timestamp, else null."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(shaped, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
