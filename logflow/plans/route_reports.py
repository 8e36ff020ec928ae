"""Reports over routing outcomes and payload shapes: accounting, rejects, lateness, keys and drift.

Each report judges the archive once under the route specification and aggregates; aggregations
combine map-side, so a hot key or topic costs no more than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logflow.functions.payload import (
    decode_text,
    explode_keys,
    is_single_object,
    json_type,
    object_value,
    parse_document,
)
from logflow.operators.routing import REJECTED, TYPE_KEY, UNROUTED, materialize
from logflow.plans.common import batch_start, exact_time, messages_at, prepare, routed_at, routes_at, utc_day
from logflow.plans.stored import stored_ledger


def message_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and UTC broker day: deliveries accepted, rejected and left unrouted."""
    ledger = stored_ledger(spark, data_dir)
    o = F.col("outcome")
    return ledger.groupBy("topic", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(~o.isin(REJECTED, UNROUTED)).alias("accepted"),
        F.count_if(o == REJECTED).alias("rejected"),
        F.count_if(o == UNROUTED).alias("unrouted"),
    )


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects per topic and first failing reason, with first and last broker time."""
    ledger = stored_ledger(spark, data_dir)
    return (
        ledger.where(F.col("outcome") == REJECTED)
        .groupBy("topic", "reject_reason")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    )


def reject_samples_per_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct rejected payload per topic and reason, with its deliveries and those of the reason."""
    rejected = routed_at(spark, data_dir).df.where(F.col("outcome") == REJECTED)
    payloads = rejected.groupBy("topic", "reject_reason", F.col("value_text").alias("payload")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    totals = reject_reason_summary(spark, data_dir).select("topic", "reject_reason", F.col("deliveries").alias("reason_deliveries"))
    return payloads.join(totals, ["topic", "reject_reason"]).select(
        "topic", "reject_reason", "payload", "deliveries", "first_seen", "last_seen", "reason_deliveries"
    )


def route_table_freshness(spark: SparkSession, data_dir: str, max_age: str = "1 day") -> DataFrame:
    """Newest day and broker time that each route table received; stale when older than ``max_age``.

    Age is measured from the newest delivery of the whole archive. A ``c_date`` that is no calendar
    date is left out of the newest day.
    """
    routed = routed_at(spark, data_dir)
    newest = []
    for r in routed.routes:
        accepted = routed.accepts(r.name)
        c_date = F.when(accepted, routed.value_of(r.name, "c_date"))
        real = c_date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_timestamp(c_date, F.lit("yyyy-MM-dd")).isNotNull()
        newest.append(
            F.struct(
                F.lit(r.name).alias("route_name"),
                F.max(F.when(real, c_date)).alias("newest_c_date"),
                F.max(F.when(accepted, F.col("timestamp"))).alias("newest_loaded_at"),
            )
        )
    summary = routed.df.agg(F.max("timestamp").alias("now"), F.array(*newest).alias("routes"))
    stale = F.coalesce(F.col("newest_loaded_at") < F.col("now") - F.expr(f"INTERVAL {max_age}"), F.lit(True))
    return summary.select("now", F.inline("routes")).select("route_name", "newest_c_date", "newest_loaded_at", stale.alias("stale"))


def daily_route_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each route table gains per c_date, and how many arrived on a different (later) broker day."""
    ledger = stored_ledger(spark, data_dir)
    accepted = ledger.where(~F.col("outcome").isin(REJECTED, UNROUTED)).select(
        F.col("outcome").alias("route_name"), "c_date", utc_day(F.col("timestamp")).alias("_day")
    )
    return accepted.groupBy("route_name", "c_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("c_date") != F.col("_day")).alias("late_rows")
    )


def late_arrival_report(spark: SparkSession, data_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Accepted records that reached the broker more than ``threshold_seconds`` after their c_time."""
    ledger = stored_ledger(spark, data_dir)
    accepted = ledger.where(~F.col("outcome").isin(REJECTED, UNROUTED)).select(
        F.col("outcome").alias("route_name"), "topic", "partition", "offset", "c_time", "timestamp"
    )
    event = exact_time(F.col("c_time"))
    delay_micros = F.unix_micros(F.col("timestamp")) - F.unix_micros(event)
    delay = F.floor(delay_micros / 1_000_000).cast("bigint")
    return (
        accepted.withColumn("delay_seconds", delay)
        .where(event.isNotNull() & (delay_micros > threshold_seconds * 1_000_000))
        .select("route_name", "topic", "partition", "offset", "c_time", "timestamp", "delay_seconds")
    )


def batch_route_counts(spark: SparkSession, data_dir: str, cycle_seconds: int = 60) -> DataFrame:
    """Per micro-batch (broker time cut every ``cycle_seconds``) and topic: deliveries per outcome."""
    ledger = stored_ledger(spark, data_dir)
    return ledger.groupBy(batch_start(F.col("timestamp"), cycle_seconds).alias("batch_start"), "topic", "outcome").agg(
        F.count(F.lit(1)).alias("deliveries")
    )


# ---------------------------------------------------------------------------------------------
# Payload shapes


def _objects(messages: DataFrame) -> DataFrame:
    """Deliveries whose payload is exactly one JSON object with no key repeated: adds ``obj``."""
    text = decode_text(F.col("value"))
    parsed = materialize(
        messages.select("topic", "partition", "offset", "timestamp", text.alias("value_text")),
        [
            F.col("topic"),
            F.col("partition"),
            F.col("offset"),
            F.col("timestamp"),
            F.col("value_text"),
            parse_document(F.col("value_text")).alias("doc"),
        ],
    )
    return parsed.where(is_single_object(F.col("value_text"), F.col("doc"))).withColumn("obj", object_value(F.col("doc")))


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level payload keys per topic, by JSON value type, with the deliveries carrying them."""
    prepare(spark)
    objects = _objects(messages_at(spark, data_dir)).select("topic", "obj")
    keys = explode_keys(objects, "obj")
    return keys.groupBy("topic", "key", json_type(F.col("value")).alias("json_type")).agg(F.count(F.lit(1)).alias("deliveries"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload keys a route's deliveries carry but its declaration ignores, with volume and first sighting.

    Keys are lowercased for case-folding routes and exact otherwise; ``messageTypeId`` is not drift.
    """
    routed = routed_at(spark, data_dir)
    element = T.StructType([T.StructField("route_name", T.StringType()), T.StructField("obj", T.VariantType())])
    arrays = []
    for r in routed.routes:
        doc = F.col("folded") if r.fold_case else F.col("doc")
        arrays.append(
            F.when(routed.judged_by(r.name), F.array(F.struct(F.lit(r.name).alias("route_name"), object_value(doc).alias("obj")))).otherwise(
                F.array().cast(T.ArrayType(element))
            )
        )
    judged = routed.df.select("timestamp", F.inline(F.concat(*arrays)))
    keys = explode_keys(judged, "obj").drop("obj", "value")
    declared = F.lit(False)
    for r in routed.routes:
        known = sorted({r.lookup_key(f) for f in r.fields} | {TYPE_KEY.lower() if r.fold_case else TYPE_KEY})
        declared = F.when(F.col("route_name") == r.name, F.col("key").isin(known)).otherwise(declared)
    return (
        keys.where(~declared)
        .groupBy("route_name", "key")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min("timestamp").alias("first_seen"))
    )


def case_collisions(objects: DataFrame) -> DataFrame:
    """Per delivery, folded keys that two or more distinct original keys lowercase to.

    Works inside each row (no shuffle): the key list is folded, grouped and filtered with
    higher-order functions.
    """
    keys = F.json_object_keys(F.col("value_text"))
    folded = F.array_distinct(F.transform(keys, lambda k: F.lower(k)))
    groups = F.transform(
        folded,
        lambda fk: F.struct(
            fk.alias("folded_key"),
            F.array_sort(F.array_distinct(F.filter(keys, lambda k: F.lower(k) == fk))).alias("spellings"),
        ),
    )
    colliding = F.filter(groups, lambda g: F.size(g["spellings"]) >= 2)
    return objects.select("topic", "partition", "offset", F.inline(colliding)).select(
        "topic", "partition", "offset", "folded_key", F.array_join("spellings", ",").alias("spellings")
    )


def case_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads on case-folding topics whose keys collide once lowercased (rejected as malformed)."""
    prepare(spark)
    routes = routes_at(spark, data_dir)
    msgs = messages_at(spark, data_dir).where(F.col("topic").isin(routes.fold_topics()))
    return case_collisions(_objects(msgs))


def field_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and field: how often the value is absent, JSON null, convertible or not convertible.

    Every field of every judged delivery is classified on its own, not only the first failure.
    """
    routed = routed_at(spark, data_dir)
    element = T.StructType(
        [
            T.StructField("route_name", T.StringType()),
            T.StructField("field_key", T.StringType()),
            T.StructField("state", T.StringType()),
        ]
    )
    arrays = []
    for r in routed.routes:
        cells = []
        for check in routed.field_checks(r.name):
            state = (
                F.when(~check.present, F.lit("absent"))
                .when(check.json_null, F.lit("json_null"))
                .when(F.coalesce(check.converted.ok, F.lit(False)), F.lit("converted"))
                .otherwise(F.lit("invalid"))
            )
            cells.append(F.struct(F.lit(r.name).alias("route_name"), F.lit(check.field.key).alias("field_key"), state.alias("state")))
        arrays.append(F.when(routed.judged_by(r.name), F.array(*cells)).otherwise(F.array().cast(T.ArrayType(element))))
    states = routed.df.select(F.inline(F.concat(*arrays)))
    return states.groupBy("route_name", "field_key").agg(
        *[F.count_if(F.col("state") == s).alias(s) for s in ("absent", "json_null", "converted", "invalid")]
    )
