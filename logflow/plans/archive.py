"""Jobs over the raw message archive: decoding, copies, gaps, skew, hot keys, volume and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators import archive_ops as A
from logflow.operators import offsets as O
from logflow.operators.retries import collapse_retries
from logflow.plans.common import messages_at, prepare

ACTIVITY_TOPICS = ["learning_events", "online_requests"]


def decode_payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery's payload as text, marking payloads that were not valid UTF-8."""
    prepare(spark)
    return A.decode_payloads(messages_at(spark, data_dir))


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one row per broker position, with the number of archived copies."""
    prepare(spark)
    return A.dedup_positions(messages_at(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions delivered more than once, and whether the copies agree."""
    prepare(spark)
    return A.duplicate_deliveries(messages_at(spark, data_dir))


def collapse_producer_retries(spark: SparkSession, data_dir: str, window_seconds: int = 60) -> DataFrame:
    """Messages without those that a producer sent again within a minute; the first record stands for all."""
    prepare(spark)
    return collapse_retries(messages_at(spark, data_dir), window_seconds)


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ranges missing inside each partition's archived span."""
    prepare(spark)
    return A.offset_gaps(messages_at(spark, data_dir))


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deliveries spread over partitions, and the key that dominates each partition."""
    prepare(spark)
    return A.partition_skew(messages_at(spark, data_dir))


def hot_key_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top keys by delivery volume per topic (load-test accounts, partition hot spots)."""
    prepare(spark)
    return A.hot_keys(messages_at(spark, data_dir), k)


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose delivery volume departs sharply (3x either way) from the trailing day's mean."""
    prepare(spark)
    return A.hourly_volume_anomalies(messages_at(spark, data_dir))


def user_activity_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each user's deliveries (one per position), split at gaps over 30 minutes."""
    prepare(spark)
    msgs = messages_at(spark, data_dir).where(F.col("topic").isin(ACTIVITY_TOPICS) & F.col("key").isNotNull())
    users = A.one_per_position(msgs.select("topic", "partition", "offset", "key", "timestamp"))
    events = users.select(F.make_valid_utf8(F.col("key").cast("string")).alias("user_key"), "timestamp")
    return A.sessions(events, "user_key", "timestamp", gap_seconds)


def sample_raw_messages(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """An independent per-position random sample of the archive (each position at most once)."""
    prepare(spark)
    return A.sample_positions(messages_at(spark, data_dir), fraction, seed)


def infer_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema of each topic's JSON object payloads: union of keys, widened types, sorted by name.

    One row per (topic, column) with the merged type of that key's values and how many payloads
    carry it; the position follows name order.
    """
    from logflow.functions.payload import decode_text, explode_keys, is_single_object, object_value, parse_document

    prepare(spark)
    msgs = messages_at(spark, data_dir).select("topic", decode_text(F.col("value")).alias("t"))
    docs = msgs.select("topic", parse_document(F.col("t")).alias("d"), "t")
    objects = docs.where(is_single_object(F.col("t"), F.col("d"))).select("topic", object_value(F.col("d")).alias("obj"))
    exploded = explode_keys(objects, "obj")
    merged = exploded.groupBy("topic", "key").agg(
        F.expr("schema_of_variant_agg(value)").alias("data_type"), F.count(F.lit(1)).alias("records")
    )
    from pyspark.sql import Window

    w = Window.partitionBy("topic").orderBy("key")
    return merged.select(
        "topic",
        F.row_number().over(w).cast("int").alias("position"),
        F.col("key").alias("column_name"),
        "data_type",
        "records",
    )


# DuckDB statements of the same results, over the tables registered as views under their names.
DEDUP_MESSAGES_SQL = """
SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
       any_value("timestamp") AS "timestamp", any_value(timestamp_type) AS timestamp_type, count(*) AS copies
FROM topic_messages GROUP BY topic, "partition", "offset"
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT {'k': key, 'v': value, 't': "timestamp"}) = 1 AS identical
FROM topic_messages GROUP BY topic, "partition", "offset" HAVING count(*) >= 2
"""

OFFSET_GAP_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
w AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM d)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" AS gap_end, "offset" - prev - 1 AS missing
FROM w WHERE "offset" - prev > 1
"""

HOT_KEY_REPORT_SQL = """
WITH per AS (SELECT topic, decode(key) AS k, count(*) AS n FROM topic_messages GROUP BY 1, 2),
tot AS (SELECT topic, sum(n) AS total FROM per GROUP BY topic),
r AS (SELECT topic, k, n, row_number() OVER (PARTITION BY topic ORDER BY n DESC, k ASC) AS rk
      FROM per WHERE k IS NOT NULL)
SELECT r.topic, CAST(rk AS INTEGER) AS "rank", k AS key, n AS deliveries, n / tot.total AS share
FROM r JOIN tot ON tot.topic = r.topic WHERE rk <= 10
"""

PARTITION_SKEW_REPORT_SQL = """
WITH t AS (SELECT topic, "partition", count(*) AS deliveries FROM topic_messages GROUP BY 1, 2),
k AS (SELECT topic, "partition", decode(key) AS k, count(*) AS n FROM topic_messages
      WHERE key IS NOT NULL GROUP BY 1, 2, 3),
dk AS (SELECT topic, "partition", count(*) AS distinct_keys FROM k GROUP BY 1, 2),
best AS (SELECT topic, "partition", k, n FROM (
           SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, k ASC) AS rn FROM k)
         WHERE rn = 1)
SELECT t.topic, t."partition", t.deliveries, t.deliveries / sum(t.deliveries) OVER (PARTITION BY t.topic) AS share,
       coalesce(dk.distinct_keys, 0) AS distinct_keys, best.k AS top_key, coalesce(best.n, 0) AS top_key_deliveries
FROM t
LEFT JOIN dk ON dk.topic = t.topic AND dk."partition" = t."partition"
LEFT JOIN best ON best.topic = t.topic AND best."partition" = t."partition"
"""

VOLUME_ANOMALIES_SQL = """
WITH h AS (SELECT topic, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour, count(*) AS n
           FROM topic_messages GROUP BY 1, 2),
sp AS (SELECT topic, min(hour) AS lo, max(hour) AS hi FROM h GROUP BY topic),
g AS (SELECT topic, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM sp),
f AS (SELECT g.topic, g.hour, coalesce(h.n, 0) AS deliveries FROM g
      LEFT JOIN h ON h.topic = g.topic AND h.hour = g.hour),
w AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY hour) AS idx,
             avg(deliveries) OVER (PARTITION BY topic ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS b
      FROM f)
SELECT topic, hour, deliveries,
       CASE WHEN idx > 24 THEN b END AS baseline,
       CASE WHEN idx > 24 AND b <> 0 THEN deliveries / b END AS ratio,
       coalesce(CASE WHEN idx > 24 AND b <> 0 THEN deliveries / b > 3 OR deliveries / b < 1.0 / 3 END, false) AS anomaly
FROM w
"""

USER_ACTIVITY_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", decode(key) AS user_key, "timestamp"
           FROM topic_messages WHERE topic IN ('learning_events', 'online_requests') AND key IS NOT NULL),
w AS (SELECT *, CASE WHEN lag("timestamp") OVER (PARTITION BY user_key ORDER BY "timestamp") IS NULL
                       OR "timestamp" - lag("timestamp") OVER (PARTITION BY user_key ORDER BY "timestamp")
                          > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_session FROM d),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_key ORDER BY "timestamp"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM w)
SELECT user_key, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS deliveries
FROM s GROUP BY user_key, sid
"""

COLLAPSE_PRODUCER_RETRIES_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM topic_messages),
w AS (SELECT *, lag("timestamp") OVER o AS prev FROM d WHERE value IS NOT NULL
      WINDOW o AS (PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset")),
r AS (SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" - prev > INTERVAL 60 SECOND THEN 1 ELSE 0 END) OVER (
                  PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM w),
f AS (SELECT *, row_number() OVER (PARTITION BY topic, key, value, run ORDER BY "timestamp", "partition", "offset") AS nth,
             count(*) OVER (PARTITION BY topic, key, value, run) AS records FROM r)
SELECT topic, "partition", "offset", key, value, "timestamp", records FROM f WHERE nth = 1
UNION ALL
SELECT topic, "partition", "offset", key, value, "timestamp", 1 FROM d WHERE value IS NULL
"""
