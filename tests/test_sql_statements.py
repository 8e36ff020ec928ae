"""Queries that have a DuckDB statement of their result are compared with it over the test tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
import pytest

from logflow.plans import archive, positions

TABLES = ["topic_messages", "offset_commits", "partition_bounds", "route_fields"]

CASES = {
    "start_offsets_without_commit": (positions.start_offsets_without_commit, positions.START_OFFSETS_WITHOUT_COMMIT_SQL),
    "resume_positions": (positions.resume_positions, positions.RESUME_POSITIONS_SQL),
    "replay_ranges_after_stop": (positions.replay_ranges_after_stop, positions.REPLAY_RANGES_AFTER_STOP_SQL),
    "consumer_lag": (positions.consumer_lag, positions.CONSUMER_LAG_SQL),
    "commit_regressions": (positions.commit_regressions, positions.COMMIT_REGRESSIONS_SQL),
    "stalled_topics": (positions.stalled_topics, positions.STALLED_TOPICS_SQL),
    "batch_offset_ranges": (positions.batch_offset_ranges, positions.BATCH_OFFSET_RANGES_SQL),
    "advance_committed_offsets": (positions.advance_committed_offsets, positions.ADVANCE_COMMITTED_OFFSETS_SQL),
    "collapse_producer_retries": (archive.collapse_producer_retries, archive.COLLAPSE_PRODUCER_RETRIES_SQL),
    "dedup_messages": (archive.dedup_messages, archive.DEDUP_MESSAGES_SQL),
    "duplicate_delivery_report": (archive.duplicate_delivery_report, archive.DUPLICATE_DELIVERY_REPORT_SQL),
    "offset_gap_audit": (archive.offset_gap_audit, archive.OFFSET_GAP_AUDIT_SQL),
    "hot_key_report": (archive.hot_key_report, archive.HOT_KEY_REPORT_SQL),
    "partition_skew_report": (archive.partition_skew_report, archive.PARTITION_SKEW_REPORT_SQL),
    "volume_anomalies": (archive.volume_anomalies, archive.VOLUME_ANOMALIES_SQL),
    "user_activity_sessions": (archive.user_activity_sessions, archive.USER_ACTIVITY_SESSIONS_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.replace(microsecond=(v.microsecond // 1000) * 1000)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, which, name):
    fn, sql = CASES[name]
    data_dir = f"{data_root}/{which}"
    got = collections.Counter(tuple(_norm(x) for x in row) for row in fn(spark, data_dir).collect())
    want = collections.Counter(_duck(data_dir, sql))
    assert got == want


def test_sessions_stitch_across_small_buckets(spark, data_root):
    """Sessions found in 10-minute buckets and stitched equal sessions found in one ordered scan."""
    from pyspark.sql import functions as F

    from logflow.operators.archive_ops import one_per_position, sessions
    from logflow.sources.archive import read_messages

    data_dir = f"{data_root}/sf0.001"
    msgs = read_messages(spark, data_dir).where(F.col("topic").isin("learning_events", "online_requests") & F.col("key").isNotNull())
    events = one_per_position(msgs).select(F.make_valid_utf8(F.col("key").cast("string")).alias("user_key"), "timestamp")
    got = collections.Counter(tuple(_norm(x) for x in r) for r in sessions(events, "user_key", "timestamp", 1800, bucket_seconds=600).collect())
    assert got == collections.Counter(_duck(data_dir, archive.USER_ACTIVITY_SESSIONS_SQL))
