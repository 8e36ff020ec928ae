"""Consumer positions over message tables: start, resume, ranges, advancement, lag and audits.

A position is the first offset not yet processed in a (topic, partition). Positions and retention
snapshots are small per-partition tables; they are reduced with ``max_by`` aggregates (greatest
time wins, ties to the greater offset) and joined to per-partition summaries, never to raw rows
except where a filter of deliveries needs them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = ["topic", "partition"]
SMALLEST = "smallest"


def partition_span(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): smallest archived offset and largest plus one."""
    return messages.groupBy(*PART).agg(
        F.min("offset").alias("earliest_start"), (F.max("offset") + 1).alias("latest_start")
    )


def latest_commits(commits: DataFrame, group_id: str | None = None, before=None) -> DataFrame:
    """Stored position per (group, topic, partition): the commit with greatest committed_at
    (ties: greatest next_offset). ``before`` keeps only commits strictly before that time."""
    c = commits
    if group_id is not None:
        c = c.where(F.col("group_id") == group_id)
    if before is not None:
        c = c.where(F.col("committed_at") < F.lit(before).cast("timestamp"))
    return c.groupBy("group_id", *PART).agg(
        F.max_by(F.col("next_offset"), F.struct(F.col("committed_at"), F.col("next_offset"))).alias("committed_offset"),
        F.max("committed_at").alias("last_commit_at"),
    )


def latest_bounds(bounds: DataFrame) -> DataFrame:
    """Retention per (topic, partition) from the newest snapshot (ties: greatest latest_offset)."""
    return bounds.groupBy(*PART).agg(
        F.max_by(
            F.struct(F.col("earliest_offset"), F.col("latest_offset")),
            F.struct(F.col("observed_at"), F.col("latest_offset")),
        ).alias("b")
    ).select(*PART, F.col("b.earliest_offset").alias("earliest_offset"), F.col("b.latest_offset").alias("latest_offset"))


def resume_positions(
    messages: DataFrame, commits: DataFrame, bounds: DataFrame, group_id: str, policy: str = "largest"
) -> DataFrame:
    """Where each archived partition resumes: the committed position, never below retention.

    Without a snapshot, retention is the archived span. Without a commit, the reset policy decides:
    ``smallest`` starts at the earliest offset, anything else at the latest. No upper clamp.
    """
    span = partition_span(messages)
    committed = latest_commits(commits, group_id).select(*PART, "committed_offset")
    b = latest_bounds(bounds)
    j = span.join(committed, PART, "left").join(b, PART, "left")
    earliest = F.coalesce(F.col("earliest_offset"), F.col("earliest_start"))
    latest = F.coalesce(F.col("latest_offset"), F.col("latest_start"))
    reset = earliest if policy == SMALLEST else latest
    start = F.when(F.col("committed_offset").isNotNull(), F.greatest(earliest, F.col("committed_offset"))).otherwise(reset)
    basis = (
        F.when(F.col("committed_offset").isNull(), F.lit("reset"))
        .when(F.col("committed_offset") < earliest, F.lit("retention"))
        .otherwise(F.lit("committed"))
    )
    return j.select(
        *PART,
        "committed_offset",
        earliest.alias("earliest_offset"),
        latest.alias("latest_offset"),
        start.alias("start_offset"),
        basis.alias("basis"),
    )


def from_positions(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Deliveries at or after their partition's start offset (one small row per partition joined)."""
    s = starts.select(*PART, F.col("start_offset").alias("_start"))
    return messages.join(s, PART).where(F.col("offset") >= F.col("_start")).drop("_start")


def replay_ranges(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Per partition: from the resume position to the archive end, with distinct and total counts."""
    span = partition_span(messages).select(*PART, F.col("latest_start").alias("until_offset"))
    pending = (
        from_positions(messages, starts)
        .groupBy(*PART)
        .agg(F.count_distinct("offset").alias("pending"), F.count(F.lit(1)).alias("pending_deliveries"))
    )
    return (
        starts.select(*PART, F.col("start_offset").alias("from_offset"))
        .join(span, PART)
        .join(pending, PART, "left")
        .select(
            *PART,
            "from_offset",
            "until_offset",
            F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
            F.coalesce("pending_deliveries", F.lit(0)).cast("bigint").alias("pending_deliveries"),
        )
    )


def batch_ranges(messages: DataFrame, batch_col: Column) -> DataFrame:
    """Offset range each batch covered per partition; the end is exclusive; idle partitions give no row."""
    return messages.groupBy(batch_col.alias("batch_start"), *PART).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def advance_positions(old: DataFrame, batch: DataFrame, ok_topics: list[str] | None) -> DataFrame:
    """New positions after a batch: the batch end for partitions of successful topics, else the old one.

    ``old`` has (topic, partition, committed_offset); ``batch`` the deliveries of the batch.
    A partition of a failed topic without an old position gives no row.
    """
    ends = batch.groupBy(*PART).agg((F.max("offset") + 1).alias("_end"))
    ok = F.lit(True) if ok_topics is None else F.col("topic").isin(ok_topics)
    j = old.select(*PART, F.col("committed_offset").alias("_old")).join(ends, PART, "full")
    nxt = F.when(ok & F.col("_end").isNotNull(), F.col("_end")).otherwise(F.col("_old"))
    return j.where(nxt.isNotNull()).select(
        *PART,
        nxt.alias("next_offset"),
        F.coalesce(nxt != F.col("_old"), F.lit(True)).alias("changed"),
    )


def consumer_lag(commits: DataFrame, bounds: DataFrame) -> DataFrame:
    """Lag of each group's stored position behind the newest snapshot, and whether it has expired."""
    pos = latest_commits(commits)
    b = latest_bounds(bounds)
    j = pos.join(b, PART, "left")
    return j.select(
        "group_id",
        *PART,
        "committed_offset",
        "latest_offset",
        (F.col("latest_offset") - F.col("committed_offset")).alias("lag"),
        F.when(F.col("earliest_offset").isNotNull(), F.col("committed_offset") < F.col("earliest_offset")).alias("expired"),
    )


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits whose position is below the one just before it (order: committed_at, next_offset)."""
    keys = ["group_id", *PART, "committed_at", "next_offset"]
    distinct = commits.select(*keys).distinct()
    w = Window.partitionBy("group_id", *PART).orderBy("committed_at", "next_offset")
    with_prev = distinct.withColumn("previous_offset", F.lag("next_offset").over(w))
    return with_prev.where(F.col("next_offset") < F.col("previous_offset")).select(*keys, "previous_offset")


def lag_history(commits: DataFrame, bounds: DataFrame) -> DataFrame:
    """Every distinct commit with its lag behind the snapshot nearest in time (ties: the earlier one).

    Commits and snapshots of a partition are laid on one time line, so the nearest snapshots before and
    after each commit are found without joining every pair. The line is cut into days, and what lies
    beyond a day's edges comes from a summary of the other days, so no task holds a whole partition.
    """
    distinct = commits.select("group_id", *PART, "committed_at", "next_offset").distinct()
    snapshots = bounds.groupBy(*PART, "observed_at").agg(F.max(F.struct("latest_offset", "earliest_offset")).alias("range"))
    snapshot = F.struct("observed_at", "range.latest_offset", "range.earliest_offset")
    line = distinct.withColumn("at", F.col("committed_at")).unionByName(
        snapshots.select(*PART, F.col("observed_at").alias("at"), snapshot.alias("snapshot")), allowMissingColumns=True
    )
    line = line.withColumn("day", F.date_trunc("day", "at"))

    days = line.groupBy(*PART, "day").agg(F.min("snapshot").alias("first"), F.max("snapshot").alias("last"))
    earlier = Window.partitionBy(*PART).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*PART).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    edges = days.select(*PART, "day", F.last("last", True).over(earlier).alias("earlier"), F.last("first", True).over(later).alias("later"))

    up = Window.partitionBy(*PART, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*PART, "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = line.select("*", F.last("snapshot", True).over(up).alias("_before"), F.last("snapshot", True).over(down).alias("_after"))
    near = near.where(F.col("committed_at").isNotNull()).join(edges, [*PART, "day"])
    near = near.withColumn("before", F.coalesce("_before", "earlier")).withColumn("after", F.coalesce("_after", "later"))
    to_before = F.unix_micros("committed_at") - F.unix_micros("before.observed_at")
    to_after = F.unix_micros("after.observed_at") - F.unix_micros("committed_at")
    nearest = F.when(F.col("after").isNull() | (to_before <= to_after), F.col("before")).otherwise(F.col("after"))
    return near.withColumn("near", nearest).select(
        "group_id",
        *PART,
        "committed_at",
        "next_offset",
        F.col("near.observed_at").alias("observed_at"),
        (F.col("near.latest_offset") - F.col("next_offset")).alias("lag"),
        (F.col("next_offset") < F.col("near.earliest_offset")).alias("expired"),
    )


def stalled_topics(commits: DataFrame, messages: DataFrame, grace_seconds: int = 3600) -> DataFrame:
    """Topics a group stopped committing while deliveries kept arriving (later than last commit + grace)."""
    last_commit = commits.groupBy("group_id", "topic").agg(F.max("committed_at").alias("last_commit_at"))
    last_msg = messages.groupBy("topic").agg(F.max("timestamp").alias("last_message_at"))
    j = last_commit.join(last_msg, "topic", "left")
    stalled = F.coalesce(
        F.col("last_message_at") > F.col("last_commit_at") + F.make_dt_interval(secs=F.lit(grace_seconds)),
        F.lit(False),
    )
    return j.select("group_id", "topic", "last_commit_at", "last_message_at", stalled.alias("stalled"))


def starting_offsets_json(positions: DataFrame) -> str:
    """Positions as the JSON that a Kafka source takes in ``startingOffsets``.

    One row per partition reaches the driver.
    """
    import json

    out: dict[str, dict[str, int]] = {}
    for r in positions.select("topic", "partition", "start_offset").collect():
        out.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start_offset"])
    return json.dumps(out, sort_keys=True)
