"""Jobs over consumer positions: where to start, what to replay, lag, regressions and catch-up loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logflow.operators import offsets as O
from logflow.operators.archive_ops import OFFSET_RANGE
from logflow.operators.routing import RouteSet, route_messages
from logflow.plans.common import batch_start, messages_at, prepare, routes_at
from logflow.plans.loads import LEDGER_SCHEMA, read_ledger
from logflow.session import new_run_dir
from logflow.sinks.route_writer import staged, write_by_topic
from logflow.sinks.tables import BATCH_COLUMN, TableLayout, append, path_exists
from logflow.sources.archive import read_offset_commits, read_partition_bounds

DEFAULT_GROUP = "ingest-main"
DEFAULT_POLICY = "largest"


def start_offsets_without_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start position of every archived partition under the earliest and the latest reset policy."""
    prepare(spark)
    return O.partition_span(messages_at(spark, data_dir))


def resume_positions(spark: SparkSession, data_dir: str, group_id: str = DEFAULT_GROUP, policy: str = DEFAULT_POLICY) -> DataFrame:
    """Resume position per partition: committed, clamped up to the oldest retained offset, else reset."""
    prepare(spark)
    return O.resume_positions(
        messages_at(spark, data_dir), read_offset_commits(spark, data_dir), read_partition_bounds(spark, data_dir), group_id, policy
    )


def replay_ranges_after_stop(spark: SparkSession, data_dir: str, group_id: str = DEFAULT_GROUP, policy: str = DEFAULT_POLICY) -> DataFrame:
    """Work a restart must replay per partition: from the resume position to the archive end."""
    prepare(spark)
    return O.replay_ranges(messages_at(spark, data_dir), start_positions(spark, data_dir, group_id, policy))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each group's stored position lags the broker, and whether retention already passed it."""
    prepare(spark)
    return O.consumer_lag(read_offset_commits(spark, data_dir), read_partition_bounds(spark, data_dir))


def commit_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards (manual resets)."""
    prepare(spark)
    return O.commit_regressions(read_offset_commits(spark, data_dir))


def stalled_topics(spark: SparkSession, data_dir: str, grace_seconds: int = 3600) -> DataFrame:
    """Topics whose commits stopped while deliveries kept arriving: a silently stopped route."""
    prepare(spark)
    return O.stalled_topics(read_offset_commits(spark, data_dir), messages_at(spark, data_dir), grace_seconds)


def batch_offset_ranges(spark: SparkSession, data_dir: str, cycle_seconds: int = 60) -> DataFrame:
    """Offset range each micro-batch (cut by broker time every ``cycle_seconds``) covered per partition."""
    prepare(spark)
    msgs = messages_at(spark, data_dir)
    return O.batch_ranges(msgs, batch_start(F.col("timestamp"), cycle_seconds))


def advance_committed_offsets(
    spark: SparkSession,
    data_dir: str,
    group_id: str = DEFAULT_GROUP,
    start=None,
    end=None,
    ok_topics: list[str] | None = None,
) -> DataFrame:
    """Positions after the batch of broker time [start, end): advanced only for successful topics.

    The old position is the group's newest commit before ``start``; an unbounded window starts with
    no stored position.
    """
    prepare(spark)
    msgs = messages_at(spark, data_dir)
    if start is not None:
        msgs = msgs.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        msgs = msgs.where(F.col("timestamp") < F.lit(end).cast("timestamp"))
    commits = read_offset_commits(spark, data_dir)
    if start is None:
        commits = commits.where(F.lit(False))
    old = O.latest_commits(commits, group_id, before=start).select("topic", "partition", "committed_offset")
    return O.advance_positions(old, msgs, ok_topics)


def start_positions(spark: SparkSession, data_dir: str, group_id: str, policy: str) -> DataFrame:
    """Where each partition resumes, stored first.

    Spark knows the size of a stored table, so it sends these few rows to the deliveries instead of
    shuffling all deliveries to them.
    """
    starts = O.resume_positions(
        messages_at(spark, data_dir), read_offset_commits(spark, data_dir), read_partition_bounds(spark, data_dir), group_id, policy
    )
    path = new_run_dir(spark, "start-positions")
    starts.write.parquet(path)
    return spark.read.schema(starts.schema).parquet(path)


def load_batch(
    batch: DataFrame,
    routes: RouteSet,
    layout: TableLayout,
    positions: DataFrame,
    number: int,
    group_id: str,
    before_write: Callable[[str, str], None] | None = None,
) -> dict[str, str]:
    """Load one batch of deliveries and store the positions after it; returns the error of each failed topic.

    ``positions`` has (topic, partition, committed_offset). A failed topic keeps its old position while
    the others advance, and loading the batch again rewrites what the topic left.
    """
    with staged(route_messages(batch, routes).fan_out()) as routed:
        done, errors = write_by_topic(routed, layout, str(number), before_write)
        advanced = O.advance_positions(positions, routed.df, done)
        append(advanced.withColumn("group_id", F.lit(group_id)), f"{layout.positions}/batch={number}")
    return errors


def read_positions(spark: SparkSession, layout: TableLayout, number: int) -> DataFrame:
    """(topic, partition, committed_offset) as stored after a batch."""
    stored = spark.read.schema("topic STRING, partition INT, next_offset BIGINT").orc(f"{layout.positions}/batch={number}")
    return stored.withColumnRenamed("next_offset", "committed_offset")


def resume_after_stop(spark: SparkSession, data_dir: str, group_id: str = DEFAULT_GROUP, policy: str = DEFAULT_POLICY) -> DataFrame:
    """Restart from stored positions (clamped to retention), load what follows and store new positions.

    Returns the ledger of the deliveries loaded: topic, partition, offset, outcome, reject_reason.
    """
    prepare(spark)
    starts = start_positions(spark, data_dir, group_id, policy)
    layout = TableLayout(new_run_dir(spark, "resume"))
    old = starts.select("topic", "partition", F.col("start_offset").alias("committed_offset"))
    errors = load_batch(O.from_positions(messages_at(spark, data_dir), starts), routes_at(spark, data_dir), layout, old, 1, group_id)
    if errors:
        raise RuntimeError(f"topics failed: {errors}")
    return read_ledger(spark, layout)


def assign_rounds(pending: DataFrame, per_round: int, range_size: int = OFFSET_RANGE) -> DataFrame:
    """Add ``round``: distinct offsets of a partition, ascending, taken ``per_round`` at a time.

    The rank of an offset among its partition's distinct pending offsets is the count in earlier
    offset ranges (a prefix sum over one row per range) plus its dense rank inside its own range, so
    no task orders a whole partition. Copies of a position share its round.
    """
    d = pending.withColumn("_range", F.floor(F.col("offset") / range_size))
    per_range = d.groupBy("topic", "partition", "_range").agg(F.count_distinct("offset").alias("_n"))
    w = Window.partitionBy("topic", "partition").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_range.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    inner = Window.partitionBy("topic", "partition", "_range").orderBy("offset")
    ranked = d.withColumn("_local", F.dense_rank().over(inner) - 1).join(prefix, ["topic", "partition", "_range"])
    rank = F.col("_before") + F.col("_local")
    return ranked.withColumn("round", (F.floor(rank / per_round) + 1).cast("int")).drop("_range", "_local", "_before")


def offset_rounds(pending: DataFrame, per_round: int) -> DataFrame:
    """First and last offset of each round per partition, from the offsets of the pending deliveries alone."""
    ranked = assign_rounds(pending.select("topic", "partition", "offset"), per_round)
    return ranked.groupBy("topic", "partition", "round").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))


def incremental_catchup(
    spark: SparkSession,
    data_dir: str,
    group_id: str = DEFAULT_GROUP,
    policy: str = DEFAULT_POLICY,
    per_round: int = 10_000,
) -> DataFrame:
    """Catch up from stored positions in rounds of at most ``per_round`` offsets per partition.

    Each round reads only its own offsets, appends its accepted rows and rejects, then stores the
    partitions' new positions. A topic that fails stops where it is and is reported at the end.
    Returns the ledger with each delivery's round.
    """
    prepare(spark)
    msgs, routes = messages_at(spark, data_dir), routes_at(spark, data_dir)
    starts = start_positions(spark, data_dir, group_id, policy)
    layout = TableLayout(new_run_dir(spark, "catchup"))
    offset_rounds(O.from_positions(msgs, starts), per_round).write.parquet(f"{layout.root}/_rounds")
    rounds = spark.read.parquet(f"{layout.root}/_rounds")
    positions = starts.select("topic", "partition", F.col("start_offset").alias("committed_offset"))
    failed: dict[str, str] = {}
    for number in range(1, (rounds.agg(F.max("round")).first()[0] or 0) + 1):
        ranges = rounds.where((F.col("round") == number) & ~F.col("topic").isin(list(failed))).drop("round")
        low, high = ranges.agg(F.min("first"), F.max("last")).first()
        if low is None:
            break
        # The plain bounds let the scan skip files and row groups that no partition needs in this round.
        near = msgs.where(F.col("offset").between(low, high))
        batch = near.join(ranges, ["topic", "partition"]).where(F.col("offset").between(F.col("first"), F.col("last"))).drop("first", "last")
        failed |= load_batch(batch, routes, layout, positions, number, group_id)
        positions = read_positions(spark, layout, number)
    if failed:
        raise RuntimeError(f"topics failed: {failed}")
    columns = ["topic", "partition", "offset", "round", "outcome", "reject_reason"]
    if not path_exists(spark, layout.ledger):
        return read_ledger(spark, layout).withColumn("round", F.lit(None).cast("int")).select(*columns)
    stored = spark.read.schema(T.StructType([*LEDGER_SCHEMA.fields, T.StructField(BATCH_COLUMN, T.StringType())])).orc(layout.ledger)
    return stored.withColumn("round", F.substring_index(BATCH_COLUMN, ".", -1).cast("int")).select(*columns)


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag of every commit against the retention snapshot of its partition that is nearest in time."""
    prepare(spark)
    return O.lag_history(read_offset_commits(spark, data_dir), read_partition_bounds(spark, data_dir))


# DuckDB statements of the same results, over the tables registered as views under their names.
_LATEST_COMMIT_SQL = """
    SELECT group_id, topic, "partition", next_offset AS committed_offset FROM (
        SELECT *, row_number() OVER (
            PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, next_offset DESC) AS rn
        FROM offset_commits) WHERE rn = 1
"""
_LATEST_BOUNDS_SQL = """
    SELECT topic, "partition", earliest_offset, latest_offset FROM (
        SELECT *, row_number() OVER (
            PARTITION BY topic, "partition" ORDER BY observed_at DESC, latest_offset DESC) AS rn
        FROM partition_bounds) WHERE rn = 1
"""
_RESUME_CTES_SQL = f"""
    span AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi
             FROM topic_messages GROUP BY topic, "partition"),
    c AS (SELECT * FROM ({_LATEST_COMMIT_SQL}) WHERE group_id = 'ingest-main'),
    b AS ({_LATEST_BOUNDS_SQL}),
    st AS (
        SELECT s.topic, s."partition", c.committed_offset,
               coalesce(b.earliest_offset, s.lo) AS earliest_offset,
               coalesce(b.latest_offset, s.hi) AS latest_offset,
               CASE WHEN c.committed_offset IS NOT NULL
                    THEN greatest(coalesce(b.earliest_offset, s.lo), c.committed_offset)
                    ELSE coalesce(b.latest_offset, s.hi) END AS start_offset,
               CASE WHEN c.committed_offset IS NULL THEN 'reset'
                    WHEN c.committed_offset < coalesce(b.earliest_offset, s.lo) THEN 'retention'
                    ELSE 'committed' END AS basis,
               s.hi
        FROM span s
        LEFT JOIN c ON c.topic = s.topic AND c."partition" = s."partition"
        LEFT JOIN b ON b.topic = s.topic AND b."partition" = s."partition")
"""

START_OFFSETS_WITHOUT_COMMIT_SQL = """
SELECT topic, "partition", min("offset") AS earliest_start, max("offset") + 1 AS latest_start
FROM topic_messages GROUP BY topic, "partition"
"""

RESUME_POSITIONS_SQL = f"""
WITH {_RESUME_CTES_SQL}
SELECT topic, "partition", committed_offset, earliest_offset, latest_offset, start_offset, basis FROM st
"""

REPLAY_RANGES_AFTER_STOP_SQL = f"""
WITH {_RESUME_CTES_SQL},
p AS (SELECT m.topic, m."partition", count(DISTINCT m."offset") AS pending, count(*) AS pending_deliveries
      FROM topic_messages m JOIN st ON m.topic = st.topic AND m."partition" = st."partition"
      WHERE m."offset" >= st.start_offset GROUP BY m.topic, m."partition")
SELECT st.topic, st."partition", st.start_offset AS from_offset, st.hi AS until_offset,
       coalesce(p.pending, 0) AS pending, coalesce(p.pending_deliveries, 0) AS pending_deliveries
FROM st LEFT JOIN p ON p.topic = st.topic AND p."partition" = st."partition"
"""

CONSUMER_LAG_SQL = f"""
WITH c AS ({_LATEST_COMMIT_SQL}), b AS ({_LATEST_BOUNDS_SQL})
SELECT c.group_id, c.topic, c."partition", c.committed_offset, b.latest_offset,
       b.latest_offset - c.committed_offset AS lag,
       CASE WHEN b.earliest_offset IS NULL THEN NULL ELSE c.committed_offset < b.earliest_offset END AS expired
FROM c LEFT JOIN b ON b.topic = c.topic AND b."partition" = c."partition"
"""

COMMIT_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, "partition", committed_at, next_offset FROM offset_commits),
w AS (SELECT *, lag(next_offset) OVER (
          PARTITION BY group_id, topic, "partition" ORDER BY committed_at, next_offset) AS previous_offset
      FROM d)
SELECT group_id, topic, "partition", committed_at, next_offset, previous_offset
FROM w WHERE next_offset < previous_offset
"""

STALLED_TOPICS_SQL = """
WITH lc AS (SELECT group_id, topic, max(committed_at) AS last_commit_at FROM offset_commits GROUP BY group_id, topic),
lm AS (SELECT topic, max("timestamp") AS last_message_at FROM topic_messages GROUP BY topic)
SELECT lc.group_id, lc.topic, lc.last_commit_at, lm.last_message_at,
       coalesce(lm.last_message_at > lc.last_commit_at + INTERVAL 1 HOUR, false) AS stalled
FROM lc LEFT JOIN lm ON lm.topic = lc.topic
"""

BATCH_OFFSET_RANGES_SQL = """
SELECT to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS batch_start, topic, "partition",
       min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS deliveries
FROM topic_messages GROUP BY 1, 2, 3
"""

# With the default unbounded window every archived partition advances to its last offset plus one.
ADVANCE_COMMITTED_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") + 1 AS next_offset, true AS changed
FROM topic_messages GROUP BY topic, "partition"
"""
