"""Catch-up rounds and resume loads against direct computations."""

from __future__ import annotations

import collections
from datetime import datetime

from pyspark.sql import functions as F

from logflow.operators import offsets as O
from logflow.plans import positions
from logflow.operators.routing import routes_from_spec
from logflow.plans.loads import read_ledger
from logflow.plans.positions import assign_rounds
from logflow.session import new_run_dir
from logflow.sinks.tables import TableLayout
from logflow.sources.archive import read_messages, read_offset_commits, read_partition_bounds, read_route_fields


def test_rounds_rank_distinct_offsets(spark, small_dir):
    msgs = read_messages(spark, small_dir)
    starts = O.resume_positions(msgs, read_offset_commits(spark, small_dir), read_partition_bounds(spark, small_dir), "ingest-main", "smallest")
    pending = O.from_positions(msgs, starts)
    # Small offset ranges and rounds, so ranks cross range edges and partitions need many rounds.
    got = assign_rounds(pending, per_round=7, range_size=16).select("topic", "partition", "offset", "round").collect()
    by_part = collections.defaultdict(set)
    for r in got:
        by_part[(r["topic"], r["partition"])].add(r["offset"])
    want = {}
    for key, offs in by_part.items():
        for rank, off in enumerate(sorted(offs)):
            want[(key, off)] = rank // 7 + 1
    for r in got:
        assert r["round"] == want[((r["topic"], r["partition"]), r["offset"])]
    assert len(got) == pending.count()


def test_catchup_equals_resume_apart_from_round(spark, small_dir):
    catchup = positions.incremental_catchup(spark, small_dir, per_round=40)
    resume = positions.resume_after_stop(spark, small_dir)
    a = collections.Counter(tuple(r) for r in catchup.drop("round").collect())
    b = collections.Counter(tuple(r) for r in resume.collect())
    assert a == b
    rounds = catchup.groupBy("topic", "partition", "offset").agg(F.countDistinct("round").alias("n"))
    assert rounds.where("n > 1").count() == 0


def test_a_failed_topic_keeps_its_position_while_others_advance(spark, small_dir):
    starts = positions.start_positions(spark, small_dir, "ingest-main", "smallest")
    old = starts.select("topic", "partition", F.col("start_offset").alias("committed_offset"))
    layout, routes = TableLayout(new_run_dir(spark, "one-fails")), routes_from_spec(read_route_fields(spark, small_dir))
    pending = O.from_positions(read_messages(spark, small_dir), starts)

    def fail(topic: str, table: str) -> None:
        if topic == "online_requests":
            raise RuntimeError("no space left")

    errors = positions.load_batch(pending, routes, layout, old, 1, "ingest-main", fail)
    assert list(errors) == ["online_requests"] and "no space left" in errors["online_requests"]
    before = {(r.topic, r.partition): r.committed_offset for r in old.collect()}
    ends = {(r.topic, r.partition): r.end for r in pending.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end")).collect()}
    for r in positions.read_positions(spark, layout, 1).collect():
        key = (r.topic, r.partition)
        assert r.committed_offset == (before[key] if r.topic == "online_requests" else ends.get(key, before[key]))
    assert positions.load_batch(pending, routes, layout, old, 1, "ingest-main") == {}
    assert read_ledger(spark, layout).count() == pending.count()


def test_deliveries_are_not_shuffled_to_find_where_to_resume(spark, small_dir):
    starts = positions.start_positions(spark, small_dir, "ingest-main", "smallest")
    plan = O.from_positions(read_messages(spark, small_dir), starts)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lag_history_takes_the_nearest_snapshot(spark):
    at = lambda minute: datetime(2026, 1, 1, 0, minute)
    commits = [("g", "t", 0, 5, at(10)), ("g", "t", 0, 5, at(10)), ("g", "t", 0, 50, at(31)), ("g", "u", 0, 1, at(1))]
    bounds = [("t", 0, 6, 20, at(5)), ("t", 0, 1, 30, at(15)), ("t", 0, 2, 40, at(30)), ("t", 0, 3, 40, at(30))]
    got = O.lag_history(
        spark.createDataFrame(commits, "group_id string, topic string, partition int, next_offset long, committed_at timestamp"),
        spark.createDataFrame(bounds, "topic string, partition int, earliest_offset long, latest_offset long, observed_at timestamp"),
    )
    rows = {(r.topic, r.committed_at): (r.observed_at, r.lag, r.expired) for r in got.collect()}
    assert got.count() == 3
    assert rows == {("t", at(10)): (at(5), 15, True), ("t", at(31)): (at(30), -10, False), ("u", at(1)): (None, None, None)}


def test_lag_history_over_many_days_equals_brute_force(spark):
    import random
    from datetime import timedelta

    rng, start = random.Random(6), datetime(2026, 1, 1)
    moment = lambda: start + timedelta(hours=rng.randint(0, 400))
    commits = {("g", "t", rng.randint(0, 1), rng.randint(0, 50), moment()) for _ in range(120)}
    bounds = [("t", rng.randint(0, 1), rng.randint(0, 9), rng.randint(10, 60), moment()) for _ in range(12)]
    want = set()
    for group, topic, partition, offset, at in commits:
        own = [bound for bound in bounds if bound[1] == partition]
        _, _, low, high, seen = min(own, key=lambda b: (abs(b[4] - at), b[4], -b[3], -b[2]))
        want.add((group, topic, partition, at, offset, seen, high - offset, offset < low))
    got = O.lag_history(
        spark.createDataFrame(list(commits), "group_id string, topic string, partition int, next_offset long, committed_at timestamp"),
        spark.createDataFrame(bounds, "topic string, partition int, earliest_offset long, latest_offset long, observed_at timestamp"),
    )
    assert {tuple(row) for row in got.collect()} == want
