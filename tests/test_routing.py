"""The Spark routing against a row-at-a-time statement of the same rules, over whole test tables."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import route_oracle as oracle
from logflow.operators.routing import route_messages, routes_from_spec
from logflow.plans.common import deliveries_at
from logflow.sources.archive import read_messages, read_route_fields


def _expected(data_dir):
    routes = oracle.build_routes(pq.read_table(f"{data_dir}/route_fields.parquet").to_pylist())
    outcomes, rows = collections.Counter(), collections.defaultdict(collections.Counter)
    for m in pq.read_table(f"{data_dir}/topic_messages.parquet").to_pylist():
        outcome, reason, accepted = oracle.judge(routes, m["topic"], m["value"])
        outcomes[(m["topic"], m["partition"], m["offset"], outcome, reason)] += 1
        for name, row in accepted.items():
            rows[name][tuple(row.values())] += 1
    return outcomes, rows


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_routing_matches_row_rules(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    exp_outcomes, exp_rows = _expected(data_dir)
    routes = routes_from_spec(read_route_fields(spark, data_dir))
    routed = route_messages(read_messages(spark, data_dir), routes)
    got = collections.Counter(tuple(r) for r in routed.outcomes().collect())
    assert got == exp_outcomes
    for r in routes:
        got_rows = collections.Counter(tuple(x) for x in routed.rows(r.name).collect())
        assert got_rows == exp_rows[r.name], r.name


def test_accounting_law(spark, small_dir):
    routes = routes_from_spec(read_route_fields(spark, small_dir))
    routed = route_messages(read_messages(spark, small_dir), routes)
    total = read_messages(spark, small_dir).count()
    counts = {r["outcome"]: r["count"] for r in routed.df.groupBy("outcome").count().collect()}
    assert sum(counts.values()) == total
    rejected = routed.df.where("outcome = 'rejected'")
    assert rejected.where("reject_reason IS NULL").count() == 0
    assert routed.df.where("outcome <> 'rejected' AND reject_reason IS NOT NULL").count() == 0


def test_single_route_matches_full_routing(spark, small_dir):
    from logflow.operators.routing import load_route

    routes = routes_from_spec(read_route_fields(spark, small_dir))
    full = route_messages(read_messages(spark, small_dir), routes)
    for r in routes:
        alone = collections.Counter(tuple(x) for x in load_route(read_messages(spark, small_dir), routes, r.name).collect())
        assert alone == collections.Counter(tuple(x) for x in full.rows(r.name).collect()), r.name


def test_parse_runs_once_and_scan_is_pruned(spark, small_dir):
    from logflow.operators.routing import load_route

    spark.conf.set("spark.sql.debug.maxToStringFields", "100000")
    spark.conf.set("spark.sql.maxPlanStringLength", str(2**30))
    routes = routes_from_spec(read_route_fields(spark, small_dir))
    plan = load_route(read_messages(spark, small_dir), routes, "request_logs")._jdf.queryExecution().executedPlan().toString()
    # One parse of the payload text; request logs keep case, so no parse of lowercased text.
    assert plan.count("parseJson(") == 1
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,online_requests)]" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_larger_archives_are_routed_in_more_tasks_not_larger_ones(spark, tmp_path):
    # Made-up payloads of random text, which does not compress: about 70 MB in one file.
    noise = F.expr("concat_ws('', transform(sequence(1, 14), i -> sha2(concat(id, '-', i), 512)))")
    columns = ["'t' as topic", "0 as partition", "id as offset", "cast(null as binary) as key", "timestamp'2026-10-01' as timestamp", "0 as timestamp_type"]
    rows = spark.range(0, 80_000, 1, 1).select(*map(F.expr, columns), F.unhex(noise).alias("value"))
    rows.write.parquet(f"{tmp_path}/topic_messages.parquet")
    spread_out = deliveries_at(spark, str(tmp_path))
    assert spread_out.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 8_000
    assert spread_out.count() == 80_000


def test_routes_that_exclude_each_other_share_slots(spark):
    """A row between routing steps grows with the fields of one route, not with the number of routes."""
    from logflow.operators.routing import Field, Route, RouteSet, field_slots

    time = Field("c_time", "time", required=True)
    typed = [Route(f"r{i}", "t", (time, Field(f"a{i}", "long"), Field(f"b{i}", "text")), type_value=str(i)) for i in range(20)]
    every = Route("every", "t", (time, Field("a1", "long"), Field("other", "long")))
    assert len(set(field_slots(RouteSet(typed)).values())) == 3
    routes = RouteSet([*typed, every])
    slots = field_slots(routes)
    assert slots[(False, "other")] not in {slots[(False, f"a{i}")] for i in range(20)}

    payloads = [
        '{"messageTypeId": "1", "c_time": "2026-01-02 03:04:05", "a1": 7, "a2": 8, "b1": null, "other": 9}',
        '{"messageTypeId": "2", "c_time": "2026-01-02 03:04:05", "a1": 7, "a2": "8", "b1": "x", "b2": [1]}',
    ]
    rows = [("t", 0, i, bytearray(text.encode())) for i, text in enumerate(payloads)]
    routed = route_messages(spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, value BINARY"), routes)
    assert [tuple(r) for r in routed.rows("r1").collect()] == [("2026-01-02 03:04:05", 7, "null", "2026-01-02")]
    assert [tuple(r) for r in routed.rows("r2").collect()] == [("2026-01-02 03:04:05", 8, "[1]", "2026-01-02")]
    assert sorted(r.other or 0 for r in routed.rows("every").collect()) == [0, 9]


def test_fields_travel_as_one_column_and_come_from_their_own_parse(spark):
    """Copying many columns between the routing steps costs more than judging them."""
    from logflow.operators.routing import Field, Route, RouteSet

    time = Field("c_time", "time", required=True)
    plain = Route("plain", "t", (time, Field("User`Id", "long"), Field("note", "text")))
    folded = Route("folded", "t", (time, Field("userId", "long"), Field("note", "str")), type_value="1", fold_case=True)
    wide = Route("plain", "t", (time, *[Field(f"k{i}", "long") for i in range(50)]))
    payload = '{"messageTypeId": "1", "c_time": "2026-01-02 03:04:05", "USERID": 7, "User`Id": "8", "note": "Kept"}'
    rows = spark.createDataFrame([("t", 0, 0, bytearray(payload.encode()))], "topic STRING, partition INT, offset BIGINT, value BINARY")

    routed = route_messages(rows, RouteSet([plain, folded]))
    assert [tuple(r) for r in routed.rows("plain").collect()] == [("2026-01-02 03:04:05", 8, "Kept", "2026-01-02")]
    assert [tuple(r) for r in routed.rows("folded").collect()] == [("2026-01-02 03:04:05", 7, "kept", "2026-01-02")]
    assert len(route_messages(rows, RouteSet([wide])).df.columns) == len(route_messages(rows, RouteSet([plain])).df.columns)
