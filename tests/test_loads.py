"""Table loads: stored tables, rejects, empty routes, day reloads, exports and inferred appends."""

from __future__ import annotations

import collections
import hashlib
from dataclasses import replace

from pyspark.sql import functions as F

from logflow.operators.routing import Field, Route, RouteSet, route_messages, routes_from_spec
from logflow.plans import loads
from logflow.plans.common import route_rows_at
from logflow.sinks.tables import TableLayout, path_exists
from logflow.sources.archive import read_messages, read_route_fields


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_load_table_stores_route_rows(spark, small_dir):
    stored = loads.load_request_logs(spark, small_dir)
    assert stored.columns[-1] == "c_date"
    assert dict(stored.dtypes)["cost_time"] == "bigint"
    assert _bag(stored) == _bag(route_rows_at(spark, small_dir, "request_logs"))


def test_daily_request_cost_reads_back_table(spark, small_dir):
    got = {r["c_date"]: (r["requests"], r["total_cost_time"]) for r in loads.daily_request_cost(spark, small_dir).collect()}
    rows = route_rows_at(spark, small_dir, "request_logs")
    want = {r["c_date"]: (r["n"], r["s"]) for r in rows.groupBy("c_date").agg(F.count("*").alias("n"), F.sum("cost_time").alias("s")).collect()}
    assert got == want


def test_backfill_creates_no_table_for_empty_route(spark, small_dir, tmp_path):
    routes = routes_from_spec(read_route_fields(spark, small_dir))
    layout = TableLayout(str(tmp_path / "tables"))
    # A window with only the first hours of the month: some routes get no row at all.
    msgs = read_messages(spark, small_dir).where(F.col("topic") == "service_call_logs")
    counts = loads.backfill(spark, msgs, routes, layout)
    accepted = {name for name, n in counts.accepted.items() if n > 0}
    for r in routes:
        assert path_exists(spark, layout.table(r.table_name)) == (r.name in accepted), r.name


def test_backfill_ledger_and_rejects(spark, small_dir):
    ledger = loads.backfill_from_archive(spark, small_dir)
    routes = routes_from_spec(read_route_fields(spark, small_dir))
    routed = route_messages(read_messages(spark, small_dir), routes)
    assert _bag(ledger) == _bag(routed.outcomes())
    rejects = loads.reject_table(spark, small_dir)
    assert _bag(rejects) == _bag(routed.rejects())


def test_adjacent_backfills_add_up(spark, small_dir):
    whole = _bag(loads.backfill_from_archive(spark, small_dir))
    first = _bag(loads.backfill_from_archive(spark, small_dir, end="2026-10-15 00:00:00"))
    second = _bag(loads.backfill_from_archive(spark, small_dir, start="2026-10-15 00:00:00"))
    assert first + second == whole


def test_reload_day_partition_replaces_only_that_day(spark, small_dir, tmp_path):
    routes = routes_from_spec(read_route_fields(spark, small_dir))
    msgs = read_messages(spark, small_dir)
    layout = TableLayout(str(tmp_path / "tables"))
    loads.backfill(spark, msgs, routes, layout)
    day = loads.default_reload_day(msgs)
    table = layout.table("request_logs")
    schema = routes.by_name("request_logs").output_schema()
    before = loads.read_table(spark, table, schema)
    other_before = _bag(before.where(F.col("c_date") != day))
    loads.reload_partition(spark, msgs, routes, layout, day)
    loads.reload_partition(spark, msgs, routes, layout, day)
    after = loads.read_table(spark, table, schema)
    assert _bag(after.where(F.col("c_date") != day)) == other_before
    expected = route_rows_at(spark, small_dir, "request_logs").where(F.col("c_date") == day)
    once = route_messages(msgs.dropDuplicates(["topic", "partition", "offset"]), routes).rows("request_logs").where(F.col("c_date") == day)
    assert _bag(after.where(F.col("c_date") == day)) == _bag(once)
    assert expected.count() >= once.count()


def test_mask_and_ordinal_export(spark, small_dir):
    plain = route_rows_at(spark, small_dir, "request_logs").collect()
    masked = loads.mask_sensitive_request_logs(spark, small_dir)
    digests = collections.Counter(r["ip"] for r in masked.collect())
    want = collections.Counter(hashlib.sha256(r["ip"].encode()).hexdigest() if r["ip"] else "" for r in plain)
    assert digests == want
    ordinal = loads.ordinal_column_export(spark, small_dir)
    assert ordinal.columns == [f"{i:02d}" for i in range(1, 16)] + ["c_date"]
    assert _bag(ordinal) == collections.Counter(tuple(r) for r in plain)


def test_append_inferred_records_equals_table(spark, small_dir):
    got = loads.append_inferred_records(spark, small_dir)
    want = route_rows_at(spark, small_dir, "request_logs")
    assert got.dtypes == want.dtypes
    assert _bag(got) == _bag(want)


def test_serialized_records_round_trip(spark, small_dir):
    import json

    records = loads.serialize_records_json(spark, small_dir).where(F.col("route_name") == "request_logs").collect()
    rows = route_rows_at(spark, small_dir, "request_logs").collect()
    got = collections.Counter(json.dumps(json.loads(r["record"]), sort_keys=True) for r in records)
    want = collections.Counter(json.dumps({k: v for k, v in r.asDict().items() if v is not None}, sort_keys=True) for r in rows)
    assert got == want


def test_spec_driven_long_form_pivots_back(spark, small_dir):
    long = loads.spec_driven_ingest(spark, small_dir).where(F.col("route_name") == "paper_marks")
    got = collections.Counter((r["column"], r["value"]) for r in long.collect())
    rows = route_rows_at(spark, small_dir, "paper_marks")
    melted = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in rows.columns])).alias("cell"))
    want = collections.Counter((r["cell"]["column"], r["cell"]["value"]) for r in melted.collect())
    assert got == want


def test_catalog_tables_hold_both_loads(spark, small_dir):
    got = {(r.table_name, r.c_date): (r.rows, r.first_load_rows) for r in loads.load_catalog_tables(spark, small_dir, database=None).collect()}
    msgs, routes = read_messages(spark, small_dir), routes_from_spec(read_route_fields(spark, small_dir))
    want = {}
    for at, part in enumerate((msgs, msgs.where("timestamp < '2026-10-16 00:00:00'"))):
        routed = route_messages(part, routes)
        for r in routes:
            for row in routed.rows(r.name).groupBy("c_date").count().collect():
                want.setdefault((r.name, row["c_date"]), [0, 0])[at] = row["count"]
    assert got == {key: tuple(value) for key, value in want.items()}


def test_named_table_takes_later_loads(spark, small_dir):
    spark.sql("CREATE DATABASE later_loads")
    for _ in range(2):
        loads.load_catalog_tables(spark, small_dir, database="later_loads")
    assert spark.table("later_loads.request_logs").count() == 2 * route_rows_at(spark, small_dir, "request_logs").count()


def test_user_route_leaves_other_tables_alone(spark, small_dir):
    routes = routes_from_spec(read_route_fields(spark, small_dir))
    copy = replace(routes.by_name("request_logs"), name="own_copy")
    got = collections.defaultdict(dict)
    for r in loads.ingest_user_route(spark, small_dir, copy).collect():
        got[r.route_name][r.c_date] = r.rows
    days = route_rows_at(spark, small_dir, "request_logs").groupBy("c_date").count().collect()
    assert got["own_copy"] == got["request_logs"] == {r["c_date"]: r["count"] for r in days}


def test_reload_empties_a_day_that_nothing_fills_any_more(spark, small_dir, tmp_path):
    routes = routes_from_spec(read_route_fields(spark, small_dir))
    msgs = read_messages(spark, small_dir).where("topic = 'online_requests'")
    layout = TableLayout(str(tmp_path / "tables"))
    loads.backfill(spark, msgs, routes, layout)
    schema = routes.by_name("request_logs").output_schema()
    before = loads.read_table(spark, layout.table("request_logs"), schema).groupBy("c_date").count().orderBy("c_date").collect()
    day = next(r["c_date"] for r in before if len(r["c_date"]) == 10)
    loads.reload_partition(spark, msgs.where("false"), routes, layout, day)
    after = loads.read_table(spark, layout.table("request_logs"), schema).groupBy("c_date").count().orderBy("c_date").collect()
    assert after == [r for r in before if r["c_date"] != day]


def test_a_reload_judges_only_deliveries_that_may_be_of_the_day(spark):
    """The payloads are made up for the test; the second hides the day behind an escape."""
    texts = ['{"c_time": "2026-10-15 01:02:03"}', '{"c_time": "\\u0032026-10-15 01:02:03"}', '{"c_time": "2026-10-16 01:02:03"}', None]
    rows = [(i, None if text is None else bytearray(text.encode())) for i, text in enumerate(texts)]
    route = Route("logs", "t", (Field("c_time", "time", required=True),))
    kept = loads.may_be_dated(spark.createDataFrame(rows, "offset BIGINT, value BINARY"), RouteSet([route]), "2026-10-15")
    assert sorted(row.offset for row in kept.collect()) == [0, 1]
