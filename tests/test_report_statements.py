"""Reports over one route table against SQL statements of them, on the rows of the small archive."""

from __future__ import annotations

import collections

import duckdb
import pytest
from pyspark.sql import functions as F

from logflow.functions.payload import decode_text
from logflow.plans import archive, loads, reports, route_reports
from logflow.plans.stored import stored_ledger, stored_rows
from logflow.sources.archive import read_messages
from route_oracle import parse

STATEMENTS = {
    "question_stay_time_stats": ("answer_stay_times", """
        SELECT paperid, questionid, count(*), count(DISTINCT userid), coalesce(sum(staytime), 0), avg(staytime) FROM rows GROUP BY ALL"""),
    "paper_score_summary": ("paper_marks", """
        SELECT paperid, count(*), count(DISTINCT userid), count(score), avg(score), min(score), max(score) FROM rows GROUP BY ALL"""),
    "answer_choice_distribution": ("answer_choices", """
        SELECT questionid, answerid, count(*), count(DISTINCT userid), count(*) / sum(count(*)) OVER (PARTITION BY questionid)
        FROM rows GROUP BY questionid, answerid"""),
    "video_progress": ("student_actions", """
        SELECT userid, object_id, count(*), max(video_position), max(savetime) FROM rows
        WHERE userid IS NOT NULL AND object_id IS NOT NULL GROUP BY ALL"""),
    "resource_usage_totals": ("resource_usage", """
        SELECT object_type, object_id, count(*), count(DISTINCT userid), coalesce(sum(object_time), 0) FROM rows
        WHERE object_id IS NOT NULL GROUP BY ALL"""),
    "search_activity_daily": ("search_saves", """
        SELECT c_date, type, count(*), count(DISTINCT userid), count(DISTINCT searchid) FROM rows GROUP BY ALL"""),
    "learning_step_funnel": ("guided_learning_actions", """
        SELECT s.*, n.users FROM (SELECT nodeid, step, count(DISTINCT userid), count(*) FROM rows GROUP BY ALL) s
        JOIN (SELECT nodeid, count(DISTINCT userid) AS users FROM rows GROUP BY ALL) n ON s.nodeid IS NOT DISTINCT FROM n.nodeid"""),
    "slow_requests": ("request_logs", """
        SELECT c_date, c_time, project_name, model_name, url, user_id, cost_time FROM rows WHERE cost_time >= 500"""),
    "school_request_volume": ("request_logs", """
        SELECT school_id, c_date, count(*), count(DISTINCT nullif(user_id, '')), sum(cost_time) FROM rows
        WHERE school_id IS NOT NULL GROUP BY ALL"""),
    "service_method_counts": ("service_calls", """
        SELECT class, method, c_date, count(*), avg(length(coalesce(returnval, ''))) FROM rows GROUP BY ALL"""),
    "approx_cost_time_quantiles": ("request_logs", """
        SELECT project_name, c_date, count(*), quantile_disc(cost_time, 0.5), quantile_disc(cost_time, 0.95) FROM rows GROUP BY ALL"""),
}


def bag(rows):
    return collections.Counter(tuple(round(float(x), 6) if isinstance(x, (int, float)) else x for x in row) for row in rows)


@pytest.mark.parametrize("name", STATEMENTS)
def test_report_equals_its_statement(spark, small_dir, name):
    table, statement = STATEMENTS[name]
    connection = duckdb.connect()
    connection.register("rows", stored_rows(spark, small_dir, table).toArrow())
    want = bag(connection.execute(statement).fetchall())
    options = {"threshold": 500} if name == "slow_requests" else {}
    assert want and bag(getattr(reports, name)(spark, small_dir, **options).collect()) == want


def test_volumes_and_batches_add_up(spark, small_dir):
    ledger = stored_ledger(spark, small_dir).collect()
    days = collections.Counter((row.outcome, row.c_date) for row in ledger if row.c_date)
    late = collections.Counter((row.outcome, row.c_date) for row in ledger if row.c_date and row.c_date != str(row.timestamp)[:10])
    volumes = route_reports.daily_route_volumes(spark, small_dir).collect()
    assert {(row.route_name, row.c_date): (row.rows, row.late_rows) for row in volumes} == {key: (n, late[key]) for key, n in days.items()}
    minutes = collections.Counter((row.timestamp.replace(second=0, microsecond=0), row.topic, row.outcome) for row in ledger)
    batches = route_reports.batch_route_counts(spark, small_dir).collect()
    assert {(row.batch_start, row.topic, row.outcome): row.deliveries for row in batches} == dict(minutes)


def test_decoded_payloads_and_raw_archive(spark, odd_dir):
    messages = read_messages(spark, odd_dir).collect()
    decode = lambda data: None if data is None else bytes(data).decode("utf-8", "replace")
    valid = lambda data: None if data is None else decode(data).encode() == bytes(data)
    want = collections.Counter((m.topic, m.partition, m.offset, decode(m.value), valid(m.value)) for m in messages)
    assert collections.Counter(map(tuple, archive.decode_payload_text(spark, odd_dir).collect())) == want
    raw = collections.Counter((m.topic, m.partition, m.offset, decode(m.key), decode(m.value), m.timestamp) for m in messages)
    assert collections.Counter(map(tuple, loads.raw_archive_tap(spark, odd_dir).collect())) == raw


def test_inferred_schema_names_every_key_once(spark, small_dir):
    schema = archive.infer_payload_schema(spark, small_dir).collect()
    payloads = read_messages(spark, small_dir).where("topic = 'online_requests'").select(decode_text(F.col("value"))).collect()
    objects = [document for ok, document in (parse(text) for (text,) in payloads) if ok and isinstance(document, dict)]
    keys = {key for document in objects for key in document}
    own = sorted((row for row in schema if row.topic == "online_requests"), key=lambda row: row.position)
    assert {row.column_name for row in own} == keys
    assert [row.column_name for row in own] == sorted(row.column_name for row in own) and [row.position for row in own] == list(range(1, len(own) + 1))


def test_tables_exist_exactly_where_rows_were_accepted(spark, small_dir):
    checked = loads.table_creation_check(spark, small_dir, end="2026-10-01 03:00:00").collect()
    assert all(row.created == (row.rows > 0) for row in checked) and {row.created for row in checked} == {True, False}


def test_features_count_the_rows_of_each_user(spark, small_dir):
    users = reports.route_users(spark, small_dir)
    rows = {row.user: row["count"] for row in users.groupBy("user").count().collect()}
    features = reports.user_activity_features(spark, small_dir).collect()
    assert {row.user: row.rows for row in features} == rows
    assert all(abs(sum(value for name, value in row.asDict().items() if name.startswith("share_")) - 1) < 1e-9 for row in features)
