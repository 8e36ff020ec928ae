"""Payload audits on a small archive written by the test (every payload here is made up)."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logflow.plans import route_reports

ROUTE_FIELDS = [
    # route_name, topic, type_value, fold_case, position, key, kind, required, default_text, output_name
    ("acts", "events", "3", True, 1, "c_time", "time", True, None, "c_time"),
    ("acts", "events", "3", True, 2, "userid", "long", True, None, "userid"),
    ("acts", "events", "3", True, 3, "score", "double", False, None, "score"),
    ("logs", "web", None, False, 1, "c_time", "time", True, None, "c_time"),
    ("logs", "web", None, False, 2, "url", "text", True, None, "url"),
]

PAYLOADS = [
    ("events", '{"messageTypeId":"3","c_time":"2024-01-05 10:00:00","UserId":1,"Extra":5}'),
    ("events", '{"messageTypeId":"3","c_time":"2024-01-05 10:00:00","userid":2,"score":null}'),
    ("events", '{"messageTypeId":"3","c_time":"2024-01-05 10:00:00","userid":"x","score":"1.5"}'),
    ("events", '{"messageTypeId":"3","c_time":"2024-01-05 10:00:00","userId":1,"USERID":2}'),
    ("events", '{"messageTypeId":4,"c_time":"2024-01-05 10:00:00","userid":1}'),
    ("events", '{"messageTypeId":"9","other":1}'),
    ("web", '{"c_time":"2024-01-05 10:00:00","url":{"b":1,"a":[1,2.50]},"Ref":"x"}'),
    ("web", '{"c_time":"2024-01-05 10:00:00"}'),
    ("web", "not json"),
]


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    d = tmp_path_factory.mktemp("tiny")
    cols = list(zip(*ROUTE_FIELDS))
    names = ["route_name", "topic", "type_value", "fold_case", "field_position", "field_key", "kind", "required", "default_text", "output_name"]
    types = [pa.string(), pa.string(), pa.string(), pa.bool_(), pa.int32(), pa.string(), pa.string(), pa.bool_(), pa.string(), pa.string()]
    pq.write_table(pa.table({n: pa.array(c, t) for n, c, t in zip(names, cols, types)}), str(d / "route_fields.parquet"))
    t0 = dt.datetime(2024, 1, 5, 10, 0, 1, tzinfo=dt.timezone.utc)
    msgs = {
        "topic": pa.array([t for t, _ in PAYLOADS], pa.string()),
        "partition": pa.array([0] * len(PAYLOADS), pa.int32()),
        "offset": pa.array(list(range(len(PAYLOADS))), pa.int64()),
        "key": pa.array([None] * len(PAYLOADS), pa.binary()),
        "value": pa.array([p.encode() for _, p in PAYLOADS], pa.binary()),
        "timestamp": pa.array([t0 + dt.timedelta(seconds=i) for i in range(len(PAYLOADS))], pa.timestamp("us", tz="UTC")),
        "timestamp_type": pa.array([0] * len(PAYLOADS), pa.int32()),
    }
    pq.write_table(pa.table(msgs), str(d / "topic_messages.parquet"))
    return str(d)


def test_schema_drift(spark, tiny_dir):
    got = {(r["route_name"], r["key"]): r["deliveries"] for r in route_reports.schema_drift_report(spark, tiny_dir).collect()}
    # Folded keys for the folding route; exact keys otherwise; the colliding payload is malformed.
    assert got == {("acts", "extra"): 1, ("logs", "Ref"): 1}


def test_case_collisions(spark, tiny_dir):
    got = [(r["offset"], r["folded_key"], r["spellings"]) for r in route_reports.case_collision_report(spark, tiny_dir).collect()]
    assert got == [(3, "userid", "USERID,userId")]


def test_key_census(spark, tiny_dir):
    got = {(r["topic"], r["key"], r["json_type"]): r["deliveries"] for r in route_reports.payload_key_census(spark, tiny_dir).collect()}
    assert got[("events", "messageTypeId", "string")] == 5
    assert got[("events", "messageTypeId", "number")] == 1
    assert got[("events", "score", "null")] == 1
    assert got[("web", "url", "object")] == 1
    assert ("web", "c_time", "string") in got


def test_field_conversion_audit(spark, tiny_dir):
    got = {(r["route_name"], r["field_key"]): (r["absent"], r["json_null"], r["converted"], r["invalid"]) for r in route_reports.field_conversion_audit(spark, tiny_dir).collect()}
    # Judged: acts takes offsets 0, 1, 2 (3 collides once folded, 4 has a bad type key); logs takes 6 and 7.
    assert got[("acts", "userid")] == (0, 0, 2, 1)
    assert got[("acts", "score")] == (1, 1, 1, 0)
    assert got[("acts", "c_time")] == (0, 0, 3, 0)
    assert got[("logs", "url")] == (1, 0, 1, 0)
