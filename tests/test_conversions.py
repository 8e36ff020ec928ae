"""Field conversions and routing rules on small payloads built here (all values are made up)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from logflow.operators.routing import Field, Route, RouteSet, route_messages

KINDS = ["str", "int", "long", "double", "text", "textint"]

# (JSON value text, expected result per kind; "R" marks a value the conversion rejects)
TRUTH = [
    ("7", {"str": "R", "int": 7, "long": 7, "double": 7.0, "text": "7", "textint": 7}),
    ('"7"', {"str": "7", "int": 7, "long": 7, "double": 7.0, "text": "7", "textint": 7}),
    ('"+7"', {"str": "+7", "int": 7, "long": 7, "double": 7.0, "text": "+7", "textint": 7}),
    ('" 7"', {"str": " 7", "int": "R", "long": "R", "double": 7.0, "text": " 7", "textint": "R"}),
    ("7.9", {"str": "R", "int": 7, "long": 7, "double": 7.9, "text": "7.9", "textint": "R"}),
    ("-7.9", {"str": "R", "int": -7, "long": -7, "double": -7.9, "text": "-7.9", "textint": "R"}),
    ("7.0", {"str": "R", "int": 7, "long": 7, "double": 7.0, "text": "7", "textint": "R"}),
    ('"7.9"', {"str": "7.9", "int": "R", "long": "R", "double": 7.9, "text": "7.9", "textint": "R"}),
    ("3000000000", {"str": "R", "int": "R", "long": 3000000000, "double": 3.0e9, "text": "3000000000", "textint": "R"}),
    ("true", {"str": "R", "int": "R", "long": "R", "double": "R", "text": "true", "textint": "R"}),
    ("null", {"str": "R", "int": "R", "long": "R", "double": "R", "text": "null", "textint": "R"}),
    ('""', {"str": "", "int": "R", "long": "R", "double": "R", "text": "", "textint": "R"}),
    ('"NaN"', {"str": "NaN", "int": "R", "long": "R", "double": "R", "text": "NaN", "textint": "R"}),
    ('{"z":1,"b":2}', {"str": "R", "int": "R", "long": "R", "double": "R", "text": '{"b":2,"z":1}', "textint": "R"}),
]


def _messages(spark, topic, payloads):
    rows = [(topic, 0, i, None, p.encode("utf-8") if p is not None else None, None, 0) for i, p in enumerate(payloads)]
    schema = "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP, timestamp_type INT"
    return spark.createDataFrame(rows, schema).withColumn("timestamp", F.current_timestamp())


def _single_field_route(kind: str) -> Route:
    return Route(
        name=f"probe_{kind}",
        topic="probe",
        fields=(Field("c_time", "time", True, None, "c_time"), Field("v", kind, True, None, "v")),
    )


@pytest.mark.parametrize("kind", KINDS)
def test_truth_table(spark, kind):
    route = _single_field_route(kind)
    payloads = ['{"c_time":"2024-01-05 10:00:00","v":%s}' % value for value, _ in TRUTH]
    routed = route_messages(_messages(spark, "probe", payloads), RouteSet([route]))
    got = {r["offset"]: r for r in routed.df.select("offset", "outcome", "reject_reason").collect()}
    values = {r["offset"]: r["v"] for r in routed.rows(route.name, ["offset"]).collect()}
    for i, (value, expected) in enumerate(TRUTH):
        want = expected[kind]
        if want == "R":
            assert got[i]["outcome"] == "rejected", (kind, value)
            assert got[i]["reject_reason"] == "invalid:v", (kind, value)
        else:
            assert got[i]["outcome"] == route.name, (kind, value, got[i])
            assert values[i] == want, (kind, value, values[i])


def test_time_check_and_partition_date(spark):
    route = _single_field_route("str")
    times = ["2024-01-05 10:00:00", "2024-01-05 10:00:00.123", "2024-02-30 10:00:00", "2024-1-5 1:2:3", "2024-01-05", "2024-01-05T10:00:00", ""]
    payloads = [json.dumps({"c_time": t, "v": "x"}) for t in times]
    routed = route_messages(_messages(spark, "probe", payloads), RouteSet([route]))
    rows = {r["offset"]: r for r in routed.df.select("offset", "outcome", "reject_reason").collect()}
    dates = {r["offset"]: r["c_date"] for r in routed.rows(route.name, ["offset"]).collect()}
    assert [dates.get(i) for i in range(4)] == ["2024-01-05", "2024-01-05", "2024-02-30", "2024-1-5 1"]
    for i in range(4, 7):
        assert rows[i]["reject_reason"] == "invalid:c_time"


def test_node_step_and_team_question(spark):
    node = Route("nodes", "probe", (Field("c_time", "time", True, None, "c_time"), Field("nodeid", "node_step", True, None, "nodeid")))
    team = Route("teams", "probe2", (Field("c_time", "time", True, None, "c_time"), Field("q", "team_question", True, None, "questionid")))
    t = '"c_time":"2024-01-05 10:00:00"'
    node_payloads = ['{%s,"nodeid":"%s"}' % (t, v) for v in ["a_b_c", "a_", "_b", "a"]]
    team_payloads = ['{%s,"q":%s}' % (t, v) for v in ['"9|77"', '"77"', '"1|2|3"', '"|7"', '"x|9"', "77"]]
    msgs = _messages(spark, "probe", node_payloads).unionByName(_messages(spark, "probe2", team_payloads))
    routed = route_messages(msgs, RouteSet([node, team]))
    n = {r["offset"]: (r["nodeid"], r["step"]) for r in routed.rows("nodes", ["offset"]).collect()}
    assert n == {0: ("a", "b_c"), 1: ("a", ""), 2: ("", "b")}
    q = {r["offset"]: (r["team_question_id"], r["questionid"]) for r in routed.rows("teams", ["offset"]).collect()}
    assert q == {0: (9, 77), 1: (None, 77)}


def test_outcome_order_and_unrouted(spark):
    typed = Route(
        "typed",
        "events",
        (Field("c_time", "time", True, None, "c_time"), Field("userid", "long", True, None, "userid")),
        type_value="3",
        fold_case=True,
    )
    payloads = [
        '{"messageTypeId":"3","c_time":"2024-01-05 10:00:00","UserId":42}',
        '{"messageTypeId":"3","c_time":"2024-01-05 10:00:00","userId":1,"userid":2}',
        '{"messageTypeId":3,"c_time":"2024-01-05 10:00:00","userid":1}',
        '{"messageTypeId":null,"c_time":"2024-01-05 10:00:00","userid":1}',
        '{"messagetypeid":"3","c_time":"2024-01-05 10:00:00","userid":1}',
        '{"messageTypeId":"03","c_time":"2024-01-05 10:00:00","userid":1}',
        '{"messageTypeId":"3","c_time":"2024-01-05 10:00:00"',
        "[1]",
        '{"a":1,"a":2}',
        None,
        '{"messageTypeId":"3","userid":1}',
        '{"messageTypeId":"3","c_time":"2024-01-05 10:00:00","userid":"x"}',
        '{"messageTypeId":"3","c_time":"2024-01-05 10:00:00","userid":1} trailing',
    ]
    msgs = _messages(spark, "events", payloads).unionByName(_messages(spark, "elsewhere", ['{"a":1}']))
    routed = route_messages(msgs, RouteSet([typed]))
    got = {(r["topic"], r["offset"]): (r["outcome"], r["reject_reason"]) for r in routed.df.select("topic", "offset", "outcome", "reject_reason").collect()}
    expected = [
        ("typed", None),
        ("rejected", "malformed_json"),
        ("rejected", "bad_type_key"),
        ("rejected", "bad_type_key"),
        ("unrouted", None),
        ("unrouted", None),
        ("rejected", "malformed_json"),
        ("rejected", "malformed_json"),
        ("rejected", "malformed_json"),
        ("rejected", "malformed_json"),
        ("rejected", "missing:c_time"),
        ("rejected", "invalid:userid"),
        ("rejected", "malformed_json"),
    ]
    for i, want in enumerate(expected):
        assert got[("events", i)] == want, (i, payloads[i])
    assert got[("elsewhere", 0)] == ("unrouted", None)


def test_text_after_the_object_is_malformed(spark):
    from logflow.functions.payload import is_single_object, parse_document

    good = ['{"a":1}', ' {"a":[1,{"b":"]"}]} ', "{}"]
    bad = ['{"a":1}]', '{"a":1}] junk', '{"a":1},{"b":2}', '{"a":1},5', '{"a":1} x', "[1]", "5", "", '{"a":1', None]
    rows = spark.createDataFrame([(text,) for text in good + bad], "text string")
    found = rows.withColumn("doc", parse_document(F.col("text"))).select("text", is_single_object(F.col("text"), F.col("doc")).alias("one"))
    assert {row.text for row in found.collect() if row.one} == set(good)
