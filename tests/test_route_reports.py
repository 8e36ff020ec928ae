"""Reports over rejects and route tables against direct computations on the routed archive."""

from __future__ import annotations

import collections
import re
from datetime import date, timedelta

from pyspark.sql import functions as F

from logflow.operators.routing import route_messages, routes_from_spec
from logflow.plans import route_reports
from logflow.sources.archive import read_messages, read_route_fields


def real_day(text: str) -> bool:
    try:
        return bool(date.fromisoformat(text))
    except ValueError:
        return False


def test_reject_payloads_add_up_to_their_reason(spark, small_dir):
    rows = route_reports.reject_samples_per_reason(spark, small_dir).collect()
    routed = route_messages(read_messages(spark, small_dir), routes_from_spec(read_route_fields(spark, small_dir)))
    want = collections.Counter((r.topic, r.reject_reason, r.value) for r in routed.rejects().collect())
    assert {(r.topic, r.reject_reason, r.payload): r.deliveries for r in rows} == dict(want)
    totals = collections.Counter()
    for (topic, reason, _), count in want.items():
        totals[topic, reason] += count
    assert all(r.reason_deliveries == totals[r.topic, r.reject_reason] for r in rows)


def test_freshness_names_every_route(spark, small_dir):
    rows = {r.route_name: r for r in route_reports.route_table_freshness(spark, small_dir).collect()}
    msgs, routes = read_messages(spark, small_dir), routes_from_spec(read_route_fields(spark, small_dir))
    assert set(rows) == {r.name for r in routes}
    routed = route_messages(msgs, routes)
    now = msgs.agg(F.max("timestamp")).first()[0]
    for name, row in rows.items():
        accepted = routed.rows(name, ["timestamp"]).select("timestamp", "c_date").collect()
        newest = max((r.timestamp for r in accepted), default=None)
        assert row.newest_loaded_at == newest
        assert row.stale == (newest is None or now - newest > timedelta(days=1))
        days = [r.c_date for r in accepted if re.fullmatch(r"\d{4}-\d\d-\d\d", r.c_date) and real_day(r.c_date)]
        assert row.newest_c_date == max(days, default=None)
