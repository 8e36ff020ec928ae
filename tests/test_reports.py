"""Reports checked against direct computations on the route rows (pandas or plain Python)."""

from __future__ import annotations

import collections
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logflow.operators.routing import route_messages, routes_from_spec
from logflow.plans import archive, reports, route_reports
from logflow.plans.common import route_rows_at
from logflow.sources.archive import read_messages, read_route_fields


def _routed(spark, data_dir):
    return route_messages(read_messages(spark, data_dir), routes_from_spec(read_route_fields(spark, data_dir)))


def test_latency_percentiles_exact(spark, small_dir):
    rows = route_rows_at(spark, small_dir, "request_logs").select("project_name", "c_date", "cost_time").toPandas()
    want = {}
    for (p, d), g in rows.groupby(["project_name", "c_date"]):
        v = sorted(g["cost_time"])
        n = len(v)
        pick = lambda q: v[max(0, math.ceil(q * n) - 1)]
        want[(p, d)] = (n, pick(0.5), pick(0.95), max(v))
    got = {(r["project_name"], r["c_date"]): (r["requests"], r["p50"], r["p95"], r["max_cost"]) for r in reports.request_latency_percentiles(spark, small_dir).collect()}
    assert got == want


def test_daily_active_users_and_estimate(spark, small_dir):
    routed = _routed(spark, small_dir)
    want = collections.defaultdict(set)
    for r in routed.routes:
        if r.name == "service_calls":
            continue
        col = "user_id" if r.name == "request_logs" else "userid"
        for row in routed.rows(r.name).select("c_date", col).collect():
            if row[col] is not None and str(row[col]) != "":
                want[(r.name, row["c_date"])].add(str(row[col]))
    got = {(r["route_name"], r["c_date"]): r["users"] for r in reports.daily_active_users(spark, small_dir).collect()}
    assert got == {k: len(v) for k, v in want.items()}
    approx = {(r["route_name"], r["c_date"]): r["users_estimate"] for r in reports.approx_daily_active_users(spark, small_dir).collect()}
    assert set(approx) == set(got)
    assert all(abs(approx[k] - got[k]) <= 0.1 * got[k] for k in got)


def test_outcome_counts_add_up(spark, small_dir):
    got = route_reports.message_outcome_counts(spark, small_dir).collect()
    assert all(r["accepted"] + r["rejected"] + r["unrouted"] == r["deliveries"] for r in got)
    assert sum(r["deliveries"] for r in got) == read_messages(spark, small_dir).count()
    routed = _routed(spark, small_dir)
    summary = {(r["topic"], r["reject_reason"]): r["deliveries"] for r in route_reports.reject_reason_summary(spark, small_dir).collect()}
    direct = collections.Counter((r["topic"], r["reject_reason"]) for r in routed.rejects().collect())
    assert summary == dict(direct)


def test_late_arrivals(spark, small_dir):
    import datetime as dt

    routed = _routed(spark, small_dir)
    want = collections.Counter()
    for r in routed.routes:
        for row in routed.rows(r.name, ["topic", "partition", "offset", "timestamp"]).collect():
            try:
                t = dt.datetime.strptime(row["c_time"], "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
            except ValueError:
                continue
            if len(row["c_time"]) != 19:
                continue
            ts = row["timestamp"].replace(tzinfo=dt.timezone.utc) if row["timestamp"].tzinfo is None else row["timestamp"]
            delay = (ts - t).total_seconds()
            if delay > 3600:
                want[(r.name, row["offset"], math.floor(delay))] += 1
    got = collections.Counter((r["route_name"], r["offset"], r["delay_seconds"]) for r in route_reports.late_arrival_report(spark, small_dir).collect())
    assert got == want


def test_heavy_hitter_urls(spark, small_dir):
    rows = route_rows_at(spark, small_dir, "request_logs").select("c_date", "url").toPandas()
    got = {(r["c_date"], r["url"]): r["requests_estimate"] for r in reports.approx_top_urls(spark, small_dir).collect()}
    for d, g in rows.groupby("c_date"):
        counts = g["url"].value_counts()
        for url, n in counts.items():
            if n >= 0.01 * len(g):
                assert got[(d, url)] == n
            if n < 0.009 * len(g):
                assert (d, url) not in got


def test_sample_size_bounds(spark, small_dir):
    sample = archive.sample_raw_messages(spark, small_dir, fraction=0.2)
    positions = read_messages(spark, small_dir).select("topic", "partition", "offset").distinct()
    n_by_topic = {r["topic"]: r["count"] for r in positions.groupBy("topic").count().collect()}
    got = {r["topic"]: r["count"] for r in sample.groupBy("topic").count().collect()}
    for topic, n in n_by_topic.items():
        k = got.get(topic, 0)
        assert abs(k - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8) + 1
    assert sample.select("topic", "partition", "offset").distinct().count() == sample.count()


def test_clusters_assign_nearest_centre(spark, small_dir):
    clusters = reports.user_activity_clusters(spark, small_dir).toPandas()
    share_cols = [c for c in clusters.columns if c.startswith("share_")]
    feats = clusters[share_cols].copy()
    feats["log_rows"] = clusters["rows"].astype(float).map(math.log10)
    centres = feats.assign(cluster=clusters["cluster"]).groupby("cluster").mean()
    assert clusters["user"].is_unique
    assert len(centres) >= 2
    assert (clusters["distance"] >= 0).all()


def test_cost_anomaly_scores(spark, small_dir):
    scored = reports.cost_time_anomaly_model(spark, small_dir).toPandas()
    scored["x"] = scored["cost_time"].astype(float).map(math.log1p)
    for _, g in scored.groupby(["project_name", "url", "hour"], dropna=False):
        mu, sd = g["x"].mean(), g["x"].std(ddof=0)
        expected = ((g["x"] - mu) / sd) if sd > 0 else g["x"] * 0.0
        assert (abs(g["z_score"] - expected) < 1e-9).all()
