"""Retention, selection periods, schools and retries against plain Python on small rows."""

from __future__ import annotations

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from logflow.operators import learners as L
from logflow.operators.retries import collapse_retries
from logflow.plans import learners, reports
from logflow.plans.stored import stored_rows
from logflow.sources.archive import ENVELOPE_SCHEMA


def test_retention_equals_sets_of_weeks(spark):
    rng = random.Random(1)
    days = [str(dt.date(2026, 9, 28) + dt.timedelta(days=at)) for at in range(40)]
    rows = [(rng.choice("abcdefgh"), rng.choice(days)) for _ in range(60)] + [("a", days[3])] * 50
    odd = [("a", text) for text in ("2026-02-30", "2026-1-05", "2020-01-01 ", "bad", "")] + [("z", "2026-13-01")]
    weeks = collections.defaultdict(set)
    for user, day in rows:
        date = dt.date.fromisoformat(day)
        weeks[user].add(date - dt.timedelta(days=date.weekday()))
    want, size = collections.Counter(), collections.Counter(str(min(own)) for own in weeks.values())
    for own in weeks.values():
        want.update((str(min(own)), (week - min(own)).days // 7) for week in own)
    got = L.weekly_retention(spark.createDataFrame(rows + odd, "user string, c_date string")).collect()
    assert {(r.cohort_week, r.weeks_later): r.active_users for r in got} == dict(want)
    assert all(r.cohort_users == size[r.cohort_week] and r.retention == r.active_users / r.cohort_users for r in got)


def test_selection_periods_have_no_gap_or_overlap(spark):
    rng = random.Random(2)
    times = [f"2026-10-{day:02d} {hour:02d}:00:00" for day in range(1, 6) for hour in range(0, 24, 5)]
    rows = [(rng.randint(1, 3), rng.choice([7, 8]), rng.randint(1, 3), rng.choice(times)) for _ in range(150)]
    want = []
    for key in {row[:2] for row in rows}:
        chosen = {time: max(v for *own, v, t in rows if tuple(own) == key and t == time) for *own, _, time in rows if tuple(own) == key}
        periods = []
        for time in sorted(chosen):
            if not periods or periods[-1][0] != chosen[time]:
                periods.append((chosen[time], time))
        ends = [start for _, start in periods[1:]] + [None]
        want += [(*key, version, start, end) for (version, start), end in zip(periods, ends, strict=True)]
    df = spark.createDataFrame(rows + rows[:20], "userid long, subject_id long, version_id long, savetime string").repartition(4)
    got = [tuple(row) for row in L.validity_periods(df, ["userid", "subject_id"], "version_id", "savetime").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_school_of_most_requests(spark):
    requests = [("1", 5), ("1", 5), ("1", 4), ("2", 9), ("2", 8), ("", 7), ("3", None), (" 4", 6)]
    activity = [("points", "1")] * 3 + [("points", "2"), ("marks", "1"), ("points", "3"), ("points", "4")]
    schools = L.main_school(spark.createDataFrame(requests, "user_id string, school_id long"))
    got = L.engagement_by_school(spark.createDataFrame(activity, "route_name string, user string"), schools).collect()
    assert {tuple(row) for row in got} == {(5, "points", 1, 3), (8, "points", 1, 1), (5, "marks", 1, 1), (None, "points", 2, 2)}


def test_reports_keep_their_laws(spark, small_dir):
    engagement = learners.school_learning_engagement(spark, small_dir).groupBy("route_name").agg(F.sum("users"), F.sum("actions"))
    users = reports.route_users(spark, small_dir).where("route_name != 'request_logs'").groupBy("route_name").agg(F.count_distinct("user"), F.count("*"))
    assert sorted(map(tuple, engagement.collect())) == sorted(map(tuple, users.collect()))
    assert all(row.retention == 1 for row in learners.weekly_user_retention(spark, small_dir).where("weeks_later = 0").collect())
    history = learners.edition_selection_history(spark, small_dir)
    rows = stored_rows(spark, small_dir, "edition_selections")
    assert 0 < history.where("valid_to is null").count() == history.select("userid", "subject_id").distinct().count() <= rows.count()


def test_a_payload_that_fills_a_third_of_a_topic(spark):
    start = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    rng = random.Random(3)
    rows = []
    for offset in range(600):
        value = b"same" if offset % 3 == 0 else None if offset % 50 == 1 else b"%d" % offset
        rows.append(("t", offset % 4, offset, None, value, start + dt.timedelta(seconds=rng.randint(0, 30_000)), 0))
    rows += rows[:30]
    messages = spark.createDataFrame([(*row[:4], value and bytearray(value), *row[5:]) for row in rows for value in [row[4]]], ENVELOPE_SCHEMA).repartition(5)
    want, last = [], None
    for time, partition, offset in sorted({(row[5], row[1], row[2]) for row in rows if row[4] == b"same"}):
        if last is None or time - last > dt.timedelta(seconds=60):
            want.append([partition, offset, 0])
        want[-1][2] += 1
        last = time
    got = collapse_retries(messages, 60, bucket_seconds=600)
    same = got.where(F.col("value") == F.lit(b"same")).select("partition", "offset", "records").collect()
    assert sorted(map(list, same)) == sorted(want)
    assert got.agg(F.sum("records")).first()[0] == 600
