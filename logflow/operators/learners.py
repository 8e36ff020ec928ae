"""Operators on who uses the service over time: retention, selection periods and schools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weekly_retention(activity: DataFrame) -> DataFrame:
    """Share of the users who started in one week that are active in each later week.

    ``activity`` has ``user`` and ``c_date`` (text). Rows whose date is not a real ``yyyy-MM-dd`` date
    are left out. Weeks start on Monday. A user's weeks are merged before the shuffle, so an account
    with a large share of all rows weighs no more than any other.
    """
    day = F.to_date(F.try_to_timestamp("c_date", F.lit("yyyy-MM-dd")))
    real = F.col("c_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & day.isNotNull()
    weeks = activity.where(real).select("user", F.to_date(F.date_trunc("week", day)).alias("week")).groupBy("user").agg(F.collect_set("week").alias("weeks"))
    cohorts = weeks.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort") / 7).cast("int")
    counts = cohorts.groupBy("cohort", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("active_users"))
    # All users of a cohort are active in its first week.
    started = counts.where("weeks_later = 0").select("cohort", F.col("active_users").alias("cohort_users"))
    return counts.join(started, "cohort").select(
        F.date_format("cohort", "yyyy-MM-dd").alias("cohort_week"),
        "weeks_later",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def validity_periods(selections: DataFrame, keys: list[str], value: str, time: str) -> DataFrame:
    """Periods in which a chosen value was valid: keys, value, ``valid_from`` and ``valid_to``.

    ``time`` is sortable text; of several choices at one time the greatest value counts. A choice of
    the same value again prolongs the period. The last period has no end. Each day is first reduced
    to its changes, so one user's long history is not sorted in one piece.
    """
    chosen = selections.groupBy(*keys, time).agg(F.max(value).alias(value))
    by_day = Window.partitionBy(*keys, F.substring(time, 1, 10)).orderBy(time)
    over_all = Window.partitionBy(*keys).orderBy(time)
    changes = chosen
    for order in (by_day, over_all):
        before = F.lag(value).over(order)
        changes = changes.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col(value))).drop("_before")
    return changes.select(*keys, value, F.col(time).alias("valid_from"), F.lead(time).over(over_all).alias("valid_to"))


def main_school(requests: DataFrame) -> DataFrame:
    """(user, school_id): the school in most of a user's requests, the smallest of several."""
    known = requests.where((F.col("user_id") != "") & F.col("school_id").isNotNull())
    per_school = known.groupBy(F.col("user_id").alias("user"), "school_id").agg(F.count(F.lit(1)).alias("n"))
    return per_school.groupBy("user").agg(F.min_by("school_id", F.struct(-F.col("n"), F.col("school_id"))).alias("school_id"))


def engagement_by_school(activity: DataFrame, schools: DataFrame) -> DataFrame:
    """Users and actions per school and route; users without a school count under null.

    ``activity`` (route_name, user) is counted per user before it meets ``schools``, so the join moves
    one row per user and route however active a user is.
    """
    per_user = activity.groupBy("route_name", "user").agg(F.count(F.lit(1)).alias("n"))
    placed = per_user.join(schools, "user", "left")
    return placed.groupBy("school_id", "route_name").agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("actions"))
