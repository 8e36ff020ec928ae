"""Reports on how students use the service over time and by school, from the stored route tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators import learners as L
from logflow.plans.common import exact_time
from logflow.plans.reports import route_users
from logflow.plans.stored import stored_rows


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of the users who started in one week are still active in each later week."""
    return L.weekly_retention(route_users(spark, data_dir))


def edition_selection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which textbook edition each user had selected per subject, and from when to when."""
    rows = stored_rows(spark, data_dir, "edition_selections").select("userid", "subject_id", "version_id", "savetime")
    usable = rows.dropna().where(exact_time(F.col("savetime")).isNotNull())
    return L.validity_periods(usable, ["userid", "subject_id"], "version_id", "savetime")


def school_learning_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each school's students use every learning feature.

    Learning records name no school, so a user's school is the one of most of their web requests.
    """
    schools = L.main_school(stored_rows(spark, data_dir, "request_logs").select("user_id", "school_id"))
    activity = route_users(spark, data_dir).where(F.col("route_name") != "request_logs")
    return L.engagement_by_school(activity, schools)
