"""Aggregations over the route tables (learning records, request logs, service calls).

Each takes the table as stored (or its rows fresh from routing) and returns a report. Distinct
counts run as two-phase aggregations (group by key and user first), and exact percentiles are
computed from per-value counts, so a heavy project or user never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _users(col: str) -> Column:
    return F.count_distinct(F.col(col))


def question_stay_time_stats(rows: DataFrame) -> DataFrame:
    """Per (paperid, questionid): views, distinct users, total and mean stay time."""
    return rows.groupBy("paperid", "questionid").agg(
        F.count(F.lit(1)).alias("views"),
        _users("userid").alias("users"),
        F.coalesce(F.sum("staytime"), F.lit(0)).cast("bigint").alias("total_staytime"),
        F.avg("staytime").cast("double").alias("mean_staytime"),
    )


def paper_score_summary(rows: DataFrame) -> DataFrame:
    """Per paperid: marks, distinct users, scored marks, mean/min/max score."""
    return rows.groupBy("paperid").agg(
        F.count(F.lit(1)).alias("marks"),
        _users("userid").alias("users"),
        F.count("score").alias("scored"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def answer_choice_distribution(rows: DataFrame) -> DataFrame:
    """Per (questionid, answerid): choices, distinct users and share of the question's rows."""
    per = rows.groupBy("questionid", "answerid").agg(F.count(F.lit(1)).alias("choices"), _users("userid").alias("users"))
    totals = rows.groupBy("questionid").agg(F.count(F.lit(1)).alias("_total"))
    return per.join(totals, per["questionid"].eqNullSafe(totals["questionid"])).select(
        per["questionid"], "answerid", "choices", "users", (F.col("choices") / F.col("_total")).alias("share")
    )


def video_progress(rows: DataFrame) -> DataFrame:
    """Per (userid, object_id): actions, furthest video position and latest save time."""
    return (
        rows.where(F.col("userid").isNotNull() & F.col("object_id").isNotNull())
        .groupBy("userid", "object_id")
        .agg(
            F.count(F.lit(1)).alias("actions"),
            F.max("video_position").alias("max_video_position"),
            F.max("savetime").alias("last_savetime"),
        )
    )


def resource_usage_totals(rows: DataFrame) -> DataFrame:
    """Per (object_type, object_id): uses, distinct users and total usage time."""
    return (
        rows.where(F.col("object_id").isNotNull())
        .groupBy("object_type", "object_id")
        .agg(
            F.count(F.lit(1)).alias("uses"),
            _users("userid").alias("users"),
            F.coalesce(F.sum("object_time"), F.lit(0)).cast("bigint").alias("total_object_time"),
        )
    )


def search_activity_daily(rows: DataFrame) -> DataFrame:
    """Per (c_date, type): saves, distinct users and distinct searches."""
    return rows.groupBy("c_date", "type").agg(
        F.count(F.lit(1)).alias("saves"), _users("userid").alias("users"), _users("searchid").alias("searches")
    )


def learning_step_funnel(rows: DataFrame) -> DataFrame:
    """Per (nodeid, step): distinct users and actions, plus the node's distinct users over all steps."""
    per_step = rows.groupBy("nodeid", "step").agg(_users("userid").alias("users"), F.count(F.lit(1)).alias("actions"))
    per_node = rows.groupBy("nodeid").agg(_users("userid").alias("node_users"))
    return per_step.join(per_node, per_step["nodeid"].eqNullSafe(per_node["nodeid"])).select(
        per_step["nodeid"], "step", "users", "actions", "node_users"
    )


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Exact percentiles per group: the smallest value with at least p% of the group at or below it.

    Rows are first counted per (group, value), so each group is one ordered scan over its distinct
    values rather than over all of its rows.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_n").over(w)).withColumn("_total", F.sum("_n").over(Window.partitionBy(*keys)))
    aggs = [
        F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * p, F.col(value))).alias(name) for name, p in percents.items()
    ]
    return cum.groupBy(*keys).agg(*aggs)


def request_latency_percentiles(rows: DataFrame) -> DataFrame:
    """Per (project_name, c_date): requests, exact p50 and p95, and max cost_time."""
    base = rows.groupBy("project_name", "c_date").agg(F.count(F.lit(1)).alias("requests"), F.max("cost_time").alias("max_cost"))
    pct = exact_percentiles(rows, ["project_name", "c_date"], "cost_time", {"p50": 50, "p95": 95})
    keys = ["project_name", "c_date"]
    return base.join(pct, [base[k].eqNullSafe(pct[k]) for k in keys], "left").select(
        *[base[k] for k in keys], "requests", "p50", "p95", "max_cost"
    )


def approx_cost_time_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (project_name, c_date): requests, and p50/p95 from a mergeable quantile sketch."""
    q = F.percentile_approx("cost_time", [0.5, 0.95], accuracy)
    return rows.groupBy("project_name", "c_date").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q")).select(
        "project_name", "c_date", "requests", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p95")
    )


def slow_requests(rows: DataFrame, threshold: int = 10_000) -> DataFrame:
    """Requests whose cost_time reaches ``threshold``."""
    return rows.where(F.col("cost_time") >= threshold).select(
        "c_date", "c_time", "project_name", "model_name", "url", "user_id", "cost_time"
    )


def school_request_volume(rows: DataFrame) -> DataFrame:
    """Per (school_id, c_date): requests, distinct non-empty users and total cost_time."""
    user = F.when(F.col("user_id") != "", F.col("user_id"))
    return (
        rows.where(F.col("school_id").isNotNull())
        .groupBy("school_id", "c_date")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct(user).alias("users"),
            F.sum("cost_time").cast("bigint").alias("total_cost_time"),
        )
    )


def service_method_counts(rows: DataFrame) -> DataFrame:
    """Per (class, method, c_date): calls and mean returned-value length in code points."""
    return rows.groupBy("class", "method", "c_date").agg(
        F.count(F.lit(1)).alias("calls"), F.avg(F.char_length(F.coalesce("returnval", F.lit("")))).cast("double").alias("mean_return_chars")
    )


def heavy_hitter_urls(rows: DataFrame, min_percent: int = 1) -> DataFrame:
    """URLs holding at least ``min_percent`` percent of their day's requests, with their request counts.

    Counts are combined map-side per (day, url); only URLs over the threshold survive the filter.
    """
    per_url = rows.groupBy("c_date", "url").agg(F.count(F.lit(1)).alias("_n"))
    per_day = rows.groupBy("c_date").agg(F.count(F.lit(1)).alias("_day"))
    return (
        per_url.join(per_day, "c_date")
        .where(F.col("_n") * 100 >= F.col("_day") * min_percent)
        .select("c_date", "url", F.col("_n").cast("double").alias("requests_estimate"))
    )


def cost_anomaly_scores(rows: DataFrame, z_threshold: float = 3.0, min_history: int = 5) -> DataFrame:
    """Score each request's cost against the norm of its (project, url, hour of day).

    The norm is the mean and standard deviation of log(1 + cost_time) over the group; a request is
    an anomaly when its z-score exceeds ``z_threshold`` and the group has ``min_history`` requests.
    """
    hour = F.substring(F.col("c_time"), 12, 2).try_cast("int")
    x = F.log1p(F.col("cost_time").cast("double"))
    base = rows.select("c_date", "c_time", "project_name", "url", "user_id", "cost_time", hour.alias("hour"), x.alias("_x"))
    keys = ["project_name", "url", "hour"]
    norms = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("group_requests"), F.avg("_x").alias("_mu"), F.stddev_pop("_x").alias("_sd")
    )
    j = base.join(norms, [base[k].eqNullSafe(norms[k]) for k in keys]).select(base["*"], "group_requests", "_mu", "_sd")
    z = F.when(F.col("_sd") > 0, (F.col("_x") - F.col("_mu")) / F.col("_sd")).otherwise(F.lit(0.0))
    return j.select(
        "c_date",
        "c_time",
        "project_name",
        "url",
        "hour",
        "user_id",
        "cost_time",
        (F.exp(F.col("_mu")) - 1).alias("expected_cost"),
        "group_requests",
        z.alias("z_score"),
        ((z > z_threshold) & (F.col("group_requests") >= min_history)).alias("anomaly"),
    )
