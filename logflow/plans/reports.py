"""Reports over the route tables: learning activity, request latency and service calls.

Each job aggregates a route table of the stored load (see :mod:`logflow.plans.stored`); repeated
deliveries count, as the stored tables keep them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators import analytics as A
from logflow.plans.stored import stored_layout, stored_rows

# Route table column that identifies the user, per route table.
USER_COLUMNS = {"request_logs": "user_id"}
DEFAULT_USER_COLUMN = "userid"
# Routes whose rows carry no user.
NO_USER_ROUTES = ("service_calls",)


def question_stay_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time students spend on each question of each paper."""
    return A.question_stay_time_stats(stored_rows(spark, data_dir, "answer_stay_times"))


def paper_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score summary per paper from marking records."""
    return A.paper_score_summary(stored_rows(spark, data_dir, "paper_marks"))


def answer_choice_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How answers to each question are distributed over answer options."""
    return A.answer_choice_distribution(stored_rows(spark, data_dir, "answer_choices"))


def video_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Furthest video position each user reached on each object, with activity counts."""
    return A.video_progress(stored_rows(spark, data_dir, "student_actions"))


def resource_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage count, users and total usage time per resource object."""
    return A.resource_usage_totals(stored_rows(spark, data_dir, "resource_usage"))


def search_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily saved-search activity per search type."""
    return A.search_activity_daily(stored_rows(spark, data_dir, "search_saves"))


def learning_step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and actions per guided-learning node and step, to see where learners drop off."""
    return A.learning_step_funnel(stored_rows(spark, data_dir, "guided_learning_actions"))


def request_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily request latency per project: count, exact median, 95th percentile and maximum."""
    return A.request_latency_percentiles(stored_rows(spark, data_dir, "request_logs"))


def approx_cost_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median and 95th percentile of request cost per project."""
    return A.approx_cost_time_quantiles(stored_rows(spark, data_dir, "request_logs"))


def slow_requests(spark: SparkSession, data_dir: str, threshold: int = 10_000) -> DataFrame:
    """Requests whose cost_time reaches the threshold, for latency triage."""
    return A.slow_requests(stored_rows(spark, data_dir, "request_logs"), threshold)


def school_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily request volume, users and total cost per school."""
    return A.school_request_volume(stored_rows(spark, data_dir, "request_logs"))


def service_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily call counts per service class and method, with the mean size of returned values."""
    return A.service_method_counts(stored_rows(spark, data_dir, "service_calls"))


def approx_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most requested URLs of each day: those holding at least one percent of the day's requests."""
    return A.heavy_hitter_urls(stored_rows(spark, data_dir, "request_logs"))


def cost_time_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal request cost per project, URL and hour of day, and each request's anomaly score."""
    return A.cost_anomaly_scores(stored_rows(spark, data_dir, "request_logs"))


def route_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """(route_name, c_date, user) of every stored row of the route tables that carry a user."""
    from logflow.plans.common import routes_at

    routes, layout = routes_at(spark, data_dir), stored_layout(spark, data_dir)
    parts = []
    for r in routes:
        if r.name in NO_USER_ROUTES:
            continue
        col = USER_COLUMNS.get(r.name, DEFAULT_USER_COLUMN)
        rows = stored_rows(spark, data_dir, r.name, routes, layout)
        user = F.col(col).cast("string")
        parts.append(rows.select(F.lit(r.name).alias("route_name"), "c_date", F.when(user != "", user).alias("user")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("user").isNotNull())


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per route table and day."""
    return route_users(spark, data_dir).groupBy("route_name", "c_date").agg(F.count_distinct("user").alias("users"))


def approx_daily_active_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per route and day from mergeable HyperLogLog++ sketches."""
    return route_users(spark, data_dir).groupBy("route_name", "c_date").agg(
        F.approx_count_distinct("user", rsd).cast("double").alias("users_estimate")
    )


def user_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows in each learning route and in request_logs, as counts and shares of the total."""
    users = route_users(spark, data_dir)
    routes = sorted(r[0] for r in users.select("route_name").distinct().collect())
    counts = users.groupBy("user").pivot("route_name", routes).agg(F.count(F.lit(1))).na.fill(0)
    total = sum((F.col(r) for r in routes), F.lit(0))
    return counts.select(
        "user",
        total.cast("bigint").alias("rows"),
        *[F.col(r).cast("bigint").alias(f"rows_{r}") for r in routes],
        *[(F.col(r) / total).alias(f"share_{r}") for r in routes],
    )


def user_activity_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster users by their mix of learning record kinds and request activity (k-means).

    Features are each route's share of the user's rows plus log10 of the user's total rows, so a
    load-test account stands out by volume while ordinary users group by what they do. Returns one
    row per user: user, cluster, rows, and the distance to the cluster centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = user_activity_features(spark, data_dir)
    share_cols = [c for c in feats.columns if c.startswith("share_")]
    prepared = feats.withColumn("log_rows", F.log10(F.col("rows").cast("double")))
    assembled = VectorAssembler(inputCols=share_cols + ["log_rows"], outputCol="features").transform(prepared)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    centers = model.clusterCenters()
    scored = model.transform(assembled)
    centre = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    vec = vector_to_array(F.col("features"))
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(vec, F.element_at(centre, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return scored.select(
        "user", F.col("cluster").cast("int").alias("cluster"), "rows", *share_cols, dist.alias("distance")
    )
