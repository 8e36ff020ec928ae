"""Operators over the raw message archive: copies, gaps, skew, hot keys, volume and sessions.

They are written to stay balanced when one key or one broker partition holds a large share of all
rows: aggregations combine map-side before the shuffle, and ordered scans over a partition's
offsets or a user's timeline are split into fixed ranges and stitched, instead of sending a whole
partition or user to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.functions.payload import decode_text, is_valid_utf8

POSITION = ["topic", "partition", "offset"]

# Offsets per range when scanning a partition's offsets in order (ranges are processed in parallel).
OFFSET_RANGE = 1 << 20
# Time bucket (seconds) for splitting a user's timeline before stitching sessions across buckets.
SESSION_BUCKET_SECONDS = 6 * 3600


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Payload text (invalid UTF-8 replaced by U+FFFD) and whether the bytes were valid UTF-8."""
    return messages.select(
        "topic",
        "partition",
        "offset",
        decode_text(F.col("value")).alias("value_text"),
        is_valid_utf8(F.col("value")).alias("valid_utf8"),
    )


def one_per_position(messages: DataFrame) -> DataFrame:
    """One row per broker position (copies of a position carry the same values)."""
    return messages.dropDuplicates(POSITION)


def dedup_positions(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) with its values and the number of copies archived."""
    return messages.groupBy(*POSITION).agg(
        F.any_value("key").alias("key"),
        F.any_value("value").alias("value"),
        F.any_value("timestamp").alias("timestamp"),
        F.any_value("timestamp_type").alias("timestamp_type"),
        F.count(F.lit(1)).alias("copies"),
    )


def _all_equal(col: str) -> Column:
    """All values of the group agree, null equal to null."""
    c = F.col(col)
    nulls = F.count_if(c.isNull())
    n = F.count(F.lit(1))
    return ((nulls == 0) | (nulls == n)) & F.coalesce(F.min(c) == F.max(c), F.lit(True))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Positions archived more than once, and whether all copies agree in key, value and timestamp."""
    grouped = messages.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("copies"),
        (_all_equal("key") & _all_equal("value") & _all_equal("timestamp")).alias("identical"),
    )
    return grouped.where(F.col("copies") >= 2)


def offset_gaps(messages: DataFrame, range_size: int = OFFSET_RANGE) -> DataFrame:
    """Maximal runs of offsets missing between each partition's smallest and largest archived offset.

    Offsets are split into fixed ranges: gaps inside a range come from an ordered scan of that range
    alone, and gaps across ranges from a scan over one summary row per non-empty range. No task ever
    holds a whole broker partition.
    """
    offsets = messages.select(*POSITION).distinct().withColumn("_range", F.floor(F.col("offset") / range_size))
    inner_w = Window.partitionBy("topic", "partition", "_range").orderBy("offset")
    inner = (
        offsets.withColumn("_prev", F.lag("offset").over(inner_w))
        .where(F.col("offset") - F.col("_prev") > 1)
        .select("topic", "partition", (F.col("_prev") + 1).alias("gap_start"), F.col("offset").alias("gap_end"))
    )
    ranges = offsets.groupBy("topic", "partition", "_range").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    cross_w = Window.partitionBy("topic", "partition").orderBy("_range")
    across = (
        ranges.withColumn("_prev_hi", F.lag("hi").over(cross_w))
        .where(F.col("lo") - F.col("_prev_hi") > 1)
        .select("topic", "partition", (F.col("_prev_hi") + 1).alias("gap_start"), F.col("lo").alias("gap_end"))
    )
    gaps = inner.unionByName(across)
    return gaps.select("topic", "partition", "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start")).alias("missing"))


def partition_skew(messages: DataFrame) -> DataFrame:
    """Deliveries per partition, its share of the topic, distinct keys and the dominant key."""
    keyed = messages.select("topic", "partition", decode_text(F.col("key")).alias("key_text"))
    per_key = keyed.where(F.col("key_text").isNotNull()).groupBy("topic", "partition", "key_text").agg(F.count(F.lit(1)).alias("n"))
    # Dominant key: most deliveries, ties to the smallest text.
    best = per_key.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.min_by(F.struct(F.col("key_text"), F.col("n")), F.struct(-F.col("n"), F.col("key_text"))).alias("best"),
    )
    totals = keyed.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("deliveries"))
    topic_w = Window.partitionBy("topic")
    out = (
        totals.join(best, ["topic", "partition"], "left")
        .select(
            "topic",
            "partition",
            "deliveries",
            (F.col("deliveries") / F.sum("deliveries").over(topic_w)).alias("share"),
            F.coalesce(F.col("distinct_keys"), F.lit(0)).cast("bigint").alias("distinct_keys"),
            F.col("best.key_text").alias("top_key"),
            F.coalesce(F.col("best.n"), F.lit(0)).cast("bigint").alias("top_key_deliveries"),
        )
    )
    return out


def hot_keys(messages: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """Top ``k`` keys by deliveries per topic (ties by key text), with their share of the topic.

    Keys are hashed into ``buckets``; the top ``k`` of each bucket are the only candidates for the
    topic's top ``k``, so no task ranks all keys of a topic.
    """
    keyed = messages.select("topic", decode_text(F.col("key")).alias("key"))
    per_key = keyed.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("deliveries"))
    totals = per_key.groupBy("topic").agg(F.sum("deliveries").alias("_total"))
    order = [F.col("deliveries").desc(), F.col("key").asc()]
    named = per_key.where(F.col("key").isNotNull()).withColumn("_b", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    local = named.withColumn("_r", F.row_number().over(Window.partitionBy("topic", "_b").orderBy(*order)))
    candidates = local.where(F.col("_r") <= k).drop("_r", "_b")
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order)))
    return (
        ranked.where(F.col("rank") <= k)
        .join(totals, "topic")
        .select("topic", F.col("rank").cast("int").alias("rank"), "key", "deliveries", (F.col("deliveries") / F.col("_total")).alias("share"))
    )


def hourly_volume_anomalies(messages: DataFrame, window_hours: int = 24, factor: float = 3.0) -> DataFrame:
    """Hourly deliveries per topic against the mean of the preceding ``window_hours`` hours.

    Every hour from a topic's first to its last delivery hour is present (empty hours count 0).
    """
    hourly = messages.groupBy("topic", F.date_trunc("hour", F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    spans = hourly.groupBy("topic").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    grid = spans.select("topic", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    filled = grid.join(hourly, ["topic", "hour"], "left").select(
        "topic", "hour", F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint").alias("deliveries")
    )
    w = Window.partitionBy("topic").orderBy("hour")
    trailing = w.rowsBetween(-window_hours, -1)
    with_base = filled.withColumn("_idx", F.row_number().over(w)).withColumn(
        "baseline", F.when(F.col("_idx") > window_hours, F.avg("deliveries").over(trailing))
    )
    ratio = F.when(F.col("baseline").isNotNull() & (F.col("baseline") != 0), F.col("deliveries") / F.col("baseline"))
    return with_base.select(
        "topic",
        "hour",
        "deliveries",
        F.col("baseline").cast("double").alias("baseline"),
        ratio.alias("ratio"),
        F.coalesce((ratio > factor) | (ratio < 1.0 / factor), F.lit(False)).alias("anomaly"),
    )


def sessions(events: DataFrame, user: str, ts: str, gap_seconds: int = 1800, bucket_seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Split each user's events at gaps longer than ``gap_seconds``: (user, start, end, events).

    Timelines are cut into ``bucket_seconds`` buckets; sessions are first found inside each
    (user, bucket), then pieces that touch across bucket edges are stitched with an ordered scan
    over one row per piece. A heavy user is spread over many tasks.
    """
    gap = gap_seconds * 1_000_000
    e = events.select(F.col(user).alias("_user"), F.unix_micros(F.col(ts)).alias("_t")).withColumn(
        "_bucket", F.floor(F.col("_t") / (bucket_seconds * 1_000_000))
    )
    w = Window.partitionBy("_user", "_bucket").orderBy("_t")
    pieces = (
        e.withColumn("_new", F.coalesce(F.col("_t") - F.lag("_t").over(w) > gap, F.lit(True)).cast("int"))
        .withColumn("_piece", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("_user", "_bucket", "_piece")
        .agg(F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.count(F.lit(1)).alias("_n"))
    )
    w2 = Window.partitionBy("_user").orderBy("_start")
    stitched = (
        pieces.withColumn("_new", F.coalesce(F.col("_start") - F.lag("_end").over(w2) > gap, F.lit(True)).cast("int"))
        .withColumn("_session", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("_user", "_session")
        .agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_n").alias("_n"))
    )
    return stitched.select(
        F.col("_user").alias(user),
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        F.col("_n").cast("bigint").alias("deliveries"),
    )


def sample_positions(messages: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Keep each broker position independently with probability ``fraction``, once.

    The draw is a hash of the position and the seed, so all copies of a position agree and only the
    sampled rows reach the de-duplicating shuffle.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in POSITION])
    u = (h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / float(1 << 53)
    kept = messages.where(u < F.lit(fraction))
    return kept.groupBy(*POSITION).agg(
        F.any_value("key").alias("key"), F.any_value("value").alias("value"), F.any_value("timestamp").alias("timestamp")
    )
