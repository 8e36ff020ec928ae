"""Producer retries: the same message written again at a new offset shortly after."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.operators.archive_ops import POSITION, one_per_position

BUCKET_SECONDS = 3600


def collapse_retries(messages: DataFrame, window_seconds: int = 60, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The first record of each run of alike records, with the number of positions in the run.

    Records of a topic are alike when their key and value bytes are equal, in whatever partition; null
    keys are equal, a null value is like no other. A record over ``window_seconds`` after the one just
    before it starts a new run. Runs are found within time buckets and then joined across their
    edges, so a payload that fills much of a topic is spread over many tasks.
    """
    columns = [*POSITION, "key", "value", "timestamp"]
    once = one_per_position(messages).select(*columns)
    alike = ["topic", "key", "_digest"]
    at = F.struct("timestamp", "partition", "offset")
    # Only positions and a digest are sorted; the payloads are fetched for the first records alone.
    narrow = once.where("value is not null").select("topic", "key", F.sha2("value", 256).alias("_digest"), "timestamp", at.alias("_first"))
    narrow = narrow.withColumn("_bucket", F.floor(F.unix_micros("timestamp") / (bucket_seconds * 1_000_000)))
    gap = window_seconds * 1_000_000

    def starts(rows: DataFrame, keys: list[str], last: str) -> DataFrame:
        """Number the runs: ``_first`` orders the rows and ``last`` is when each ends."""
        order = Window.partitionBy(*keys).orderBy("_first")
        pause = F.unix_micros("_first.timestamp") - F.unix_micros(F.lag(last).over(order))
        new = F.coalesce(pause > gap, F.lit(True)).cast("int")
        return rows.withColumn("_new", new).withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    pieces = starts(narrow, [*alike, "_bucket"], "timestamp").groupBy(*alike, "_bucket", "_run").agg(
        F.min("_first").alias("_first"), F.max("timestamp").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    runs = starts(pieces.drop("_run"), alike, "_last").groupBy(*alike, "_run").agg(F.min("_first").alias("_first"), F.sum("_n").alias("records"))
    firsts = runs.select("topic", "_first.partition", "_first.offset", "records")
    empty = once.where("value is null").withColumn("records", F.lit(1).cast("long"))
    return once.join(firsts, POSITION).select(*columns, "records").unionByName(empty)
