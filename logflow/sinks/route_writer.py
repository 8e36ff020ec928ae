"""Fan one judged batch out to its route tables, the per-topic reject locations and the ledger.

The caller stores the batch's fan-out frame first (see :func:`staged`; a small micro-batch may be
cached instead), so the parse runs once however many tables receive rows. One small aggregate over it tells which routes have rows; routes
without rows create no table and no partition. Table appends are rebalanced by ``c_date`` (AQE
splits large days and merges small ones), so each day gets a few well-sized files.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import functions as F

from logflow.operators.routing import REJECTED, FanOut
from logflow.session import new_run_dir
from logflow.sinks.tables import BATCH_COLUMN, TableLayout, append, delete_own, overwrite_partitions

logger = logging.getLogger(__name__)


@contextmanager
def staged(routed: FanOut) -> Iterator[FanOut]:
    """The batch written once to shared storage, a folder per topic, until its tables are built.

    Each table then reads its own topic and its own columns. Unlike a cache, the stored batch takes no
    executor memory and outlives lost executors.
    """
    spark = routed.df.sparkSession
    path = new_run_dir(spark, "staged")
    try:
        routed.df.write.partitionBy("topic").parquet(path)
        yield FanOut(spark.read.schema(routed.df.schema).parquet(path), routed.routes, routed.lead)
    finally:
        delete_own(spark, path)


@dataclass(frozen=True)
class BatchCounts:
    """Deliveries of a batch per (topic, outcome), and the rows that each route accepts.

    Routes may share deliveries, while an outcome names one of them, so the two are counted apart.
    """

    outcomes: dict[tuple[str, str], int]
    accepted: dict[str, int]

    @property
    def topics(self) -> list[str]:
        return sorted({topic for topic, _ in self.outcomes})

    @property
    def reject_topics(self) -> list[str]:
        return sorted({topic for (topic, outcome), n in self.outcomes.items() if outcome == REJECTED and n})


def batch_counts(routed: FanOut) -> BatchCounts:
    """Counts of a batch by one aggregate; at most (routes + 2) x topics rows reach the driver."""
    accepted = [F.count(f"_row_{i}").alias(f"n_{i}") for i in range(len(routed.routes.routes))]
    rows = routed.df.groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("n"), *accepted).collect()
    return BatchCounts(
        {(r["topic"], r["outcome"]): r["n"] for r in rows},
        {route.name: sum(r[f"n_{i}"] for r in rows) for i, route in enumerate(routed.routes.routes)},
    )


def write_routed(
    routed: FanOut,
    layout: TableLayout,
    *,
    rebalance: bool = True,
    ledger: bool = True,
    before_write: Callable[[str], None] | None = None,
    ledger_extra: list[str] | None = None,
    shared_writer: bool = False,
    parallel_writes: int = 4,
) -> BatchCounts:
    """Append accepted rows, rejects and (optionally) the outcome ledger of one batch.

    Route tables are appended by up to ``parallel_writes`` concurrent jobs over the cached batch.
    With ``shared_writer`` (one writer for all topics, as in a batch backfill) the rejects and the
    ledger are each one job partitioned by topic; otherwise every topic writes its own folders, so
    concurrent per-topic writers never share one.

    ``before_write(table)`` runs before each table append; user code may raise there to stop the
    batch (the caller's progress then stays where it was). Returns the counts.
    """
    counts = batch_counts(routed)
    targets = [r for r in routed.routes if counts.accepted[r.name]]

    def write_route(route) -> None:
        append(routed.rows(route.name), layout.table(route.table_name), ["c_date"], rebalance=rebalance)

    if before_write:
        for route in targets:
            before_write(route.table_name)
            write_route(route)
    else:
        run_concurrently([lambda r=r: write_route(r) for r in targets], parallel_writes)

    reject_topics = counts.reject_topics
    if before_write and reject_topics:
        before_write("_rejects")
    if shared_writer:
        if reject_topics:
            append(routed.rejects(), layout.rejects, ["topic"])
        if ledger and counts.topics:
            append(routed.outcomes(ledger_extra), layout.ledger, ["topic"])
        return counts
    for topic in reject_topics:
        rows = routed.rejects().where(F.col("topic") == topic).drop("topic")
        append(rows, layout.rejects_of(topic))
    if ledger:
        if before_write and counts.topics:
            before_write("_ledger")
        for topic in counts.topics:
            rows = routed.outcomes(ledger_extra).where(F.col("topic") == topic).drop("topic")
            append(rows, layout.ledger_of(topic))
    return counts


def run_concurrently(actions: list[Callable[[], None]], workers: int) -> None:
    """Run independent Spark actions from a few driver threads; the first error is raised."""
    if workers <= 1 or len(actions) <= 1:
        for a in actions:
            a()
        return
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(a) for a in actions]:
            future.result()


def write_by_topic(
    routed: FanOut, layout: TableLayout, batch: str, before_write: Callable[[str, str], None] | None = None
) -> tuple[list[str], dict[str, str]]:
    """Write each topic of a batch on its own, so that a failing one leaves the others alone.

    Returns the topics written and the error of each other topic. Writing the same batch again
    rewrites what a failed attempt left.
    """
    topics = sorted(row.topic for row in routed.df.select("topic").distinct().collect())
    errors: dict[str, str] = {}

    def write(topic: str) -> None:
        hook = (lambda table: before_write(topic, table)) if before_write else None
        try:
            write_routed_once(routed.where(F.col("topic") == topic), layout, f"{topic}.{batch}", before_write=hook)
        except Exception as error:
            logger.error("load of topic %s failed: %s", topic, error)
            errors[topic] = str(error)

    run_concurrently([lambda t=t: write(t) for t in topics], 4)
    return [t for t in topics if t not in errors], errors


def write_routed_once(
    routed: FanOut,
    layout: TableLayout,
    batch_id: str,
    *,
    ledger: bool = True,
    before_write: Callable[[str], None] | None = None,
) -> BatchCounts:
    """Replay-safe form of :func:`write_routed`: a batch owns ``batch_id=<id>`` partitions.

    Every output of the batch replaces exactly its own partitions (dynamic partition overwrite), so a
    batch replayed after a failure rewrites what its first attempt left instead of adding to it.
    """
    counts = batch_counts(routed)
    for route in routed.routes:
        if not counts.accepted[route.name]:
            continue
        if before_write:
            before_write(route.table_name)
        rows = routed.rows(route.name).withColumn(BATCH_COLUMN, F.lit(batch_id)).hint("rebalance", "c_date")
        overwrite_partitions(rows, layout.table(route.table_name), [BATCH_COLUMN, "c_date"])
    for topic in counts.reject_topics:
        rows = routed.rejects().where(F.col("topic") == topic).drop("topic").withColumn(BATCH_COLUMN, F.lit(batch_id))
        overwrite_partitions(rows, layout.rejects_of(topic), [BATCH_COLUMN])
    if ledger:
        if before_write and counts.topics:
            before_write("_ledger")
        for topic in counts.topics:
            rows = routed.outcomes().where(F.col("topic") == topic).drop("topic").withColumn(BATCH_COLUMN, F.lit(batch_id))
            overwrite_partitions(rows, layout.ledger_of(topic), [BATCH_COLUMN])
    return counts
