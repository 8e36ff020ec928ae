"""Session helpers: recommended settings and the shared work location.

Output tables, stream checkpoints and lineage cuts live under one shared folder. On a cluster that is
the folder named by ``spark.checkpoint.dir``; when it is unset the catalog warehouse is used, which on
a cluster is shared storage too. The library never picks a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC for broker times, AQE for runtime re-planning and skew splits.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, as configured on the session, or None."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    return value or None


def work_root(spark: SparkSession) -> str:
    """Shared folder for the tables and checkpoints this library writes."""
    root = checkpoint_dir(spark)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if is_machine_local(root) and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"{root} is a local folder of each machine: set spark.checkpoint.dir to shared storage")
    return root.rstrip("/")


def is_machine_local(path: str) -> bool:
    return path.startswith("file:") or "://" not in path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so that appends never mix with earlier runs."""
    return f"{work_root(spark)}/logflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure Dataset.checkpoint() has a reliable folder; reuse the configured one if present."""
    root = checkpoint_dir(spark)
    if root:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
        return root
    root = f"{work_root(spark)}/logflow-checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root
