"""Session settings and shared work folders.

Jobs that persist intermediate tables (warehouse tables, stream checkpoints, exports)
write them below the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
On a cluster that folder must be set by the deployment; only a local-mode session
without one gets a fresh temporary folder, so unit runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Reading times are zone-less wall-clock values, and the
# few places that need an instant (watermarks, topic arrival times) read them as UTC.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A JSON key given twice keeps its last value, as JSON parsers commonly do.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs assume (UTC session, adaptive execution)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a new temporary
    folder is made and registered as the checkpoint folder. On a cluster a missing
    setting is an error: a machine-local folder would not be visible to executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise ValueError(
                "spark.checkpoint.dir must name a shared folder (for example on HDFS or "
                "object storage) before running roadflow jobs on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="roadflow-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job, below the shared root."""
    root = shared_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
