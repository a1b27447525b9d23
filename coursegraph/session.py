"""Session settings and shared scratch locations for coursegraph jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all time formatting and calendar days,
# and adaptive execution so Spark picks broadcast or sort-merge joins, splits
# skewed partitions and coalesces small ones from the sizes it measures at run time.
# Shuffle files go when the query that made them ends: jobs of many steps would
# otherwise fill the executors' disks until the driver happens to collect garbage.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Folder names like customer_name=007 are text; tables cast what is not.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context). Only a local session without one gets a fresh temporary folder;
    a cluster session without one is an error, because a machine-local folder
    is not visible to the other executors.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="coursegraph-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
