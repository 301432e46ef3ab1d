"""Session settings and the shared work folder.

Jobs that write intermediate data (snapshots, staged tables, stream
progress) put it under the folder named by ``spark.checkpoint.dir``, which on
a cluster is shared storage every executor can reach.  When the setting is
missing and Spark runs in local mode, a fresh local folder is chosen and
recorded as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# shuffle sizes from runtime statistics and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "ledgerspark", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, choosing a local one only in local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerspark-checkpoint-"))
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint folder for one run of a job."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/ledgerspark-work/{name}-{uuid.uuid4().hex[:12]}"


def shared_path(spark: SparkSession, name: str) -> str:
    """The folder that jobs use for ``name`` in every run, beside the checkpoints."""
    return f"{checkpoint_dir(spark).rstrip('/').rsplit('/', 1)[0]}/ledgerspark/{name}"
