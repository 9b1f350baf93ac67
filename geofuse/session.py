"""Session settings the jobs rely on, and the shared work folder.

Matching and reporting assume UTC session time, ANSI SQL, adaptive query execution with
skew-join splitting, and Arrow for the few pandas paths. `configure` applies them to an
existing session; `work_dir` resolves the shared folder (spark.checkpoint.dir) under which
jobs write their tables, checkpoints and streaming state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.legacy.chunkBase64String.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to a session (static ones are left to the builder)."""
    for k, v in DEFAULTS.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # static or unsupported settings stay as the cluster set them
            pass
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir; jobs never fall back to a local path."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables, checkpoints or streaming "
            "state need a shared folder that every executor can reach"
        )
    return str(root).rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root, e.g. work_dir(spark, 'tables')."""
    return "/".join([checkpoint_root(spark), *[p.strip("/") for p in parts]])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return work_dir(spark, *parts, uuid.uuid4().hex)
