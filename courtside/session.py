"""Session settings and the shared work folder.

Jobs that write intermediate or final tables put them under one root folder. On a
cluster that root must be shared by all executors, so it is taken from the session:
``spark.courtside.workDir`` if set, otherwise a ``courtside`` folder inside the
session's checkpoint directory (``spark.checkpoint.dir``). Only when neither is set, as
in a local test run, does :func:`work_root` create a checkpoint folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.courtside.workDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "courtside") -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, creating a local one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="courtside-ckpt-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/courtside"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work root."""
    return "/".join([work_root(spark)] + [p.strip("/") for p in parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the work root (for one run's intermediate tables)."""
    return work_path(spark, *parts, uuid.uuid4().hex)
