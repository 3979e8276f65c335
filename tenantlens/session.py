"""Session helpers: the settings the jobs rely on, and where durable state lives."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes. The run clock and all stored times are UTC, and the
# adaptive planner coalesces small shuffles, splits skewed join partitions and turns
# a sort-merge join into a broadcast only when a side measures small at run time.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "tenantlens",
                  shuffle_partitions: int = 8) -> SparkSession:
    """Create a session for local runs and tests (the web UI stays off)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written state.

    Jobs that keep state between runs (stream checkpoints, day-by-day replays, the daily
    run's tables) write below this folder, so that a lost executor or a restarted driver
    finds its state again. The folder must be set on the session (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``).
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own temporary
        # folder is shared by all of its executors.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tenantlens-state-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder shared by the cluster")
    return root.rstrip("/")


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint folder."""
    return "/".join([checkpoint_root(spark), *parts])


def fresh_state_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint folder for one run of a job."""
    return state_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")
