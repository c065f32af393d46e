"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "paylake") -> SparkSession:
    """A local session with adaptive execution and the UI turned off.

    On a cluster, build the session with the cluster's own settings instead;
    the library needs nothing beyond them.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only when unset.

    A cluster sets ``spark.checkpoint.dir`` to shared storage and a cluster
    without it is refused; a local session without it (tests, a laptop) gets
    a fresh temporary folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder: jobs write their tables and "
                "checkpoints there, and a folder local to one machine does not survive "
                "the loss of an executor")
        configured = tempfile.mkdtemp(prefix="paylake-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint folder for one job's tables."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/paylake-{name}-{uuid.uuid4().hex[:12]}"
