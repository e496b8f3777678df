"""Spark session helpers: a session for local runs and the shared folder for lineage cuts and output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "cohortforge") -> SparkSession:
    """A local session tuned for small data: AQE on, UI off, UTC session time zone.

    Python call-site capture for error messages is off: it costs several JVM round trips per
    column expression, a noticeable share of planning time for wide tables.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


# Folders made for local-mode sessions that start without the setting, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output (``spark.checkpoint.dir``).

    On a cluster this setting must name storage every executor can reach. Only a local-mode
    session without the setting gets a fresh folder of its own, remembered for the application
    so later calls agree (the setting itself cannot change once the context has started).
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
        root = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="cohortforge-"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root, one per call."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
