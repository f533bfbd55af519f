"""Spark session defaults and shared scratch folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SHUFFLE_TASKS = "spark.sql.shuffle.partitions"
MERGE_TASKS = "spark.sql.adaptive.coalescePartitions.enabled"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "homelens",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that small aggregates become broadcast joins at
    run time and skewed shuffle partitions are split.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the running context, or from ``spark.checkpoint.dir``. Jobs that
    persist intermediate tables (model stores, stream state) write below it.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own temporary
        # folder is visible to every task.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="homelens-ckpt-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df, tasks: int | None = None):
    """Write ``df`` once to the checkpoint folder and continue from the written copy.

    Used where a plan reads the same intermediate in several passes (a per-bucket
    summary and the windowed pass that joins it back): without it every pass would
    recompute the shuffles upstream. The written copy also cuts lineage, so a lost
    executor does not replay the whole upstream plan. The shuffle files behind the copy are
    removed at once, not when the driver next collects garbage, so that the passes of a
    long job do not add up on disk. With ``tasks``, groups are dealt into so many tasks
    instead of the session's number, so that the memory of a task need not grow with the table.
    """
    checkpoint_root(df.sparkSession)
    conf = df.sparkSession.conf
    settings = {SHUFFLE_CLEANUP: "true"}
    if tasks is not None:
        settings |= {SHUFFLE_TASKS: str(tasks), MERGE_TASKS: "false"}
    before = {key: conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        # The settings hold for DataFrames made under them.
        return df.select("*").checkpoint(eager=True)
    finally:
        for key, value in before.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)
