"""Session settings and lineage control.

Iterative jobs (the commit-graph walks) cut their lineage with reliable
checkpoints in the folder the cluster names in ``spark.checkpoint.dir``.  Only
a local-mode session without that setting gets a new folder of its own.  Job outputs that must be written
(versioned tables, models, resumable datasets) go below ``spark.auditlens.work.dir``,
or below the checkpoint folder when that setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.auditlens.work.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "auditlens") -> SparkSession:
    """A session with the settings every job here assumes: UTC clock, AQE on."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def prepare(spark: SparkSession) -> SparkSession:
    """Settings the jobs rely on for correct results: UTC day boundaries, and JSON objects whose last field of a name counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails clearly when unset."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d and spark.sparkContext.master.startswith("local"):
            # In local mode one machine runs every task, so a new folder of its
            # own is shared by all of them; a cluster must name a shared one.
            d = tempfile.mkdtemp(prefix="auditlens-checkpoints-")
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: iterative jobs need a shared folder to cut lineage "
            "(SparkContext.setCheckpointDir or --conf spark.checkpoint.dir=...)"
        )
    return d


def work_dir(spark: SparkSession) -> str:
    """Folder for tables, models and datasets that jobs write; the same for every application with the same settings."""
    named = spark.conf.get(WORK_DIR_CONF, None)
    if named:
        return named.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    # Spark gives each application a checkpoint folder of its own below the one that was set.
    return (shared or checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]).rstrip("/") + "/auditlens-work"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and read it back.

    One job instead of a checkpoint's two, and the result starts a fresh
    plan: later rounds neither recompute nor re-analyse what came before, and
    a lost executor costs only the current round.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the work folder for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
