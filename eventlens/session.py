"""Session helpers: a UTC session with adaptive execution, and the shared
checkpoint folder used to cut lineage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "eventlens", checkpoint_dir: str | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """A session configured the way every job here expects.

    On a cluster, pass the cluster's master and a shuffle partition count of a
    few times the total executor cores; adaptive execution then coalesces
    small partitions and splits skewed ones at run time. ``checkpoint_dir``
    must be a folder every executor can reach (a shared file system).
    ``driver_memory`` matters in local mode, where the driver's heap is all
    the executor memory there is.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Remove checkpoint files once nothing references them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's checkpoint folder: ``spark.checkpoint.dir`` or the folder
    already set on the Spark context; None when neither is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
    return root


def reuse(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once when several branches of a plan read it.

    Uses a reliable checkpoint in the session's checkpoint folder, which
    survives the loss of executors. When the session names no such folder
    the frame is returned unchanged and its branches are computed separately.
    """
    if checkpoint_root(df.sparkSession) is None:
        return df
    return df.checkpoint(eager=True)


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed before anything else happens, for a result that replaces its own input."""
    if checkpoint_root(df.sparkSession) is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return df.checkpoint(eager=True)


#: What a hash table or a sort of one task should hold at most.
ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, rows: int) -> list[int]:
    """Number of partitions for a step that holds ``rows`` rows in memory, as first arguments of
    ``repartition``; none if there are so few that Spark may choose it.

    Adaptive execution merges partitions by their compressed size, and log rows take many times
    that in a hash table. So on a long log its tasks would hold millions of rows each.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    return [tasks] if tasks > spark.sparkContext.defaultParallelism else []


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` before a step that holds its ``rows`` rows by these keys, if they are many."""
    tasks = tasks_for(df.sparkSession, rows)
    return df.repartition(*tasks, *keys) if tasks else df


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, on any file system Spark knows; none if it does not exist."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(target) if f.isDirectory()] if files.exists(target) else []


def join_path(root: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
