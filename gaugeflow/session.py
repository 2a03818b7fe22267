"""Spark session defaults and the shared work folder used by jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "gaugeflow") -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and staging: the cluster's checkpoint folder.

    A folder given to the context with ``setCheckpointDir`` comes first, then ``spark.checkpoint.dir``.
    When neither is set, a session on this machine alone gets a fresh local folder; on a cluster that
    is an error, since executors would not see each other's files.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = spark.sparkContext.getCheckpointDir()
    base = ctx_dir.rsplit("/", 1)[0] if ctx_dir and conf_dir and ctx_dir.startswith(conf_dir) else ctx_dir or conf_dir
    if not base:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="gaugeflow-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


#: Folders given out by ``fresh_folder`` in this process, the only ones that ``remove_folder`` takes.
_given: set[str] = set()


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    folder = f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _given.add(folder)
    return folder


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that ``fresh_folder`` gave out, once nothing reads it any more."""
    if folder not in _given:
        raise ValueError(f"{folder} was not made in this run")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _given.remove(folder)
