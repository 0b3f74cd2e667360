"""Spark session helpers and the shared work folder.

Jobs that must persist intermediate state (upsert targets, landing folders,
stream checkpoints) write under the folder named by ``spark.checkpoint.dir``.
On a cluster that setting must point to shared storage; it is read from the
session.  Only when it is unset (local runs and tests) is a fresh local folder
created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "voltline",
                  conf: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs rely on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder.

    Only a session on a ``local`` master may go without the setting; it gets a fresh
    local folder.  On a cluster executors could not see each other's files there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="voltline-")
    sc.setCheckpointDir(configured)
    return configured.removeprefix("file:")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), "voltline", *parts, uuid.uuid4().hex)


def saved(spark: SparkSession, frame: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write a frame to the shared work folder and read it back, so that later steps
    start from files that outlive any executor instead of repeating the work.

    With ``by``, each value of that column has a folder of its own, and a step on one value reads only that."""
    path = work_path(spark, "steps", name)
    if by is None:
        frame.write.parquet(path)
    else:
        frame.hint("rebalance", by).write.partitionBy(by).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def table_path(root: str, name: str) -> str:
    """Path of a named input table (one Parquet file or folder per table)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str):
    """Read one input table from ``root``.

    Jobs derive calendar fields (days, months, years) in UTC, so reading an
    input pins the session time zone to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(root, name))


def input_signature(spark: SparkSession, *paths: str) -> tuple:
    """(path, bytes, files, modification time) per path, via the Hadoop file system.

    Works for any file system Spark can read; used to tell whether an input
    changed since it was last loaded.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        out.append((p, summary.getLength(), summary.getFileCount(), status.getModificationTime()))
    return tuple(out)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
