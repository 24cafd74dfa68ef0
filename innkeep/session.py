"""Session settings and shared storage locations.

Every job computes calendar fields (dates, hours, weekdays) in UTC, so the
session time zone is pinned before a plan is built.  Jobs that cut lineage or
keep streaming state write under the shared checkpoint folder that the cluster
names in ``spark.checkpoint.dir``; only a local session without that setting
gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC so that dates and hours mean UTC."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session runs in local mode, a private
    temporary folder is made and registered; a cluster session without the
    setting is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        root = current if current else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="innkeep-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local tools can open the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
