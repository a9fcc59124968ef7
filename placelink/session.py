"""Session helpers: the shared work folder and session defaults."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for written intermediate tables and checkpoints: the
    session's ``spark.checkpoint.dir``, the folder every executor reaches.

    Only a local-mode session without that setting gets a fresh folder of
    its own (there, driver and executors share one machine); a cluster
    session without it is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="placelink-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_folder(spark: SparkSession, prefix: str = "run") -> str:
    """A fresh, unique folder under the work root for one job run."""
    return posixpath.join(work_root(spark), f"{prefix}-{uuid.uuid4().hex}")
