"""Small file-system helpers over Hadoop's FileSystem API.

They work for any scheme Spark can read (local, HDFS, object stores), so
pointer files and existence checks behave the same on a laptop and on a
cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Whole content of a small text file, or None when it is absent."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def create_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a new small file at ``path`` in one step: write a hidden
    sibling, then rename it to the (not yet existing) target."""
    p, fs = _path(spark, path)
    jvm = spark.sparkContext._jvm
    fs.mkdirs(p.getParent())
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise IOError(f"could not create {path}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible entries of a folder (none when it is absent)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    names = [str(st.getPath().getName()) for st in fs.listStatus(p)]
    return [n for n in names if not n.startswith((".", "_"))]


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _path(spark, path)
    fs.mkdirs(p)
