"""Reading inputs and writing tables.

Tables are Parquet folders (or files). Writers never overwrite a path that
the same plan reads: a new table version is written to its own folder and a
commit marker for it is created only after the write succeeded, so a failed
run leaves the previous version readable.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelink.functions.dates import date_label
from placelink.sources import fs

# Schema of every response log: key, payload, UTC wall-clock call time.
RESPONSE_LOG_SCHEMA = T.StructType([
    T.StructField("meta_osm_id", T.LongType(), False),
    T.StructField("response", T.StringType(), False),
    T.StructField("created_at", T.TimestampNTZType(), False),
])


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``<root>/<name>.parquet`` when
    that exists (a single-file export), else ``<root>/<name>``."""
    single = posixpath.join(root, f"{name}.parquet")
    return single if fs.exists(spark, single) else posixpath.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a Parquet table delivered as a file or folder, or written by this
    library (a versioned table is read at its current version)."""
    path = table_path(spark, root, name)
    return spark.read.parquet(current_version(spark, path) or path)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return fs.exists(spark, table_path(spark, root, name))


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a response log; a log that does not exist yet is an empty log."""
    if not table_exists(spark, root, name):
        return spark.createDataFrame([], RESPONSE_LOG_SCHEMA)
    return read_table(spark, root, name).select("meta_osm_id", "response", "created_at")


# ----------------------------------------------------------- snapshots

def land_snapshot(df: DataFrame, root: str, dataset: str, snapshot_date: dt.date | str) -> str:
    """Keep a dated copy of an export under ``<root>/<dataset>``, partitioned
    by ``snapshot_date``. Rerunning a date replaces that date only."""
    path = posixpath.join(root, dataset)
    (df.withColumn("snapshot_date", F.lit(date_label(snapshot_date)).cast("date"))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("snapshot_date")
       .parquet(path))
    return path


def read_snapshot(spark: SparkSession, root: str, dataset: str,
                  snapshot_date: dt.date | str | None = None) -> DataFrame:
    """Read all snapshots of ``dataset``, or one date (partition-pruned)."""
    df = spark.read.parquet(posixpath.join(root, dataset))
    if snapshot_date is not None:
        df = df.where(F.col("snapshot_date") == F.lit(date_label(snapshot_date)).cast("date"))
    return df


# ------------------------------------------------------ versioned tables

COMMITS = "_committed"


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the current version of a versioned table, if it is one:
    the newest version with a commit marker."""
    names = sorted(fs.list_names(spark, posixpath.join(path, COMMITS)))
    return posixpath.join(path, names[-1]) if names else None


def version_name() -> str:
    """Name of a new version; later ones sort after earlier ones."""
    return "v-" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_version(df: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None,
                  check: Callable[[DataFrame], object] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``path`` and commit it.

    The data lands in a fresh ``v-<time>-<id>`` folder and a commit marker of
    that name is created only after the write succeeded. Readers take the
    newest committed version, so a failed write leaves the previous version
    current and readable. ``check`` gets the written rows before the commit; if
    it raises an error, the version never becomes current. Old versions are
    kept; one writer per table.
    """
    spark = df.sparkSession
    name = version_name()
    target = posixpath.join(path, name)
    df.write.mode("errorifexists").format(fmt).options(**(options or {})).save(target)
    if check is not None:
        check(df.sparkSession.read.format(fmt).options(**(options or {})).load(target))
    fs.create_marker(spark, posixpath.join(path, COMMITS, name))
    return target


def replace_table(df: DataFrame, root: str, name: str) -> str:
    """Truncate and reload: the table becomes exactly ``df``."""
    return write_version(df, posixpath.join(root, name))


def ensure_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` if it does not exist.

    Returns True when the table was created.
    """
    if table_exists(spark, root, name):
        return False
    write_version(spark.createDataFrame([], schema), posixpath.join(root, name))
    return True


# Definitions of the views of each session, in the order they were made.
_VIEWS: dict[str, dict[str, Callable[[SparkSession], DataFrame]]] = {}


def _views(spark: SparkSession) -> dict[str, Callable[[SparkSession], DataFrame]]:
    return _VIEWS.setdefault(str(spark._jsparkSession.sessionUUID()), {})


def define_view(spark: SparkSession, name: str, build: Callable[[SparkSession], DataFrame]) -> DataFrame:
    """Register the temporary view ``name``, computed when it is read.

    ``build`` looks up the tables and views beneath it by name. It is called
    again whenever ``publish`` replaces a table, so the view always shows the
    rows of the tables as they are published now.
    """
    views = _views(spark)
    views.pop(name, None)
    views[name] = build
    build(spark).createOrReplaceTempView(name)
    return spark.table(name)


def publish(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Make a table readable by name in the session's catalog.

    Writes a new version under ``folder``, points the catalog table ``name`` to
    it and lets all views follow; earlier versions stay on disk.
    """
    spark = df.sparkSession
    written = replace_table(df, folder, name)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.createTable(name, path=written, source="parquet")
    for view, build in _views(spark).items():
        build(spark).createOrReplaceTempView(view)
    return spark.table(name)
