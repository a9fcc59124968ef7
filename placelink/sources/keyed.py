"""Keyed tables of which an update rewrites only the parts it touches.

Rows are spread over buckets by a hash of their key, each in a folder of its
own. An update reads and writes the buckets of its own keys and then commits a
list that names the current folder of every bucket. Readers use the newest
list, so a failed update changes nothing, and an update of a few rows costs a
few small files however large the table is.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placelink.sources import fs
from placelink.sources.tables import COMMITS, current_version, version_name

BUCKETS = 64
_COLUMN = "keyed_bucket"


def bucket_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Current folder of every bucket that has rows, relative to ``path``."""
    current = current_version(spark, path)
    if current is None:
        return {}
    text = fs.read_text(spark, posixpath.join(path, COMMITS, posixpath.basename(current)))
    return {int(bucket): folder for bucket, folder in json.loads(text).items()}


def _read(spark: SparkSession, path: str, folders: Sequence[str], schema: StructType | str, fmt: str,
          options: dict[str, str] | None) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).options(**(options or {})).load(
        [posixpath.join(path, f) for f in folders])


def read_keyed(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """All current rows; a table that was never written is empty."""
    return _read(spark, path, list(bucket_folders(spark, path).values()), schema, fmt, options)


def replace_rows(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge function by which the new rows of a key take the place of its old ones."""
    return lambda old, new: old.join(new.select(*keys), list(keys), "left_anti").unionByName(new)


def update_keyed(new: DataFrame, path: str, keys: Sequence[str],
                 merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None, fmt: str = "parquet",
                 options: dict[str, str] | None = None, buckets: int = BUCKETS) -> list[int]:
    """Merge ``new`` rows into the table at ``path`` and return the buckets rewritten.

    ``merge`` gets the old rows of those buckets and the new rows, and returns
    what the buckets hold from now on (``replace_rows`` by default). ``new`` is
    computed once, written and read back. The number of buckets must not change
    between updates, and a table has one writer at a time.
    """
    spark, merge, name = new.sparkSession, merge or replace_rows(keys), version_name()
    folders = bucket_folders(spark, path)

    def write(rows: DataFrame, part: str) -> list[int]:
        target = posixpath.join(path, name, part)
        (rows.withColumn(_COLUMN, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).repartition(_COLUMN)
         .write.mode("errorifexists").partitionBy(_COLUMN).format(fmt).options(**(options or {})).save(target))
        return sorted(int(n.partition("=")[2]) for n in fs.list_names(spark, target) if n.startswith(_COLUMN))

    read = lambda found: _read(spark, path, found, new.schema, fmt, options)
    touched = write(new, "new")
    old = read([folders[b] for b in touched if b in folders])
    write(merge(old, read([f"{name}/new/{_COLUMN}={b}" for b in touched])), "merged")
    folders |= {b: f"{name}/merged/{_COLUMN}={b}" for b in touched}
    fs.create_marker(spark, posixpath.join(path, COMMITS, name), json.dumps(folders))
    return touched
