"""Latest-payload archives of response logs, kept as JSON Lines tables.

An archive holds one JSON object per id: its newest logged response (ties
on time go to the larger response text), unwrapped when it was stored as a
JSON string literal. An archive is a keyed table: new log rows overwrite the
entries of their ids, and only the parts that hold those ids are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelink.functions.payloads import document
from placelink.sources.keyed import bucket_folders, read_keyed, update_keyed

# Call times keep their microseconds in the JSON text.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("meta_osm_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("response", T.StringType()),
])


def latest_payloads(log: DataFrame) -> DataFrame:
    """One row per id: its newest response document."""
    rows = log.where(F.col("meta_osm_id").isNotNull()).select(
        "meta_osm_id", "created_at", document("response").alias("response"))
    best = rows.groupBy("meta_osm_id").agg(F.max(F.struct("created_at", "response")).alias("_m"))
    return best.select("meta_osm_id", F.col("_m.created_at").alias("created_at"),
                       F.col("_m.response").alias("response"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return read_keyed(spark, path, ARCHIVE_SCHEMA, "json", JSON_OPTIONS)


def archive_responses(log: DataFrame, path: str) -> None:
    """Fold ``log`` (a whole log or only its new rows) into the archive at ``path``.

    Log rows already unwrapped by an earlier archive compare the same way,
    since ``document`` leaves plain JSON unchanged.
    """
    update_keyed(latest_payloads(log), path, ["meta_osm_id"], lambda old, new: latest_payloads(old.unionByName(new)),
                 "json", JSON_OPTIONS)


def archive_exists(spark: SparkSession, path: str) -> bool:
    return bool(bucket_folders(spark, path))
