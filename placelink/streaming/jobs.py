"""Incremental versions of staging, latest ratings, the response archive and
the quota tracker, as Structured Streaming queries.

Sources are append-only Parquet tables read as file streams; no row is
dropped as late, since none of the results depends on arrival order. The
checkpoint folder keeps progress, so a stopped query restarts where it left
off: the staging sink is Spark's exactly-once file sink, and the per-id
results are streaming aggregations whose updated rows are merged into a keyed
table in ``foreachBatch``. A batch rewrites only the buckets of its own keys,
and a replayed batch writes the same rows again, so restarts neither lose nor
double anything.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placelink.functions.payloads import document
from placelink.plans import enrichment as X
from placelink.plans import restaurants as R
from placelink.sources import fs
from placelink.sources.keyed import read_keyed, update_keyed
from placelink.sources.tables import table_path


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``name`` under ``root``: a folder of files
    (``<name>`` or ``<name>.parquet``), or a single ``<name>.parquet`` file
    (picked with a file-name filter)."""
    path = table_path(spark, root, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if fs.is_file(spark, path):
        reader, path = reader.option("pathGlobFilter", posixpath.basename(path)), root
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _start_merge(df: DataFrame, checkpoint: str, available_now: bool, table: str, keys: list[str]) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode("update")
    return _trigger(writer, available_now).foreachBatch(merge_by_key(table, keys)).start()


# --------------------------------------------------------------- staging

def stream_inspection_staging(source: DataFrame, sink: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Stage each arriving inspection row and append it to the staged table."""
    staged = R.stage_inspections(source.select(*R.INSPECTION_COLUMNS))
    writer = staged.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).format("parquet").option("path", sink).start()


# ------------------------------------------------- keyed merge into table

def merge_by_key(path: str, keys: list[str]):
    """``foreachBatch`` function: replace the rows of the batch's keys in the
    keyed table at ``path``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        update_keyed(batch, path, keys)
    return merge


def stream_google_ratings(log: DataFrame, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep each id's latest extracted map rating current in ``table``."""
    latest = R.latest_google_rating(R.extract_google_ratings(log))
    return _start_merge(latest, checkpoint, available_now, table, ["meta_osm_id"])


def stream_response_archive(log: DataFrame, table: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep each id's latest payload (larger text on equal times) in ``table``."""
    rows = log.where(F.col("meta_osm_id").isNotNull()).select(
        "meta_osm_id", "created_at", document("response").alias("response"))
    latest = rows.groupBy("meta_osm_id").agg(F.max(F.struct("created_at", "response")).alias("_m")).select(
        "meta_osm_id", F.col("_m.created_at").alias("created_at"), F.col("_m.response").alias("response"))
    return _start_merge(latest, checkpoint, available_now, table, ["meta_osm_id"])


def stream_seen_ids(logs: dict[str, DataFrame], run_date: dt.date | str, table: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the (provider, id) pairs fetched this month, with call counts."""
    tagged = None
    for provider, log in logs.items():
        part = X.month_to_date(log, run_date).select(F.lit(provider).alias("provider"), "meta_osm_id")
        tagged = part if tagged is None else tagged.unionByName(part)
    seen = tagged.groupBy("provider", "meta_osm_id").agg(F.count(F.lit(1)).alias("calls"))
    return _start_merge(seen, checkpoint, available_now, table, ["provider", "meta_osm_id"])


def quota_from_seen(spark: SparkSession, seen: DataFrame, quotas: dict[str, int]) -> DataFrame:
    """Remaining budget per provider from the table of ids seen this month."""
    q = spark.createDataFrame([(p, int(n)) for p, n in quotas.items()], "provider string, quota bigint")
    used = seen.groupBy("provider").agg(F.count_distinct("meta_osm_id").cast("bigint").alias("used"))
    out = q.join(used, "provider", "left").withColumn("used", F.coalesce("used", F.lit(0).cast("bigint")))
    return out.select("provider", "quota", "used",
                      F.greatest(F.lit(0).cast("bigint"), F.col("quota") - F.col("used")).alias("remaining"))
