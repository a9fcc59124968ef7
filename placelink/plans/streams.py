"""Streaming jobs over a folder of tables: each runs its query over all
available rows (``availableNow``), keeping progress under a run folder, and
returns the sink's contents."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from placelink.plans import enrichment as X
from placelink.plans import linkage as L
from placelink.plans.lookups import DEFAULT_RUN_DATE
from placelink.session import new_run_folder
from placelink.sources.keyed import read_keyed
from placelink.streaming import jobs as S

_GOOGLE = ("meta_osm_id bigint, created_at timestamp_ntz, google_rating double, "
           "google_nb_rating bigint, google_display_name string")
_ARCHIVE = "meta_osm_id bigint, created_at timestamp_ntz, response string"
_SEEN = "provider string, meta_osm_id bigint, calls bigint"


def stream_inspection_staging(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_folder(spark, "stream-staging")
    sink = posixpath.join(work, "stg_inspections")
    S.run_to_end(S.stream_inspection_staging(S.read_stream(spark, root, L.INSPECTIONS), sink,
                                       posixpath.join(work, "checkpoint")))
    return spark.read.parquet(sink)


def stream_google_ratings(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_folder(spark, "stream-ratings")
    table = posixpath.join(work, "latest_google_ratings")
    S.run_to_end(S.stream_google_ratings(S.read_stream(spark, root, L.TEXT_SEARCH_LOG), table,
                                   posixpath.join(work, "checkpoint")))
    return read_keyed(spark, table, _GOOGLE)


def stream_response_archive(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_folder(spark, "stream-archive")
    table = posixpath.join(work, "google_archive")
    S.run_to_end(S.stream_response_archive(S.read_stream(spark, root, L.TEXT_SEARCH_LOG), table,
                                     posixpath.join(work, "checkpoint")))
    return read_keyed(spark, table, _ARCHIVE)


def stream_remaining_quota(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    work = new_run_folder(spark, "stream-quota")
    table = posixpath.join(work, "seen_this_month")
    logs = {"google": S.read_stream(spark, root, L.TEXT_SEARCH_LOG),
            "tripadvisor": S.read_stream(spark, root, L.LOCATION_SEARCH_LOG)}
    S.run_to_end(S.stream_seen_ids(logs, run_date, table, posixpath.join(work, "checkpoint")))
    seen = read_keyed(spark, table, _SEEN)
    return S.quota_from_seen(spark, seen, {"google": X.GOOGLE_QUOTA, "tripadvisor": X.TRIPADVISOR_QUOTA})
