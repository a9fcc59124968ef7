"""Streaming jobs restarted between batches neither lose nor double rows."""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from conftest import data_dir
from placelink.plans import linkage as L
from placelink.plans import linkage_sql as LS
from placelink.plans import lookups_sql as QS
from placelink.plans import refresh_sql as RS
from placelink.plans import streams as P
from placelink.sources.keyed import bucket_folders, read_keyed, update_keyed
from placelink.streaming import jobs as S


def _split(spark, folder, name, out, parts):
    """Copy a table into ``parts`` files, in a shuffled row order."""
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    chunks = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for k in range(parts):
        chunks.where(F.col("_part") == k).drop("_part").orderBy(F.rand(k)).coalesce(1).write.parquet(
            os.path.join(out, name, f"part-{k:03d}"))
    return [os.path.join(out, name, f"part-{k:03d}") for k in range(parts)]


def _stream_from(spark, staged_root, name):
    return S.read_stream(spark, staged_root, name, max_files_per_trigger=1)


def test_latest_ratings_and_archive_survive_restart(spark, scratch_dir):
    folder = data_dir("sf0.01")
    src = os.path.join(scratch_dir, "src")
    parts = _split(spark, folder, L.TEXT_SEARCH_LOG, src, 3)
    live = os.path.join(scratch_dir, "live")
    os.makedirs(os.path.join(live, L.TEXT_SEARCH_LOG))
    table, archive = os.path.join(scratch_dir, "latest"), os.path.join(scratch_dir, "archive")
    ck1, ck2 = os.path.join(scratch_dir, "ck1"), os.path.join(scratch_dir, "ck2")
    for k, part in enumerate(parts):
        # Expose one more file, then run until caught up and stop (a restart).
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(live, L.TEXT_SEARCH_LOG, f"{k:03d}-{f}"))
        S.run_to_end(S.stream_google_ratings(_stream_from(spark, live, L.TEXT_SEARCH_LOG), table, ck1))
        S.run_to_end(S.stream_response_archive(_stream_from(spark, live, L.TEXT_SEARCH_LOG), archive, ck2))
    con = oracle.duck(folder)
    oracle.assert_same(read_keyed(spark, table, P._GOOGLE), con, LS.LATEST_GOOGLE_RATING_PER_PLACE_SQL)
    oracle.assert_same(read_keyed(spark, archive, P._ARCHIVE), con, RS.ARCHIVE_GOOGLE_RESPONSES_SQL)


def test_staging_stream_survives_restart(spark, scratch_dir):
    folder = data_dir("odd")
    src = os.path.join(scratch_dir, "src")
    parts = _split(spark, folder, L.INSPECTIONS, src, 2)
    live = os.path.join(scratch_dir, "live")
    os.makedirs(os.path.join(live, L.INSPECTIONS))
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")
    for k, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(live, L.INSPECTIONS, f"{k:03d}-{f}"))
        S.run_to_end(S.stream_inspection_staging(_stream_from(spark, live, L.INSPECTIONS), sink, ck))
        # A second run with nothing new must not add rows.
        S.run_to_end(S.stream_inspection_staging(_stream_from(spark, live, L.INSPECTIONS), sink, ck))
    oracle.assert_same(spark.read.parquet(sink), oracle.duck(folder), LS.STAGE_INSPECTIONS_SQL)


def test_streams_read_tables_of_several_files(spark, scratch_dir):
    folder = data_dir("sf0.01")
    for name in (L.TEXT_SEARCH_LOG, L.LOCATION_SEARCH_LOG, L.INSPECTIONS):
        rows = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        rows.repartition(3).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    con = oracle.duck(folder)
    for job, sql in ((P.stream_google_ratings, LS.LATEST_GOOGLE_RATING_PER_PLACE_SQL),
                     (P.stream_inspection_staging, LS.STAGE_INSPECTIONS_SQL),
                     (P.stream_remaining_quota, QS.REMAINING_QUOTA_SQL),
                     (P.stream_response_archive, RS.ARCHIVE_GOOGLE_RESPONSES_SQL)):
        oracle.assert_same(job(spark, scratch_dir), con, sql)


def test_an_update_rewrites_only_the_buckets_of_its_keys(spark, scratch_dir):
    path, schema = os.path.join(scratch_dir, "keyed"), "k long, v string"
    table = lambda: {r["k"]: r["v"] for r in read_keyed(spark, path, schema).collect()}
    assert table() == {}
    update_keyed(spark.range(500).selectExpr("id as k", "'old' as v"), path, ["k"])
    before = bucket_folders(spark, path)
    touched = update_keyed(spark.createDataFrame([(3, "new"), (1000, "new"), (None, "new")], schema), path, ["k"])
    after = bucket_folders(spark, path)
    assert len(touched) <= 3 and {b for b in after if after[b] != before.get(b)} == set(touched)
    assert table() == {k: "old" for k in range(500)} | {3: "new", 1000: "new", None: "new"}
    # A failed update leaves the table as it was.
    bad = spark.range(9).select(F.col("id").alias("k"), F.raise_error(F.lit("stop")).cast("string").alias("v"))
    with pytest.raises(Exception, match="stop"):
        update_keyed(bad, path, ["k"])
    assert bucket_folders(spark, path) == after and len(table()) == 502
    update_keyed(spark.createDataFrame([], schema), path, ["k"])
    assert len(table()) == 502
