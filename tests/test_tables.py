import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import golden
from placelink.operators.quality import ChecksFailed, gate
from placelink.plans import quality as QP
from placelink.plans import refresh
from placelink.plans import restaurants as R
from placelink.sources.tables import (
    current_version,
    land_snapshot,
    read_snapshot,
    read_table,
    replace_table,
    write_version,
)
from placelink.sources.upsert import DuplicateSourceKeys, checked_merge, upsert


def _kv(spark, rows):
    return spark.createDataFrame(rows, "k string, v string")


def test_upsert_golden(spark):
    target = _kv(spark, [("1", "a"), ("2", "b"), (None, "n")])
    source = _kv(spark, [("2", None), ("3", "c"), (None, "m")])
    got = sorted(map(tuple, checked_merge(target, source, "k").collect()), key=str)
    assert got == sorted([("1", "a"), ("2", None), ("3", "c"), (None, "n"), (None, "m")], key=str)


def test_upsert_duplicate_source_keys(spark, scratch_dir):
    target = _kv(spark, [("1", "a"), ("2", "b")])
    path = os.path.join(scratch_dir, "t")
    write_version(target, path)
    with pytest.raises(DuplicateSourceKeys):
        upsert(spark.read.parquet(current_version(spark, path)), _kv(spark, [("2", "x"), ("2", "y")]), "k", path)
    assert sorted(map(tuple, spark.read.parquet(current_version(spark, path)).collect())) == [("1", "a"), ("2", "b")]
    merged = checked_merge(target, _kv(spark, [("4", "x"), ("4", "y")]), "k")
    assert sorted(map(tuple, merged.collect())) == [("1", "a"), ("2", "b"), ("4", "x"), ("4", "y")]


def test_upsert_is_idempotent_for_unique_keys(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_version(_kv(spark, [("1", "a"), ("2", "b"), (None, "z")]), path)
    source = _kv(spark, [("2", "B"), ("5", "e")])
    upsert(spark.read.parquet(current_version(spark, path)), source, "k", path)
    once = sorted(map(tuple, spark.read.parquet(current_version(spark, path)).collect()), key=str)
    upsert(spark.read.parquet(current_version(spark, path)), source, "k", path)
    twice = sorted(map(tuple, spark.read.parquet(current_version(spark, path)).collect()), key=str)
    assert once == twice == sorted([("1", "a"), ("2", "B"), ("5", "e"), (None, "z")], key=str)


def test_failed_write_keeps_previous_version(spark, scratch_dir):
    replace_table(_kv(spark, [("1", "a")]), scratch_dir, "t")
    bad = _kv(spark, [("x", "y")]).select(F.raise_error(F.lit("boom")).cast("string").alias("k"), "v")
    with pytest.raises(Exception):
        replace_table(bad, scratch_dir, "t")
    assert [tuple(r) for r in read_table(spark, scratch_dir, "t").collect()] == [("1", "a")]


def test_snapshot_rerun_replaces_only_that_date(spark, scratch_dir):
    df = _kv(spark, [("1", "a"), ("1", "a")])
    land_snapshot(df, scratch_dir, "exp", "2025-01-13")
    land_snapshot(df, scratch_dir, "exp", "2025-01-20")
    land_snapshot(df, scratch_dir, "exp", "2025-01-20")
    assert read_snapshot(spark, scratch_dir, "exp", "2025-01-20").count() == 2
    assert read_snapshot(spark, scratch_dir, "exp").count() == 4


def test_refresh_places_creates_table_from_export(spark, scratch_dir):
    _, places, _, _ = golden.tables(spark)
    out = refresh.refresh_places(places, scratch_dir, dt.date(2025, 1, 20))
    assert out.count() == places.count() and out.columns == R.PLACE_COLUMNS


def test_build_mart_with_missing_logs(spark, scratch_dir):
    insp, places, _, _ = golden.tables(spark)
    replace_table(insp, os.path.join(scratch_dir, "raw"), refresh.RAW_INSPECTIONS)
    replace_table(places, os.path.join(scratch_dir, "raw"), refresh.RAW_PLACES)
    mart = refresh.build_mart(spark, scratch_dir)
    rows = mart.collect()
    assert len(rows) == 5 and all(r["google_rating"] is None for r in rows)
    report = refresh.check_report(spark, scratch_dir)
    assert report.count() == 7
    with pytest.raises(ChecksFailed):
        refresh.build_mart(spark, scratch_dir, checks_gate=True)


def test_checks_pass_and_fail(spark):
    # Made-up staged rows: bounds and nulls pass, the rest fail.
    insp = spark.createDataFrame(
        [("75001", 1), ("75001", 5), (None, None), ("7500", 0), ("75 011", 6)],
        "code_postal string, app_code_synthese_eval_sanit bigint").withColumn(
        "geores", F.struct(F.lit(2.35).alias("lon"), F.lit(48.8).alias("lat")))
    places = spark.createDataFrame([(0.0, "2.35 48.8"), (5.0, None), (None, None), (5.5, None)],
                                   "stars double, meta_geo_point string")
    report = {(r["table_name"], r["check"], r["column_name"]): (r["observed"], r["failed_rows"], r["passed"])
              for r in QP.quality_report(insp, places).collect()}
    assert report[("stg_inspections", "row_count", None)] == (5, 1, False)
    assert report[("stg_inspections", "length", "code_postal")] == (4, 2, False)
    assert report[("stg_inspections", "between", "app_code_synthese_eval_sanit")] == (4, 2, False)
    assert report[("stg_inspections", "type", "geores")] == (5, 0, True)
    assert report[("stg_places", "between", "stars")] == (3, 1, False)
    assert report[("stg_places", "type", "meta_geo_point")] == (1, 1, False)
    ok = spark.createDataFrame([("75001", 3)], "code_postal string, app_code_synthese_eval_sanit bigint")
    from placelink.operators import quality as Q
    passing = Q.run_checks(ok, "t", [Q.expect_length("code_postal", 5), Q.expect_between("app_code_synthese_eval_sanit", 1, 5)])
    assert gate(passing).count() == 2
    with pytest.raises(ChecksFailed):
        gate(QP.quality_report(insp, places))


def test_stars_text_stages_leniently(spark):
    _, places, _, _ = golden.tables(spark)
    staged = R.stage_places(places.withColumn("stars", F.lit("3S")))
    assert staged.where(F.col("stars").isNotNull()).count() == 0


def _model_merge(target, source):
    """Plain statement of the merge rule on (key, value) rows."""
    src_keys = {k for k, _ in source if k is not None}
    tgt_keys = {k for k, _ in target if k is not None}
    by_key = {}
    for k, v in source:
        by_key.setdefault(k, []).append(v)
    out = [(k, v) for k, v in target if k is None or k not in src_keys]
    out += [(k, by_key[k][0]) for k, _ in target if k is not None and k in src_keys]
    out += [(k, v) for k, v in source if k is None or k not in tgt_keys]
    return sorted(out, key=str)


_keys = st.one_of(st.none(), st.sampled_from(["1", "2", "3", "4", "5"]))
_rows = st.lists(st.tuples(_keys, st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))), max_size=8)


@settings(max_examples=25, deadline=None)
@given(_rows, _rows)
def test_merge_matches_model(spark, target, source):
    counts = {}
    for k, _ in source:
        counts[k] = counts.get(k, 0) + 1
    conflict = any(k is not None and counts.get(k, 0) >= 2 for k, _ in target)
    t, s = _kv(spark, target), _kv(spark, source)
    if conflict:
        with pytest.raises(DuplicateSourceKeys):
            checked_merge(t, s, "k")
        return
    got = sorted(map(tuple, checked_merge(t, s, "k").collect()), key=str)
    assert got == _model_merge(target, source)
