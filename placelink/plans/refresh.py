"""Scheduled runs that write tables: landing exports, replacing or upserting
the raw tables, archiving responses, building the mart and the checks.

Every run writes under a work folder: ``<work>/bronze/<dataset>`` holds
dated snapshots, ``<work>/raw``, ``<work>/staging`` and ``<work>/mart``
hold versioned tables (a failed run leaves the previous version current).
The ``(spark, root)`` jobs read the delivered tables from ``root`` and
write into a fresh folder under the session's work folder.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.operators.quality import gate
from placelink.plans import linkage as L
from placelink.plans import quality as QP
from placelink.plans import restaurants as R
from placelink.plans.lookups import DEFAULT_RUN_DATE
from placelink.session import new_run_folder
from placelink.sources.archive import archive_responses, read_archive
from placelink.sources.tables import (
    ensure_table,
    land_snapshot,
    read_log,
    read_snapshot,
    read_table,
    replace_table,
    table_exists,
)
from placelink.sources.upsert import checked_merge, upsert

RAW_INSPECTIONS = "inspections"
RAW_PLACES = "places"
STAGED = {
    "inspections": "stg_inspections",
    "places": "stg_places",
    "google": "stg_google_ratings",
    "tripadvisor": "stg_tripadvisor_ratings",
}
MART = "linked_restaurants"
CHECK_REPORT = "quality_report"


def _layer(work: str, layer: str) -> str:
    return posixpath.join(work, layer)


# ----------------------------------------------------------- ingestion

def refresh_inspections(export: DataFrame, work: str, run_date: dt.date | str) -> DataFrame:
    """Land the inspection export by date, then replace the raw inspections
    table with exactly that snapshot's rows (19 columns, unchanged)."""
    spark = export.sparkSession
    land_snapshot(export, _layer(work, "bronze"), "inspection_export", run_date)
    snap = read_snapshot(spark, _layer(work, "bronze"), "inspection_export", run_date).drop("snapshot_date")
    replace_table(snap.select(*R.INSPECTION_COLUMNS), _layer(work, "raw"), RAW_INSPECTIONS)
    return read_table(spark, _layer(work, "raw"), RAW_INSPECTIONS)


def refresh_places(export: DataFrame, work: str, run_date: dt.date | str,
                   registry: DataFrame | None = None) -> DataFrame:
    """Land the place export by date, create the keyed table if absent
    (from ``registry`` when given, else empty with the export's columns),
    and upsert the snapshot into it on ``meta_osm_id``."""
    spark = export.sparkSession
    raw = _layer(work, "raw")
    land_snapshot(export, _layer(work, "bronze"), "place_export", run_date)
    snap = read_snapshot(spark, _layer(work, "bronze"), "place_export", run_date).drop("snapshot_date")
    if not table_exists(spark, raw, RAW_PLACES):
        if registry is not None:
            replace_table(registry.select(*R.PLACE_COLUMNS), raw, RAW_PLACES)
        else:
            ensure_table(spark, raw, RAW_PLACES, snap.select(*R.PLACE_COLUMNS).schema)
    target = read_table(spark, raw, RAW_PLACES)
    upsert(target, snap.select(*R.PLACE_COLUMNS), "meta_osm_id", posixpath.join(raw, RAW_PLACES))
    return read_table(spark, raw, RAW_PLACES)


# ---------------------------------------------------------- model build

def build_mart(spark: SparkSession, work: str, logs_root: str | None = None,
               checks_gate: bool = False) -> DataFrame:
    """Build the mart from the raw tables of a work folder (``build_models``).
    A missing response log is an empty log."""
    raw = _layer(work, "raw")
    logs = logs_root or raw
    return build_models(read_table(spark, raw, RAW_INSPECTIONS), read_table(spark, raw, RAW_PLACES),
                        read_log(spark, logs, L.TEXT_SEARCH_LOG), read_log(spark, logs, L.LOCATION_DETAILS_LOG),
                        work, checks_gate)


def build_models(inspections: DataFrame, places: DataFrame, text_search_log: DataFrame, details_log: DataFrame,
                 work: str, checks_gate: bool = False) -> DataFrame:
    """Stage raw tables, derive candidates and write the mart.

    Writes the four staged tables and the check report, then the mart as a
    new version. With ``checks_gate`` a failed check stops the run before the
    mart is written.
    """
    spark = inspections.sparkSession
    stg, mart = _layer(work, "staging"), _layer(work, "mart")
    staged = (R.stage_inspections(inspections), R.stage_places(places), R.extract_google_ratings(text_search_log),
              R.extract_tripadvisor_ratings(details_log))
    for name, df in zip(STAGED.values(), staged):
        replace_table(df, stg, name)
    si, sp, sg, st = (read_table(spark, stg, n) for n in STAGED.values())
    report = QP.quality_report(si, sp)
    replace_table(report, stg, CHECK_REPORT)
    if checks_gate:
        gate(read_table(spark, stg, CHECK_REPORT))
    hot = R.restaurant_hot_cells(si)
    pairs = R.candidate_pairs(R.deal_inspections(si, hot), R.prepare_places(sp), with_wkb=False, hot=hot)
    replace_table(R.link_restaurants(pairs, sg, st), mart, MART)
    return read_table(spark, mart, MART)


def check_report(spark: SparkSession, work: str) -> DataFrame:
    return read_table(spark, _layer(work, "staging"), CHECK_REPORT)


def daily_run(inspection_export: DataFrame, work: str, run_date: dt.date | str,
              logs_root: str | None = None, checks_gate: bool = False) -> DataFrame:
    """Replace raw inspections from the export, rebuild the mart, run checks."""
    refresh_inspections(inspection_export, work, run_date)
    return build_mart(inspection_export.sparkSession, work, logs_root, checks_gate)


def weekly_run(place_export: DataFrame, work: str, run_date: dt.date | str,
               logs_root: str | None = None, registry: DataFrame | None = None,
               checks_gate: bool = False) -> DataFrame:
    """Upsert this week's places, rebuild the mart, run checks. A failed
    upsert raises before anything is published."""
    refresh_places(place_export, work, run_date, registry)
    return build_mart(place_export.sparkSession, work, logs_root, checks_gate)


# ------------------------------------------------------------------ jobs

def _seed_raw(spark: SparkSession, root: str, work: str, *, inspections: bool = True, places: bool = True) -> None:
    if inspections:
        replace_table(L.raw_inspections(spark, root), _layer(work, "raw"), RAW_INSPECTIONS)
    if places:
        replace_table(L.raw_places(spark, root), _layer(work, "raw"), RAW_PLACES)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a result as a table of a fresh run folder and read it back."""
    spark = df.sparkSession
    work = new_run_folder(spark, "staging")
    replace_table(df, work, name)
    return read_table(spark, work, name)


def stage_inspections_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the staged inspections table."""
    return _written(L.staged_inspections(spark, root), STAGED["inspections"])


def stage_places_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the staged places table."""
    return _written(L.staged_places(spark, root), STAGED["places"])


def inspection_quality_issues_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine table of staged inspections that break a rule."""
    return _written(QP.inspection_quality_issues(spark, root), "inspection_quality_issues")


def run_quality_checks_job(spark: SparkSession, root: str, checks_gate: bool = False) -> DataFrame:
    """Write the check report; with ``checks_gate`` a failed check then raises,
    which keeps later steps such as publishing from running."""
    report = _written(QP.run_quality_checks(spark, root), CHECK_REPORT)
    if checks_gate:
        gate(report)
    return report


def land_snapshot_job(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Land the place export under the run date and read that date back."""
    work = new_run_folder(spark, "land")
    export = read_table(spark, root, L.PLACE_EXPORT).select(*R.PLACE_COLUMNS)
    land_snapshot(export, _layer(work, "bronze"), "place_export", run_date)
    return read_snapshot(spark, _layer(work, "bronze"), "place_export", run_date)


def refresh_inspections_job(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    work = new_run_folder(spark, "daily")
    return refresh_inspections(L.raw_inspections(spark, root), work, run_date)


def upsert_places_job(spark: SparkSession, root: str) -> DataFrame:
    """This week's export merged into the keyed place table (lazy; raises on
    several source rows for one target row)."""
    return checked_merge(L.raw_places(spark, root),
                         read_table(spark, root, L.PLACE_EXPORT).select(*R.PLACE_COLUMNS), "meta_osm_id")


def refresh_places_job(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    work = new_run_folder(spark, "weekly")
    export = read_table(spark, root, L.PLACE_EXPORT).select(*R.PLACE_COLUMNS)
    return refresh_places(export, work, run_date, registry=L.raw_places(spark, root))


def build_restaurant_mart_job(spark: SparkSession, root: str) -> DataFrame:
    return build_models(L.raw_inspections(spark, root), L.raw_places(spark, root),
                        read_log(spark, root, L.TEXT_SEARCH_LOG), read_log(spark, root, L.LOCATION_DETAILS_LOG),
                        new_run_folder(spark, "build"))


def daily_refresh_job(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    work = new_run_folder(spark, "daily")
    _seed_raw(spark, root, work, inspections=False)
    return daily_run(L.raw_inspections(spark, root), work, run_date, logs_root=root)


def weekly_refresh_job(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    work = new_run_folder(spark, "weekly")
    _seed_raw(spark, root, work, places=False)
    export = read_table(spark, root, L.PLACE_EXPORT).select(*R.PLACE_COLUMNS)
    return weekly_run(export, work, run_date, logs_root=root, registry=L.raw_places(spark, root))


def _archive_job(spark: SparkSession, root: str, log_name: str) -> DataFrame:
    work = new_run_folder(spark, "archive")
    path = posixpath.join(work, "archive", log_name)
    archive_responses(read_log(spark, root, log_name), path)
    return read_archive(spark, path)


def archive_google_responses_job(spark: SparkSession, root: str) -> DataFrame:
    return _archive_job(spark, root, L.TEXT_SEARCH_LOG)


def archive_location_search_job(spark: SparkSession, root: str) -> DataFrame:
    return _archive_job(spark, root, L.LOCATION_SEARCH_LOG)


def archive_location_details_job(spark: SparkSession, root: str) -> DataFrame:
    return _archive_job(spark, root, L.LOCATION_DETAILS_LOG)


# ------------------------------------------------------- place reports

def place_changes(registry: DataFrame, export: DataFrame, key: str = "meta_osm_id") -> DataFrame:
    """Per key: row counts on each side, the kind of change and the columns
    whose sets of distinct values differ between the sides."""
    cols = registry.columns
    others = [c for c in cols if c != key]
    both = registry.select(*cols, F.lit(0).alias("_side")).unionByName(
        export.select(*cols, F.lit(1).alias("_side"))).where(F.col(key).isNotNull())
    rows = both.groupBy(*cols).agg(F.count_if(F.col("_side") == 0).alias("_old"),
                                   F.count_if(F.col("_side") == 1).alias("_new"))
    only_old, only_new = F.col("_new") == 0, F.col("_old") == 0
    # Rows found on both sides need not travel: their values cannot tell the sides apart.
    one = lambda where: F.first(F.when(where, F.struct(*others)), ignorenulls=True)
    keys = rows.groupBy(key).agg(
        F.sum("_old").alias("registry_rows"), F.sum("_new").alias("export_rows"),
        F.count_if(only_old | only_new).alias("_one_sided_rows"),
        F.greatest(F.count_if(F.col("_old") > 0), F.count_if(F.col("_new") > 0)).alias("_variants"),
        one(only_old).alias("_before"), one(only_new).alias("_after"))
    keys = keys.withColumn("_single", F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col("_before")[c].eqNullSafe(F.col("_after")[c]), F.lit(c)) for c in others]))))
    # Most keys have one row on each side, which are compared as they are. Only
    # keys with several different rows need their sets of values per column.
    several = keys.where("_variants > 1 and _one_sided_rows > 0 and registry_rows > 0 and export_rows > 0").select(key)
    cells = rows.join(several, key, "left_semi").select(key, "_old", "_new", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 F.to_json(F.struct(F.col(c).alias("v")), {"ignoreNullFields": "false"}).alias("value"))
        for c in others])).alias("_cell"))
    values = cells.groupBy(key, "_cell.column", "_cell.value").agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    col_diff = values.where("_old = 0 or _new = 0").groupBy(key).agg(
        F.sort_array(F.collect_set("column")).alias("_changed"))
    out = keys.select(key, "registry_rows", "export_rows", "_one_sided_rows", F.when(
        F.col("_variants") == 1, F.col("_single")).alias("_single")).join(col_diff, key, "left")
    change = (F.when(F.col("registry_rows") == 0, F.lit("new"))
              .when(F.col("export_rows") == 0, F.lit("gone"))
              .when(F.col("_one_sided_rows") == 0, F.lit("same"))
              .otherwise(F.lit("changed")))
    changed_cols = F.when(change.isin("new", "gone"), F.lit(None).cast("array<string>")).otherwise(
        F.coalesce("_single", "_changed", F.array().cast("array<string>")))
    return out.select(key, "registry_rows", "export_rows", change.alias("change"),
                      changed_cols.alias("changed_columns"))


def place_key_issues(tables: dict[str, DataFrame], key: str = "meta_osm_id") -> DataFrame:
    """Per table: rows with a null key, malformed keys (not only digits) and
    well-formed keys on two or more rows."""
    out = None
    for name, df in tables.items():
        k = F.col(key)
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        issue = (F.when(k.isNull(), F.lit("null"))
                 .when(~k.rlike(r"\A[0-9]+\z"), F.lit("malformed"))
                 .when(F.col("rows") >= 2, F.lit("repeated")))
        part = per_key.select(F.lit(name).alias("table_name"), k.alias(key), issue.alias("issue"), "rows").where(
            F.col("issue").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out


def place_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return place_changes(L.raw_places(spark, root), read_table(spark, root, L.PLACE_EXPORT).select(*R.PLACE_COLUMNS))


def place_key_issues_job(spark: SparkSession, root: str) -> DataFrame:
    return place_key_issues({
        "place_registry": L.raw_places(spark, root),
        "place_export": read_table(spark, root, L.PLACE_EXPORT).select(*R.PLACE_COLUMNS),
    })

