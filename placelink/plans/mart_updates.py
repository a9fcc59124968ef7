"""Keeping the linked restaurant table current without building it anew.

An entity of the table is an inspected establishment at one map place, so only
places whose rows changed can change it. After a weekly place load, just those
places are linked again; all other rows stay as they are. Every new version of
the table is checked before it becomes current.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.operators import quality as Q
from placelink.plans import linkage as L
from placelink.plans import quality as QP
from placelink.plans import restaurants as R
from placelink.session import new_run_folder
from placelink.sources.tables import read_log, read_table, replace_table, write_version
from placelink.sources.upsert import checked_merge

MART = "linked_restaurants"
CHANGES = "restaurant_changes"
REPORT = "quality_report"
MART_REPORT = "mart_report"

# What the mart takes from a prepared place.
_PLACE = ["name", "clean_name", "siret", "meta_geo_point", "type", "stars", "meta_osm_id"]


def mart_checks(mart: DataFrame) -> DataFrame:
    """Report on a linked restaurant table: it has rows, ratings and counts are
    possible, both locations are points, and every row names its entity."""
    named = Q.Check("not_null", None, F.count(F.lit(1)),
                    F.count_if(F.greatest(*[F.col(k).isNull() for k in R.ENTITY_KEYS])))
    return Q.run_checks(mart, MART, [
        Q.expect_row_count(1), named, Q.expect_between("google_rating", 0, 5),
        Q.expect_between("tripadvisor_rating", 0, 5), Q.expect_between("nb_inspections", 1, float("inf")),
        Q.expect_point(mart, "geo_osm"), Q.expect_point(mart, "geo_alimconfiance")])


def publish_checked_mart(mart: DataFrame, folder: str) -> DataFrame:
    """Write a new version of the table, check it and make it current if it passes.

    A failed check raises ``ChecksFailed``, and readers keep the version they
    have. Either way the report of the checks is written; it is returned.
    """
    spark = mart.sparkSession

    def check(written: DataFrame) -> None:
        replace_table(mart_checks(written), folder, MART_REPORT)
        Q.gate(read_table(spark, folder, MART_REPORT))

    write_version(mart, posixpath.join(folder, MART), check=check)
    return read_table(spark, folder, MART_REPORT)


def changed_places(old: DataFrame, new: DataFrame) -> DataFrame:
    """Names and points (``osm_name``, ``geo_osm``) at which the prepared place
    rows of the two sides differ, counting repeats."""
    sides = old.select(*_PLACE, F.lit(1).alias("_side")).unionByName(new.select(*_PLACE, F.lit(-1).alias("_side")))
    differing = sides.groupBy(*_PLACE).agg(F.sum("_side").alias("_more")).where("_more != 0")
    return differing.select(F.col("name").alias("osm_name"), F.col("meta_geo_point").alias("geo_osm")).distinct()


def list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Entities whose rows differ, with ``change``: ``added``, ``removed`` or
    ``changed``. The other columns hold the new row, or the old one if removed.
    Both sides have one row per entity."""
    others = [c for c in R.MART_COLUMNS if c not in R.ENTITY_KEYS]
    side = lambda df, name: df.select(*R.ENTITY_KEYS, F.struct(*others).alias(name))
    both = side(old, "_old").join(side(new, "_new"), R.ENTITY_KEYS, "full_outer")
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed"))
    return both.select(change.alias("change"), *R.ENTITY_KEYS, F.coalesce("_new", "_old").alias("_row")).where(
        "change is not null").select("change", *R.ENTITY_KEYS, "_row.*").select("change", *R.MART_COLUMNS)


def update_mart(folder: str, staged_inspections: DataFrame, old_places: DataFrame, new_places: DataFrame,
                google_ratings: DataFrame, tripadvisor_ratings: DataFrame) -> DataFrame:
    """Bring the table in ``folder`` (latest ratings only) up to date with ``new_places``.

    ``old_places`` are the staged places it was built from; inspections and
    ratings are the same as then. Writes the list of changes and then the new
    version of the table, which equals a full rebuild. Returns the changes.
    """
    spark = staged_inspections.sparkSession
    places = R.prepare_places(new_places)
    replace_table(changed_places(R.prepare_places(old_places), places), folder, "changed_places")
    changed = read_table(spark, folder, "changed_places")
    at_changed = (F.col("name") == F.col("osm_name")) & (F.col("meta_geo_point") == F.col("geo_osm"))
    hot = R.restaurant_hot_cells(staged_inspections)
    pairs = R.candidate_pairs(R.deal_inspections(staged_inspections, hot), places.join(changed, at_changed, "left_semi"),
                              with_wkb=False, hot=hot)
    replace_table(R.link_restaurants(pairs, google_ratings, tripadvisor_ratings, latest_only=True), folder, "relinked")
    relinked, current = read_table(spark, folder, "relinked"), read_table(spark, folder, MART)
    place = ["osm_name", "geo_osm"]
    replace_table(list_changes(current.join(changed, place, "left_semi"), relinked), folder, CHANGES)
    publish_checked_mart(current.join(changed, place, "left_anti").select(*R.MART_COLUMNS).unionByName(relinked), folder)
    return read_table(spark, folder, CHANGES)


# ------------------------------------------------------------------ jobs

def publish_checked_mart_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the linked restaurant table and publish it if its checks pass; returns their report."""
    return publish_checked_mart(L.restaurant_mart(spark, root), new_run_folder(spark, "checked"))


def update_restaurant_mart_job(spark: SparkSession, root: str) -> DataFrame:
    """Load this week's places and update the linked restaurant table; returns what changed in it."""
    folder = new_run_folder(spark, "update")
    write_version(L.restaurant_mart_latest_ratings(spark, root), posixpath.join(folder, MART))
    registry = L.raw_places(spark, root)
    merged = checked_merge(registry, read_table(spark, root, L.PLACE_EXPORT).select(*R.PLACE_COLUMNS), "meta_osm_id")
    replace_table(merged, folder, "places")
    inspections, places = L.staged_inspections(spark, root), R.stage_places(read_table(spark, folder, "places"))
    replace_table(QP.quality_report(inspections, places), folder, REPORT)
    return update_mart(folder, inspections, R.stage_places(registry), places,
                       R.extract_google_ratings(read_log(spark, root, L.TEXT_SEARCH_LOG)),
                       R.extract_tripadvisor_ratings(read_log(spark, root, L.LOCATION_DETAILS_LOG)))
