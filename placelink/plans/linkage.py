"""Linkage jobs over a folder of tables.

Each job takes a session and the folder holding the project's tables
(``inspection_export``, ``place_registry``, ``place_export`` and the three
response logs) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.functions.geo import point_from_wkb, point_to_wkb, point_to_wkt
from placelink.functions.text import clean_name, trim_text
from placelink.plans import restaurants as R
from placelink.sources.tables import read_log, read_table

INSPECTIONS = "inspection_export"
PLACES = "place_registry"
PLACE_EXPORT = "place_export"
TEXT_SEARCH_LOG = "text_search_log"
LOCATION_SEARCH_LOG = "location_search_log"
LOCATION_DETAILS_LOG = "location_details_log"


def raw_inspections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, INSPECTIONS).select(*R.INSPECTION_COLUMNS)


def raw_places(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PLACES).select(*R.PLACE_COLUMNS)


def staged_inspections(spark: SparkSession, root: str) -> DataFrame:
    """Staged inspection export: trimmed text, UTC date, strict grade."""
    return R.stage_inspections(raw_inspections(spark, root))


def staged_places(spark: SparkSession, root: str) -> DataFrame:
    """Staged place table: 23 columns, trimmed text, lenient stars and id."""
    return R.stage_places(raw_places(spark, root))


def clean_names(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct trimmed inspection and place name with its clean form.

    Names are deduplicated before cleaning so each distinct name is cleaned
    once.
    """
    insp = raw_inspections(spark, root).select(
        F.lit("inspection").alias("source"), trim_text("app_libelle_etablissement").alias("raw_name"))
    plc = raw_places(spark, root).select(F.lit("place").alias("source"), trim_text("name").alias("raw_name"))
    names = insp.unionByName(plc).where(F.col("raw_name").isNotNull()).distinct()
    return names.select("source", "raw_name", clean_name("raw_name").alias("clean_name"))


def prepared_inspections(spark: SparkSession, root: str) -> DataFrame:
    """Distinct restaurant inspections with clean name and full address."""
    return R.prepare_inspections(staged_inspections(spark, root))


def prepared_places(spark: SparkSession, root: str) -> DataFrame:
    """Restaurant and fast-food places with a clean name."""
    return R.prepare_places(staged_places(spark, root))


def candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Inspection-place pairs within 30 m (24 columns)."""
    return R.pairs_from_raw(raw_inspections(spark, root), raw_places(spark, root))


def accepted_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Candidate pairs passing the match rule."""
    return R.accepted_pairs(candidate_pairs(spark, root))


def entity_inspection_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count and history of each entity over all its candidate pairs."""
    pairs = R.pairs_from_raw(raw_inspections(spark, root), raw_places(spark, root), with_wkb=False)
    return R.entity_inspection_stats(pairs)


def latest_accepted_inspection(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's newest accepted inspection."""
    pairs = R.pairs_from_raw(raw_inspections(spark, root), raw_places(spark, root), with_wkb=False)
    return R.latest_accepted_inspection(pairs)


def google_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Fields of every map-search response."""
    return R.extract_google_ratings(read_log(spark, root, TEXT_SEARCH_LOG))


def tripadvisor_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Fields of every review-site details response."""
    return R.extract_tripadvisor_ratings(read_log(spark, root, LOCATION_DETAILS_LOG))


def restaurant_mart(spark: SparkSession, root: str) -> DataFrame:
    """The linked restaurant table with every fetched rating."""
    return R.restaurant_mart(
        raw_inspections(spark, root), raw_places(spark, root),
        read_log(spark, root, TEXT_SEARCH_LOG), read_log(spark, root, LOCATION_DETAILS_LOG),
    )


def restaurant_mart_latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The linked restaurant table with each provider's latest rating only."""
    return R.restaurant_mart(
        raw_inspections(spark, root), raw_places(spark, root),
        read_log(spark, root, TEXT_SEARCH_LOG), read_log(spark, root, LOCATION_DETAILS_LOG),
        latest_only=True,
    )


def latest_google_rating_per_place(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_google_rating(google_ratings(spark, root))


def latest_tripadvisor_rating_per_place(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_tripadvisor_rating(tripadvisor_ratings(spark, root))


def rating_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Ids rated by both providers, with the gap between latest ratings."""
    g = latest_google_rating_per_place(spark, root).where(F.col("google_rating").isNotNull())
    t = latest_tripadvisor_rating_per_place(spark, root).where(F.col("tripadvisor_rating").isNotNull())
    both = g.select("meta_osm_id", "google_rating").join(
        t.select("meta_osm_id", "tripadvisor_rating"), "meta_osm_id")
    return both.withColumn("difference", F.col("google_rating") - F.col("tripadvisor_rating"))


def point_codecs(spark: SparkSession, root: str) -> DataFrame:
    """Each staged place point as WKT and WKB, with the WKB decoded back."""
    pts = staged_places(spark, root).where(F.col("meta_geo_point").isNotNull())
    out = pts.select(
        "meta_osm_id",
        F.col("meta_geo_point.lon").alias("lon"),
        F.col("meta_geo_point.lat").alias("lat"),
        point_to_wkt("meta_geo_point").alias("wkt"),
        point_to_wkb("meta_geo_point").alias("wkb"),
    )
    back = point_from_wkb("wkb")
    return out.select("*", back["lon"].alias("lon_back"), back["lat"].alias("lat_back"))
