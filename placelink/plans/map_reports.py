"""Reports for people who look at the map: restaurants per map tile, points to
correct, and the ratings guests gave before and after an inspection.

Each report is a DataFrame function plus a job over a folder of tables.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelink.functions.geo import distance_m
from placelink.functions.text import WHITE_SPACE
from placelink.plans import linkage as L
from placelink.plans import restaurants as R

FINEST_ZOOM = 16


def web_tile(point: str, zoom: int) -> tuple[Column, Column]:
    """Column and row of the web map tile that holds a point; rows grow southwards."""
    n = 2 ** zoom
    lon, lat = F.col(point)["lon"], F.col(point)["lat"]
    slope = F.tan(F.radians(lat))
    # Taken of the absolute value, since asinh loses all digits far below zero.
    north = F.signum(slope) * F.asinh(F.abs(slope)) / math.pi
    whole = lambda c: F.floor(F.greatest(F.lit(0.0), F.least(F.lit(n - 1.0), c))).cast("bigint")
    return whole((lon + 180) / 360 * n), whole((1 - north) / 2 * n)


def map_tiles(mart: DataFrame, finest: int = FINEST_ZOOM) -> DataFrame:
    """Restaurants, latest grades and mean ratings per map tile, for each zoom from 0 to ``finest``.

    Restaurants are counted per finest tile first. A tile holds whole tiles of
    the next zoom, so the coarser ones are sums of these counts.
    """
    x, y = web_tile("geo_osm", finest)
    sites = ("google", "tripadvisor")
    counts = mart.select(x.alias("x"), y.alias("y"), F.col("app_code_synthese_eval_sanit").alias("grade"),
                         *[f"{s}_rating" for s in sites]).groupBy("x", "y", "grade").agg(
        F.count(F.lit(1)).alias("restaurants"),
        *[F.sum(f"{s}_rating").alias(f"{s}_sum") for s in sites], *[F.count(f"{s}_rating").alias(f"{s}_n") for s in sites])
    measures = ["restaurants", *[f"{s}_{part}" for s in sites for part in ("sum", "n")]]
    zooms = counts.withColumn("zoom", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(finest).cast("bigint"))))
    coarser = lambda c: F.floor(F.col(c) / F.pow(F.lit(2.0), finest - F.col("zoom"))).cast("bigint").alias(c)
    grades = zooms.select("zoom", coarser("x"), coarser("y"), "grade", *measures).groupBy("zoom", "x", "y", "grade").agg(
        *[F.sum(m).alias(m) for m in measures])
    mean = lambda s: F.try_divide(F.sum(f"{s}_sum"), F.sum(f"{s}_n")).alias(f"{s}_rating")
    return grades.groupBy("zoom", "x", "y").agg(
        F.sum("restaurants").alias("restaurants"),
        F.sort_array(F.collect_list(F.struct("grade", "restaurants"))).alias("grades"), *map(mean, sites))


def misplaced_points(inspections: DataFrame, places: DataFrame, meters: float = R.MATCH_RADIUS_M) -> DataFrame:
    """Places and prepared inspections of one SIRET that lie more than ``meters`` apart, or of which one has no point.

    White space in SIRETs is ignored; null and empty ones match nothing. Both
    sides are reduced to their distinct points per SIRET before they meet.
    """
    bare = lambda c: F.translate(c, WHITE_SPACE, "").alias("siret")
    inspected = inspections.select(bare("siret"), "geores").where("siret != ''").groupBy("siret", "geores").agg(
        F.count(F.lit(1)).alias("rows"))
    inspected = inspected.select("siret", "geores", F.sum("rows").over(Window.partitionBy("siret")).alias("inspections"))
    mapped = places.where("meta_osm_id is not null").select("meta_osm_id", bare("siret"), "meta_geo_point").where(
        "siret != ''").distinct()
    nearest = mapped.join(inspected, "siret").groupBy("meta_osm_id", "siret").agg(
        F.first("inspections").alias("inspections"), F.min(distance_m("geores", "meta_geo_point")).alias("distance_m"))
    return nearest.where(F.col("distance_m").isNull() | (F.col("distance_m") > meters))


def ratings_around_inspections(accepted: DataFrame, ratings: DataFrame, days_after: int = 2) -> DataFrame:
    """Each linked inspection with the last map rating before its day and the first from ``days_after`` days later.

    The staged day can be one early, so ratings of that day and the next count
    for neither side. Of ratings with equal times the larger one counts.
    Ratings are first reduced to the first and last of each day, so that the
    rows of an id are bounded by the calendar, however often it is looked up.
    """
    at, rating = F.col("created_at"), F.col("google_rating")
    daily = ratings.where(F.col("meta_osm_id").isNotNull() & rating.isNotNull()).groupBy(
        "meta_osm_id", F.to_date(at).alias("day")).agg(
        F.max(F.struct(at.alias("at"), rating.alias("rating"))).alias("last"),
        F.min(F.struct(at.alias("at"), (-rating).alias("minus"))).alias("first"))
    inspected = accepted.where("meta_osm_id is not null and date_inspection is not null").select(
        "meta_osm_id", F.col("date_inspection").alias("day"), F.col("app_code_synthese_eval_sanit").alias("grade"),
        F.lit(True).alias("inspected")).distinct()
    rows = daily.unionByName(inspected, allowMissingColumns=True).withColumn("day_number", F.unix_date("day"))
    days = Window.partitionBy("meta_osm_id")
    before = days.orderBy("day_number").rangeBetween(Window.unboundedPreceding, -1)
    after = days.orderBy(F.desc("day_number")).rangeBetween(Window.unboundedPreceding, -days_after)
    rows = rows.withColumn("before", F.last("last", ignorenulls=True).over(before)).withColumn(
        "after", F.last("first", ignorenulls=True).over(after))
    return rows.where("inspected").select(
        "meta_osm_id", F.col("day").alias("date_inspection"), F.col("grade").alias("app_code_synthese_eval_sanit"),
        F.col("before.rating").alias("rating_before"), F.col("before.at").alias("rated_before"),
        (-F.col("after.minus")).alias("rating_after"), F.col("after.at").alias("rated_after"))


# ------------------------------------------------------------------ jobs

def map_tiles_job(spark: SparkSession, root: str) -> DataFrame:
    return map_tiles(L.restaurant_mart_latest_ratings(spark, root))


def misplaced_points_job(spark: SparkSession, root: str) -> DataFrame:
    return misplaced_points(L.prepared_inspections(spark, root), L.prepared_places(spark, root))


def ratings_around_inspections_job(spark: SparkSession, root: str) -> DataFrame:
    pairs = R.pairs_from_raw(L.raw_inspections(spark, root), L.raw_places(spark, root), with_wkb=False)
    return ratings_around_inspections(R.accepted_pairs(pairs), L.google_ratings(spark, root))
