"""Publishing every model under its name in the session's catalog.

Tables are written to the work folder and registered by path, so publishing
again makes the name point to a new version and never adds rows. Views are
computed when they are queried and follow the tables beneath them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.plans import linkage as L
from placelink.plans import restaurants as R
from placelink.session import new_run_folder
from placelink.sources.tables import define_view, publish, read_log


def _candidate_pairs(spark: SparkSession) -> DataFrame:
    # Prepared here, so that the distinct and the join share one shuffle.
    staged = spark.table("stage_inspections")
    hot = R.restaurant_hot_cells(staged)
    return R.candidate_pairs(R.deal_inspections(staged, hot), spark.table("prepare_places"), hot=hot)


# Views over the staged tables, each after those it reads.
VIEWS = {
    "prepare_inspections": lambda spark: R.prepare_inspections(spark.table("stage_inspections")),
    "prepare_places": lambda spark: R.prepare_places(spark.table("stage_places")),
    "candidate_pairs": _candidate_pairs,
}


def publish_models(inspections: DataFrame, places: DataFrame, text_search_log: DataFrame, details_log: DataFrame,
                   folder: str) -> DataFrame:
    """Publish the staged tables, the intermediate views and the mart, each
    built from the ones before it by name. Returns one row per model with the
    number of rows read back."""
    spark = inspections.sparkSession
    staged = {
        "stage_inspections": R.stage_inspections(inspections),
        "stage_places": R.stage_places(places),
        "extract_google_ratings": R.extract_google_ratings(text_search_log),
        "extract_tripadvisor_ratings": R.extract_tripadvisor_ratings(details_log),
    }
    for name, df in staged.items():
        publish(df, name, folder)
    for name, build in VIEWS.items():
        define_view(spark, name, build)
    publish(R.link_restaurants(spark.table("candidate_pairs"), spark.table("extract_google_ratings"),
                               spark.table("extract_tripadvisor_ratings")), "restaurant_mart", folder)
    models = [("staging", name, "table") for name in staged]
    models += [("intermediate", name, "view") for name in VIEWS]
    models.append(("mart", "restaurant_mart", "table"))
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("model"), F.lit(kind).alias("kind"), "row_count")
        for layer, name, kind in models]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def publish_models_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_models(L.raw_inspections(spark, root), L.raw_places(spark, root),
                          read_log(spark, root, L.TEXT_SEARCH_LOG), read_log(spark, root, L.LOCATION_DETAILS_LOG),
                          new_run_folder(spark, "models"))
