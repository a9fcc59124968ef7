"""All versions of each map place with the period in which they were valid.

The weekly load overwrites a place with its newest values. The history table
keeps the earlier ones, so that a past state of the map can be looked up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.functions.dates import date_label
from placelink.plans import linkage as L
from placelink.plans import restaurants as R
from placelink.plans.lookups import DEFAULT_RUN_DATE
from placelink.session import new_run_folder
from placelink.sources.tables import read_table, replace_table, table_exists

HISTORY = "place_history"


def first_versions(places: DataFrame) -> DataFrame:
    """A history that begins with staged ``places``: known from the start, still valid."""
    never = F.lit(None).cast("date")
    return places.distinct().withColumns({"valid_from": never, "valid_to": never})


def next_versions(history: DataFrame, export: DataFrame, day: dt.date | str, key: str = "meta_osm_id") -> DataFrame:
    """``history`` after staged rows of an ``export`` were loaded on ``day``.

    A row that is not yet valid becomes valid from that day. A valid row ends
    if the export has its id, but not the row. Places that the export lacks and
    rows without an id stay valid. Rows are compared in all columns, nulls being
    equal, and repeated rows count once, so a second load changes nothing.
    """
    loaded = F.lit(date_label(day)).cast("date")
    valid = history.where("valid_to is null").drop("valid_to").withColumn("known", F.lit(True))
    new = export.select("*", loaded.alias("valid_from"), F.lit(False).alias("known"))
    # A known row keeps its own start, also if that is null.
    rows = valid.unionByName(new).groupBy(*export.columns).agg(
        F.bool_or("known").alias("known"), F.bool_or(~F.col("known")).alias("exported"),
        F.max(F.when(F.col("known"), F.col("valid_from"))).alias("since"))
    rows = rows.withColumn("valid_from", F.when(F.col("known"), F.col("since")).otherwise(loaded))
    # Only known rows that the export lacks can end. Rows without an id keep out of the join, where they would meet.
    absent = ~F.col("exported") & F.col(key).isNotNull()
    ids = export.where(F.col(key).isNotNull()).select(F.col(key).alias("_id"), loaded.alias("valid_to")).distinct()
    checked = rows.where(absent).join(ids, F.col(key) == F.col("_id"), "left")
    others = rows.where(~absent).withColumn("valid_to", F.lit(None).cast("date"))
    return history.where("valid_to is not null").unionByName(checked.select(*history.columns)).unionByName(
        others.select(*history.columns))


def load_place_history(export: DataFrame, folder: str, day: dt.date | str, registry: DataFrame | None = None) -> DataFrame:
    """Load a raw place export into the history table under ``folder``.

    A new table begins with the raw ``registry``, or empty without one. Each
    load writes a new version of the table; if it fails, the old one stays
    current.
    """
    spark = export.sparkSession
    if not table_exists(spark, folder, HISTORY):
        replace_table(first_versions(R.stage_places(export.limit(0) if registry is None else registry)), folder, HISTORY)
    replace_table(next_versions(read_table(spark, folder, HISTORY), R.stage_places(export), day), folder, HISTORY)
    return read_table(spark, folder, HISTORY)


def place_history_job(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    export = read_table(spark, root, L.PLACE_EXPORT).select(*R.PLACE_COLUMNS)
    return load_place_history(export, new_run_folder(spark, "history"), run_date, L.raw_places(spark, root))
