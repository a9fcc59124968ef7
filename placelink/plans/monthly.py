"""Monthly runs: look places up on both review services and rebuild the mart.

The ``(spark, root)`` jobs replay the recorded answers in the table
``service_answers``, so a month can be rehearsed without calling a service.
A live run passes its own ``fetch`` functions to ``placelink.plans.enrich``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.plans import enrich as E
from placelink.plans import linkage as L
from placelink.plans.enrichment import GOOGLE_WORKLIST_COLUMNS
from placelink.plans.lookups import DEFAULT_RUN_DATE
from placelink.plans.refresh import build_models
from placelink.session import new_run_folder
from placelink.sources.tables import read_log, read_table, replace_table

ANSWERS = "service_answers"
WORKLIST_SOURCE = [c for c in GOOGLE_WORKLIST_COLUMNS if c != "ranking"]
LOGS = (L.TEXT_SEARCH_LOG, L.LOCATION_SEARCH_LOG, L.LOCATION_DETAILS_LOG)


def recorded_answers(spark: SparkSession, root: str, service: str) -> DataFrame:
    """Recorded answers of one service, with requests as the enrichment runs word them."""
    request = {"text_search": F.to_json(F.struct(F.col("request").alias("textQuery"))),
               "location_search": F.col("request"),
               "location_details": F.concat(F.lit("location/"), "request")}[service]
    return read_table(spark, root, ANSWERS).where(F.col("service") == service).select(
        request.alias("request"), "status", "response", "answered_at", "answer_id")


def start_run(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """A run folder with copies of the response logs, and the current mart
    with the columns that the worklists take."""
    work = new_run_folder(spark, "monthly")
    E.seed_logs(spark, work, {name: read_log(spark, root, name) for name in LOGS})
    replace_table(L.restaurant_mart(spark, root).select(*WORKLIST_SOURCE), work, "current_mart")
    return work, read_table(spark, work, "current_mart")


def look_up_places(spark: SparkSession, root: str, work: str, mart: DataFrame, run_date=DEFAULT_RUN_DATE) -> None:
    """Run both services' lookups for the month from recorded answers."""
    E.google_enrichment(spark, mart, work, recorded_answers(spark, root, "text_search"), run_date)
    E.tripadvisor_enrichment(spark, mart, work, recorded_answers(spark, root, "location_search"),
                             recorded_answers(spark, root, "location_details"), run_date)


def google_enrichment_job(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Look this month's worklist up by map search; returns the extended log."""
    work, mart = start_run(spark, root)
    E.google_enrichment(spark, mart, work, recorded_answers(spark, root, "text_search"), run_date)
    return E.read_run_log(spark, work, L.TEXT_SEARCH_LOG)


def tripadvisor_enrichment_job(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Look this month's worklist up on the review site; returns the extended details log."""
    work, mart = start_run(spark, root)
    E.tripadvisor_enrichment(spark, mart, work, recorded_answers(spark, root, "location_search"),
                             recorded_answers(spark, root, "location_details"), run_date)
    return E.read_run_log(spark, work, L.LOCATION_DETAILS_LOG)


def retry_missing_details_job(spark: SparkSession, root: str) -> DataFrame:
    """Make the details calls that the logs show as open; returns each with its outcome."""
    work = new_run_folder(spark, "retry")
    E.seed_logs(spark, work, {name: read_log(spark, root, name) for name in LOGS[1:]})
    return E.retry_details(spark, work, recorded_answers(spark, root, "location_details"))


def monthly_refresh_job(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Look places up on both services, then rebuild the mart with the new
    ratings and write the check report."""
    work, mart = start_run(spark, root)
    look_up_places(spark, root, work, mart, run_date)
    return build_models(L.raw_inspections(spark, root), L.raw_places(spark, root),
                        E.read_run_log(spark, work, L.TEXT_SEARCH_LOG),
                        E.read_run_log(spark, work, L.LOCATION_DETAILS_LOG), work)
