"""Enrichment-planning and response-log jobs over a folder of tables.

``run_date`` is the date of the run; it defaults to the day the bundled
exports and logs describe, so the jobs reproduce that month's worklists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from placelink.plans import enrichment as X
from placelink.plans import linkage as L
from placelink.sources.tables import read_log

# Day the delivered exports and logs were taken; pass your own run date.
DEFAULT_RUN_DATE = dt.date(2025, 1, 20)


def _logs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "text_search": read_log(spark, root, L.TEXT_SEARCH_LOG),
        "location_search": read_log(spark, root, L.LOCATION_SEARCH_LOG),
        "location_details": read_log(spark, root, L.LOCATION_DETAILS_LOG),
    }


def month_fetched_ids(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Ids fetched this month per log, with calls and last fetch time."""
    return X.month_fetched_ids(_logs(spark, root), run_date)


def remaining_quota(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Remaining monthly budget of each provider."""
    return X.remaining_quota({
        "google": (read_log(spark, root, L.TEXT_SEARCH_LOG), X.GOOGLE_QUOTA),
        "tripadvisor": (read_log(spark, root, L.LOCATION_SEARCH_LOG), X.TRIPADVISOR_QUOTA),
    }, run_date)


def google_worklist(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Map-search worklist: mart rows not searched this month within quota, in calling order."""
    return X.order_worklist(
        X.google_worklist(L.restaurant_mart(spark, root), read_log(spark, root, L.TEXT_SEARCH_LOG), run_date))


def tripadvisor_worklist(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Review-site worklist: mart rows not searched this month within quota, in calling order."""
    return X.order_worklist(X.tripadvisor_worklist(
        L.restaurant_mart(spark, root), read_log(spark, root, L.LOCATION_SEARCH_LOG), run_date))


def text_search_requests(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return X.text_search_requests(google_worklist(spark, root, run_date))


def geo_search_requests(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return X.geo_search_requests(tripadvisor_worklist(spark, root, run_date))


def details_requests(spark: SparkSession, root: str) -> DataFrame:
    return X.details_requests(read_log(spark, root, L.LOCATION_SEARCH_LOG))


def monthly_fetch_usage(spark: SparkSession, root: str) -> DataFrame:
    return X.monthly_fetch_usage(_logs(spark, root))


def approx_fetched_ids_per_month(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_fetched_ids_per_month(_logs(spark, root))


def stale_ratings(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return X.stale_ratings(L.restaurant_mart(spark, root), read_log(spark, root, L.TEXT_SEARCH_LOG), run_date)


def google_rating_changes(spark: SparkSession, root: str) -> DataFrame:
    """Successive map-search fetches of an id where the rating changed."""
    return X.rating_changes(X.google_ratings_with_response(read_log(spark, root, L.TEXT_SEARCH_LOG)))


def display_name_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return X.display_name_mismatch(L.latest_google_rating_per_place(spark, root), L.staged_places(spark, root))


def misfiled_details(spark: SparkSession, root: str) -> DataFrame:
    return X.misfiled_details(read_log(spark, root, L.LOCATION_SEARCH_LOG),
                              read_log(spark, root, L.LOCATION_DETAILS_LOG))


def rating_extraction_failures(spark: SparkSession, root: str) -> DataFrame:
    return X.rating_extraction_failures(read_log(spark, root, L.TEXT_SEARCH_LOG),
                                        read_log(spark, root, L.LOCATION_DETAILS_LOG))
