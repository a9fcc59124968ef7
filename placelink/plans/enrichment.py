"""Quota-limited enrichment planning and response-log analytics.

Lookups are paid per id and month, so each month's worklist takes the mart
rows not fetched yet this month, lowest ids first, within what is left of
the monthly quota. Everything here is a DataFrame function; the only
global ordering runs on a bounded prefix of at most ``quota`` ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.functions import payloads as P
from placelink.functions.dates import month_of, month_start, ntz_literal
from placelink.functions.geo import rounded_lat_lon
from placelink.functions.text import clean_name, decimal_text, join_present, name_distance, url_quote
from placelink.operators.selection import top_k_with_ties
from placelink.operators.sequence import hour_bucket, last_marked_before, previous_value

GOOGLE_QUOTA = 5000
TRIPADVISOR_QUOTA = 2375

GOOGLE_WORKLIST_COLUMNS = [
    "osm_name", "geo_osm", "alimconfiance_name", "geo_alimconfiance", "meta_osm_id",
    "adresse_2_ua", "code_postal", "com_name", "ranking",
]
TRIPADVISOR_WORKLIST_COLUMNS = ["osm_name", "latitude", "longitude", "meta_osm_id", "ranking"]


def month_to_date(log: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Rows fetched from the first of ``as_of``'s month on (no upper bound)."""
    return log.where(F.col("created_at") >= ntz_literal(month_start(as_of)))


def last_seen(log: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Ids fetched this month with their call count and latest call time."""
    return month_to_date(log, as_of).groupBy("meta_osm_id").agg(
        F.count(F.lit(1)).alias("calls"), F.max("created_at").alias("last_created_at")
    )


def ids_used(log: DataFrame, as_of: dt.date | str) -> Column:
    """Scalar: distinct ids fetched this month (the quota counts ids, not calls)."""
    return month_to_date(log, as_of).agg(F.count_distinct("meta_osm_id")).scalar()


def remaining_budget(log: DataFrame, as_of: dt.date | str, quota: int) -> Column:
    """Scalar: ``max(0, quota - ids used this month)``; an empty log leaves
    the full quota."""
    return F.greatest(F.lit(0).cast("bigint"), F.lit(quota).cast("bigint") - ids_used(log, as_of))


def remaining_quota(logs: dict[str, tuple[DataFrame, int]], as_of: dt.date | str) -> DataFrame:
    """One row per provider: quota, ids used this month and what remains."""
    spark = next(iter(logs.values()))[0].sparkSession
    rows = []
    for provider, (log, quota) in logs.items():
        used = month_to_date(log, as_of).agg(F.count_distinct("meta_osm_id").alias("used"))
        rows.append(used.select(
            F.lit(provider).alias("provider"), F.lit(quota).cast("bigint").alias("quota"),
            F.col("used").cast("bigint").alias("used"),
            F.greatest(F.lit(0).cast("bigint"), F.lit(quota) - F.col("used")).cast("bigint").alias("remaining"),
        ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out if rows else spark.createDataFrame([], "provider string, quota bigint, used bigint, remaining bigint")


def worklist(mart: DataFrame, log: DataFrame, as_of: dt.date | str, quota: int,
             budget: Column | None = None) -> DataFrame:
    """Mart rows not fetched this month, ranked by id, within the budget.

    Rows keep their multiplicity; equal ids share a rank and gaps follow, so
    a tie at the cut-off can exceed the budget. Null ids are never listed
    (they could not be logged).
    """
    seen = month_to_date(log, as_of).select("meta_osm_id").where(F.col("meta_osm_id").isNotNull()).distinct()
    todo = mart.where(F.col("meta_osm_id").isNotNull()).join(seen, "meta_osm_id", "left_anti")
    if budget is None:
        budget = remaining_budget(log, as_of, quota)
    return top_k_with_ties(todo, "meta_osm_id", budget, cap=quota)


def google_worklist(mart: DataFrame, text_search_log: DataFrame, as_of: dt.date | str,
                    quota: int = GOOGLE_QUOTA) -> DataFrame:
    return worklist(mart, text_search_log, as_of, quota).select(*GOOGLE_WORKLIST_COLUMNS)


def tripadvisor_worklist(mart: DataFrame, search_log: DataFrame, as_of: dt.date | str,
                         quota: int = TRIPADVISOR_QUOTA, details_log: DataFrame | None = None) -> DataFrame:
    """As ``google_worklist`` under the smaller of the search and details
    budgets, with coordinates rounded to 4 decimals. The details budget is
    counted on the search log unless ``details_log`` is given."""
    budget = F.least(
        remaining_budget(search_log, as_of, quota),
        remaining_budget(details_log if details_log is not None else search_log, as_of, quota),
    )
    rows = worklist(mart, search_log, as_of, quota, budget=budget)
    lat, lon = rounded_lat_lon("geo_osm", 4)
    return rows.select("osm_name", lat.alias("latitude"), lon.alias("longitude"), "meta_osm_id", "ranking")


def order_worklist(rows: DataFrame) -> DataFrame:
    """Worklist rows in calling order (rank, then id). Only the final output
    needs an order; sorting inside the plan would be dropped by Catalyst."""
    return rows.orderBy("ranking", "meta_osm_id")


def text_search_requests(google_worklist_rows: DataFrame) -> DataFrame:
    """One request text per id: name, street, postal code and town joined by
    spaces, nulls skipped; the smallest text when an id has several."""
    q = join_present("osm_name", "adresse_2_ua", "code_postal", "com_name")
    return google_worklist_rows.groupBy("meta_osm_id").agg(F.min(q).alias("text_query"))


def geo_search_requests(tripadvisor_worklist_rows: DataFrame, language: str = "fr") -> DataFrame:
    """One location-search query string per id (smallest when several)."""
    q = F.concat(
        F.lit("searchQuery="), url_quote("osm_name"),
        F.lit("&latLong="), decimal_text("latitude", 1), F.lit("%2C"), decimal_text("longitude", 1),
        F.lit(f"&language={language}"),
    )
    return tripadvisor_worklist_rows.groupBy("meta_osm_id").agg(F.min(q).alias("query"))


def details_requests(search_log: DataFrame) -> DataFrame:
    """Each location search whose first hit carries a ``location_id``."""
    loc = P.first_hit_location_id(P.document("response"))
    return search_log.select("meta_osm_id", "created_at", loc.alias("location_id")).where(
        F.col("location_id").isNotNull())


# ------------------------------------------------------------- log usage

def tagged_logs(logs: dict[str, DataFrame]) -> DataFrame:
    """Union of response logs with a ``log`` name column."""
    out = None
    for name, log in logs.items():
        part = log.select(F.lit(name).alias("log"), "meta_osm_id", "response", "created_at")
        out = part if out is None else out.unionByName(part)
    return out


def month_fetched_ids(logs: dict[str, DataFrame], as_of: dt.date | str) -> DataFrame:
    """Per log and id fetched this month: calls and latest call time."""
    rows = month_to_date(tagged_logs(logs), as_of)
    return rows.groupBy("log", "meta_osm_id").agg(
        F.count(F.lit(1)).alias("calls"), F.max("created_at").alias("last_created_at"))


def monthly_fetch_usage(logs: dict[str, DataFrame]) -> DataFrame:
    """Per log and calendar month: calls, distinct ids and ids fetched twice
    or more. Two aggregation levels, each combined map-side."""
    per_id = tagged_logs(logs).groupBy("log", month_of("created_at").alias("month"), "meta_osm_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("log", "month").agg(
        F.sum("n").cast("bigint").alias("calls"),
        F.count("meta_osm_id").cast("bigint").alias("distinct_ids"),
        F.count_if(F.col("n") >= 2).cast("bigint").alias("refetched_ids"),
    )


def approx_fetched_ids_per_month(logs: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Per log and month: exact calls and a HyperLogLog++ estimate of
    distinct ids (relative standard deviation ``rsd``)."""
    return tagged_logs(logs).groupBy("log", month_of("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.approx_count_distinct("meta_osm_id", rsd).cast("double").alias("approx_distinct_ids"),
    )


def stale_ratings(mart: DataFrame, text_search_log: DataFrame, as_of: dt.datetime | dt.date | str,
                  max_age_days: int = 90) -> DataFrame:
    """Linked ids whose map rating was never fetched or not in the last
    ``max_age_days`` days before ``as_of``."""
    ref = as_of if isinstance(as_of, dt.datetime) else dt.datetime.combine(
        as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of), dt.time())
    cutoff = ntz_literal(ref - dt.timedelta(days=max_age_days))
    ids = mart.select("meta_osm_id").where(F.col("meta_osm_id").isNotNull()).distinct()
    last = text_search_log.groupBy("meta_osm_id").agg(F.max("created_at").alias("last_fetched"))
    out = ids.join(last, "meta_osm_id", "left")
    return out.where(F.col("last_fetched").isNull() | (F.col("last_fetched") < cutoff))


def google_ratings_with_response(text_search_log: DataFrame) -> DataFrame:
    """Each map-search row's extracted rating, keeping the raw response."""
    return text_search_log.select(
        "meta_osm_id", "created_at", "response",
        P.google_rating(P.document("response")).alias("google_rating"))


def rating_changes(ratings_with_response: DataFrame) -> DataFrame:
    """Successive fetches of an id whose extracted rating changed (null is a
    value: 4.5 to null is a change, null to null is not). Fetches are ordered
    by time, then response text; hot ids are split by hour."""
    rows = previous_value(ratings_with_response, "meta_osm_id", ["created_at", "response"], "google_rating",
                          hour_bucket("created_at"), out="previous_rating")
    changed = F.col("has_previous") & ~F.col("previous_rating").eqNullSafe(F.col("google_rating"))
    return rows.where(changed).select("meta_osm_id", "created_at", "previous_rating",
                                      F.col("google_rating").alias("rating"))


def display_name_mismatch(latest_google: DataFrame, staged_places: DataFrame, max_edits: int = 3) -> DataFrame:
    """Places whose latest map-search display name is more than ``max_edits``
    edits from their own name, both cleaned."""
    g = latest_google.where(F.col("google_display_name").isNotNull()).select("meta_osm_id", "google_display_name")
    p = staged_places.where(F.col("meta_osm_id").isNotNull() & F.col("name").isNotNull()).select(
        "meta_osm_id", F.col("name").alias("osm_name")).distinct()
    pairs = p.join(g, "meta_osm_id")
    d = name_distance(clean_name("osm_name"), clean_name("google_display_name"))
    return pairs.select("meta_osm_id", "osm_name", "google_display_name", d.alias("name_distance")).where(
        F.col("name_distance") > max_edits)


def misfiled_details(search_log: DataFrame, details_log: DataFrame) -> DataFrame:
    """Details responses not backed by the first hit of the latest preceding
    location search of the same id: an as-of join done as an ordered scan
    over both logs per id (split by hour, so a hot id is not one task)."""
    s = search_log.select(
        "meta_osm_id", "created_at", F.lit(0).alias("_kind"),
        F.struct(F.col("created_at").alias("at"),
                 P.first_hit_location_id(P.document("response")).alias("loc")).alias("_search"),
        F.lit(None).cast("string").alias("details_location_id"))
    d = details_log.select(
        "meta_osm_id", "created_at", F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<at:timestamp_ntz,loc:string>").alias("_search"),
        P.top_level_location_id(P.document("response")).alias("details_location_id"))
    both = last_marked_before(
        s.unionByName(d), "meta_osm_id", ["created_at", "_kind", F.col("_search.loc").asc_nulls_first()],
        "_search", hour_bucket("created_at"), out="_prev")
    out = both.where(F.col("_kind") == 1).select(
        "meta_osm_id", "created_at", "details_location_id",
        F.col("_prev.loc").alias("search_location_id"), F.col("_prev.at").alias("search_created_at"))
    return out.where(
        F.col("search_created_at").isNull() | F.col("search_location_id").isNull()
        | ~F.col("search_location_id").eqNullSafe(F.col("details_location_id")))


def rating_extraction_failures(text_search_log: DataFrame, details_log: DataFrame) -> DataFrame:
    """Log rows from which no rating can be extracted, with the reason."""
    gdoc = text_search_log.select("meta_osm_id", "created_at", P.document("response").alias("_doc"))
    g = gdoc.where(P.google_rating(F.col("_doc")).isNull()).select(
        F.lit("text_search").alias("log"), "meta_osm_id", "created_at",
        F.when(~P.has_nonempty_array(F.col("_doc"), "places"), F.lit("no_hits"))
         .when(P.has_key(F.col("_doc"), "rating"), F.lit("bad_format"))
         .otherwise(F.lit("no_rating")).alias("reason"))
    tdoc = details_log.select("meta_osm_id", "created_at", P.document("response").alias("_doc"))
    t = tdoc.where(P.tripadvisor_rating(F.col("_doc")).isNull()).select(
        F.lit("location_details").alias("log"), "meta_osm_id", "created_at",
        F.when(P.has_key(F.col("_doc"), "rating"), F.lit("bad_format"))
         .otherwise(F.lit("no_rating")).alias("reason"))
    return g.unionByName(t)
