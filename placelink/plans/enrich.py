"""Monthly enrichment runs: worklist, rate-limited calls, logs and archives.

A run folder holds the response logs (``logs/<log>``, append-only Parquet
partitioned by ``fetch_month``), the archives (``archive/<log>``) and the
raw responses of each run (``calls/<provider>/<run>``). A run writes its
responses once, commits them, appends the successful ones to the log and
then marks them logged. ``resume`` first logs the committed responses of an
interrupted run that were not logged yet; the worklist then leaves out every
id already logged this month, so nothing is fetched or logged twice.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelink.functions import payloads as P
from placelink.functions.dates import month_of
from placelink.operators.lookup import RESPONSE_SCHEMA, Fetch, lookup, successful
from placelink.plans import enrichment as X
from placelink.plans import linkage as L
from placelink.plans import restaurants as R
from placelink.sources import fs
from placelink.sources.archive import archive_exists, archive_responses
from placelink.sources.tables import RESPONSE_LOG_SCHEMA, current_version, write_version

# Fields a map-search ``fetch`` asks for (its response field mask); the
# rating extraction reads rating, userRatingCount and displayName.text.
TEXT_SEARCH_FIELDS = "places.displayName,places.rating,places.userRatingCount,places.formattedAddress"

# Calls that are committed together; a lost task repeats no more than these.
CALLS_PER_SLICE = 500

# Details calls made for one search hit in a month before it is given up.
MAX_TRIES = 3


def log_path(work: str, log: str) -> str:
    return posixpath.join(work, "logs", log)


def archive_path(work: str, log: str) -> str:
    return posixpath.join(work, "archive", log)


def read_run_log(spark: SparkSession, work: str, log: str, since: dt.date | str | None = None) -> DataFrame:
    """A run folder's log; an absent log, or one without rows, is empty. With
    ``since`` only the months from that date on are read."""
    path = log_path(work, log)
    if not fs.exists(spark, path):
        return spark.createDataFrame([], RESPONSE_LOG_SCHEMA)
    schema = T.StructType([*RESPONSE_LOG_SCHEMA.fields, T.StructField("fetch_month", T.StringType())])
    rows = spark.read.schema(schema).parquet(path)
    if since is not None:
        rows = rows.where(F.col("fetch_month") >= str(since)[:7])
    return rows.select("meta_osm_id", "response", "created_at")


def append_responses(rows: DataFrame, work: str, log: str) -> None:
    """Append log rows (key, payload, time), partitioned by call month."""
    (rows.select("meta_osm_id", "response", "created_at",
                 F.date_format(month_of("created_at"), "yyyy-MM").alias("fetch_month"))
         .write.mode("append").partitionBy("fetch_month").parquet(log_path(work, log)))


def seed_logs(spark: SparkSession, work: str, logs: dict[str, DataFrame]) -> None:
    """Start a run folder's logs from existing log tables."""
    for name, df in logs.items():
        append_responses(df, work, name)


def _calls_root(work: str, provider: str, step: str) -> str:
    return posixpath.join(work, "calls", provider, step)


def _write_calls(calls: DataFrame, work: str, provider: str, step: str, run_id: str) -> DataFrame:
    path = posixpath.join(_calls_root(work, provider, step), run_id)
    write_version(calls, path)
    return calls.sparkSession.read.parquet(current_version(calls.sparkSession, path))


def _logged_marker(work: str, provider: str, step: str, run_id: str) -> str:
    return posixpath.join(_calls_root(work, provider, step), "_logged", run_id)


def _log_calls(spark: SparkSession, calls: DataFrame, work: str, provider: str, step: str,
               run_id: str, log: str) -> None:
    """Append a written call table's successful rows not yet in the log."""
    first = calls.agg(F.min("created_at")).first()[0]
    logged = read_run_log(spark, work, log, first).select("meta_osm_id", "created_at")
    new = successful(calls).join(logged, ["meta_osm_id", "created_at"], "left_anti")
    append_responses(new, work, log)
    # The first run archives the whole log, later ones fold in what they add.
    archive = archive_path(work, log)
    archive_responses(successful(calls) if archive_exists(spark, archive) else read_run_log(spark, work, log), archive)
    fs.create_marker(spark, _logged_marker(work, provider, step, run_id))


def make_calls(requests: DataFrame, fetch: Fetch | DataFrame, work: str, provider: str, step: str, log: str,
               calls_per_second: float, tasks: int, per_slice: int = CALLS_PER_SLICE) -> DataFrame:
    """Make one call per request and log the answers; returns all calls as written.

    The requests are written first and then called in slices of about
    ``per_slice``. Each slice is committed and logged when it is finished, so a
    run that stops, or loses an executor, repeats at most one slice of paid
    calls. Recorded answers cost nothing and are one slice. An answer is never
    logged as given before the request's ``searched_at``, if it has one.
    """
    spark, run_id, slices = requests.sparkSession, _run_id(), 1
    if not isinstance(fetch, DataFrame):
        planned = posixpath.join(work, "requests", provider, step, run_id)
        write_version(requests, planned)
        requests = spark.read.parquet(current_version(spark, planned))
        slices = max(1, -(-requests.count() // per_slice))
    written = []
    for number in range(slices):
        part = requests.where(F.pmod(F.xxhash64("meta_osm_id"), F.lit(slices)) == number) if slices > 1 else requests
        calls = lookup(part, fetch, calls_per_second=calls_per_second, tasks=tasks)
        if "searched_at" in requests.columns:
            calls = calls.join(part.select("meta_osm_id", "searched_at"), "meta_osm_id").withColumn(
                "created_at", F.greatest("created_at", "searched_at")).drop("searched_at")
        name = f"{run_id}-{number:05d}"
        calls = _write_calls(calls, work, provider, step, name)
        _log_calls(spark, calls, work, provider, step, name, log)
        written.append(current_version(spark, posixpath.join(_calls_root(work, provider, step), name)))
    return spark.read.schema(RESPONSE_SCHEMA).parquet(*written)


def resume(spark: SparkSession, work: str, provider: str) -> int:
    """Log the committed, unlogged responses of interrupted runs; returns how
    many runs were completed."""
    done = 0
    steps = {"google": [("search", L.TEXT_SEARCH_LOG)],
             "tripadvisor": [("search", L.LOCATION_SEARCH_LOG), ("details", L.LOCATION_DETAILS_LOG)]}[provider]
    for step, log in steps:
        root = _calls_root(work, provider, step)
        for run_id in sorted(fs.list_names(spark, root)):
            if fs.exists(spark, _logged_marker(work, provider, step, run_id)):
                continue
            current = current_version(spark, posixpath.join(root, run_id))
            if current is None:
                continue
            _log_calls(spark, spark.read.parquet(current), work, provider, step, run_id, log)
            done += 1
    return done


def google_enrichment(spark: SparkSession, mart: DataFrame, work: str, fetch: Fetch | DataFrame, run_date: dt.date | str,
                      quota: int = X.GOOGLE_QUOTA, calls_per_second: float = 10.0, tasks: int = 4) -> DataFrame:
    """One monthly map-search run; returns the run's written responses.

    Each request is the JSON body ``{"textQuery": ...}``; ``fetch`` sends it
    with ``TEXT_SEARCH_FIELDS`` as the field mask and its own credentials. Recorded
    answers in its place replay the service.
    """
    resume(spark, work, "google")
    log = read_run_log(spark, work, L.TEXT_SEARCH_LOG, run_date)
    requests = X.text_search_requests(X.google_worklist(mart, log, run_date, quota)).select(
        "meta_osm_id", F.to_json(F.struct(F.col("text_query").alias("textQuery"))).alias("request"))
    return make_calls(requests, fetch, work, "google", "search", L.TEXT_SEARCH_LOG, calls_per_second, tasks)


def tripadvisor_enrichment(spark: SparkSession, mart: DataFrame, work: str, search: Fetch | DataFrame,
                           details: Fetch | DataFrame,
                           run_date: dt.date | str, quota: int = X.TRIPADVISOR_QUOTA,
                           calls_per_second: float = 25.0, tasks: int = 4) -> DataFrame:
    """One review-site run: location search, then details for each search's
    first hit, logged under the place's own id. Returns the details calls."""
    resume(spark, work, "tripadvisor")
    search_log = read_run_log(spark, work, L.LOCATION_SEARCH_LOG, run_date)
    requests = X.geo_search_requests(X.tripadvisor_worklist(mart, search_log, run_date, quota)).select(
        "meta_osm_id", F.col("query").alias("request"))
    make_calls(requests, search, work, "tripadvisor", "search", L.LOCATION_SEARCH_LOG, calls_per_second, tasks)
    hits = pending_details(spark, work, run_date).select("meta_osm_id", "request")
    return make_calls(hits, details, work, "tripadvisor", "details", L.LOCATION_DETAILS_LOG, calls_per_second, tasks)


def details_request(location_id: str) -> Column:
    return F.concat(F.lit("location/"), F.col(location_id), F.lit("/details?language=fr&currency=EUR"))


def pending_details(spark: SparkSession, work: str, run_date: dt.date | str, max_tries: int = MAX_TRIES) -> DataFrame:
    """First hit of each id's latest location search this month whose details
    are still missing, with the ``request`` to make and the ``tries`` so far.

    The written calls of all runs are the record of attempts per id and
    request. A search whose run stopped before its details call gets it from
    the next run, and so does a call that failed, up to ``max_tries`` calls.
    """
    searches = successful(_written_calls(spark, work, "search"))
    hits = X.details_requests(X.month_to_date(searches, run_date))
    latest = hits.groupBy("meta_osm_id").agg(F.max(F.struct("created_at", "location_id")).alias("_hit")).select(
        "meta_osm_id", "_hit.location_id").withColumn("request", details_request("location_id"))
    calls = _written_calls(spark, work, "details")
    # A call that got no answer at all may lack a time.
    asked = calls.where("created_at is null").unionByName(X.month_to_date(calls, run_date))
    tries = asked.groupBy("meta_osm_id", "request").agg(
        F.count(F.lit(1)).alias("tries"), F.count_if(F.col("status") == 200).alias("_answered"))
    return latest.join(tries, ["meta_osm_id", "request"], "left").where(
        F.col("tries").isNull() | ((F.col("_answered") == 0) & (F.col("tries") < max_tries))).select(
        "meta_osm_id", "location_id", "request", F.coalesce("tries", F.lit(0)).cast("long").alias("tries"))


def missing_details(search_log: DataFrame, details_log: DataFrame) -> DataFrame:
    """Ids whose latest location search had a hit, but no details call since:
    ``meta_osm_id``, ``location_id`` and ``searched_at``.

    Of several searches at the same time the largest hit counts.
    """
    hit = P.first_hit_location_id(P.document("response")).alias("location_id")
    latest = search_log.where(F.col("meta_osm_id").isNotNull()).select("meta_osm_id", "created_at", hit).groupBy(
        "meta_osm_id").agg(F.max(F.struct("created_at", "location_id")).alias("_hit"))
    details = details_log.groupBy("meta_osm_id").agg(F.max("created_at").alias("_last"))
    return latest.join(details, "meta_osm_id", "left").where(
        "_hit.location_id is not null and (_last is null or _last < _hit.created_at)").select(
        "meta_osm_id", "_hit.location_id", F.col("_hit.created_at").alias("searched_at"))


def retry_details(spark: SparkSession, work: str, details: Fetch | DataFrame, calls_per_second: float = 25.0,
                  tasks: int = 4) -> DataFrame:
    """Make every details call that earlier runs, of any month, left open.

    Answers are logged and archived under the searched id. Failed calls stay
    open for the next run. Returns one row per call with its ``status`` (null
    without an answer) and the ratings found.
    """
    resume(spark, work, "tripadvisor")
    due = missing_details(read_run_log(spark, work, L.LOCATION_SEARCH_LOG),
                          read_run_log(spark, work, L.LOCATION_DETAILS_LOG))
    due_path = posixpath.join(work, "due_details")
    write_version(due, due_path)
    due = spark.read.parquet(current_version(spark, due_path))
    requests = due.select("meta_osm_id", details_request("location_id").alias("request"), "searched_at")
    calls = make_calls(requests, details, work, "tripadvisor", "details", L.LOCATION_DETAILS_LOG, calls_per_second,
                       tasks)
    found = R.extract_tripadvisor_ratings(successful(calls)).drop("created_at")
    return due.join(calls.select("meta_osm_id", F.col("status").cast("long").alias("status")), "meta_osm_id").join(
        found, "meta_osm_id", "left")


def _written_calls(spark: SparkSession, work: str, step: str) -> DataFrame:
    """Committed review-site calls of one step of all runs."""
    root = _calls_root(work, "tripadvisor", step)
    runs = [current_version(spark, posixpath.join(root, name)) for name in fs.list_names(spark, root)]
    return spark.read.schema(RESPONSE_SCHEMA).parquet(*filter(None, runs)) if any(runs) else spark.createDataFrame(
        [], RESPONSE_SCHEMA)


def _run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
