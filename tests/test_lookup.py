import datetime as dt
import json
import os
from collections import Counter

import pytest

import golden
from placelink.operators.lookup import lookup, successful
from placelink.plans import enrich as E
from placelink.plans import linkage as L
from placelink.plans import restaurants as R
from placelink.sources.archive import read_archive

# Made-up service answers for the test: a hit, a server error, no hits.
SEARCH = {
    "q1": (200, '{"data": [{"location_id": "901"}, {"location_id": "902"}]}'),
    "q2": (500, "server error"),
    "q3": (200, '{"data": []}'),
}


def test_lookup_rows_are_independent(spark):
    reqs = spark.createDataFrame([(1, "q1"), (2, "q2"), (3, "q3"), (4, "boom")], "meta_osm_id bigint, request string")

    def fetch(req):
        if req == "boom":
            raise RuntimeError("connection reset")
        return SEARCH[req]

    rows = {r["meta_osm_id"]: r for r in lookup(reqs, fetch, calls_per_second=1000, tasks=2).collect()}
    assert rows[2]["status"] == 500 and rows[2]["response"] == "server error"
    assert rows[4]["status"] is None and "connection reset" in rows[4]["error"]
    assert sorted(r["meta_osm_id"] for r in successful(spark.createDataFrame(list(rows.values()))).collect()) == [1, 3]


def test_tripadvisor_run_logs_details_under_first_key(spark, scratch_dir):
    insp, places, google, details = golden.tables(spark)
    mart = R.restaurant_mart(insp, places, google, details)

    def search(req):
        # Made-up: place 1 gets a hit, place 2 an error, place 3 no hits.
        if "Caf%C3%A9" in req:
            return SEARCH["q1"]
        return SEARCH["q2"] if "Chez" in req else SEARCH["q3"]

    def fetch_details(req):
        assert "901" in req
        return 200, '{"location_id": "901", "rating": "4.0", "num_reviews": "37"}'

    found = E.tripadvisor_enrichment(spark, mart, scratch_dir, search, fetch_details, dt.date(2025, 1, 20),
                                     quota=4, calls_per_second=1000, tasks=1)
    search_log = E.read_run_log(spark, scratch_dir, L.LOCATION_SEARCH_LOG).collect()
    details_log = E.read_run_log(spark, scratch_dir, L.LOCATION_DETAILS_LOG).collect()
    assert sorted(r["meta_osm_id"] for r in search_log) == [1, 3]
    assert found.count() == 1
    assert [r["meta_osm_id"] for r in details_log] == [1]
    assert json.loads(details_log[0]["response"])["rating"] == "4.0"


def test_resume_does_not_refetch_or_relog(spark, scratch_dir):
    insp, places, google, details = golden.tables(spark)
    mart = R.restaurant_mart(insp, places, google, details)

    def fetch(req):
        # Made-up map-search answer.
        return 200, '{"places": [{"rating": 4.1, "userRatingCount": 3, "displayName": {"text": "x"}}]}'

    run = dt.date(2025, 1, 20)
    # An interrupted run: its responses were written but never logged.
    reqs = spark.createDataFrame([(1, "{}"), (2, "{}")], "meta_osm_id bigint, request string")
    E._write_calls(lookup(reqs, fetch, calls_per_second=1000, tasks=1), scratch_dir, "google", "search", "old")
    first = E.google_enrichment(spark, mart, scratch_dir, fetch, run, calls_per_second=1000, tasks=1)
    assert sorted(r["meta_osm_id"] for r in first.collect()) == [3, 8, 9]
    again = E.google_enrichment(spark, mart, scratch_dir, fetch, run, calls_per_second=1000, tasks=1)
    assert again.count() == 0
    log = E.read_run_log(spark, scratch_dir, L.TEXT_SEARCH_LOG)
    assert sorted(r["meta_osm_id"] for r in log.collect()) == [1, 2, 3, 8, 9]
    assert E.resume(spark, scratch_dir, "google") == 0


def test_details_of_an_interrupted_run_are_fetched_once(spark, scratch_dir):
    mart = R.restaurant_mart(*golden.tables(spark))
    run, asked = dt.date(2025, 1, 20), []

    def search(req):
        # Made-up answer: every place has a hit.
        return SEARCH["q1"]

    def details(req):
        return 200, '{"location_id": "901", "rating": "4.0", "num_reviews": "37"}'

    with pytest.MonkeyPatch.context() as patch:
        # The run stops after its searches are logged.
        patch.setattr(E, "pending_details", lambda *a: asked.append(a) or 1 / 0)
        with pytest.raises(ZeroDivisionError):
            E.tripadvisor_enrichment(spark, mart, scratch_dir, search, details, run, quota=4,
                                     calls_per_second=1000, tasks=1)
    searched = [r["meta_osm_id"] for r in E.read_run_log(spark, scratch_dir, L.LOCATION_SEARCH_LOG).collect()]
    assert asked and searched
    for _ in range(2):
        E.tripadvisor_enrichment(spark, mart, scratch_dir, search, details, run, quota=4,
                                 calls_per_second=1000, tasks=1)
    everything = [r["meta_osm_id"] for r in E.read_run_log(spark, scratch_dir, L.LOCATION_SEARCH_LOG).collect()]
    found = [r["meta_osm_id"] for r in E.read_run_log(spark, scratch_dir, L.LOCATION_DETAILS_LOG).collect()]
    assert set(searched) <= set(everything) and sorted(found) == sorted(everything)


def test_failed_details_calls_are_made_again(spark, scratch_dir):
    mart = R.restaurant_mart(*golden.tables(spark))
    answer = '{"location_id": "901", "rating": "4.0", "num_reviews": "37"}'
    enrich = lambda details, run="2025-01-20": {r["meta_osm_id"] for r in E.tripadvisor_enrichment(
        spark, mart, scratch_dir, lambda req: SEARCH["q1"], details, run, calls_per_second=1000, tasks=1).collect()}
    logged = lambda: [r["meta_osm_id"] for r in E.read_run_log(spark, scratch_dir, L.LOCATION_DETAILS_LOG).collect()]
    # Made-up answers: the service is down at first.
    asked = enrich(lambda req: (503, "down"))
    assert asked and logged() == []
    assert enrich(lambda req: (200, answer)) == asked and sorted(logged()) == sorted(asked)
    assert enrich(lambda req: (200, answer)) == set()
    archive = read_archive(spark, E.archive_path(scratch_dir, L.LOCATION_DETAILS_LOG))
    assert {r["meta_osm_id"]: r["response"] for r in archive.collect()} == dict.fromkeys(asked, answer)


def test_failing_details_calls_are_given_up(spark, scratch_dir):
    mart = R.restaurant_mart(*golden.tables(spark))
    counts = [E.tripadvisor_enrichment(
        spark, mart, scratch_dir, lambda req: SEARCH["q1"], lambda req: (503, "down"), "2025-01-20",
        calls_per_second=1000, tasks=1).count() for _ in range(E.MAX_TRIES + 1)]
    assert counts[0] > 0 and counts == [counts[0]] * E.MAX_TRIES + [0]
    # A retry over the logs still knows the open calls, and a second one only those that failed again.
    fetch = lambda req: (200, '{"rating": "3.5", "num_reviews": "8"}')
    done = E.retry_details(spark, scratch_dir, fetch, calls_per_second=1000, tasks=1).collect()
    assert len(done) == counts[0] and {(r["status"], r["tripadvisor_rating"]) for r in done} == {(200, 3.5)}
    assert E.retry_details(spark, scratch_dir, fetch, calls_per_second=1000, tasks=1).count() == 0


def test_a_stopped_run_repeats_one_slice_of_calls(spark, scratch_dir):
    requests = spark.range(40).selectExpr("id as meta_osm_id", "cast(id as string) as request")
    made = os.path.join(scratch_dir, "made")

    def fetch(request):
        # Made-up service that breaks the task at request 7 while the file "broken" exists.
        with open(made, "a") as calls:
            calls.write(request + "\n")
        if request == "7" and os.path.exists(made + "-broken"):
            raise SystemExit("lost")
        return 200, "{}"

    call = lambda rows: E.make_calls(rows, fetch, scratch_dir, "google", "search", L.TEXT_SEARCH_LOG, 10_000, 1, 10)
    open(made + "-broken", "w").close()
    with pytest.raises(Exception):
        call(requests)
    logged = {r["meta_osm_id"] for r in E.read_run_log(spark, scratch_dir, L.TEXT_SEARCH_LOG).collect()}
    os.rename(made + "-broken", made + "-mended")
    rest = requests.where(~requests.meta_osm_id.isin(list(logged)))
    assert call(rest).count() == 40 - len(logged)
    counts = Counter(open(made).read().split())
    assert set(counts) == {str(i) for i in range(40)} and all(counts[str(i)] == 1 for i in logged)
    assert E.read_run_log(spark, scratch_dir, L.TEXT_SEARCH_LOG).count() == 40


def test_open_details_calls(spark):
    hit = lambda i: '{"data": [{"location_id": "%s"}]}' % i
    at = lambda day: dt.datetime(2025, 1, day)
    log = "meta_osm_id long, response string, created_at timestamp_ntz"
    # Made-up searches: 1 was answered, 2 was searched again since, 3 and 4 never asked, 5 has no hit.
    searches = [(1, hit(10), at(1)), (2, hit(20), at(1)), (2, hit(21), at(3)), (3, hit(30), at(2)), (3, hit(31), at(2)),
                (4, '"{\\"data\\": [{\\"location_id\\": \\"40\\"}]}"', at(1)), (5, hit(50), at(1)), (5, '{"data": []}', at(2))]
    details = [(1, "{}", at(1)), (2, "{}", at(2))]
    got = E.missing_details(spark.createDataFrame(searches, log), spark.createDataFrame(details, log)).collect()
    assert {tuple(r) for r in got} == {(2, "21", at(3)), (3, "31", at(2)), (4, "40", at(1))}


def test_a_run_without_any_answer_leaves_a_readable_log(spark, scratch_dir):
    mart = R.restaurant_mart(*golden.tables(spark))
    run = dt.date(2025, 1, 20)
    # Made-up answers: the service is down, then it works.
    E.google_enrichment(spark, mart, scratch_dir, lambda req: (500, "down"), run, calls_per_second=1000, tasks=1)
    assert E.read_run_log(spark, scratch_dir, L.TEXT_SEARCH_LOG).count() == 0
    found = E.google_enrichment(spark, mart, scratch_dir, lambda req: (200, '{"places": []}'), run,
                                calls_per_second=1000, tasks=1)
    assert found.count() == E.read_run_log(spark, scratch_dir, L.TEXT_SEARCH_LOG).count() > 0
