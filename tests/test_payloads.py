import datetime as dt
import json

from placelink.plans import enrichment as X
from placelink.plans import restaurants as R

LOG = "meta_osm_id bigint, response string, created_at timestamp_ntz"
T0 = dt.datetime(2025, 1, 5, 10)


def _wrap(doc: str) -> str:
    return json.dumps(doc)


def test_google_fields_plain_wrapped_and_empty(spark):
    # Made-up search responses for the test.
    doc = ('{"places": [{"displayName": {"text": "Caf\\u00e9 \\"Le\\" Port", "languageCode": "fr"}}, '
           '{"rating": 4.5, "userRatingCount": 12, "displayName": {"text": "Autre", "languageCode": "fr"}}]}')
    rows = [(1, doc, T0), (2, _wrap(doc), T0), (3, "{}", T0), (4, '{"places": []}', T0),
            (5, '{"places": [{"rating": "4.5"}]}', T0)]
    got = {r["meta_osm_id"]: (r["google_rating"], r["google_nb_rating"], r["google_display_name"])
           for r in R.extract_google_ratings(spark.createDataFrame(rows, LOG)).collect()}
    assert got[1] == (4.5, 12, 'Café "Le" Port')
    assert got[2] == got[1]
    assert got[3] == got[4] == got[5] == (None, None, None)


def test_tripadvisor_fields(spark):
    # Made-up details responses for the test.
    rows = [(1, '{"rating_image_url": "x", "ranking": "3", "rating": "4.0", "num_reviews": "37"}', T0),
            (2, _wrap('{"rating": "3.5", "num_reviews": "8"}'), T0),
            (3, '{"rating": 4.5, "num_reviews": "2"}', T0), (4, "{}", T0)]
    got = {r["meta_osm_id"]: (r["tripadvisor_rating"], r["tripadvisor_nb_rating"])
           for r in R.extract_tripadvisor_ratings(spark.createDataFrame(rows, LOG)).collect()}
    assert got == {1: (4.0, 37), 2: (3.5, 8), 3: (None, 2), 4: (None, None)}


def test_details_requests_use_first_hit_only(spark):
    # Made-up location-search responses for the test.
    rows = [(1, '{"data": [{"location_id": "901"}, {"location_id": "902"}]}', T0),
            (2, '{"data": [{"name": "x"}, {"location_id": "903"}]}', T0),
            (3, '{"data": []}', T0), (4, _wrap('{"data": [{"location_id": "904"}]}'), T0)]
    got = sorted((r["meta_osm_id"], r["location_id"])
                 for r in X.details_requests(spark.createDataFrame(rows, LOG)).collect())
    assert got == [(1, "901"), (4, "904")]


def test_extraction_failure_reasons(spark):
    g = spark.createDataFrame([(1, "{}", T0), (2, '{"places": [{"rating": "4"}]}', T0),
                               (3, '{"places": [{"name": "x"}]}', T0), (4, '{"places": [{"rating": 4}]}', T0)], LOG)
    t = spark.createDataFrame([(5, '{"rating": 4.5}', T0), (6, '{"num_reviews": "3"}', T0)], LOG)
    got = sorted((r["log"], r["meta_osm_id"], r["reason"]) for r in X.rating_extraction_failures(g, t).collect())
    assert got == [("location_details", 5, "bad_format"), ("location_details", 6, "no_rating"),
                   ("text_search", 1, "no_hits"), ("text_search", 2, "bad_format"), ("text_search", 3, "no_rating")]


def test_misfiled_details(spark):
    s = spark.createDataFrame([(1, '{"data": [{"location_id": "901"}]}', T0),
                               (2, '{"data": [{"location_id": "902"}]}', T0)], LOG)
    later = T0 + dt.timedelta(seconds=3)
    d = spark.createDataFrame([(1, '{"location_id": "901"}', later), (2, '{"location_id": "999"}', later),
                               (3, '{"location_id": "903"}', later), (1, '{"location_id": "901"}', T0)], LOG)
    got = sorted((r["meta_osm_id"], r["details_location_id"], r["search_location_id"])
                 for r in X.misfiled_details(s, d).collect())
    assert got == [(2, "999", "902"), (3, "903", None)]
