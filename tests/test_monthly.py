import datetime as dt

import golden
from placelink.operators.lookup import lookup
from placelink.plans import linkage as L
from placelink.plans import monthly as M

ANSWERS = "answer_id bigint, service string, request string, status bigint, response string, answered_at timestamp_ntz"


def at(second):
    return dt.datetime(2025, 1, 20, 13, 0, second)


def test_recorded_answers_replace_calls(spark):
    requests = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "meta_osm_id bigint, request string")
    # Made-up answers: the later one to "a" counts, "b" has none.
    answers = spark.createDataFrame([("a", 500, "down", at(1)), ("a", 200, "{}", at(2))],
                                    "request string, status bigint, response string, answered_at timestamp_ntz")
    got = {r["meta_osm_id"]: (r["status"], r["response"], r["error"]) for r in lookup(requests, answers).collect()}
    assert got == {1: (200, "{}", None), 3: (200, "{}", None), 2: (None, None, "no recorded answer")}


def save(spark, folder, answers):
    names = (L.INSPECTIONS, L.PLACES, L.TEXT_SEARCH_LOG, L.LOCATION_DETAILS_LOG)
    for name, df in zip(names, golden.tables(spark)):
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
    spark.createDataFrame(answers, ANSWERS).write.mode("overwrite").parquet(f"{folder}/{M.ANSWERS}")


def rows(df):
    return sorted(map(str, df.collect()))


def test_monthly_refresh_adds_ratings_of_recorded_answers(spark, scratch_dir):
    save(spark, scratch_dir, [])
    before = L.restaurant_mart(spark, scratch_dir)
    assert rows(M.monthly_refresh_job(spark, scratch_dir)) == rows(before)
    assert before.where("meta_osm_id = 2").select("google_rating", "tripadvisor_rating").collect() == [(None, None)]

    # Made-up answers for place 2.
    name = "Chez Léon 1 rue de la Gare 75001"
    search = "searchQuery=Chez%20L%C3%A9on&latLong=48.81%2C2.35&language=fr"
    other = tuple(r for r in [
        (1, "text_search", name, 200, golden.google_payload(3.5, 7, "Chez"), at(1)),
        (2, "location_search", search, 200, '{"data": [{"location_id": "77"}]}', at(2)),
        (3, "location_details", "77/details?language=fr&currency=EUR", 200,
         '{"location_id": "77", "rating": "2.5", "num_reviews": "9"}', at(3))])
    folder = f"{scratch_dir}/answered"
    save(spark, folder, list(other))
    after = M.monthly_refresh_job(spark, folder)
    assert [tuple(r) for r in after.where("meta_osm_id = 2").select("google_rating", "tripadvisor_rating").collect()] == [(3.5, 2.5)]
    assert rows(after.where("meta_osm_id != 2")) == rows(before.where("meta_osm_id != 2"))
