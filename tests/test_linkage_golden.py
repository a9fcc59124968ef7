import datetime as dt
import json

from pyspark.sql import functions as F

import golden
from placelink.plans import enrichment as X
from placelink.plans import restaurants as R


def _mart(spark, latest_only=False):
    insp, places, google, details = golden.tables(spark)
    return R.restaurant_mart(insp, places, google, details, latest_only=latest_only)


def test_candidate_pairs(spark):
    insp, places, _, _ = golden.tables(spark)
    pairs = R.pairs_from_raw(insp, places)
    assert pairs.columns == R.PAIR_COLUMNS
    rows = pairs.collect()
    assert len(rows) == 10
    ids = sorted(int(r["meta_osm_id"]) for r in rows)
    assert ids == [1, 1, 2, 3, 3, 6, 7, 8, 9, 9]
    assert all(len(r["geopandas_osm"]) == 21 for r in rows)


def test_mart_rows(spark):
    mart = _mart(spark)
    assert mart.columns == R.MART_COLUMNS
    got = sorted(
        (r["meta_osm_id"], r["distance_name_label"], r["date_inspection"].isoformat(),
         r["app_code_synthese_eval_sanit"], r["nb_inspections"], r["google_rating"], r["tripadvisor_rating"])
        for r in mart.collect())
    assert got == [
        (1, 0, "2024-09-01", 1, 2, 4.4, 4.0),
        (1, 0, "2024-09-01", 1, 2, 4.5, 4.0),
        (2, 1, "2024-05-01", 2, 1, None, None),
        (3, 12, "2024-02-01", 3, 2, None, None),
        (8, 0, "2024-06-01", 4, 1, None, None),
        (9, 3, "2024-06-01", 2, 1, None, None),
    ]


def test_history_is_sorted_json_with_nulls(spark):
    row = _mart(spark).where(F.col("meta_osm_id") == 3).first()
    assert row["inspections_dict"] == [
        '{"date_inspection":"2024-02-01","app_code_synthese_eval_sanit":3}',
        '{"date_inspection":"2024-08-01","app_code_synthese_eval_sanit":1}',
    ]
    one = _mart(spark).where(F.col("meta_osm_id") == 1).first()
    assert [json.loads(x)["date_inspection"] for x in one["inspections_dict"]] == ["2024-03-01", "2024-09-01"]
    assert one["google_display_name"] == "Café de la Gare"


def test_latest_only_keeps_one_row_per_entity(spark):
    got = sorted((r["meta_osm_id"], r["google_rating"], r["google_nb_rating"]) for r in _mart(spark, True).collect())
    assert got == [(1, 4.5, 130), (2, None, None), (3, None, None), (8, None, None), (9, None, None)]


def test_entity_stats_and_latest_accepted(spark):
    insp, places, _, _ = golden.tables(spark)
    pairs = R.pairs_from_raw(insp, places, with_wkb=False)
    stats = {r["osm_name"]: r["nb_inspections"] for r in R.entity_inspection_stats(pairs).collect()}
    assert stats["Le Phénix"] == 2 and stats["Café de la Gare"] == 2 and None not in stats
    latest = {r["alimconfiance_name"]: (r["date_inspection"].isoformat(), r["nb_accepted"])
              for r in R.latest_accepted_inspection(pairs).collect()}
    assert latest == {
        "CAFE DE LA GARE SARL": ("2024-09-01", 2), "SASU CHEZ LEON": ("2024-05-01", 1),
        "HOLDING DUPONT": ("2024-02-01", 1), "SAS": ("2024-06-01", 1), "PIZZA ROMANO2": ("2024-06-01", 1),
    }


def test_google_worklist_cases(spark):
    mart = _mart(spark)
    _, _, google, _ = golden.tables(spark)

    def run(as_of, quota):
        rows = X.google_worklist(mart, google, as_of, quota).collect()
        return sorted((r["meta_osm_id"], r["ranking"]) for r in rows)

    assert run(dt.date(2024, 11, 15), 3) == [(2, 1), (3, 2)]
    assert run(dt.date(2024, 11, 15), 1) == []
    assert run(dt.date(2024, 12, 1), 1) == [(1, 1), (1, 1)]
    assert run(dt.date(2024, 12, 1), 3) == [(1, 1), (1, 1), (2, 3)]


def test_worklist_with_empty_log_has_full_quota(spark):
    mart = _mart(spark)
    empty = spark.createDataFrame([], golden.LOG_SCHEMA)
    rows = X.google_worklist(mart, empty, dt.date(2025, 1, 20), 5000).collect()
    assert len(rows) == 6 and max(r["ranking"] for r in rows) == 6


def test_tripadvisor_worklist_rounds_coordinates(spark):
    mart = _mart(spark)
    _, _, _, details = golden.tables(spark)
    rows = X.tripadvisor_worklist(mart, details, dt.date(2024, 12, 1), 2).collect()
    assert sorted((r["meta_osm_id"], r["latitude"], r["longitude"], r["ranking"]) for r in rows) == [
        (1, 48.8, 2.35, 1), (1, 48.8, 2.35, 1)]


def test_mart_does_not_depend_on_partitioning(spark):
    import oracle
    from conftest import data_dir
    from placelink.plans import linkage as L

    folder = data_dir("odd")
    results = []
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled",
                                          "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for parts, adaptive, broadcast in (("3", "true", "-1"), ("17", "false", "10485760")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
            results.append(oracle.spark_rows(L.restaurant_mart(spark, folder)))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert results[0] == results[1] and sum(results[0].values()) > 0


def test_ratings_of_a_frequent_place_are_spread_over_tasks(spark):
    entities = R.restaurant_mart(*golden.tables(spark)).drop(
        "google_rating", "google_nb_rating", "google_display_name", "tripadvisor_rating", "tripadvisor_nb_rating")
    first = entities.agg({"meta_osm_id": "min"}).first()[0]
    google = spark.range(500).selectExpr(
        f"cast(if(id < 400, '{first}', null) as bigint) as meta_osm_id", "current_timestamp() as created_at",
        "cast(id % 5 as double) as google_rating", "id as google_nb_rating", "'x' as google_display_name")
    tripadvisor = spark.range(3).selectExpr(
        f"cast('{first}' as bigint) as meta_osm_id", "current_timestamp() as created_at",
        "cast(id as double) as tripadvisor_rating", "id as tripadvisor_nb_rating")
    joined = R.attach_ratings(entities.distinct(), google, tripadvisor)
    others = entities.distinct().where(f"meta_osm_id is null or meta_osm_id != {first}").count()
    own = entities.distinct().where(f"meta_osm_id = {first}").count()
    assert joined.count() == others + own * 400 * 3
    assert joined.where("google_nb_rating is not null").select("google_nb_rating", "tripadvisor_nb_rating",
                                                               "alimconfiance_name").distinct().count() == own * 1200
    assert "_bucket" in joined._jdf.queryExecution().optimizedPlan().toString()
