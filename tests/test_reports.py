"""Reports and scheduled runs over the hand-built tables, with results worked out by hand.

All names, SIRETs and answers are made up.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

import golden
from placelink.operators.quality import ChecksFailed
from placelink.plans import analytics as A
from placelink.plans import linkage as L
from placelink.plans import lookups as U
from placelink.plans import mart_updates as M
from placelink.plans import refresh
from placelink.plans import restaurants as R
from placelink.sources.tables import read_table, write_version

DAY = lambda month, day=1: dt.date(2024, month, day)


@pytest.fixture(scope="module")
def root(spark):
    """The hand-built tables with two more places, which repeat names, and one more inspection."""
    inspections, places, google, details = golden.tables(spark)
    inspections = inspections.unionByName(spark.createDataFrame([golden.inspection_row(
        "PIZZA ROMA", 48.88, "2024-07-01", "3", "77777777700077", "Restaurants")], golden.INSPECTION_SCHEMA))
    places = places.unionByName(spark.createDataFrame([
        golden.place_row("11", "Café de la Gare", 48.8001, "restaurant", None, brand="Gare"),
        golden.place_row("12", "Pizza Roma", 48.88, "restaurant", "88888888800088", brand="Gare"),
        golden.place_row("13", "Gare Nord", 10.0, "restaurant", None, brand="Gare")], golden.PLACE_SCHEMA))
    export = spark.createDataFrame([
        golden.place_row("2", "Chez Léa", 48.81, "fast_food", None), golden.place_row("3", "Le Phénix", 48.9, "bar", None),
        golden.place_row("14", "Bar du Port", 48.84, "restaurant", None)], golden.PLACE_SCHEMA)
    folder = tempfile.mkdtemp(prefix="placelink-reports-")
    for name, df in ((L.INSPECTIONS, inspections), (L.PLACES, places), (L.PLACE_EXPORT, export),
                     (L.TEXT_SEARCH_LOG, google), (L.LOCATION_DETAILS_LOG, details)):
        df.write.parquet(f"{folder}/{name}")
    return folder


def rows(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def test_match_rate_and_unmatched_inspections(spark, root):
    assert rows(A.match_rate_by_department_job(spark, root)) == {("75", 13, 9, 9 / 13)}
    assert rows(A.unmatched_inspections_job(spark, root), "app_libelle_etablissement", "siret", "reason") == {
        ("BAR DU PORT", None, "no_place_nearby"), ("LA MAREE", None, "no_place_nearby"),
        ("HOLDING DUPONT", "99999999900099", "rule_failed"), ("PIZZA ROMANO22", None, "rule_failed")}


def test_nearest_place_takes_the_closer_one_then_the_smaller_id(spark, root):
    found = A.nearest_place_per_inspection_job(spark, root)
    near = {(r["alimconfiance_name"], r["meta_osm_id"], round(r["distance_m"], 1)) for r in found.collect()}
    assert found.count() == 11 and near == {
        ("CAFE DE LA GARE SARL", 11, 0.0), ("HOLDING DUPONT", 3, 0.0), ("PIZZA ROMANO2", 9, 28.9), ("SAS", 8, 0.0),
        ("PIZZA ROMANO22", 9, 0.0), ("PIZZA ROMA", 9, 0.0), ("SANS NOM", 6, 0.0), ("SASU CHEZ LEON", 2, 22.2), (None, 7, 0.0)}


def test_grades_and_history_of_places(spark, root):
    assert rows(A.latest_grade_per_place_job(spark, root)) == {
        (1, DAY(9), 1, 2), (2, DAY(5), 2, 1), (3, DAY(2), 3, 1), (6, DAY(6), 1, 1), (7, DAY(6), 1, 1), (8, DAY(6), 4, 1),
        (9, DAY(7), 3, 2), (11, DAY(9), 1, 2), (12, DAY(7), 3, 2)}
    history = {r["meta_osm_id"]: [tuple(h) for h in r["history"]]
               for r in A.inspection_history_per_place_job(spark, root).collect()}
    assert len(history) == 9 and history[1] == [(DAY(3), 2), (DAY(9), 1)] and history[9] == [(DAY(6), 2), (DAY(7), 3)]
    assert rows(A.grade_distribution_by_department_job(spark, root)) == {
        ("Paris", 1, 2), ("Paris", 2, 2), ("Paris", 3, 2), ("Paris", 4, 1)}


def test_reports_on_places(spark, root):
    assert rows(A.unmatched_places_job(spark, root), "meta_osm_id", "reason") == {
        (4, "no_inspection_nearby"), (10, "no_inspection_nearby"), (13, "no_inspection_nearby")}
    assert rows(A.brand_summary_job(spark, root)) == {("Gare", 3, 3, 2)}
    pairs = {(r["id_a"], r["id_b"], r["clean_name"], round(r["distance_m"], 1))
             for r in A.nearby_duplicate_places_job(spark, root).collect()}
    assert pairs == {(1, 11, "cafedelagare", 11.1), (9, 12, "pizzaroma", 0.0)}
    # Places 9 and 12 are one entity, shown under the smaller id.
    never = {(i, None) for i in (2, 3, 8, 9, 11)}
    assert rows(U.stale_ratings(spark, root, "2025-01-20")) == never
    assert rows(U.stale_ratings(spark, root, "2025-03-01")) == never | {(1, dt.datetime(2024, 11, 5, 12))}


def test_conflicting_sirets_and_clusters(spark, root):
    assert rows(A.siret_conflicts_job(spark, root)) == {
        (12, "Pizza Roma", "88888888800088", "PIZZA ROMA", "77777777700077", 0, DAY(7))}
    clusters = rows(A.entity_clusters_job(spark, root))
    assert clusters == {("place", str(i), i) for i in (1, 2, 3, 6, 7, 8, 9, 11)} | {
        ("place", "12", 9), ("siret", "77777777700077", 9), ("siret", "33333333300033", 3), ("siret", "66666666600066", 6)}


def test_densest_cells(spark, root):
    cells = A.dense_cells_job(spark, root).collect()
    top = {side: max((r["points"], round(r["lat"], 2)) for r in cells if r["side"] == side)
           for side in ("inspection", "place")}
    assert top == {"inspection": (3, 48.88), "place": (2, 48.88)}
    assert sum(r["points"] for r in cells if r["side"] == "place") == 12


def test_malformed_keys(spark):
    keys = spark.createDataFrame([("12",), ("12",), ("12\n",), ("node/1",), (None,), ("7",)], "meta_osm_id string")
    assert rows(refresh.place_key_issues({"t": keys})) == {
        ("t", "12", "repeated", 2), ("t", "12\n", "malformed", 1), ("t", "node/1", "malformed", 1), ("t", None, "null", 1)}


def test_daily_and_weekly_runs(spark, root):
    as_text = lambda df: sorted(map(str, df.collect()))
    assert as_text(refresh.daily_refresh_job(spark, root)) == as_text(L.restaurant_mart(spark, root))
    after = rows(refresh.weekly_refresh_job(spark, root), "alimconfiance_name", "osm_name")
    before = rows(L.restaurant_mart(spark, root), "alimconfiance_name", "osm_name")
    # Place 2 is renamed by few letters, 3 is a bar elsewhere now and a restaurant opened at the bar's place.
    assert before - after == {("SASU CHEZ LEON", "Chez Léon"), ("HOLDING DUPONT", "Le Phénix")}
    assert after - before == {("SASU CHEZ LEON", "Chez Léa"), ("BAR DU PORT", "Bar du Port")}


def test_a_place_load_updates_the_mart(spark, root):
    changes = M.update_restaurant_mart_job(spark, root)
    assert rows(changes, "change", "alimconfiance_name", "osm_name") == {
        ("removed", "SASU CHEZ LEON", "Chez Léon"), ("removed", "HOLDING DUPONT", "Le Phénix"),
        ("added", "SASU CHEZ LEON", "Chez Léa"), ("added", "BAR DU PORT", "Bar du Port")}
    assert changes.columns == ["change", *R.MART_COLUMNS]


def test_update_equals_a_full_rebuild(spark, root, scratch_dir):
    old, inspections = L.staged_places(spark, root), L.staged_inspections(spark, root)
    new = old.withColumn("siret", F.when(F.col("meta_osm_id") != 12, F.col("siret"))).where("meta_osm_id != 7").unionByName(
        old.where("meta_osm_id = 6"))
    ratings = L.google_ratings(spark, root), L.tripadvisor_ratings(spark, root)
    build = lambda places: R.link_restaurants(R.candidate_pairs(
        R.prepare_inspections(inspections), R.prepare_places(places)), *ratings, latest_only=True)
    write_version(build(old), f"{scratch_dir}/{M.MART}")
    M.update_mart(scratch_dir, inspections, old, new, *ratings)
    assert sorted(map(str, read_table(spark, scratch_dir, M.MART).collect())) == sorted(map(str, build(new).collect()))


def test_a_mart_that_fails_its_checks_never_becomes_current(spark, root, scratch_dir):
    mart = L.restaurant_mart(spark, root)
    assert all(r["passed"] for r in M.publish_checked_mart(mart, scratch_dir).collect())
    for bad in (mart.withColumn("google_rating", F.lit(7.5)), mart.limit(0), mart.withColumn(
            "osm_name", F.lit(None).cast("string"))):
        with pytest.raises(ChecksFailed):
            M.publish_checked_mart(bad, scratch_dir)
        assert read_table(spark, scratch_dir, M.MART).count() == mart.count()


def test_frequent_ids_are_joined_in_parts(spark, root):
    entities = R.linked_entities(R.pairs_from_raw(L.raw_inspections(spark, root), L.raw_places(spark, root)))
    ratings = spark.range(50).selectExpr("if(id < 40, 1, 2) as meta_osm_id", "id / 10 as google_rating", "0 as created_at")
    parts = R._join_ratings(entities, ratings, per_task=7)
    assert sorted(map(str, parts.collect())) == sorted(map(str, R._join_ratings(entities, ratings).collect()))
    linked = {r[0] for r in entities.select("meta_osm_id").collect()}
    assert parts.where("google_rating is not null").count() == 40 * (1 in linked) + 10 * (2 in linked)
