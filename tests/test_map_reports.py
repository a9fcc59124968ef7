"""Map tiles, misplaced points, ratings around inspections and the history of places, worked out by hand.

All names, SIRETs and ratings are made up.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import golden
from placelink.plans import map_reports as M
from placelink.plans import place_history as H
from placelink.plans import restaurants as R
from placelink.sources.tables import read_table

POINT = golden.POINT


def test_tiles_add_up_at_every_zoom(spark):
    mart = spark.createDataFrame([
        ((2.35, 48.85), 1, 4.0, None), ((2.35, 48.85), None, 5.0, 3.0), ((2.3501, 48.85), 1, None, None),
        ((-180.0, 90.0), 2, None, None), ((180.0, -90.0), 2, None, None)],
        f"geo_osm {POINT}, app_code_synthese_eval_sanit bigint, google_rating double, tripadvisor_rating double")
    tiles = M.map_tiles(mart).collect()
    totals = {z: sum(t["restaurants"] for t in tiles if t["zoom"] == z) for z in range(17)}
    assert totals == dict.fromkeys(range(17), 5)
    (world,) = [t for t in tiles if t["zoom"] == 0]
    assert (world["x"], world["y"], world["google_rating"], world["tripadvisor_rating"]) == (0, 0, 4.5, 3.0)
    assert [tuple(g) for g in world["grades"]] == [(None, 1), (1, 2), (2, 2)]
    # The tile of the centre of Paris, and the corners of the map.
    assert {(t["x"], t["y"], t["restaurants"]) for t in tiles if t["zoom"] == 12} == {
        (2074, 1409, 3), (0, 0, 1), (4095, 4095, 1)}
    assert M.map_tiles(mart.limit(0)).count() == 0


def test_places_far_from_the_inspections_of_their_siret(spark):
    schema = lambda point, *more: ", ".join(["siret string", f"{point} {POINT}", *more])
    at = lambda lat: (2.35, lat)
    inspections = spark.createDataFrame([
        ("11", at(48.8), "a"), ("11", at(48.9), "b"), ("1 1", at(48.9), "c"), ("22", at(48.8), "a"), ("33", None, "a"),
        ("", at(1.0), "a"), (None, at(1.0), "a")], schema("geores", "name string"))
    places = spark.createDataFrame([
        ("1 1", at(48.901), 1), ("11", at(48.901), 1), ("22", at(48.9), 2), ("22", at(48.8001), 2), ("33", at(48.8), 3),
        ("11", None, 4), ("", at(2.0), 5), (None, at(2.0), 5), ("11", at(48.0), None)],
        schema("meta_geo_point", "meta_osm_id bigint"))
    found = {(r["meta_osm_id"], r["siret"], r["inspections"], r["distance_m"] and round(r["distance_m"]))
             for r in M.misplaced_points(inspections, places).collect()}
    assert found == {(1, "11", 3, 111), (3, "33", 1, None), (4, "11", 3, None)}


def test_ratings_before_and_after_an_inspection(spark):
    day, time = lambda d: dt.date(2024, 5, d), lambda d, h=0: dt.datetime(2024, 5, d, h)
    accepted = spark.createDataFrame([(1, day(10), 2), (1, day(10), 2), (1, day(10), None), (1, day(20), 1), (2, day(10), 1),
                                      (None, day(10), 1), (1, None, 1)],
                                     "meta_osm_id bigint, date_inspection date, app_code_synthese_eval_sanit bigint")
    log = [(1, time(1), 3.0), (1, time(9, 23), 4.0), (1, time(9, 23), 4.5), (1, time(9, 22), 5.0), (1, time(10), 1.0),
           (1, time(11, 23), 1.5), (1, time(12), 2.0), (1, time(12), 2.5), (1, time(12, 1), 5.0), (1, time(13), None)]
    ratings = spark.createDataFrame(log + log[:4], "meta_osm_id bigint, created_at timestamp_ntz, google_rating double")
    around = (4.5, time(9, 23), 2.5, time(12))
    assert sorted(map(tuple, M.ratings_around_inspections(accepted, ratings).collect()), key=str) == sorted([
        (1, day(10), 2, *around), (1, day(10), None, *around), (1, day(20), 1, 5.0, time(12, 1), None, None),
        (2, day(10), 1, None, None, None, None)], key=str)


def test_history_keeps_earlier_versions(spark, scratch_dir):
    table = lambda *rows: spark.createDataFrame([golden.place_row(*r, "restaurant", None) for r in rows], golden.PLACE_SCHEMA)
    registry = table(("1", "Old", 1.0), ("1", "Old ", 1.0), ("2", "Same", 2.0), ("3", "Gone", 3.0), (None, "No id", 4.0))
    export = table(("1", "New", 1.0), ("2", " Same", 2.0), ("4", "First", 5.0), (None, "Other", 4.0))
    monday, next_monday = dt.date(2025, 1, 20), dt.date(2025, 1, 27)
    versions = lambda df: {(r["meta_osm_id"], r["name"], r["valid_from"], r["valid_to"]) for r in df.collect()}
    once = {(1, "Old", None, monday), (1, "New", monday, None), (2, "Same", None, None), (3, "Gone", None, None),
            (4, "First", monday, None), (None, "No id", None, None), (None, "Other", monday, None)}
    loaded = H.load_place_history(export, scratch_dir, monday, registry)
    assert versions(loaded) == once and loaded.count() == len(once)
    assert versions(H.load_place_history(export, scratch_dir, next_monday)) == once
    # A place that returns to earlier values gets a new period.
    back = H.load_place_history(table(("1", "Old", 1.0)), scratch_dir, next_monday)
    assert versions(back) == once - {(1, "New", monday, None)} | {
        (1, "New", monday, next_monday), (1, "Old", next_monday, None)}
    with pytest.raises(Exception, match="broken"):
        broken = export.withColumn("name", F.raise_error(F.lit("broken")).cast("string"))
        H.load_place_history(broken, scratch_dir, next_monday)
    assert versions(read_table(spark, scratch_dir, H.HISTORY)) == versions(back)
    assert loaded.columns == [*R.STAGED_PLACE_COLUMNS, "valid_from", "valid_to"]
