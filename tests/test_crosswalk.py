import random

import golden
from placelink.plans import analytics as A
from placelink.plans import models as M

ACCEPTED = "meta_osm_id bigint, osm_siret string, alimconfiance_siret string, distance_name_label int"


def one_by_one(rows):
    """The links found by going through the ranked pairs in order."""
    pairs = {}
    for place, tagged, siret, distance in rows:
        if place is not None and siret:
            same, best = pairs.get((place, siret), (False, None))
            known = [d for d in (best, distance) if d is not None]
            pairs[place, siret] = same or tagged == siret, min(known) if known else None
    links, places, sirets = [], set(), set()
    order = lambda p: (not p[1][0], p[1][1] is None, p[1][1] or 0, *p[0])
    for (place, siret), (same, distance) in sorted(pairs.items(), key=order):
        if place not in places and siret not in sirets:
            places.add(place)
            sirets.add(siret)
            links.append((place, siret, same, distance))
    return sorted(links)


def test_crosswalk_equals_going_through_pairs_in_order(spark):
    rng = random.Random(3)
    some = lambda values: rng.choice(values)
    rows = [(some([None, *range(25)]), some([None, "", "s1", "s2"]), some([None, "", *(f"s{i}" for i in range(20))]),
             some([None, 0, 1, 2, 3])) for _ in range(150)]
    # A chain in which every link waits for the one before it.
    rows += [(100 + i // 2, None, f"t{(i + 1) // 2}", i) for i in range(40)]
    rows += rows[:30]
    got = A.siret_place_crosswalk(spark.createDataFrame(rows, ACCEPTED))
    assert sorted(map(tuple, got.collect())) == one_by_one(rows)
    assert A.siret_place_crosswalk(spark.createDataFrame([], ACCEPTED)).count() == 0


def test_match_rule_quality_by_limit(spark):
    rows = [(1, "1 1", "11", 0), (1, "11", "1 1", 4), (2, "22", "99", 2), (3, "33", "33", 7),
            (4, "44", "44", None), (None, "5", "5", 0), (6, " ", "66", 0), (7, None, "77", 0)]
    got = [tuple(r) for r in A.match_rule_quality(spark.createDataFrame(rows, ACCEPTED)).collect()]
    assert len(got) == 11 and [r[0] for r in got] == list(range(11))
    assert got[0] == (0, 1, 1, 1, 1.0, 0.5) and got[2] == (2, 2, 1, 1, 0.5, 0.5)
    assert got[10] == (10, 3, 2, 0, 2 / 3, 1.0)
    empty = A.match_rule_quality(spark.createDataFrame([], ACCEPTED)).collect()
    assert len(empty) == 11 and tuple(empty[3]) == (3, 0, 0, 0, None, None)


def test_models_are_read_by_name_and_replaced(spark, scratch_dir):
    tables = golden.tables(spark)
    first = M.publish_models(*tables, scratch_dir).collect()
    counts = {r["model"]: r["row_count"] for r in first}
    assert len(counts) == 8 and counts["stage_places"] == len(golden.PLACES)
    assert counts["restaurant_mart"] == spark.table("restaurant_mart").count() > 0
    assert M.publish_models(*tables, scratch_dir).collect() == first
    # A new version of the table is what the view shows next.
    M.publish(spark.table("stage_places").limit(1), "stage_places", scratch_dir)
    assert spark.table("prepare_places").count() <= 1
