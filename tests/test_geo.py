import math
import random
import struct

from pyspark.sql import functions as F

from placelink.functions.geo import (
    EARTH_RADIUS_M,
    distance_m,
    point_from_wkb,
    point_from_wkt,
    point_to_wkb,
    point_to_wkt,
    rounded_lat_lon,
)
from placelink.operators.radius_join import radius_join

POINT = "struct<lon:double,lat:double>"


def haversine(p, q):
    (lon1, lat1), (lon2, lat2) = p, q
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(
        math.radians(lat2)) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, a)))


def test_wkb_round_trip_bit_for_bit(spark):
    pts = [(2.35, 48.8566), (-0.0245092, 48.278767), (-180.0, -90.0), (179.9999999, 89.9999), (0.0, 0.0)]
    df = spark.createDataFrame([((lon, lat),) for lon, lat in pts], f"p {POINT}")
    rows = df.select(point_to_wkb("p").alias("b")).select("b", point_from_wkb("b").alias("q")).collect()
    for (lon, lat), r in zip(pts, rows):
        assert bytes(r["b"]) == b"\x01\x01\x00\x00\x00" + struct.pack("<dd", lon, lat)
        assert struct.pack("<dd", r["q"]["lon"], r["q"]["lat"]) == struct.pack("<dd", lon, lat)


def test_wkb_big_endian_and_nulls(spark):
    be = b"\x00\x00\x00\x00\x01" + struct.pack(">dd", 2.35, 48.8)
    df = spark.createDataFrame([(bytearray(be),), (None,)], "b binary")
    got = df.select(point_from_wkb("b").alias("q")).collect()
    assert (got[0]["q"]["lon"], got[0]["q"]["lat"]) == (2.35, 48.8) and got[1]["q"] is None


def test_wkt_round_trip(spark):
    pts = [(2.35, 48.8566), (3.0, 48.0), (-0.0005, 45.1)]
    df = spark.createDataFrame([((lon, lat),) for lon, lat in pts], f"p {POINT}")
    rows = df.select(point_to_wkt("p").alias("w")).select("w", point_from_wkt("w").alias("q")).collect()
    assert [r["w"] for r in rows] == ["POINT(2.35 48.8566)", "POINT(3 48)", "POINT(-0.0005 45.1)"]
    assert [(r["q"]["lon"], r["q"]["lat"]) for r in rows] == pts


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([((2.00005, -1.00005),)], f"p {POINT}")
    lat, lon = rounded_lat_lon("p", 4)
    r = df.select(lat, lon).first()
    assert (r[0], r[1]) == (-1.0001, 2.0001)


def _random_points(rng, n, centre, spread_deg):
    lon0, lat0 = centre
    out = []
    for _ in range(n):
        lat = max(-90.0, min(90.0, lat0 + rng.uniform(-spread_deg, spread_deg)))
        lon = lon0 + rng.uniform(-spread_deg, spread_deg)
        lon = ((lon + 180.0) % 360.0) - 180.0
        out.append((lon, lat))
    return out


def test_radius_join_equals_cross_join_everywhere(spark):
    """Grid join equals the brute-force pair list, at the poles and across
    the antimeridian too; repeated points pair repeatedly."""
    rng = random.Random(7)
    left, right = [], []
    for centre in [(2.35, 48.85), (179.9999, 10.0), (-179.9999, -10.0), (0.0, 89.9999), (45.0, -89.9999)]:
        left += _random_points(rng, 120, centre, 0.0008)
        right += _random_points(rng, 60, centre, 0.0008)
    right += right[:5]
    left.append(None)
    ldf = spark.createDataFrame([(i, p) for i, p in enumerate(left)], f"i long, p {POINT}")
    rdf = spark.createDataFrame([(j, q) for j, q in enumerate(right)], f"j long, q {POINT}")
    got = sorted((r["i"], r["j"]) for r in radius_join(ldf, rdf, "p", "q", 30.0).select("i", "j").collect())
    want = sorted((i, j) for i, p in enumerate(left) if p is not None
                  for j, q in enumerate(right) if haversine(p, q) <= 30.0)
    assert len(want) > 100
    assert got == want


def test_radius_join_salted_and_keyed(spark):
    rng = random.Random(3)
    pts = _random_points(rng, 200, (2.35, 48.85), 0.0006)
    names = [("a" if k % 3 else "b") for k in range(len(pts))]
    ldf = spark.createDataFrame([(i, n, p) for i, (n, p) in enumerate(zip(names, pts))], f"i long, n string, p {POINT}")
    rdf = ldf.select(F.col("i").alias("j"), F.col("n").alias("m"), F.col("p").alias("q"))
    plain = radius_join(ldf, rdf, "p", "q", 30.0, equal=[("n", "m")]).select("i", "j")
    salted = radius_join(ldf, rdf, "p", "q", 30.0, equal=[("n", "m")], salt=4).select("i", "j")
    want = sorted((i, j) for i, p in enumerate(pts) for j, q in enumerate(pts)
                  if names[i] == names[j] and haversine(p, q) <= 30.0)
    assert sorted(map(tuple, plain.collect())) == want
    assert sorted(map(tuple, salted.collect())) == want


def test_distance_matches_formula(spark):
    p, q = (2.35, 48.80), (2.35, 48.8001)
    df = spark.createDataFrame([(p, q)], f"p {POINT}, q {POINT}")
    d = df.select(distance_m("p", "q")).first()[0]
    assert abs(d - haversine(p, q)) < 1e-9 and abs(d - 11.12) < 0.01


def test_cell_counts_match_python_cells(spark):
    from collections import Counter

    from placelink.operators.radius_join import cell_counts

    rng = random.Random(11)
    pts = _random_points(rng, 300, (2.35, 48.85), 0.003) + [(2.35, 48.85)] * 40
    df = spark.createDataFrame([(p,) for p in pts] + [(None,)], f"p {POINT}")

    def cube(lon, lat):
        la, lo = math.radians(lat), math.radians(lon)
        xyz = (EARTH_RADIUS_M * math.cos(la) * math.cos(lo), EARTH_RADIUS_M * math.cos(la) * math.sin(lo),
               EARTH_RADIUS_M * math.sin(la))
        return tuple(math.floor(v / 120.0) for v in xyz)

    want = Counter(cube(*p) for p in pts)
    got = {(r["_cell_x"], r["_cell_y"], r["_cell_z"]): r["points"] for r in cell_counts(df, "p").collect()}
    assert got == dict(want)


def test_radius_join_splits_hot_cells(spark):
    """A cube holding a large share of the probe rows is split over buckets
    and the result still equals the brute-force pairs."""
    rng = random.Random(5)
    hot = [(2.35, 48.85)] * 50 + _random_points(rng, 150, (2.35, 48.85), 0.0002)
    cold = _random_points(rng, 100, (2.36, 48.86), 0.001)
    left = hot + cold
    right = _random_points(rng, 80, (2.35, 48.85), 0.0004) + [(2.35, 48.85)] * 3
    ldf = spark.createDataFrame([(i, p) for i, p in enumerate(left)], f"i long, p {POINT}")
    rdf = spark.createDataFrame([(j, q) for j, q in enumerate(right)], f"j long, q {POINT}")
    out = radius_join(ldf, rdf, "p", "q", 30.0, rows_per_task=20)
    got = sorted(map(tuple, out.select("i", "j").collect()))
    want = sorted((i, j) for i, p in enumerate(left) for j, q in enumerate(right) if haversine(p, q) <= 30.0)
    assert len(want) > 1000 and got == want


def test_radius_join_with_precomputed_hot_list(spark):
    from placelink.operators.radius_join import hot_cells

    rng = random.Random(9)
    left = [(2.35, 48.85)] * 60 + _random_points(rng, 100, (2.35, 48.85), 0.0003)
    right = _random_points(rng, 50, (2.35, 48.85), 0.0003)
    ldf = spark.createDataFrame([(i, p) for i, p in enumerate(left)], f"i long, p {POINT}")
    rdf = spark.createDataFrame([(j, q) for j, q in enumerate(right)], f"j long, q {POINT}")
    # An over-counted source (every row twice) only makes splits more likely.
    hot = hot_cells(ldf.unionByName(ldf), "p", 30.0, rows_per_task=25)
    assert hot.count() >= 1
    got = sorted(map(tuple, radius_join(ldf, rdf, "p", "q", 30.0, hot=hot).select("i", "j").collect()))
    want = sorted((i, j) for i, p in enumerate(left) for j, q in enumerate(right) if haversine(p, q) <= 30.0)
    assert got == want
