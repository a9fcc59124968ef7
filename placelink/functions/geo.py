"""Point functions: great-circle distance, WKB and WKT codecs, rounding.

A point is ``struct<lon double, lat double>`` in WGS84 degrees. Everything is
a built-in Column expression; the WKB codec reaches the JVM's
``Double.doubleToRawLongBits`` / ``longBitsToDouble`` through ``java_method``
because Spark has no function that exposes a double's bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelink.functions.text import decimal_text

# Mean Earth radius in metres used for every distance.
EARTH_RADIUS_M = 6371008.8

POINT_TYPE = T.StructType(
    [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def make_point(lon: Column | str, lat: Column | str) -> Column:
    """A point struct; null when either coordinate is null."""
    lon, lat = _col(lon), _col(lat)
    return F.when(lon.isNull() | lat.isNull(), F.lit(None).cast(POINT_TYPE)).otherwise(
        F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat"))
    )


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two coordinate pairs."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def distance_m(p: Column | str, q: Column | str, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points; null if either or a coordinate is null."""
    p, q = _col(p), _col(q)
    known = (p["lon"] + p["lat"] + q["lon"] + q["lat"]).isNotNull()
    return F.when(known, haversine_m(p["lon"], p["lat"], q["lon"], q["lat"], radius_m))


def valid_point(p: Column | str) -> Column:
    """Non-null point with finite coordinates inside the WGS84 ranges."""
    p = _col(p)
    return (
        p.isNotNull()
        & p["lon"].between(-180.0, 180.0)
        & p["lat"].between(-90.0, 90.0)
    )


def cartesian(p: Column | str, radius_m: float = EARTH_RADIUS_M) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z in metres of a point on the sphere."""
    p = _col(p)
    lat, lon = F.radians(p["lat"]), F.radians(p["lon"])
    return (
        F.lit(radius_m) * F.cos(lat) * F.cos(lon),
        F.lit(radius_m) * F.cos(lat) * F.sin(lon),
        F.lit(radius_m) * F.sin(lat),
    )


def _bits_hex_le(x: Column) -> Column:
    """16 hex digits of a double's IEEE bits in little-endian byte order."""
    bits = F.call_function("java_method", F.lit("java.lang.Double"),
                           F.lit("doubleToRawLongBits"), x)
    return _swap_bytes(F.lpad(F.conv(bits, 10, 16), 16, "0"))


def _swap_bytes(h16: Column) -> Column:
    """Reverse the byte order of 16 hex digits (reverse, then swap digit pairs)."""
    return F.regexp_replace(F.reverse(h16), "(.)(.)", "$2$1")


def point_to_wkb(p: Column | str) -> Column:
    """21-byte little-endian WKB of a point (byte 01, uint32 1, lon, lat)."""
    p = _col(p)
    wkb = F.unhex(F.concat(F.lit("0101000000"), _bits_hex_le(p["lon"]), _bits_hex_le(p["lat"])))
    return F.when(p.isNull(), F.lit(None).cast("binary")).otherwise(wkb)


def _double_from_hex(h16: Column, little_endian: Column) -> Column:
    be = F.when(little_endian, _swap_bytes(h16)).otherwise(h16)
    bits = F.call_function("java_method", F.lit("java.lang.Long"), F.lit("parseUnsignedLong"),
                           be, F.lit(16))
    dbl = F.call_function("java_method", F.lit("java.lang.Double"), F.lit("longBitsToDouble"),
                          bits.cast("bigint"))
    return dbl.cast("double")


def point_from_wkb(b: Column | str) -> Column:
    """Decode a WKB point (either byte order) to a point struct."""
    h = F.hex(_col(b))
    little = F.substring(h, 1, 2) == F.lit("01")
    lon = _double_from_hex(F.substring(h, 11, 16), little)
    lat = _double_from_hex(F.substring(h, 27, 16), little)
    return F.when(_col(b).isNull(), F.lit(None).cast(POINT_TYPE)).otherwise(
        F.struct(lon.alias("lon"), lat.alias("lat"))
    )


def point_to_wkt(p: Column | str) -> Column:
    """``POINT(lon lat)`` with the shortest plain decimal text of each number."""
    p = _col(p)
    return F.when(p.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("POINT("), decimal_text(p["lon"]), F.lit(" "), decimal_text(p["lat"]), F.lit(")"))
    )


WKT_POINT = r"^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$"


def point_from_wkt(s: Column | str) -> Column:
    """Parse ``POINT(lon lat)`` text back to a point struct; null if malformed."""
    s = _col(s)
    lon = F.regexp_extract(s, WKT_POINT, 1).try_cast("double")
    lat = F.regexp_extract(s, WKT_POINT, 2).try_cast("double")
    return F.when(s.rlike(WKT_POINT), make_point(lon, lat))


def rounded_lat_lon(p: Column | str, digits: int = 4) -> tuple[Column, Column]:
    """Latitude and longitude rounded half away from zero."""
    p = _col(p)
    return F.round(p["lat"], digits), F.round(p["lon"], digits)
