"""Radius join: every pair of rows whose points lie within a distance.

Spark plans a bare distance condition as a nested-loop join, which is
quadratic. This operator turns it into an equi-join:

* each point becomes Earth-centred x, y, z metres and falls in a cube of
  edge ``cell_m``;
* the probe side keeps its own cube; the build side is copied to every cube
  that ``coordinate +/- radius`` touches on each axis (at most 2 per axis when
  ``cell_m >= 2 * radius``);
* the equi-join on the cube indices is then filtered by the exact
  great-circle distance.

A chord is never longer than its arc, so no pair within the radius is lost;
the probe side sits in exactly one cube, so no pair is produced twice. Poles
and the antimeridian need no special case. Null and out-of-range points
never match.

Partitioning: both sides shuffle on the cube index, so the join scales with
the data. A cube with more than ``ROWS_PER_TASK`` probe rows is split over
buckets, and the (smaller) build side of that cube is copied to each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.functions.geo import cartesian, distance_m, valid_point

# Slack added to the search box, in metres, against floating-point rounding.
SLACK_M = 0.001

# Probe rows of one cube that are joined in one task.
ROWS_PER_TASK = 200_000

_CELL = ("_cell_x", "_cell_y", "_cell_z")

# Columns by which probe rows are dealt out: their cube and its bucket.
CELL_KEYS = [*_CELL, "_salt"]

# Tasks over which rows without a valid point are spread.
_UNPLACED = 4096


def _cells(p: Column, cell_m: float) -> list[Column]:
    return [F.floor(v / F.lit(cell_m)) for v in cartesian(p)]


def _cell_ranges(p: Column, cell_m: float, reach_m: float) -> list[Column]:
    return [
        F.sequence(F.floor((v - F.lit(reach_m)) / F.lit(cell_m)),
                   F.floor((v + F.lit(reach_m)) / F.lit(cell_m)))
        for v in cartesian(p)
    ]


def deal_by_cell(rows: DataFrame, point: str, hot: DataFrame, cell_m: float) -> DataFrame:
    """Deal probe rows out by cube and bucket, which become the columns ``CELL_KEYS``.

    Both follow from the row alone, so equal rows meet. ``radius_join`` takes
    such rows as they lie, and so does any distinct or grouping whose columns
    include ``CELL_KEYS``: one shuffle serves them all. Rows without a valid
    point have no cube and are spread by their hash.
    """
    own, placed = F.xxhash64(*[F.col(c) for c in rows.columns]), valid_point(point)
    for name, c in zip(_CELL, _cells(F.col(point), cell_m)):
        rows = rows.withColumn(name, F.when(placed, c))
    # Few cubes are dense: there is at most one for each ROWS_PER_TASK rows.
    salt = (F.when(F.col("_cell_x").isNull(), F.pmod(own, F.lit(_UNPLACED)))
            .when(F.col("_buckets").isNotNull(), F.pmod(own, F.col("_buckets"))).otherwise(0).cast("bigint"))
    return rows.join(F.broadcast(hot), list(_CELL), "left").withColumn("_salt", salt).drop(
        "_buckets").repartition(*CELL_KEYS)


def default_cell(meters: float) -> float:
    """Edge of the cubes for a radius."""
    return max(4.0 * meters, 1.0)


def radius_join(
    probe: DataFrame,
    build: DataFrame,
    probe_point: str,
    build_point: str,
    meters: float = 30.0,
    cell_m: float | None = None,
    distance_col: str | None = None,
    salt: int = 1,
    equal: list[tuple[str, str]] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    hot: DataFrame | None = None,
    how: str = "inner",
    keep_cells: bool = False,
) -> DataFrame:
    """Join of ``probe`` and ``build`` rows whose points are at most
    ``meters`` apart on the sphere.

    ``build`` is the side that is copied to neighbouring cubes; pass the
    smaller input. Column names of the two sides must not collide. When
    ``distance_col`` is given, the distance in metres is added under it.
    ``salt > 1`` spreads each probe cube over that many tasks, copying the
    build side as many times, for inputs where a few cubes are very dense.
    ``equal`` lists extra ``(probe column, build column)`` pairs that must be
    equal; they join the cube indices as equi-join keys, so a self-join on
    "same name within 30 m" never compares rows with different names.

    Probe rows are counted per cube (combined map-side), and every cube is
    spread over ``ceil(rows / rows_per_task)`` buckets, with the build rows of
    that cube copied to each bucket. ``hot`` passes a list made by
    ``hot_cells`` from a cheaper source (for example the probe rows before
    deduplication), so the probe side is not computed twice.

    Probe rows from ``deal_by_cell`` are joined where they lie (with the same
    ``hot`` and cube edge). With ``keep_cells`` the result keeps ``CELL_KEYS``,
    so that grouping by them and others needs no shuffle. ``how="left"`` also
    keeps probe rows without a partner.
    """
    if meters < 0:
        raise ValueError("meters must be non-negative")
    cell = float(cell_m) if cell_m else default_cell(meters)
    if cell < 2.0 * meters:
        raise ValueError("cell_m must be at least twice the radius")
    reach = meters + SLACK_M

    dealt = set(CELL_KEYS) <= set(probe.columns)
    left = probe if how == "left" else probe.where(valid_point(probe_point))
    if salt > 1:
        for name, c in zip(_CELL, _cells(F.col(probe_point), cell)):
            left = left.withColumn(name, c)

    right = build.where(valid_point(build_point))
    for name, rng in zip(_CELL, _cell_ranges(F.col(build_point), cell, reach)):
        right = right.withColumn("_b" + name, F.explode(rng))

    keys = CELL_KEYS
    if salt == 1:
        if hot is None:
            hot = hot_cells(probe, probe_point, meters, rows_per_task, cell)
        if not dealt:
            left = deal_by_cell(left, probe_point, hot, cell)
        bhot = hot.select(*[F.col(c).alias("_b" + c) for c in _CELL], "_buckets")
        right = right.join(F.broadcast(bhot), ["_b" + c for c in _CELL], "left").withColumn(
            "_b_salt", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                            F.coalesce(F.col("_buckets"), F.lit(1)).cast("bigint") - 1))
        ).drop("_buckets")
    else:
        # Deterministic salt from the probe row's point, so a retried task
        # sees the same split.
        left = left.withColumn("_salt", F.pmod(F.xxhash64(F.col(probe_point)), F.lit(salt)))
        right = right.withColumn("_b_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salt - 1).cast("bigint"))))

    cond = [F.col(k) == F.col("_b" + k) for k in keys]
    for pc, bc in equal or []:
        cond.append(F.col(pc) == F.col(bc))
    dist = distance_m(F.col(probe_point), F.col(build_point))
    if how == "left":
        cond.append(dist <= F.lit(meters))
    joined = left.join(right, cond, how).drop(*["_b" + k for k in keys])
    if distance_col:
        joined = joined.withColumn(distance_col, dist)
    if how != "left":
        joined = joined.where((F.col(distance_col) if distance_col else dist) <= F.lit(meters))
    return joined if keep_cells else joined.drop(*keys)


def hot_cells(df: DataFrame, point: str, meters: float = 30.0, rows_per_task: int = ROWS_PER_TASK,
              cell_m: float | None = None) -> DataFrame:
    """Every cube holding more than ``rows_per_task`` rows of ``df``, with the
    number of buckets to split it into."""
    counts = cell_counts(df, point, meters, cell_m)
    return counts.where(F.col("points") > F.lit(rows_per_task)).select(
        *_CELL, F.ceil(F.col("points") / F.lit(rows_per_task)).alias("_buckets"))


def cell_counts(df: DataFrame, point: str, meters: float = 30.0, cell_m: float | None = None) -> DataFrame:
    """Points per grid cube as the radius join sees them (probe side), with
    the cube's first point for orientation. Dense cubes are where a join on
    skewed data needs ``salt``."""
    cell = float(cell_m) if cell_m else default_cell(meters)
    rows = df.where(valid_point(point))
    for name, c in zip(_CELL, _cells(F.col(point), cell)):
        rows = rows.withColumn(name, c)
    return rows.groupBy(*_CELL).agg(
        F.count(F.lit(1)).alias("points"),
        F.min(F.struct(F.col(point)["lat"].alias("lat"), F.col(point)["lon"].alias("lon"))).alias("_p"),
    ).select(*_CELL, "points", F.col("_p.lon").alias("lon"), F.col("_p.lat").alias("lat"))
