"""Reports over the linkage: match rates, per-place histories, nearest
places, duplicates, SIRET conflicts, clusters and unmatched records.

Each report is a DataFrame function plus a job over a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelink.functions.text import WHITE_SPACE
from placelink.operators.components import connected_components
from placelink.operators.radius_join import CELL_KEYS, cell_counts, radius_join
from placelink.operators.selection import asc, desc, pick_one
from placelink.operators.sequence import previous_value
from placelink.plans import linkage as L
from placelink.plans import restaurants as R
from placelink.session import work_root

# --------------------------------------------------------- per inspection

# Match status of a prepared inspection: no place within the radius, a
# nearby place but no accepted pair, or at least one accepted pair.
NO_PLACE, REJECTED, ACCEPTED = 0, 1, 2


def inspection_match_status(staged: DataFrame, places: DataFrame, meters: float = R.MATCH_RADIUS_M) -> DataFrame:
    """Each prepared inspection of the staged table with its best match status.

    The inspections are dealt out once, by place. The distinct, the join with
    the places nearby and the grouping of the pairs by inspection (nulls group
    together) all run on the rows as they lie.
    """
    hot = R.restaurant_hot_cells(staged, meters)
    inspections = R.deal_inspections(staged, hot, meters)
    plc = places.select(
        F.col("name").alias("_p_name"), F.col("clean_name").alias("osm_clean_name"),
        F.col("siret").alias("osm_siret"), F.col("meta_geo_point").alias("_p_point"),
    )
    pairs = radius_join(inspections, plc, "geores", "_p_point", meters, hot=hot, how="left", keep_cells=True)
    rule = R.match_rule_on(
        osm_clean=F.col("osm_clean_name"), insp_clean=F.col("clean_name"),
        osm_siret=F.col("osm_siret"), insp_siret=F.col("siret"))
    status = F.when(F.col("_p_point").isNull(), NO_PLACE).when(rule, ACCEPTED).otherwise(REJECTED)
    return pairs.groupBy(*inspections.columns).agg(F.max(status).alias("status")).drop(*CELL_KEYS)


def match_rate_by_department(status: DataFrame) -> DataFrame:
    return status.groupBy("dep_code").agg(
        F.count(F.lit(1)).alias("inspections"),
        F.count_if(F.col("status") == ACCEPTED).cast("bigint").alias("matched"),
    ).withColumn("match_rate", F.col("matched") / F.col("inspections"))


def unmatched_inspections(status: DataFrame) -> DataFrame:
    reason = (F.when(F.col("geores").isNull(), F.lit("no_point"))
              .when(F.col("status") == NO_PLACE, F.lit("no_place_nearby"))
              .otherwise(F.lit("rule_failed")))
    return status.where(F.col("status") != ACCEPTED).select(
        "app_libelle_etablissement", "siret", "full_address", "date_inspection",
        "app_code_synthese_eval_sanit", "com_code", reason.alias("reason"))


def nearest_place_per_inspection(staged: DataFrame, places: DataFrame, meters: float = R.MATCH_RADIUS_M) -> DataFrame:
    """For each prepared inspection of the staged table with a place within ``meters``, the
    nearest one (ties: smallest id, then smallest name, nulls last)."""
    plc = places.select(F.col("name").alias("osm_name"), F.col("meta_geo_point").alias("_p_point"), "meta_osm_id")
    hot = R.restaurant_hot_cells(staged, meters)
    inspections = R.deal_inspections(staged, hot, meters)
    pairs = radius_join(inspections, plc, "geores", "_p_point", meters, distance_col="distance_m", hot=hot,
                        keep_cells=True)
    keys = [c for c in inspections.columns]
    best = pick_one(pairs.select(*keys, "distance_m", "meta_osm_id", "osm_name"), keys,
                    [asc("distance_m"), asc("meta_osm_id"), asc("osm_name")])
    return best.select(
        F.col("app_libelle_etablissement").alias("alimconfiance_name"),
        F.col("siret").alias("alimconfiance_siret"), "date_inspection",
        F.col("geores").alias("geo_alimconfiance"), "full_address", "meta_osm_id", "osm_name", "distance_m")


def inspection_grade_changes(inspections: DataFrame) -> DataFrame:
    """Per SIRET, distinct (date, grade) in order; rows whose grade differs
    from the previous one (null is a value). The scan runs per SIRET and
    month, so a SIRET with a very long history is not one task."""
    g = F.col("app_code_synthese_eval_sanit")
    pts = inspections.where(F.col("siret").isNotNull() & F.col("date_inspection").isNotNull()).select(
        "siret", "date_inspection", g.alias("grade")).distinct()
    rows = previous_value(pts, "siret", ["date_inspection", "grade"], "grade",
                          F.trunc("date_inspection", "MM"), out="previous_grade")
    changed = F.col("has_previous") & ~F.col("previous_grade").eqNullSafe(F.col("grade"))
    return rows.where(changed).select("siret", "date_inspection", "previous_grade", "grade")


# -------------------------------------------------------------- per place

def latest_grade_per_place(accepted: DataFrame) -> DataFrame:
    rows = accepted.where(F.col("meta_osm_id").isNotNull()).select(
        "meta_osm_id", "date_inspection", "app_code_synthese_eval_sanit")
    return pick_one(rows, ["meta_osm_id"], [desc("date_inspection"), asc("app_code_synthese_eval_sanit")],
                    [F.count(F.lit(1)).alias("accepted_rows")])


def inspection_history_per_place(accepted: DataFrame) -> DataFrame:
    entry = F.struct(F.col("date_inspection").alias("date_inspection"),
                     F.col("app_code_synthese_eval_sanit").alias("grade"))
    out = accepted.where(F.col("meta_osm_id").isNotNull()).groupBy("meta_osm_id").agg(
        F.sort_array(F.collect_set(entry)).alias("history"))
    return out.withColumn("inspections", F.size("history").cast("bigint"))


def unmatched_places(places: DataFrame, pairs: DataFrame) -> DataFrame:
    """Eligible places with an id that no accepted pair links, with the reason."""
    status = pairs.where(F.col("meta_osm_id").isNotNull()).groupBy("meta_osm_id").agg(
        F.max(R.match_rule().cast("int")).alias("_accepted"))
    rows = places.where(F.col("meta_osm_id").isNotNull()).join(status, "meta_osm_id", "left")
    reason = (F.when(F.col("meta_geo_point").isNull(), F.lit("no_point"))
              .when(F.col("_accepted").isNull(), F.lit("no_inspection_nearby"))
              .otherwise(F.lit("rule_failed")))
    return rows.where(F.coalesce(F.col("_accepted"), F.lit(0)) == 0).select(
        "meta_osm_id", "name", "type", "siret", reason.alias("reason"))


def brand_summary(places: DataFrame, accepted: DataFrame) -> DataFrame:
    linked = accepted.select("meta_osm_id").where(F.col("meta_osm_id").isNotNull()).distinct().withColumn(
        "_linked", F.lit(True))
    rows = places.where(F.col("brand").isNotNull() & (F.col("brand") != "")).select("brand", "meta_osm_id")
    rows = rows.join(linked, "meta_osm_id", "left")
    return rows.groupBy("brand").agg(
        F.count(F.lit(1)).alias("places"),
        F.count_distinct("meta_osm_id").alias("distinct_ids"),
        F.count_distinct(F.when(F.col("_linked"), F.col("meta_osm_id"))).alias("linked_ids"),
    )


def nearby_duplicate_places(places: DataFrame, meters: float = R.MATCH_RADIUS_M) -> DataFrame:
    """Distinct id pairs with equal non-empty clean names within ``meters``.

    The clean name is an equi-join key next to the grid cells, so only
    same-name rows are compared.
    """
    # Repeated rows of one id add nothing to "smallest distance per id pair",
    # so each (id, name, point) enters the self-join once.
    base = places.where(F.col("meta_osm_id").isNotNull() & F.col("meta_geo_point").isNotNull()
                        & (F.col("clean_name") != "")).select("meta_osm_id", "clean_name", "meta_geo_point").distinct()
    a = base.select(F.col("meta_osm_id").alias("id_a"), F.col("clean_name"), F.col("meta_geo_point").alias("_pa"))
    b = base.select(F.col("meta_osm_id").alias("id_b"), F.col("clean_name").alias("_b_name"),
                    F.col("meta_geo_point").alias("_pb"))
    pairs = radius_join(a, b, "_pa", "_pb", meters, distance_col="distance_m", equal=[("clean_name", "_b_name")])
    pairs = pairs.where(F.col("id_a") < F.col("id_b"))
    return pairs.groupBy("id_a", "id_b").agg(
        F.min(F.struct("distance_m", "clean_name")).alias("_m")).select(
        "id_a", "id_b", F.col("_m.clean_name").alias("clean_name"), F.col("_m.distance_m").alias("distance_m"))


def siret_conflicts(accepted: DataFrame) -> DataFrame:
    both = F.col("osm_siret").isNotNull() & F.col("alimconfiance_siret").isNotNull()
    return accepted.where(both & (F.col("osm_siret") != F.col("alimconfiance_siret"))).select(
        "meta_osm_id", "osm_name", "osm_siret", "alimconfiance_name", "alimconfiance_siret",
        "distance_name_label", "date_inspection")


def entity_clusters(accepted: DataFrame) -> DataFrame:
    """Connected components of places and SIRETs linked by accepted pairs;
    each node's cluster is the smallest place id of its component."""
    work_root(accepted.sparkSession)
    # Places, nodes and links all come from the distinct (id, SIRET) rows,
    # checkpointed once so the accepted pairs are computed once.
    rows = accepted.where(F.col("meta_osm_id").isNotNull()).select(
        F.col("meta_osm_id").alias("place"), F.nullif("alimconfiance_siret", F.lit("")).alias("siret")
    ).distinct().checkpoint()
    place, siret = F.concat(F.lit("p"), F.col("place")), F.concat(F.lit("s"), F.col("siret"))
    groups = connected_components(rows.select(place.alias("a"), siret.alias("b")), "a", "b")
    places = rows.select("place", place.alias("node")).distinct().join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = places.groupBy("component").agg(F.min("place").alias("cluster_id"))
    nodes = places.select("node", "component").unionByName(groups.where(F.col("node").startswith("s")))
    return nodes.join(names, "component").select(
        F.when(F.col("node").startswith("p"), "place").otherwise("siret").alias("node_kind"),
        F.expr("substring(node, 2)").alias("node_id"), "cluster_id")


def siret_place_crosswalk(accepted: DataFrame) -> DataFrame:
    """One-to-one links between place ids and inspected SIRETs.

    Pairs are ranked: tagged with the same SIRET first, then by name distance,
    id and SIRET. A pair becomes a link if neither its id nor its SIRET is in
    a better link. Each round links every pair that ranks first for both its
    id and its SIRET among the pairs still open, which gives the same links
    as going through all pairs one by one. The best open pair is always
    linked, so the rounds end.
    """
    work_root(accepted.sparkSession)
    siret = F.col("alimconfiance_siret")
    pairs = accepted.where(F.col("meta_osm_id").isNotNull() & (siret != "")).groupBy(
        "meta_osm_id", siret.alias("siret")).agg(
        F.bool_or(F.coalesce(F.col("osm_siret") == siret, F.lit(False))).alias("same_siret"),
        F.min("distance_name_label").cast("bigint").alias("name_distance"))
    rank = F.struct((~F.col("same_siret")).alias("other_siret"), F.col("name_distance").isNull().alias("no_name"),
                    "name_distance", "meta_osm_id", "siret")
    open_pairs = pairs.select(rank.alias("rank")).checkpoint()
    links = open_pairs.limit(0)
    while not open_pairs.isEmpty():
        best = lambda key: open_pairs.groupBy(f"rank.{key}").agg(F.min("rank").alias("rank")).select("rank.*")
        by_siret = best("siret").select("meta_osm_id", "siret")
        linked = best("meta_osm_id").join(by_siret, ["meta_osm_id", "siret"], "left_semi").select(
            F.struct("other_siret", "no_name", "name_distance", "meta_osm_id", "siret").alias("rank")).checkpoint()
        links = links.unionByName(linked)
        for key in ("meta_osm_id", "siret"):
            taken = linked.select(F.col(f"rank.{key}").alias("_taken"))
            open_pairs = open_pairs.join(taken, F.col(f"rank.{key}") == F.col("_taken"), "left_anti")
        open_pairs = open_pairs.checkpoint()
    return links.select("rank.meta_osm_id", "rank.siret", (~F.col("rank.other_siret")).alias("same_siret"),
                        "rank.name_distance")


def match_rule_quality(pairs: DataFrame, most_edits: int = 10) -> DataFrame:
    """Precision and recall of accepting candidate pairs by name distance alone,
    for each limit from 0 to ``most_edits``.

    A pair of place id and inspected SIRET is judged where both sides carry a
    SIRET (white space ignored); it is right if the SIRETs are equal.
    """
    bare = lambda c: F.translate(c, WHITE_SPACE, "")
    rows = pairs.select("meta_osm_id", "distance_name_label", bare("osm_siret").alias("tagged"),
                        bare("alimconfiance_siret").alias("siret"))
    judged = rows.where("meta_osm_id is not null and distance_name_label is not null and tagged != '' and siret != ''")
    judged = judged.groupBy("meta_osm_id", "siret").agg(
        F.min("distance_name_label").alias("distance"), F.bool_or(F.col("tagged") == F.col("siret")).alias("right"))
    within = lambda n: F.col("distance") <= n
    # A global aggregation has one row also without any pair.
    limits = judged.agg(F.array(*[F.struct(
        F.lit(n).cast("bigint").alias("max_edits"), F.count_if(within(n)).alias("linked"),
        F.count_if(within(n) & F.col("right")).alias("correct"),
        F.count_if(~within(n) & F.col("right")).alias("missed")) for n in range(most_edits + 1)]).alias("limits"))
    ratio = lambda part, whole: F.try_divide(F.col(part).cast("double"), whole.cast("double"))
    return limits.select(F.inline("limits")).select(
        "*", ratio("correct", F.col("linked")).alias("precision"),
        ratio("correct", F.col("correct") + F.col("missed")).alias("recall"))


# ------------------------------------------------------- mart summaries

def grade_distribution_by_department(mart_latest: DataFrame) -> DataFrame:
    return mart_latest.groupBy("dep_name", "app_code_synthese_eval_sanit").agg(
        F.count(F.lit(1)).alias("entities"))


def approx_rating_quantiles_by_department(mart_latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles (rank error at most n/accuracy)."""
    q = F.percentile_approx("google_rating", [0.25, 0.5, 0.75], accuracy)
    out = mart_latest.where(F.col("google_rating").isNotNull()).groupBy("dep_name").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("dep_name", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"))


def approx_establishments_per_commune(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    return staged.groupBy("com_code").agg(
        F.count(F.lit(1)).alias("inspections"),
        F.approx_count_distinct("siret", rsd).cast("double").alias("approx_sirets"))


# ------------------------------------------------------------------ jobs

def _pairs(spark: SparkSession, root: str, with_wkb: bool = False) -> DataFrame:
    return R.pairs_from_raw(L.raw_inspections(spark, root), L.raw_places(spark, root), with_wkb=with_wkb)


def _status(spark: SparkSession, root: str) -> DataFrame:
    return inspection_match_status(L.staged_inspections(spark, root), L.prepared_places(spark, root))


def match_rate_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return match_rate_by_department(_status(spark, root))


def unmatched_inspections_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_inspections(_status(spark, root))


def nearest_place_per_inspection_job(spark: SparkSession, root: str) -> DataFrame:
    return nearest_place_per_inspection(L.staged_inspections(spark, root), L.prepared_places(spark, root))


def inspection_grade_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return inspection_grade_changes(L.prepared_inspections(spark, root))


def latest_grade_per_place_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_grade_per_place(R.accepted_pairs(_pairs(spark, root)))


def inspection_history_per_place_job(spark: SparkSession, root: str) -> DataFrame:
    return inspection_history_per_place(R.accepted_pairs(_pairs(spark, root)))


def unmatched_places_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_places(L.prepared_places(spark, root), _pairs(spark, root))


def brand_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return brand_summary(L.prepared_places(spark, root), R.accepted_pairs(_pairs(spark, root)))


def nearby_duplicate_places_job(spark: SparkSession, root: str) -> DataFrame:
    return nearby_duplicate_places(L.prepared_places(spark, root))


def siret_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return siret_conflicts(R.accepted_pairs(_pairs(spark, root)))


def entity_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return entity_clusters(R.accepted_pairs(_pairs(spark, root)))


def siret_place_crosswalk_job(spark: SparkSession, root: str) -> DataFrame:
    return siret_place_crosswalk(R.accepted_pairs(_pairs(spark, root)))


def match_rule_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return match_rule_quality(_pairs(spark, root))


def grade_distribution_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return grade_distribution_by_department(L.restaurant_mart_latest_ratings(spark, root))


def approx_rating_quantiles_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_rating_quantiles_by_department(L.restaurant_mart_latest_ratings(spark, root))


def approx_establishments_per_commune_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_establishments_per_commune(L.staged_inspections(spark, root))



# ------------------------------------------------------------ added reports

def dense_cells(inspections: DataFrame, places: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` densest radius-join cubes of each side (a top-k report)."""
    parts = []
    for side, df, point in (("inspection", inspections, "geores"), ("place", places, "meta_geo_point")):
        counts = cell_counts(df, point).select(F.lit(side).alias("side"), "*")
        parts.append(counts.orderBy(F.col("points").desc(), "_cell_x", "_cell_y", "_cell_z").limit(top))
    out = parts[0].unionByName(parts[1])
    return out.select("side", F.col("_cell_x").alias("cell_x"), F.col("_cell_y").alias("cell_y"),
                      F.col("_cell_z").alias("cell_z"), "points", "lon", "lat")


def inspection_results_by_month(inspections: DataFrame) -> DataFrame:
    """Per department and month: restaurant inspections per grade and the
    grade's share of the month's inspections."""
    rows = inspections.where(F.col("date_inspection").isNotNull()).select(
        "dep_code", F.trunc("date_inspection", "MM").alias("month"),
        F.col("app_code_synthese_eval_sanit").alias("grade"))
    counts = rows.groupBy("dep_code", "month", "grade").agg(F.count(F.lit(1)).alias("inspections"))
    # A window over the aggregated rows (a few per department and month)
    # groups null departments together, as the counts do.
    total = F.sum("inspections").over(Window.partitionBy("dep_code", "month"))
    return counts.select("dep_code", "month", "grade", "inspections", (F.col("inspections") / total).alias("share"))


def dense_cells_job(spark: SparkSession, root: str) -> DataFrame:
    return dense_cells(L.prepared_inspections(spark, root), L.prepared_places(spark, root))


def inspection_results_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return inspection_results_by_month(L.prepared_inspections(spark, root))
