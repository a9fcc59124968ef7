"""Restaurant linkage: hygiene inspections joined to map places and ratings.

The inspection register and the map share no reliable key, so records are
linked by location: every inspection and place within 30 m form a candidate
pair, a pair is accepted on equal clean names, equal SIRETs or a small edit
distance, and each (inspection name, place point, place name) entity keeps
its latest accepted inspection, its full inspection history and every
rating fetched for the place.

All functions are ``DataFrame -> DataFrame`` and compose into one lazy plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.functions import payloads as P
from placelink.functions.dates import utc_date
from placelink.functions.geo import point_to_wkb
from placelink.functions.text import (
    clean_name,
    full_address,
    lenient_double,
    lenient_long,
    name_distance,
    strict_long,
    trim_text,
)
from placelink.operators.radius_join import CELL_KEYS, deal_by_cell, default_cell, hot_cells, radius_join
from placelink.operators.selection import asc, desc, pick_one

# Columns of the raw inspection export, in order.
INSPECTION_COLUMNS = [
    "app_libelle_etablissement", "siret", "adresse_2_ua", "code_postal", "libelle_commune",
    "date_inspection", "app_libelle_activite_etablissement", "synthese_eval_sanit",
    "app_code_synthese_eval_sanit", "agrement", "geores", "filtre", "ods_type_activite",
    "reg_name", "reg_code", "dep_name", "dep_code", "com_name", "com_code",
]

# Columns of the raw place table and export, in order.
PLACE_COLUMNS = [
    "meta_osm_id", "name", "type", "operator", "brand", "cuisine", "vegetarian", "vegan",
    "opening_hours", "wheelchair", "delivery", "takeaway", "drive_through", "internet_access",
    "capacity", "stars", "smoking", "wikidata", "brand_wikidata", "siret", "phone", "website",
    "facebook", "meta_name_com", "meta_code_com", "meta_name_dep", "meta_code_dep",
    "meta_name_reg", "meta_code_reg", "meta_geo_point", "meta_osm_url", "meta_first_update",
    "meta_last_update", "meta_versions_number", "meta_users_number",
]

# Staged place columns, in order.
STAGED_PLACE_COLUMNS = [
    "name", "type", "operator", "brand", "cuisine", "vegetarian", "vegan", "opening_hours",
    "wheelchair", "delivery", "takeaway", "drive_through", "internet_access", "capacity",
    "stars", "smoking", "wikidata", "siret", "phone", "website", "facebook", "meta_geo_point",
    "meta_osm_id",
]

# Columns of a candidate pair, in order.
PAIR_COLUMNS = [
    "osm_name", "osm_clean_name", "osm_siret", "geo_osm", "geopandas_osm",
    "alimconfiance_name", "alimconfiance_clean_name", "alimconfiance_siret",
    "geo_alimconfiance", "geopandas_alimconfiance", "distance_name_label", "type", "stars",
    "synthese_eval_sanit", "app_code_synthese_eval_sanit", "meta_osm_id", "adresse_2_ua",
    "code_postal", "libelle_commune", "date_inspection", "reg_name", "dep_name", "com_name",
    "full_address",
]

# Rating columns added by the mart, in order.
RATING_COLUMNS = [
    "google_rating", "google_nb_rating", "google_display_name",
    "tripadvisor_rating", "tripadvisor_nb_rating",
]

MART_COLUMNS = PAIR_COLUMNS + ["nb_inspections", "inspections_dict"] + RATING_COLUMNS

# An entity: raw inspection name, place point, raw place name.
ENTITY_KEYS = ["alimconfiance_name", "geo_osm", "osm_name"]

# Category values kept for linkage.
RESTAURANT_FILTER = ("Restaurants",)
PLACE_TYPES = ("restaurant", "fast_food")

MATCH_RADIUS_M = 30.0
MAX_NAME_EDITS = 3


# ---------------------------------------------------------------- staging

def stage_inspections(raw: DataFrame) -> DataFrame:
    """Trim the 16 text columns, take the UTC date of the inspection instant,
    read the grade strictly as a whole number (anything else fails the job)
    and pass the point through."""
    cols = []
    for c in INSPECTION_COLUMNS:
        if c == "date_inspection":
            cols.append(utc_date(c).alias(c))
        elif c == "app_code_synthese_eval_sanit":
            cols.append(strict_long(trim_text(c), "grade").alias(c))
        elif c == "geores":
            cols.append(F.col(c))
        else:
            cols.append(trim_text(c).alias(c))
    return raw.select(*cols)


def stage_places(raw: DataFrame) -> DataFrame:
    """Keep 23 columns, trim text, read stars and id leniently (bad text is
    null), keep ``capacity`` and the point as they are."""
    cols = []
    for c in STAGED_PLACE_COLUMNS:
        if c in ("capacity", "meta_geo_point"):
            cols.append(F.col(c))
        elif c == "stars":
            cols.append(lenient_double(c).alias(c))
        elif c == "meta_osm_id":
            cols.append(lenient_long(c).alias(c))
        else:
            cols.append(trim_text(c).alias(c))
    return raw.select(*cols)


# ------------------------------------------------------------ preparation

def prepare_inspections(staged: DataFrame) -> DataFrame:
    """Distinct restaurant inspections with a clean name and a full address.

    ``filtre`` must equal ``Restaurants`` exactly (after trimming). Rows equal
    in all 19 staged columns count once; the clean name is computed after
    the distinct, once per remaining row.
    """
    rows = staged.where(F.col("filtre").isin(*RESTAURANT_FILTER)).distinct()
    return rows.select(
        *INSPECTION_COLUMNS,
        clean_name("app_libelle_etablissement").alias("clean_name"),
        full_address("adresse_2_ua", "code_postal", "libelle_commune").alias("full_address"),
        *_cell_keys(staged),
    )


def _cell_keys(df: DataFrame) -> list[str]:
    return [c for c in CELL_KEYS if c in df.columns]


def deal_inspections(staged: DataFrame, hot: DataFrame, meters: float = MATCH_RADIUS_M) -> DataFrame:
    """Prepared inspections dealt out for the radius join, with ``CELL_KEYS``.

    The rows are dealt out before the distinct, so it and the join share one
    shuffle. ``hot`` lists the dense cubes (``restaurant_hot_cells``).
    """
    rows = staged.where(F.col("filtre").isin(*RESTAURANT_FILTER)).select(*INSPECTION_COLUMNS)
    return prepare_inspections(deal_by_cell(rows, "geores", hot, default_cell(meters)))


def prepare_places(staged: DataFrame) -> DataFrame:
    """Places typed ``restaurant`` or ``fast_food`` with a clean name; no
    deduplication."""
    return staged.where(F.col("type").isin(*PLACE_TYPES)).select(
        *STAGED_PLACE_COLUMNS, clean_name("name").alias("clean_name")
    )


# ---------------------------------------------------------------- linkage

def candidate_pairs(
    inspections: DataFrame,
    places: DataFrame,
    meters: float = MATCH_RADIUS_M,
    with_wkb: bool = True,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Every prepared inspection and prepared place within ``meters``.

    Many-to-many; repeated place rows give repeated pairs. Places are the
    side copied to neighbouring grid cells (the smaller input). With
    ``with_wkb=False`` the two WKB columns are left out, for plans that
    compute them after aggregating. ``hot`` is an optional list of dense
    cubes to split (``hot_cells`` over the inspection points).
    """
    insp = inspections.select(
        F.col("app_libelle_etablissement").alias("alimconfiance_name"),
        F.col("clean_name").alias("alimconfiance_clean_name"),
        F.col("siret").alias("alimconfiance_siret"),
        F.col("geores").alias("geo_alimconfiance"),
        "synthese_eval_sanit", "app_code_synthese_eval_sanit", "adresse_2_ua", "code_postal",
        "libelle_commune", "date_inspection", "reg_name", "dep_name", "com_name", "full_address",
        *_cell_keys(inspections),
    )
    plc = places.select(
        F.col("name").alias("osm_name"),
        F.col("clean_name").alias("osm_clean_name"),
        F.col("siret").alias("osm_siret"),
        F.col("meta_geo_point").alias("geo_osm"),
        "type", "stars", "meta_osm_id",
    )
    pairs = radius_join(insp, plc, "geo_alimconfiance", "geo_osm", meters, hot=hot)
    pairs = pairs.withColumn(
        "distance_name_label", name_distance("osm_clean_name", "alimconfiance_clean_name")
    )
    if with_wkb:
        return add_wkb(pairs).select(*PAIR_COLUMNS)
    return pairs.select(*[c for c in PAIR_COLUMNS if not c.startswith("geopandas_")])


def add_wkb(df: DataFrame) -> DataFrame:
    return df.withColumn("geopandas_osm", point_to_wkb("geo_osm")).withColumn(
        "geopandas_alimconfiance", point_to_wkb("geo_alimconfiance")
    )


def match_rule(max_edits: int = MAX_NAME_EDITS) -> Column:
    """Accept a pair on equal clean names, equal SIRETs, a null inspection
    clean name or an edit distance of at most ``max_edits``. A comparison
    with null is not true."""
    return match_rule_on(F.col("osm_clean_name"), F.col("alimconfiance_clean_name"),
                         F.col("osm_siret"), F.col("alimconfiance_siret"),
                         F.col("distance_name_label"), max_edits)


def match_rule_on(osm_clean: Column, insp_clean: Column, osm_siret: Column, insp_siret: Column,
                  distance: Column | None = None, max_edits: int = MAX_NAME_EDITS) -> Column:
    """``match_rule`` on explicit columns; the edit distance is computed from
    the clean names when not given."""
    if distance is None:
        distance = name_distance(osm_clean, insp_clean)
    rule = (
        (osm_clean == insp_clean)
        | (osm_siret == insp_siret)
        | insp_clean.isNull()
        | (distance <= F.lit(max_edits))
    )
    return F.coalesce(rule, F.lit(False))


def accepted_pairs(pairs: DataFrame, max_edits: int = MAX_NAME_EDITS) -> DataFrame:
    return pairs.where(match_rule(max_edits))


def _entity_rows(pairs: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for k in ENTITY_KEYS:
        cond = cond & F.col(k).isNotNull()
    return pairs.where(cond)


def history_entry() -> Column:
    return F.struct(
        F.col("date_inspection").alias("date_inspection"),
        F.col("app_code_synthese_eval_sanit").alias("app_code_synthese_eval_sanit"),
    )


def history_json(entries: Column) -> Column:
    """Sort history entries by date then grade (nulls first) and write each
    as compact JSON with nulls kept."""
    return F.transform(
        F.sort_array(entries),
        lambda e: F.to_json(e, {"ignoreNullFields": "false"}),
    )


def entity_inspection_stats(pairs: DataFrame) -> DataFrame:
    """Inspection count and dated grade history of each entity, over all of
    its candidate pairs, accepted or not."""
    return _entity_rows(pairs).groupBy(*ENTITY_KEYS).agg(
        F.count(F.lit(1)).alias("nb_inspections"),
        history_json(F.collect_list(history_entry())).alias("inspections_dict"),
    )


def _latest_order(columns: list[str]) -> list:
    rest = [c for c in columns if c not in ("date_inspection", "meta_osm_id", "app_code_synthese_eval_sanit")]
    return [desc("date_inspection"), asc("meta_osm_id"), asc("app_code_synthese_eval_sanit")] + [
        asc(c) for c in rest
    ]


def latest_accepted_inspection(pairs: DataFrame, max_edits: int = MAX_NAME_EDITS) -> DataFrame:
    """Each entity's newest accepted inspection and its number of accepted rows."""
    acc = _entity_rows(accepted_pairs(pairs, max_edits)).select(
        *ENTITY_KEYS, "meta_osm_id", "date_inspection", "app_code_synthese_eval_sanit", "alimconfiance_siret"
    )
    order = [desc("date_inspection"), asc("meta_osm_id"), asc("app_code_synthese_eval_sanit"),
             asc("alimconfiance_siret")]
    return pick_one(acc, ENTITY_KEYS, order, [F.count(F.lit(1)).alias("nb_accepted")])


def linked_entities(pairs: DataFrame, max_edits: int = MAX_NAME_EDITS) -> DataFrame:
    """One row per entity with an accepted pair: the latest accepted pair,
    ``nb_inspections`` and ``inspections_dict`` over all its pairs.

    A single aggregation does it all: count and history over every row, the
    latest pick over accepted rows only. Spark combines map-side, shuffles
    once on the entity and evaluates the radius join once. WKB columns are
    computed on the picked rows only.
    """
    base = _entity_rows(pairs)
    if "geopandas_osm" in base.columns:
        base = base.drop("geopandas_osm", "geopandas_alimconfiance")
    value_cols = [c for c in base.columns if c not in ENTITY_KEYS]
    picked = pick_one(
        base,
        ENTITY_KEYS,
        _latest_order(value_cols),
        extra_aggs=[
            F.count(F.lit(1)).alias("nb_inspections"),
            F.collect_list(history_entry()).alias("_history"),
        ],
        where=match_rule(max_edits),
    )
    picked = picked.withColumn("inspections_dict", history_json(F.col("_history")))
    return add_wkb(picked).select(*PAIR_COLUMNS, "nb_inspections", "inspections_dict")


# ---------------------------------------------------------------- ratings

def extract_google_ratings(log: DataFrame) -> DataFrame:
    """Rating, review count and display name of every map-search response."""
    doc = P.document("response")
    return log.select("meta_osm_id", "created_at", doc.alias("_doc")).select(
        "meta_osm_id", "created_at",
        P.google_rating(F.col("_doc")).alias("google_rating"),
        P.google_rating_count(F.col("_doc")).alias("google_nb_rating"),
        P.google_display_name(F.col("_doc")).alias("google_display_name"),
    )


def extract_tripadvisor_ratings(log: DataFrame) -> DataFrame:
    """Rating and review count of every review-site details response."""
    doc = P.document("response")
    return log.select("meta_osm_id", "created_at", doc.alias("_doc")).select(
        "meta_osm_id", "created_at",
        P.tripadvisor_rating(F.col("_doc")).alias("tripadvisor_rating"),
        P.tripadvisor_review_count(F.col("_doc")).alias("tripadvisor_nb_rating"),
    )


GOOGLE_RATING_FIELDS = ["created_at", "google_rating", "google_nb_rating", "google_display_name"]


def latest_google_key() -> Column:
    """Ordering struct whose ``max`` is an id's latest map rating: latest
    call, then larger rating, count and display name, nulls last (a not-null
    flag precedes each value)."""
    parts = []
    for i, c in enumerate(GOOGLE_RATING_FIELDS):
        parts += [F.col(c).isNotNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    return F.struct(*parts)


def latest_google_rating(ratings: DataFrame) -> DataFrame:
    """Each id's most recent extracted map rating (see ``latest_google_key``)."""
    best = ratings.where(F.col("meta_osm_id").isNotNull()).groupBy("meta_osm_id").agg(
        F.max(latest_google_key()).alias("_m"))
    return best.select("meta_osm_id", *[F.col(f"_m._v{i}").alias(c) for i, c in enumerate(GOOGLE_RATING_FIELDS)])


def latest_tripadvisor_rating(ratings: DataFrame) -> DataFrame:
    """Each id's most recent extracted review-site rating; ties go to the
    larger rating, then count (nulls last)."""
    order = [desc("created_at"), desc("tripadvisor_rating"), desc("tripadvisor_nb_rating")]
    keyed = ratings.where(F.col("meta_osm_id").isNotNull())
    return pick_one(keyed, ["meta_osm_id"], order).select(*ratings.columns)


# Rating rows of one place that are joined in one task.
RATINGS_PER_TASK = 20_000


def attach_ratings(entities: DataFrame, google: DataFrame, tripadvisor: DataFrame) -> DataFrame:
    """Left-join every rating row of each provider on ``meta_osm_id``: g and
    t matching rows give max(g,1) * max(t,1) rows; a null id matches none."""
    g = google.select("meta_osm_id", "created_at", "google_rating", "google_nb_rating", "google_display_name")
    t = tripadvisor.select("meta_osm_id", "created_at", "tripadvisor_rating", "tripadvisor_nb_rating")
    return _join_ratings(_join_ratings(entities, g), t).select(*MART_COLUMNS)


def _join_ratings(entities: DataFrame, ratings: DataFrame, per_task: int = RATINGS_PER_TASK) -> DataFrame:
    """Left join on ``meta_osm_id`` that spreads the rating rows of frequent ids.

    Ids with more than ``per_task`` rows get one bucket for each ``per_task`` of
    them, and only entities with such an id are copied to every bucket. Copies
    that meet no rating are dropped. Entities without an id are spread by their
    own hash, so they do not meet in one task either.
    """
    frequent = ratings.groupBy("meta_osm_id").agg(F.count(F.lit(1)).alias("_rows")).where(
        F.col("_rows") > per_task).select("meta_osm_id", F.ceil(F.col("_rows") / per_task).alias("_buckets"))
    buckets = F.coalesce("_buckets", F.lit(1).cast("bigint"))
    own = F.array(F.when(F.col("meta_osm_id").isNull(), F.xxhash64("alimconfiance_name", "osm_name")).otherwise(0))
    frequent = F.broadcast(frequent)  # at most one id for each per_task ratings
    left = entities.join(frequent, "meta_osm_id", "left").withColumn("_bucket", F.explode(
        F.when(F.col("_buckets").isNotNull(), F.sequence(F.lit(0).cast("bigint"), buckets - 1)).otherwise(own)))
    right = ratings.join(frequent, "meta_osm_id", "left").withColumn(
        "_bucket", F.pmod(F.xxhash64(*ratings.columns), buckets)).withColumn("_found", F.lit(True)).drop(
        "created_at", "_buckets")
    joined = left.join(right, ["meta_osm_id", "_bucket"], "left")
    return joined.where("_buckets is null or _found").drop("_buckets", "_found", "_bucket")


def link_restaurants(
    pairs: DataFrame,
    google_ratings: DataFrame,
    tripadvisor_ratings: DataFrame,
    latest_only: bool = False,
    max_edits: int = MAX_NAME_EDITS,
) -> DataFrame:
    """The linked restaurant table (31 columns).

    With ``latest_only`` each provider keeps only its latest rating per id,
    so there is exactly one row per entity.
    """
    entities = linked_entities(pairs, max_edits)
    if latest_only:
        google_ratings = latest_google_rating(google_ratings)
        tripadvisor_ratings = latest_tripadvisor_rating(tripadvisor_ratings)
    return attach_ratings(entities, google_ratings, tripadvisor_ratings)


# ------------------------------------------------------------- end to end

def restaurant_hot_cells(staged_inspections: DataFrame, meters: float = MATCH_RADIUS_M) -> DataFrame:
    """Dense cubes of restaurant inspections, counted before deduplication
    (an over-count only makes a split more likely, never changes results);
    this reads just the point and category columns."""
    rows = staged_inspections.where(F.col("filtre").isin(*RESTAURANT_FILTER)).select("geores")
    return hot_cells(rows, "geores", meters)


def pairs_from_raw(raw_inspections: DataFrame, raw_places: DataFrame,
                   meters: float = MATCH_RADIUS_M, with_wkb: bool = True) -> DataFrame:
    staged = stage_inspections(raw_inspections)
    hot = restaurant_hot_cells(staged, meters)
    return candidate_pairs(deal_inspections(staged, hot, meters), prepare_places(stage_places(raw_places)), meters,
                           with_wkb=with_wkb, hot=hot)


def restaurant_mart(raw_inspections: DataFrame, raw_places: DataFrame,
                    text_search_log: DataFrame, details_log: DataFrame,
                    latest_only: bool = False) -> DataFrame:
    """Raw tables to the linked restaurant table in one lazy plan."""
    pairs = pairs_from_raw(raw_inspections, raw_places, with_wkb=False)
    return link_restaurants(
        pairs,
        extract_google_ratings(text_search_log),
        extract_tripadvisor_ratings(details_log),
        latest_only=latest_only,
    )
