"""Expected-result SQL (DuckDB dialect) for the linkage jobs.

Each constant states, the plain way, what the job of the same name returns
over tables registered as views under their own names. They are written
independently of the Spark plans (latitude-band join instead of grid cells,
join-back instead of one aggregate, plain window ranking) and serve as test
oracles.
"""

from __future__ import annotations

from placelink.functions.geo import (
    EARTH_RADIUS_M,
)
from placelink.functions.text import (
    LEGAL_FORMS,
    WHITE_SPACE,
    ascii_folding_map,
    legal_form_pattern,
)


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def trim_sql(col: str) -> str:
    return f"trim({col}, {_quote(WHITE_SPACE)})"


def clean_sql(col: str) -> str:
    src, dst = ascii_folding_map()
    folded = f"translate({col}, {_quote(src)}, {_quote(dst)})"
    ascii_only = f"regexp_replace({folded}, '[^a-zA-Z0-9]', '', 'g')"
    return f"regexp_replace(lower({ascii_only}), {_quote(legal_form_pattern(LEGAL_FORMS))}, '', 'g')"


def haversine_sql(p: str, q: str) -> str:
    return (
        f"(2 * {EARTH_RADIUS_M} * asin(sqrt(least(1.0, "
        f"pow(sin(radians({q}.lat - {p}.lat) / 2), 2) + "
        f"cos(radians({p}.lat)) * cos(radians({q}.lat)) * pow(sin(radians({q}.lon - {p}.lon) / 2), 2)))))"
    )


def _double_bits_hex_le(x: str) -> str:
    # IEEE-754 bits of a normal double (or zero) from arithmetic, as 16 hex
    # digits in little-endian byte order.
    a = f"abs({x})"
    e0 = f"floor(log2({a}))"
    e = f"(case when {a} / pow(2, {e0}) >= 2 then {e0} + 1 when {a} / pow(2, {e0}) < 1 then {e0} - 1 else {e0} end)"
    mant = f"cast(({a} / pow(2, {e}) - 1) * pow(2, 52) as hugeint)"
    sign = f"(case when {x} < 0 or (({x}) = 0 and 1 / ({x}) < 0) then cast(9223372036854775808 as hugeint) else 0 end)"
    bits = f"(case when {a} = 0 then {sign} else {sign} + cast({e} + 1023 as hugeint) * cast(4503599627370496 as hugeint) + {mant} end)"
    be = f"lpad(lower(hex({bits})), 16, '0')"
    return "(" + " || ".join(f"substr({be}, {15 - 2 * i}, 2)" for i in range(8)) + ")"


def wkb_sql(p: str) -> str:
    return f"(case when {p} is null then null else unhex('0101000000' || {_double_bits_hex_le(p + '.lon')} || {_double_bits_hex_le(p + '.lat')}) end)"


_INSPECTION_TEXT = [
    "app_libelle_etablissement", "siret", "adresse_2_ua", "code_postal", "libelle_commune",
    "app_libelle_activite_etablissement", "synthese_eval_sanit", "agrement", "filtre",
    "ods_type_activite", "reg_name", "reg_code", "dep_name", "dep_code", "com_name", "com_code",
]


def _stage_inspections_select() -> str:
    t = {c: f"{trim_sql(c)} as {c}" for c in _INSPECTION_TEXT}
    grade = trim_sql("app_code_synthese_eval_sanit")
    return f"""select {t['app_libelle_etablissement']}, {t['siret']}, {t['adresse_2_ua']}, {t['code_postal']},
  {t['libelle_commune']},
  date '1970-01-01' + cast(floor(epoch_us(date_inspection) / 86400000000) as integer) as date_inspection,
  {t['app_libelle_activite_etablissement']}, {t['synthese_eval_sanit']},
  case when {grade} is null then null
       when regexp_full_match({grade}, '[+-]?[0-9]+') then cast({grade} as bigint)
       else error('grade is not a whole number') end as app_code_synthese_eval_sanit,
  {t['agrement']}, geores, {t['filtre']}, {t['ods_type_activite']}, {t['reg_name']}, {t['reg_code']},
  {t['dep_name']}, {t['dep_code']}, {t['com_name']}, {t['com_code']}
from inspection_export"""


_PLACE_TRIMMED = [
    "name", "type", "operator", "brand", "cuisine", "vegetarian", "vegan", "opening_hours",
    "wheelchair", "delivery", "takeaway", "drive_through", "internet_access",
]
_PLACE_TRIMMED_2 = ["smoking", "wikidata", "siret", "phone", "website", "facebook"]


def _stage_places_select() -> str:
    first = ", ".join(f"{trim_sql(c)} as {c}" for c in _PLACE_TRIMMED)
    second = ", ".join(f"{trim_sql(c)} as {c}" for c in _PLACE_TRIMMED_2)
    return f"""select {first}, capacity,
  case when regexp_full_match(stars, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') then try_cast(stars as double) end as stars,
  {second}, meta_geo_point,
  case when regexp_full_match(meta_osm_id, '[+-]?[0-9]+') then try_cast(meta_osm_id as bigint) end as meta_osm_id
from place_registry"""


STAGE_INSPECTIONS_SQL = _stage_inspections_select()
STAGE_PLACES_SQL = _stage_places_select()

CLEAN_NAMES_SQL = f"""
with names as (
  select distinct 'inspection' as source, {trim_sql('app_libelle_etablissement')} as raw_name from inspection_export
  union
  select distinct 'place' as source, {trim_sql('name')} as raw_name from place_registry
)
select source, raw_name, {clean_sql('raw_name')} as clean_name from names where raw_name is not null
"""

PREPARE_INSPECTIONS_SQL = f"""
with stg as ({STAGE_INSPECTIONS_SQL}),
d as (select distinct * from stg where filtre = 'Restaurants')
select *, {clean_sql('app_libelle_etablissement')} as clean_name,
  adresse_2_ua || ' - ' || code_postal || ' ' || libelle_commune as full_address
from d
"""

PREPARE_PLACES_SQL = f"""
with stg as ({STAGE_PLACES_SQL})
select *, {clean_sql('name')} as clean_name from stg where type in ('restaurant', 'fast_food')
"""

# Latitude band of 30 m plus slack, in degrees, for the naive join.


_DOC = """case when ltrim(response) like '"%' then json_extract_string('{"v":' || response || '}', '$.v') else response end"""

_DISPLAY_NAME = '"displayName"\\s*:\\s*\\{[^{}]*?"text"\\s*:\\s*"((?:[^"\\\\]|\\\\.)*)"'

GOOGLE_RATINGS_BODY = f"""
g_doc as (select meta_osm_id, created_at, {_DOC} as doc from text_search_log),
google as (
  select meta_osm_id, created_at,
    try_cast(nullif(regexp_extract(doc, '"rating"\\s*:\\s*(-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?)', 1), '') as double) as google_rating,
    try_cast(nullif(regexp_extract(doc, '"userRatingCount"\\s*:\\s*(-?[0-9]+)([^0-9.eE]|$)', 1), '') as bigint) as google_nb_rating,
    case when regexp_matches(doc, {_quote(_DISPLAY_NAME)})
         then json_extract_string('{{"v":"' || regexp_extract(doc, {_quote(_DISPLAY_NAME)}, 1) || '"}}', '$.v') end
      as google_display_name
  from g_doc
)"""

TRIPADVISOR_RATINGS_BODY = f"""
t_doc as (select meta_osm_id, created_at, {_DOC} as doc from location_details_log),
tripadvisor as (
  select meta_osm_id, created_at,
    try_cast(nullif(regexp_extract(doc, '"rating"\\s*:\\s*"([0-9.]+)"', 1), '') as double) as tripadvisor_rating,
    case when regexp_full_match(nullif(regexp_extract(doc, '"num_reviews"\\s*:\\s*"([0-9.]+)"', 1), ''), '[0-9]+')
         then try_cast(regexp_extract(doc, '"num_reviews"\\s*:\\s*"([0-9.]+)"', 1) as bigint)
         else cast(trunc(try_cast(nullif(regexp_extract(doc, '"num_reviews"\\s*:\\s*"([0-9.]+)"', 1), '') as decimal(38, 6))) as bigint)
    end as tripadvisor_nb_rating
  from t_doc
)"""

EXTRACT_GOOGLE_RATINGS_SQL = f"with {GOOGLE_RATINGS_BODY}\nselect * from google"
EXTRACT_TRIPADVISOR_RATINGS_SQL = f"with {TRIPADVISOR_RATINGS_BODY}\nselect * from tripadvisor"

LATEST_GOOGLE_BODY = """
g_latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by meta_osm_id order by created_at desc nulls last,
      google_rating desc nulls last, google_nb_rating desc nulls last, google_display_name desc nulls last) as rn
    from google where meta_osm_id is not null) where rn = 1
)"""

LATEST_TRIPADVISOR_BODY = """
t_latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by meta_osm_id order by created_at desc nulls last,
      tripadvisor_rating desc nulls last, tripadvisor_nb_rating desc nulls last) as rn
    from tripadvisor where meta_osm_id is not null) where rn = 1
)"""

LATEST_GOOGLE_RATING_PER_PLACE_SQL = f"with {GOOGLE_RATINGS_BODY}, {LATEST_GOOGLE_BODY}\nselect * from g_latest"
LATEST_TRIPADVISOR_RATING_PER_PLACE_SQL = (
    f"with {TRIPADVISOR_RATINGS_BODY}, {LATEST_TRIPADVISOR_BODY}\nselect * from t_latest"
)

RATING_COMPARISON_SQL = f"""with {GOOGLE_RATINGS_BODY}, {LATEST_GOOGLE_BODY}, {TRIPADVISOR_RATINGS_BODY}, {LATEST_TRIPADVISOR_BODY}
select g.meta_osm_id, g.google_rating, t.tripadvisor_rating, g.google_rating - t.tripadvisor_rating as difference
from g_latest g join t_latest t using (meta_osm_id)
where g.google_rating is not null and t.tripadvisor_rating is not null
"""


POINT_CODECS_SQL = f"""with stg as ({STAGE_PLACES_SQL})
select meta_osm_id, meta_geo_point.lon as lon, meta_geo_point.lat as lat,
  'POINT(' || regexp_replace(cast(meta_geo_point.lon as varchar), '\\.0$', '') || ' '
    || regexp_replace(cast(meta_geo_point.lat as varchar), '\\.0$', '') || ')' as wkt,
  {wkb_sql('meta_geo_point')} as wkb, meta_geo_point.lon as lon_back, meta_geo_point.lat as lat_back
from stg where meta_geo_point is not null
"""
