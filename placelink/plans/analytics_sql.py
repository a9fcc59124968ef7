"""Expected-result SQL (DuckDB dialect) for the data checks and linkage reports.

Written the plain way: correlated ``EXISTS`` for match status, window
ranking for nearest and latest rows, a recursive reachability query for
clusters.
"""

from __future__ import annotations

from placelink.plans.linkage_sql import (
    PREPARE_INSPECTIONS_SQL,
    PREPARE_PLACES_SQL,
    STAGE_INSPECTIONS_SQL,
    STAGE_PLACES_SQL,
    haversine_sql,
)


_INSPECTION_KEYS = """app_libelle_etablissement, siret, adresse_2_ua, code_postal, libelle_commune, date_inspection,
  app_libelle_activite_etablissement, synthese_eval_sanit, app_code_synthese_eval_sanit, agrement, geores, filtre,
  ods_type_activite, reg_name, reg_code, dep_name, dep_code, com_name, com_code"""


def _check(check: str, table: str, column: str | None, observed: str, failed: str, source: str) -> str:
    col = f"'{column}'" if column else "null::varchar"
    return (f"select '{check}' as \"check\", '{table}' as table_name, {col} as column_name, "
            f"({observed})::bigint as observed, ({failed})::bigint as failed_rows, ({failed}) = 0 as passed "
            f"from {source}")


_CHECKS = {
    "row_count_i": _check("row_count", "stg_inspections", None, "count(*)",
                          "case when count(*) < 40000 then 1 else 0 end", "si"),
    "length": _check("length", "stg_inspections", "code_postal", "count(code_postal)",
                     "count(*) filter (where length(code_postal) <> 5)", "si"),
    "grade": _check("between", "stg_inspections", "app_code_synthese_eval_sanit",
                    "count(app_code_synthese_eval_sanit)",
                    "count(*) filter (where app_code_synthese_eval_sanit < 1 or app_code_synthese_eval_sanit > 5)", "si"),
    "type_i": _check("type", "stg_inspections", "geores", "count(geores)", "0", "si"),
    "row_count_p": _check("row_count", "stg_places", None, "count(*)",
                          "case when count(*) < 100000 then 1 else 0 end", "sp"),
    "stars": _check("between", "stg_places", "stars", "count(stars)",
                    "count(*) filter (where stars < 0 or stars > 5)", "sp"),
    "type_p": _check("type", "stg_places", "meta_geo_point", "count(meta_geo_point)", "0", "sp"),
}

_STAGED = f"with si as ({STAGE_INSPECTIONS_SQL}), sp as ({STAGE_PLACES_SQL})\n"

RUN_QUALITY_CHECKS_SQL = _STAGED + "\nunion all\n".join(_CHECKS.values())
CHECK_INSPECTION_ROW_COUNT_SQL = _STAGED + _CHECKS["row_count_i"]
CHECK_PLACE_ROW_COUNT_SQL = _STAGED + _CHECKS["row_count_p"]
CHECK_POSTAL_CODE_LENGTH_SQL = _STAGED + _CHECKS["length"]
CHECK_GRADE_RANGE_SQL = _STAGED + _CHECKS["grade"]
CHECK_STARS_RANGE_SQL = _STAGED + _CHECKS["stars"]
CHECK_LOCATION_TYPES_SQL = _STAGED + _CHECKS["type_i"] + "\nunion all\n" + _CHECKS["type_p"]

_ISSUE_COLS = "app_libelle_etablissement, siret, code_postal, date_inspection, app_code_synthese_eval_sanit, com_code"

INSPECTION_QUALITY_ISSUES_SQL = f"""with si as ({STAGE_INSPECTIONS_SQL})
select {_ISSUE_COLS}, 'postal_code_length' as issue from si where code_postal is not null and length(code_postal) <> 5
union all select {_ISSUE_COLS}, 'grade_range' from si
  where app_code_synthese_eval_sanit < 1 or app_code_synthese_eval_sanit > 5
union all select {_ISSUE_COLS}, 'no_point' from si where geores is null
union all select {_ISSUE_COLS}, 'no_date' from si where date_inspection is null
union all select {_ISSUE_COLS}, 'no_name' from si where app_libelle_etablissement is null or app_libelle_etablissement = ''
"""


INSPECTION_GRADE_CHANGES_SQL = f"""with ac as ({PREPARE_INSPECTIONS_SQL}),
d as (select distinct siret, date_inspection, app_code_synthese_eval_sanit as grade from ac
      where siret is not null and date_inspection is not null),
l as (
  select siret, date_inspection, lag(grade) over w as previous_grade, grade, row_number() over w as pos
  from d window w as (partition by siret order by date_inspection nulls first, grade nulls first)
)
select siret, date_inspection, previous_grade, grade from l where pos > 1 and previous_grade is distinct from grade
"""


INSPECTION_RESULTS_BY_MONTH_SQL = f"""with ac as ({PREPARE_INSPECTIONS_SQL}),
c as (
  select dep_code, cast(date_trunc('month', date_inspection) as date) as month,
    app_code_synthese_eval_sanit as grade, count(*) as inspections
  from ac where date_inspection is not null group by all
)
select dep_code, month, grade, inspections,
  inspections / sum(inspections) over (partition by dep_code, month) as share
from c
"""
