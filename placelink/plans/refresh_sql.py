"""Expected-result SQL (DuckDB dialect) for the table-writing runs, at their
default run date 2025-01-20: what each run's output table holds."""

from __future__ import annotations

from placelink.plans.linkage_sql import (
    _DOC,
)
from placelink.plans.restaurants import (
    PLACE_COLUMNS,
)

LAND_SNAPSHOT_SQL = "select *, date '2025-01-20' as snapshot_date from place_export"

REFRESH_INSPECTIONS_SQL = "select * from inspection_export"

UPSERT_PLACES_SQL = """
select t.* from place_registry t
where t.meta_osm_id is null
   or t.meta_osm_id not in (select meta_osm_id from place_export where meta_osm_id is not null)
union all
select s.* from place_registry t join place_export s on s.meta_osm_id = t.meta_osm_id
union all
select s.* from place_export s
where s.meta_osm_id is null
   or s.meta_osm_id not in (select meta_osm_id from place_registry where meta_osm_id is not null)
"""

REFRESH_PLACES_SQL = UPSERT_PLACES_SQL


def _archive(log: str) -> str:
    return f"""with d as (select meta_osm_id, created_at, {_DOC} as response from {log}),
r as (select *, row_number() over (partition by meta_osm_id order by created_at desc, response desc) as rn
      from d where meta_osm_id is not null)
select meta_osm_id, created_at, response from r where rn = 1
"""


ARCHIVE_GOOGLE_RESPONSES_SQL = _archive("text_search_log")
ARCHIVE_LOCATION_SEARCH_SQL = _archive("location_search_log")
ARCHIVE_LOCATION_DETAILS_SQL = _archive("location_details_log")

_CELLS = "\n  union all ".join(
    f"select meta_osm_id, side, '{c}' as col, to_json({c}) as val from b"
    for c in PLACE_COLUMNS if c != "meta_osm_id"
)

PLACE_CHANGES_SQL = f"""with b as (
  select *, 0 as side from place_registry where meta_osm_id is not null
  union all select *, 1 from place_export where meta_osm_id is not null
),
counts as (
  select meta_osm_id, count(*) filter (where side = 0) as registry_rows,
    count(*) filter (where side = 1) as export_rows
  from b group by meta_osm_id
),
rows_ as (select * exclude (side), min(side) as lo, max(side) as hi from b group by all),
row_diff as (select meta_osm_id, count(*) filter (where lo = hi) as one_sided from rows_ group by meta_osm_id),
cells as ({_CELLS}),
vals as (select meta_osm_id, col, val, min(side) as lo, max(side) as hi from cells group by all),
col_diff as (select meta_osm_id, list(distinct col order by col) as changed from vals where lo = hi group by meta_osm_id)
select c.meta_osm_id, c.registry_rows, c.export_rows,
  case when c.registry_rows = 0 then 'new' when c.export_rows = 0 then 'gone'
       when r.one_sided = 0 then 'same' else 'changed' end as change,
  case when c.registry_rows = 0 or c.export_rows = 0 then null
       else coalesce(d.changed, []::varchar[]) end as changed_columns
from counts c join row_diff r using (meta_osm_id) left join col_diff d using (meta_osm_id)
"""


def _key_issues(table: str) -> str:
    return f"""select * from (
  select '{table}' as table_name, meta_osm_id,
    case when meta_osm_id is null then 'null'
         when not regexp_full_match(meta_osm_id, '[0-9]+') then 'malformed'
         when count(*) >= 2 then 'repeated' end as issue,
    count(*) as rows
  from {table} group by meta_osm_id
) where issue is not null"""


PLACE_KEY_ISSUES_SQL = _key_issues("place_registry") + "\nunion all\n" + _key_issues("place_export")
