"""Expected-result SQL (DuckDB dialect) for the enrichment-planning and log jobs,
at their default run date (month start 2025-01-01, as-of time
2025-01-20). Written the plain way: ``NOT IN`` and ``RANK()`` over the whole
mart, ``LAG`` over each id, a correlated latest search.
"""

from __future__ import annotations

from placelink.plans.linkage_sql import (
    GOOGLE_RATINGS_BODY,
    LATEST_GOOGLE_BODY,
    STAGE_PLACES_SQL,
    _DOC,
    clean_sql,
)

_MONTH_START = "timestamp '2025-01-01 00:00:00'"

_LOGS = f"""logs as (
  select 'text_search' as log, meta_osm_id, response, created_at from text_search_log
  union all select 'location_search', meta_osm_id, response, created_at from location_search_log
  union all select 'location_details', meta_osm_id, response, created_at from location_details_log
)"""

MONTH_FETCHED_IDS_SQL = f"""with {_LOGS}
select log, meta_osm_id, count(*) as calls, max(created_at) as last_created_at
from logs where created_at >= {_MONTH_START} group by log, meta_osm_id
"""

REMAINING_QUOTA_SQL = f"""
select 'google' as provider, 5000::bigint as quota, count(distinct meta_osm_id)::bigint as used,
  greatest(0, 5000 - count(distinct meta_osm_id))::bigint as remaining
from text_search_log where created_at >= {_MONTH_START}
union all
select 'tripadvisor', 2375::bigint, count(distinct meta_osm_id)::bigint,
  greatest(0, 2375 - count(distinct meta_osm_id))::bigint
from location_search_log where created_at >= {_MONTH_START}
"""


DETAILS_REQUESTS_SQL = f"""with d as (select meta_osm_id, created_at, {_DOC} as doc from location_search_log)
select meta_osm_id, created_at, json_extract_string(doc, '$.data[0].location_id') as location_id
from d where json_valid(doc) and json_extract_string(doc, '$.data[0].location_id') is not null
"""

MONTHLY_FETCH_USAGE_SQL = f"""with {_LOGS},
per_id as (
  select log, cast(date_trunc('month', created_at) as date) as month, meta_osm_id, count(*) as n
  from logs group by all
)
select log, month, sum(n)::bigint as calls, count(meta_osm_id)::bigint as distinct_ids,
  count(*) filter (where n >= 2)::bigint as refetched_ids
from per_id group by log, month
"""


GOOGLE_RATING_CHANGES_SQL = f"""with g_doc as (select meta_osm_id, created_at, response, {_DOC} as doc from text_search_log),
r as (
  select meta_osm_id, created_at, response,
    try_cast(nullif(regexp_extract(doc, '"rating"\\s*:\\s*(-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?)', 1), '') as double) as rating
  from g_doc
),
l as (
  select *, lag(rating) over w as previous_rating, row_number() over w as pos
  from r window w as (partition by meta_osm_id order by created_at, response)
)
select meta_osm_id, created_at, previous_rating, rating from l
where pos > 1 and previous_rating is distinct from rating
"""

DISPLAY_NAME_MISMATCH_SQL = f"""with {GOOGLE_RATINGS_BODY}, {LATEST_GOOGLE_BODY},
stg as ({STAGE_PLACES_SQL}),
p as (select distinct meta_osm_id, name as osm_name from stg where meta_osm_id is not null and name is not null),
j as (
  select p.meta_osm_id, p.osm_name, g.google_display_name,
    cast(levenshtein({clean_sql('p.osm_name')}, {clean_sql('g.google_display_name')}) as bigint) as name_distance
  from p join g_latest g on g.meta_osm_id = p.meta_osm_id
  where g.google_display_name is not null
)
select * from j where name_distance > 3
"""

MISFILED_DETAILS_SQL = f"""with s as (
  select meta_osm_id, created_at, {_DOC} as doc from location_search_log
),
s2 as (select meta_osm_id, created_at,
  case when json_valid(doc) then json_extract_string(doc, '$.data[0].location_id') end as loc from s),
d as (select meta_osm_id, created_at, {_DOC} as doc from location_details_log),
d2 as (select meta_osm_id, created_at,
  case when json_valid(doc) then json_extract_string(doc, '$.location_id') end as details_location_id from d),
m as (
  select d2.meta_osm_id, d2.created_at, d2.details_location_id,
    (select s2.loc from s2 where s2.meta_osm_id = d2.meta_osm_id and s2.created_at <= d2.created_at
      order by s2.created_at desc, s2.loc desc nulls last limit 1) as search_location_id,
    (select max(s2.created_at) from s2 where s2.meta_osm_id = d2.meta_osm_id and s2.created_at <= d2.created_at)
      as search_created_at
  from d2
)
select * from m
where search_created_at is null or search_location_id is null
   or search_location_id is distinct from details_location_id
"""

RATING_EXTRACTION_FAILURES_SQL = f"""with g as (select meta_osm_id, created_at, {_DOC} as doc from text_search_log),
t as (select meta_osm_id, created_at, {_DOC} as doc from location_details_log)
select 'text_search' as log, meta_osm_id, created_at,
  case when not coalesce(json_valid(doc) and json_array_length(json_extract(doc, '$.places')) > 0, false) then 'no_hits'
       when regexp_matches(doc, '"rating"\\s*:') then 'bad_format' else 'no_rating' end as reason
from g
where try_cast(nullif(regexp_extract(doc, '"rating"\\s*:\\s*(-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?)', 1), '') as double) is null
union all
select 'location_details', meta_osm_id, created_at,
  case when regexp_matches(doc, '"rating"\\s*:') then 'bad_format' else 'no_rating' end
from t
where try_cast(nullif(regexp_extract(doc, '"rating"\\s*:\\s*"([0-9.]+)"', 1), '') as double) is null
"""
