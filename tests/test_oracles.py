"""Each job against its expected-result SQL over the shared test tables."""

import math

import pytest

import oracle
from conftest import data_dir
from placelink.plans import analytics as A
from placelink.plans import analytics_sql as AS
from placelink.plans import linkage as L
from placelink.plans import linkage_sql as LS
from placelink.plans import lookups as K
from placelink.plans import lookups_sql as KS
from placelink.plans import refresh as RF
from placelink.plans import refresh_sql as RS
from placelink.plans import streams as ST
from placelink.sources.upsert import DuplicateSourceKeys

CASES = {
    "stage_inspections": (RF.stage_inspections_job, LS.STAGE_INSPECTIONS_SQL),
    "stage_places": (RF.stage_places_job, LS.STAGE_PLACES_SQL),
    "clean_names": (L.clean_names, LS.CLEAN_NAMES_SQL),
    "prepare_inspections": (L.prepared_inspections, LS.PREPARE_INSPECTIONS_SQL),
    "prepare_places": (L.prepared_places, LS.PREPARE_PLACES_SQL),
    "extract_google_ratings": (L.google_ratings, LS.EXTRACT_GOOGLE_RATINGS_SQL),
    "extract_tripadvisor_ratings": (L.tripadvisor_ratings, LS.EXTRACT_TRIPADVISOR_RATINGS_SQL),
    "latest_google_rating_per_place": (L.latest_google_rating_per_place, LS.LATEST_GOOGLE_RATING_PER_PLACE_SQL),
    "latest_tripadvisor_rating_per_place": (L.latest_tripadvisor_rating_per_place,
                                            LS.LATEST_TRIPADVISOR_RATING_PER_PLACE_SQL),
    "rating_comparison": (L.rating_comparison, LS.RATING_COMPARISON_SQL),
    "point_codecs": (L.point_codecs, LS.POINT_CODECS_SQL),
    "month_fetched_ids": (K.month_fetched_ids, KS.MONTH_FETCHED_IDS_SQL),
    "remaining_quota": (K.remaining_quota, KS.REMAINING_QUOTA_SQL),
    "details_requests": (K.details_requests, KS.DETAILS_REQUESTS_SQL),
    "monthly_fetch_usage": (K.monthly_fetch_usage, KS.MONTHLY_FETCH_USAGE_SQL),
    "google_rating_changes": (K.google_rating_changes, KS.GOOGLE_RATING_CHANGES_SQL),
    "display_name_mismatch": (K.display_name_mismatch, KS.DISPLAY_NAME_MISMATCH_SQL),
    "misfiled_details": (K.misfiled_details, KS.MISFILED_DETAILS_SQL),
    "rating_extraction_failures": (K.rating_extraction_failures, KS.RATING_EXTRACTION_FAILURES_SQL),
    "run_quality_checks": (RF.run_quality_checks_job, AS.RUN_QUALITY_CHECKS_SQL),
    "check_location_types": (RF.QP.check_location_types, AS.CHECK_LOCATION_TYPES_SQL),
    "inspection_quality_issues": (RF.inspection_quality_issues_job, AS.INSPECTION_QUALITY_ISSUES_SQL),
    "inspection_grade_changes": (A.inspection_grade_changes_job, AS.INSPECTION_GRADE_CHANGES_SQL),
    "inspection_results_by_month": (A.inspection_results_by_month_job, AS.INSPECTION_RESULTS_BY_MONTH_SQL),
    "land_snapshot": (RF.land_snapshot_job, RS.LAND_SNAPSHOT_SQL),
    "refresh_inspections": (RF.refresh_inspections_job, RS.REFRESH_INSPECTIONS_SQL),
    "upsert_places": (RF.upsert_places_job, RS.UPSERT_PLACES_SQL),
    "archive_location_details": (RF.archive_location_details_job, RS.ARCHIVE_LOCATION_DETAILS_SQL),
    "place_changes": (RF.place_changes_job, RS.PLACE_CHANGES_SQL),
    "place_key_issues": (RF.place_key_issues_job, RS.PLACE_KEY_ISSUES_SQL),
    "stream_google_ratings": (ST.stream_google_ratings, LS.LATEST_GOOGLE_RATING_PER_PLACE_SQL),
    "stream_remaining_quota": (ST.stream_remaining_quota, KS.REMAINING_QUOTA_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, oracle.duck(folder)


# Jobs that merge the place export into the keyed table must fail when a
# registry row meets two or more export rows with its key.
MERGING = {"upsert_places", "weekly_refresh"}

CONFLICTING_KEYS_SQL = """
select count(*) from (
  select meta_osm_id from place_export where meta_osm_id is not null group by 1 having count(*) >= 2
) d where meta_osm_id in (select meta_osm_id from place_registry)
"""


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    if name in MERGING and con.execute(CONFLICTING_KEYS_SQL).fetchone()[0] > 0:
        with pytest.raises(DuplicateSourceKeys):
            job(spark, folder).collect()
        return
    oracle.assert_same(job(spark, folder), con, sql)


def test_approximate_counts_within_five_percent(spark, tables):
    folder, con = tables
    est = {(r["log"], r["month"].isoformat()): r["approx_distinct_ids"]
           for r in K.approx_fetched_ids_per_month(spark, folder).collect()}
    exact = {(r[0], r[1].isoformat()): r[2] for r in con.execute(
        "select log, month, distinct_ids from (" + KS.MONTHLY_FETCH_USAGE_SQL + ")").fetchall()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    per_commune = A.approx_establishments_per_commune_job(spark, folder).collect()
    exact_c = dict(con.execute(
        "with si as (" + LS.STAGE_INSPECTIONS_SQL + ") select com_code, count(distinct siret) from si group by 1"
    ).fetchall())
    assert all(abs(r["approx_sirets"] - exact_c[r["com_code"]]) <= 0.05 * exact_c[r["com_code"]]
               for r in per_commune)


def test_approximate_quartiles_within_rank_tolerance(spark, tables):
    folder, _ = tables
    ratings = {}
    for dep, g in L.restaurant_mart_latest_ratings(spark, folder).where("google_rating is not null").select(
            "dep_name", "google_rating").collect():
        ratings.setdefault(dep, []).append(g)
    for r in A.approx_rating_quantiles_by_department_job(spark, folder).collect():
        vals = sorted(ratings[r["dep_name"]])
        n = len(vals)
        assert r["n"] == n
        tol = max(1, int(0.01 * n))
        for q, got in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            want = math.ceil(q * n)
            ok = [vals[k - 1] for k in range(max(1, want - tol), min(n, want + tol) + 1)]
            assert got in ok
