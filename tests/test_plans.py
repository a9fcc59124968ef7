"""Physical-plan properties that keep the jobs scalable."""

import pytest

from conftest import data_dir
from placelink.plans import analytics as A
from placelink.plans import linkage as L
from placelink.plans import lookups as K
from placelink.plans.refresh import place_changes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_radius_join_is_an_equi_join(spark):
    plan = _plan(L.candidate_pairs(spark, data_dir("sf0.01")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_mart_has_no_python_and_one_entity_aggregation(spark):
    plan = _plan(L.restaurant_mart(spark, data_dir("sf0.01")))
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoopJoin" not in plan
    assert "Window" not in plan


def test_scans_are_pruned(spark):
    plan = L.prepared_places(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "meta_osm_url" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_worklist_ranks_only_a_bounded_prefix(spark):
    plan = _plan(K.google_worklist(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan or "limit=5000" in plan.replace(" ", "")


@pytest.mark.parametrize("job", [
    L.restaurant_mart,
    A.match_rate_by_department_job,
    A.unmatched_inspections_job,
    A.nearest_place_per_inspection_job,
])
def test_inspections_are_shuffled_once_to_meet_places(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "hashpartitioning(_cell_x" in plan
    assert "hashpartitioning(app_libelle_etablissement" not in plan


def _generated_rows(node) -> int:
    own = node.metrics().apply("numOutputRows").value() if node.nodeName() == "Generate" else 0
    return own + sum(_generated_rows(node.children().apply(i)) for i in range(node.children().size()))


def test_only_keys_with_several_rows_are_compared_value_by_value(spark):
    schema = "k string, a string, b string"
    old = [(str(i), "x", None) for i in range(50)] + [("two", "x", "1"), ("two", "y", "1"), ("gone", "x", "1")]
    new = [(str(i), "x", "z") for i in range(50)] + [("two", "y", "1"), ("two", "y", "2"), ("new", "x", "1")]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = place_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "k")
        got = {r["k"]: (r["registry_rows"], r["export_rows"], r["change"], r["changed_columns"]) for r in df.collect()}
        generated = _generated_rows(df._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert got == {str(i): (1, 1, "changed", ["b"]) for i in range(50)} | {
        "two": (2, 2, "changed", ["a", "b"]), "gone": (1, 0, "gone", None), "new": (0, 1, "new", None)}
    assert generated == 3 * 2  # the three different rows of "two", two values each
