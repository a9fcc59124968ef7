"""The project's data checks on the staged tables, and quarantine reports.

Staged inspections need at least 40,000 rows, five-character postal codes,
grades from 1 to 5 and point locations; staged places need at least 100,000
rows, stars from 0 to 5 and point locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.operators import quality as Q
from placelink.plans import linkage as L

STG_INSPECTIONS = "stg_inspections"
STG_PLACES = "stg_places"

MIN_INSPECTIONS = 40_000
MIN_PLACES = 100_000


def inspection_checks(staged: DataFrame) -> list[Q.Check]:
    return [
        Q.expect_row_count(MIN_INSPECTIONS),
        Q.expect_length("code_postal", 5),
        Q.expect_between("app_code_synthese_eval_sanit", 1, 5),
        Q.expect_point(staged, "geores"),
    ]


def place_checks(staged: DataFrame) -> list[Q.Check]:
    return [
        Q.expect_row_count(MIN_PLACES),
        Q.expect_between("stars", 0, 5),
        Q.expect_point(staged, "meta_geo_point"),
    ]


def quality_report(staged_inspections: DataFrame, staged_places: DataFrame) -> DataFrame:
    """The seven checks, one aggregation pass per staged table."""
    return Q.union_reports([
        Q.run_checks(staged_inspections, STG_INSPECTIONS, inspection_checks(staged_inspections)),
        Q.run_checks(staged_places, STG_PLACES, place_checks(staged_places)),
    ])


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality_report(L.staged_inspections(spark, root), L.staged_places(spark, root))


def check_inspection_row_count(spark: SparkSession, root: str) -> DataFrame:
    return Q.run_checks(L.staged_inspections(spark, root), STG_INSPECTIONS, [Q.expect_row_count(MIN_INSPECTIONS)])


def check_place_row_count(spark: SparkSession, root: str) -> DataFrame:
    return Q.run_checks(L.staged_places(spark, root), STG_PLACES, [Q.expect_row_count(MIN_PLACES)])


def check_postal_code_length(spark: SparkSession, root: str) -> DataFrame:
    return Q.run_checks(L.staged_inspections(spark, root), STG_INSPECTIONS, [Q.expect_length("code_postal", 5)])


def check_grade_range(spark: SparkSession, root: str) -> DataFrame:
    return Q.run_checks(L.staged_inspections(spark, root), STG_INSPECTIONS,
                        [Q.expect_between("app_code_synthese_eval_sanit", 1, 5)])


def check_stars_range(spark: SparkSession, root: str) -> DataFrame:
    return Q.run_checks(L.staged_places(spark, root), STG_PLACES, [Q.expect_between("stars", 0, 5)])


def check_location_types(spark: SparkSession, root: str) -> DataFrame:
    insp, plc = L.staged_inspections(spark, root), L.staged_places(spark, root)
    return Q.union_reports([
        Q.run_checks(insp, STG_INSPECTIONS, [Q.expect_point(insp, "geores")]),
        Q.run_checks(plc, STG_PLACES, [Q.expect_point(plc, "meta_geo_point")]),
    ])


# Rules of the inspection quarantine report, in report order.
INSPECTION_RULES = ("postal_code_length", "grade_range", "no_point", "no_date", "no_name")


def quarantine_inspections(staged: DataFrame) -> DataFrame:
    """One row per staged inspection row and broken rule; clean rows are absent."""
    grade = F.col("app_code_synthese_eval_sanit")
    rules = {
        "postal_code_length": F.col("code_postal").isNotNull() & (F.length("code_postal") != 5),
        "grade_range": grade.isNotNull() & ((grade < 1) | (grade > 5)),
        "no_point": F.col("geores").isNull(),
        "no_date": F.col("date_inspection").isNull(),
        "no_name": F.coalesce(F.col("app_libelle_etablissement") == "", F.lit(True)),
    }
    issues = F.filter(F.array(*[F.when(rules[r], F.lit(r)) for r in INSPECTION_RULES]), lambda x: x.isNotNull())
    return staged.select(
        "app_libelle_etablissement", "siret", "code_postal", "date_inspection",
        "app_code_synthese_eval_sanit", "com_code", F.explode(issues).alias("issue"),
    )


def inspection_quality_issues(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine report of staged inspection rows breaking a data rule."""
    return quarantine_inspections(L.staged_inspections(spark, root))
