"""Declarative data checks.

A check is a named pair of aggregate expressions (observed, failed rows).
``run_checks`` evaluates every check of one table in a single aggregation
pass and unpivots the result to one report row per check:
``(check, table_name, column_name, observed, failed_rows, passed)``.
Bounds are inclusive and null values never fail.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = "check string, table_name string, column_name string, observed bigint, failed_rows bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    check: str
    column: str | None
    observed: Column
    failed: Column


def expect_row_count(min_rows: int, max_rows: int | None = None) -> Check:
    """At least ``min_rows`` rows (and at most ``max_rows``); failed_rows is
    1 when the count is out of bounds."""
    n = F.count(F.lit(1))
    bad = n < F.lit(min_rows)
    if max_rows is not None:
        bad = bad | (n > F.lit(max_rows))
    return Check("row_count", None, n, F.when(bad, 1).otherwise(0))


def expect_length(column: str, length: int) -> Check:
    """Non-null values have exactly ``length`` characters."""
    c = F.col(column)
    return Check("length", column, F.count(c), F.count_if(F.length(c) != F.lit(length)))


def expect_between(column: str, low: float, high: float) -> Check:
    """Non-null values lie in ``[low, high]``."""
    c = F.col(column)
    return Check("between", column, F.count(c), F.count_if((c < F.lit(low)) | (c > F.lit(high))))


def is_point_type(dtype: T.DataType) -> bool:
    """True for a struct of double longitude and latitude."""
    if not isinstance(dtype, T.StructType):
        return False
    fields = {f.name: f.dataType for f in dtype.fields}
    return set(fields) == {"lon", "lat"} and all(isinstance(t, T.DoubleType) for t in fields.values())


def expect_point(df: DataFrame, column: str) -> Check:
    """The column's type is a point; otherwise every non-null value fails."""
    ok = is_point_type(df.schema[column].dataType)
    c = F.col(column)
    return Check("type", column, F.count(c), F.lit(0) if ok else F.count(c))


def run_checks(df: DataFrame, table_name: str, checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``df`` in one pass; one report row per check."""
    aggs = []
    for i, ch in enumerate(checks):
        aggs += [ch.observed.cast("bigint").alias(f"o{i}"), ch.failed.cast("bigint").alias(f"f{i}")]
    stats = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(ch.check).alias("check"), F.lit(table_name).alias("table_name"),
            F.lit(ch.column).cast("string").alias("column_name"),
            F.col(f"o{i}").alias("observed"), F.col(f"f{i}").alias("failed_rows"),
        )
        for i, ch in enumerate(checks)
    ])
    out = stats.select(F.inline(rows))
    return out.withColumn("passed", F.col("failed_rows") == 0)


def union_reports(reports: list[DataFrame]) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


class ChecksFailed(RuntimeError):
    """Raised by ``gate`` when a check failed and publishing must stop."""


def gate(report: DataFrame) -> DataFrame:
    """Raise ``ChecksFailed`` when any check failed; return the report."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r['table_name']}.{r['column_name'] or '*'}:{r['check']}" for r in failed)
        raise ChecksFailed(f"data checks failed: {names}")
    return report
