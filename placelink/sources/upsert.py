"""Keyed merge of a weekly export into a table, without a table format.

``merge_on_key`` builds the merged rows lazily with one full outer join:
matched target rows take the source row's values (unconditionally, nulls
included), unmatched target rows stay, unmatched source rows are inserted,
and rows with a null key never match. ``upsert`` checks that no target row
matches two source rows and then writes the result as a new table version,
so a failed check or write leaves the previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.sources.tables import write_version


class DuplicateSourceKeys(ValueError):
    """Several source rows share a key that a target row has."""


def merge_on_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Merged rows in the target's column order (see module docstring)."""
    cols = target.columns
    null_key = F.col(key).isNull()
    t = target.where(~null_key).select(F.col(key).alias("_key"), F.struct(*cols).alias("_target"))
    s = source.where(~null_key).select(F.col(key).alias("_key"), F.struct(*cols).alias("_source"))
    row = F.coalesce("_source", "_target").alias("_row")
    merged = t.join(s, "_key", "full_outer").select(row).select("_row.*")
    return merged.unionByName(target.where(null_key)).unionByName(source.select(*cols).where(null_key))


def conflicting_keys(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Keys with two or more source rows that also occur in the target."""
    dup = source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("source_rows")).where(
        F.col("source_rows") >= 2)
    return dup.join(target.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")


def checked_merge(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """``merge_on_key`` after the duplicate check; raises ``DuplicateSourceKeys``."""
    bad = conflicting_keys(target, source, key).limit(5).collect()
    if bad:
        raise DuplicateSourceKeys(
            f"several source rows for target keys: {', '.join(str(r[key]) for r in bad)}")
    return merge_on_key(target, source, key)


def upsert(target: DataFrame, source: DataFrame, key: str, target_path: str) -> str:
    """Merge ``source`` into the table at ``target_path`` (read as ``target``)
    and commit the result as its new version. Nothing is written when the
    duplicate check fails."""
    merged = checked_merge(target, source, key)
    return write_version(merged, target_path)
