"""Order-dependent lookups within a key that stay balanced on hot keys.

A window partitioned by the key alone sorts all of a key's rows in one task,
so a key holding a third of the rows would hold up the whole job. Here each
key's rows are cut into ordered buckets (for example the hour of a
timestamp that leads the ordering): windows run per (key, bucket), and only
one summary row per (key, bucket) crosses buckets, through a second window
over those summaries. The result equals the plain window's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_bucket(ts: str) -> Column:
    """Hour of a zone-less timestamp, as an ordered bucket."""
    return F.date_trunc("hour", F.col(ts))


def previous_value(df: DataFrame, key: str, order: Sequence[str], value: str, bucket: Column,
                   out: str = "previous", has_previous: str = "has_previous") -> DataFrame:
    """Add the ``value`` of the row just before each row within its ``key``
    (rows ordered by ``order``; ``bucket`` must not decrease along it) and a
    flag telling whether such a row exists."""
    rows = df.withColumn("_bucket", bucket)
    w_in = Window.partitionBy(key, "_bucket").orderBy(*order)
    prev = F.lag(F.struct(F.col(value).alias("v")), 1).over(w_in)
    rows = rows.withColumn("_prev_in", prev)
    last = rows.groupBy(key, "_bucket").agg(
        F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))).alias("_last"))
    w_b = Window.partitionBy(key).orderBy("_bucket")
    carried = last.select(F.col(key).alias("_ck"), F.col("_bucket").alias("_cb"),
                          F.lag(F.struct(F.col("_last._v").alias("v")), 1).over(w_b).alias("_carry"))
    joined = _join_carried(rows, carried, key)
    picked = F.coalesce(F.col("_prev_in"), F.col("_carry"))
    return joined.withColumn(out, picked["v"]).withColumn(has_previous, picked.isNotNull()).drop(
        "_prev_in", "_carry", "_bucket")


def last_marked_before(df: DataFrame, key: str, order: Sequence[Column | str], marked: str, bucket: Column,
                       out: str = "last_marked") -> DataFrame:
    """Add, for each row, the latest non-null ``marked`` struct among rows up
    to and including it within its ``key`` (rows ordered by ``order``, whose
    order on marked rows must agree with the struct's own ordering)."""
    rows = df.withColumn("_bucket", bucket)
    w_in = (Window.partitionBy(key, "_bucket").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_in", F.last(marked, ignorenulls=True).over(w_in))
    last = rows.groupBy(key, "_bucket").agg(F.max(marked).alias("_last"))
    w_b = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(F.col(key).alias("_ck"), F.col("_bucket").alias("_cb"),
                          F.last("_last", ignorenulls=True).over(w_b).alias("_carry"))
    joined = _join_carried(rows, carried, key)
    return joined.withColumn(out, F.coalesce("_in", "_carry")).drop("_in", "_carry", "_bucket")


def _join_carried(rows: DataFrame, carried: DataFrame, key: str) -> DataFrame:
    cond = F.col(key).eqNullSafe(F.col("_ck")) & (F.col("_bucket") == F.col("_cb"))
    return rows.join(carried, cond).drop("_ck", "_cb")
