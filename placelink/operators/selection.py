"""Per-key selection and top-k.

``pick_one`` keeps one row per key as an aggregate (``min`` over an ordering
struct), so Spark combines map-side before the shuffle: a key holding a
third of all rows is reduced in every map task instead of landing whole in
one reducer. ``top_k_with_ties`` ranks only a bounded prefix of keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc(c: Column | str) -> tuple[Column, bool, str | None]:
    """Ascending, nulls last."""
    return (_col(c), False, c if isinstance(c, str) else None)


def desc(c: Column | str) -> tuple[Column, bool, str | None]:
    """Descending, nulls last."""
    return (_col(c), True, c if isinstance(c, str) else None)


def _term(t: tuple) -> tuple[Column, bool, str | None]:
    return t if len(t) == 3 else (t[0], t[1], None)


def _descending_value(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                          T.FloatType, T.DoubleType, T.DecimalType)):
        return -c
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.TimestampNTZType):
        return -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, T.BooleanType):
        return ~c
    raise TypeError(f"descending order on {dtype} needs a numeric, date or time column")


def ordering_key(df: DataFrame, order: Sequence[tuple]) -> list[Column]:
    """Struct fields whose ascending order is ``order`` with nulls last.

    Types of named columns come from one schema lookup; only unnamed
    descending terms are analysed on their own (analysing a deep plan once
    per term would cost seconds of driver time).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for i, t in enumerate(order):
        c, is_desc, name = _term(t)
        fields.append(c.isNull().alias(f"_n{i}"))
        if is_desc:
            dtype = types[name] if name in types else df.select(c).schema.fields[0].dataType
            fields.append(_descending_value(c, dtype).alias(f"_v{i}"))
        else:
            fields.append(c.alias(f"_v{i}"))
    return fields


def pick_one(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple],
    extra_aggs: Sequence[Column] = (),
    where: Column | None = None,
) -> DataFrame:
    """One row per ``keys``: the first in ``order`` (nulls last in every term).

    Rows equal in every ordering term are broken on the remaining columns,
    so the result is deterministic. ``where`` restricts the candidates of the
    pick without dropping keys from ``extra_aggs``; keys with no candidate get
    a null pick and are removed. A column ordered ascending is carried once,
    as its ordering term; only the others travel in a payload struct.
    """
    payload_cols = [c for c in df.columns if c not in keys]
    carried = {}
    for i, t in enumerate(order):
        _, is_desc, name = _term(t)
        if name and not is_desc and name in payload_cols and name not in carried:
            carried[name] = f"_v{i}"
    rest = [c for c in payload_cols if c not in carried]
    rank = F.struct(*ordering_key(df, order), F.struct(*rest).alias("_row"))
    if where is not None:
        rank = F.when(where, rank)
    out = df.groupBy(*keys).agg(F.min(rank).alias("_pick"), *extra_aggs)
    out = out.where(F.col("_pick").isNotNull())
    extra_names = [a for a in out.columns if a not in keys and a != "_pick"]
    picked = [
        (F.col("_pick")[carried[c]] if c in carried else F.col("_pick._row")[c]).alias(c)
        for c in payload_cols
    ]
    return out.select(*keys, *picked, *extra_names)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple],
) -> DataFrame:
    """Row per key that comes first in ``order``; columns keep their order."""
    return pick_one(df, keys, order).select(*df.columns)


def top_k_with_ties(
    df: DataFrame,
    key: str,
    budget: Column,
    cap: int,
    rank_col: str = "ranking",
) -> DataFrame:
    """Rows whose rank on ``key`` (``1 +`` rows with a smaller key) is within
    ``budget``; ties at the cut-off are kept whole.

    ``budget`` is a one-row scalar column expression evaluated lazily (a
    scalar subquery); ``cap`` is a fixed upper bound on it. Only the ``cap``
    smallest distinct keys can fall within the budget, since every key holds
    at least one row, so the global ranking runs on at most ``cap`` keys
    instead of on the whole input. Null keys are dropped.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    head = counts.orderBy(key).limit(cap)
    w = F.expr(f"sum(_rows) over (order by {key} rows between unbounded preceding and 1 preceding)")
    ranked = head.withColumn(rank_col, (F.coalesce(w, F.lit(0)) + 1).cast("bigint"))
    ranked = ranked.where(F.col(rank_col) <= budget).select(key, rank_col)
    return df.join(F.broadcast(ranked), key, "inner")
