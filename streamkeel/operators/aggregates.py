"""Keyed aggregates: counts, last-arrived values, re-deliveries and de-duplication.

All are algebraic, so Spark combines them map-side before the shuffle and a hot
key sends at most one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from ..functions.predicates import DEFAULT_THRESHOLD, above


def group_count(df: DataFrame, key: str = "id", name: str = "cn", count_nulls: bool = True) -> DataFrame:
    """Rows per key as ``name``.

    ``count_nulls=True`` is ``count(*)``; ``False`` counts non-null keys only,
    so the null key's group reports 0.
    """
    counted = F.count(F.lit(1)) if count_nulls else F.count(F.col(key))
    return df.groupBy(key).agg(counted.alias(name))


def latest_per_key(df: DataFrame, key: str = "id", value: str = "temperature", order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Per key, the value of the row that is last in ``order``: what a last-write-wins upsert leaves.

    A null or NaN value is taken like any other.  With one order column the
    aggregate buffer is fixed-width (a hash aggregate); several order columns
    compare as a struct.
    """
    if len(order) == 1:
        o = order[0]
        return df.groupBy(key).agg(F.max_by(value, o).alias(value), F.max(o).alias(o))
    last = F.max_by(F.struct(*[F.col(o) for o in order], F.col(value).alias("_v")), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(key).agg(last.alias("_last")).select(
        key, F.col("_last._v").alias(value), *[F.col(f"_last.{o}").alias(o) for o in order]
    )


def high_low_counts(df: DataFrame, key: str = "id", col: str = "temperature", threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per key, readings above the threshold and all others (rows with a null value are skipped)."""
    hot = above(col, threshold).cast("long")
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(key)
        .agg(F.sum(hot).alias("high"), F.sum(1 - hot).alias("low"))
    )


def redelivered(df: DataFrame, keys: tuple[str, ...] = ("id", "ts", "temperature"), order: str = "seq") -> DataFrame:
    """Groups of two or more rows that agree on ``keys`` (NaN equals NaN), with copies and first/last order."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(order).alias(f"first_{order}"), F.max(order).alias(f"last_{order}"))
        .where(F.col("copies") >= 2)
    )


def dedup_first(df: DataFrame, keys: tuple[str, ...] = ("id", "ts", "temperature"), order: str = "seq") -> DataFrame:
    """Keep, from each group of rows agreeing on ``keys``, the row first in ``order``, all columns unchanged.

    Null equals null and NaN equals NaN.  ``order`` must be unique within a
    group.  Keys of text and whole numbers are the same in all its rows and are
    taken from the group.  Each other column comes from its first row, even a
    floating-point key, since 0.0 and -0.0 agree.
    """
    names = {k: f"_k{i}" for i, k in enumerate(keys)}
    same = {k for k in keys if df.schema[k].dataType == StringType() or isinstance(df.schema[k].dataType, IntegralType)}
    firsts = [F.min_by(c, order).alias(c) for c in df.columns if c not in same and c != order]
    found = df.groupBy(*[F.col(k).alias(n) for k, n in names.items()]).agg(F.min(order).alias(order), *firsts)
    return found.select(*[F.col(names[c]).alias(c) if c in same else F.col(c) for c in df.columns])
