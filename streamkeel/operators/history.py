"""The history of keyed values: from when to when each key had which value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordered import Running, ordered_scan


def validity_periods(events: DataFrame, key: str, value: str, at: str, order: list[str], keep: list[str]) -> DataFrame:
    """One row per event that gives a key a value other than the one it has: ``keep, key, value, valid_from, valid_to``.

    A null value takes the key's value away.  Events that change nothing are
    left out.  ``valid_to`` is the time ``at`` of the key's next change, null for
    the value that still holds.  Two scans number the changes; each change then
    meets the next one in a group of two rows, so a key with very many changes
    is spread over tasks.
    """
    columns = list(dict.fromkeys([key, value, at, *order, *keep]))
    known = Running("_before", "max", F.struct(*order, value), inclusive=False)
    changed = ordered_scan(events.select(*columns), [key], order, [known]).where(~F.col(value).eqNullSafe(F.col(f"_before.{value}")))
    numbered = ordered_scan(changed.drop("_before"), [key], order, [Running("_n", "count")])
    ends = F.struct((F.col("_n") - 1).alias("nth"), F.lit(False).alias("begins"))
    begins = F.struct(F.col("_n").alias("nth"), F.lit(True).alias("begins"))
    both = numbered.select("*", F.inline(F.array(ends, begins)))
    first = F.struct(*columns)
    return (
        both.groupBy(key, "nth")
        .agg(F.max(F.when(F.col("begins"), first)).alias("_row"), F.max(F.when(~F.col("begins"), F.col(at))).alias("valid_to"))
        .where(F.col(f"_row.{value}").isNotNull())
        .select(*[F.col("_row")[c].alias(c) for c in keep], key, F.col("_row")[value].alias(value), F.col("_row")[at].alias("valid_from"), "valid_to")
    )


def as_of(history: DataFrame, time: Column) -> DataFrame:
    """The rows of a history that hold at ``time``: one per key that has a value then."""
    return history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
