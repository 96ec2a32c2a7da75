"""Running aggregates per key in arrival order, without hot-key tasks.

Many jobs need, for every row, a value that depends on all earlier rows of the
same key: its position ``n`` among the key's rows, the largest event time seen
so far, the first reading's ``ts``.  The direct plan, a window
``partitionBy(key).orderBy(seq)``, sends every row of a key to one task; a sensor
holding a third of all rows would then run in a single task.

``ordered_scan`` cuts the order into *ranges* and carries totals from range to
range, all in one plan that Spark runs alike at every size:

1. Keys are dealt to a fixed number of slots by hash.  An aggregate counts each
   slot's rows and finds the ends of its order.  A slot gets one range per
   ``ROWS_PER_RANGE`` rows, so ranges stay level as rows grow, and the table of
   slots, which is broadcast, never has more than ``SLOTS`` rows.
2. Per key and range, a partial aggregate gives the totals, and a window over
   these few rows carries each key's totals into its next range.
3. The carried totals enter the ranges as one row before the others, and a
   window over ``(key, range)`` finishes the scan.

The result is exact: it equals the single-window plan row for row.  Ranges
depend only on the data, so a task that a lost executor repeats gives the same
rows.  The input is read up to three times; while no slot has more rows than one
range holds, only twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = "_range"
SLOTS = 1 << 16
ROWS_PER_RANGE = 1 << 20
# A session setting for the rows of one range.
ROWS_PER_RANGE_CONF = "streamkeel.scan.rowsPerRange"

_TOTALS = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min, "first": F.first}


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    kind: ``count`` (rows so far), ``sum``, ``max``, ``min`` of ``expr``, or
    ``first`` (``expr`` at the key's first row in scan order, the same on every row).
    inclusive: whether the current row itself is included (ignored by ``first``).
    """

    name: str
    kind: str
    expr: Column | str | None = None
    inclusive: bool = True

    def column(self) -> Column:
        if self.kind not in _TOTALS:
            raise ValueError(f"unknown running aggregate kind {self.kind!r}")
        if self.kind == "count":
            return F.lit(1).cast("long")
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr


def with_ranges(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add the number of the range of ``order`` that holds each row, and whether its key may have several.

    Ranges are even steps of the first order column, which must be a number.
    Rows that tie in it share a range.  Their number never falls along the
    order; a range holds ``ROWS_PER_RANGE`` rows of a slot where the order is
    evenly filled, and more where rows crowd.
    """
    rows = int(df.sparkSession.conf.get(ROWS_PER_RANGE_CONF, None) or ROWS_PER_RANGE)
    place = F.col(order[0]).cast("double")
    slot = F.pmod(F.xxhash64(*keys), F.lit(SLOTS)) if keys else F.lit(0).cast("long")
    marked = df.withColumn("_slot", slot)
    crowded = (
        marked.groupBy("_slot")
        .agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("_low"), F.max(place).alias("high"))
        .where(F.col("n") > rows)
        .select("_slot", "_low", ((F.col("high") - F.col("_low")) / F.ceil(F.col("n") / rows)).alias("_step"))
    )
    found = F.when(F.col("_step") > 0, F.floor((place - F.col("_low")) / F.col("_step")))
    return (
        marked.join(F.broadcast(crowded), "_slot", "left")
        .withColumn(RANGE, F.coalesce(found, F.lit(0)))
        .withColumn("_split", F.col("_step").isNotNull())
        .drop("_slot", "_low", "_step")
    )


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], aggregates: list[Running], before: DataFrame | None = None) -> DataFrame:
    """Add one column per running aggregate, computed per ``keys`` in ``order``.

    ``order`` must be a total order within a key (for example a unique ``seq``),
    its first column a number.  Null keys form one group; without keys all rows
    do.  ``before`` has one row per key with the values that the aggregates had
    reached before ``df``'s first row, and the scan goes on from there.
    """
    data = with_ranges(df, keys, order)
    values = {a.name: f"_v_{a.name}" for a in aggregates}
    part = [*keys, RANGE]

    def total(a: Running) -> Column:
        if a.kind == "first":
            return F.min_by(a.column(), F.struct(*order))
        return _TOTALS[a.kind](a.column())

    totals = data.where("_split").groupBy(*part).agg(*[total(a).alias(values[a.name]) for a in aggregates])
    known = before and before.select(*keys, *[F.col(a.name).alias(values[a.name]) for a in aggregates])
    if before:
        totals = totals.unionByName(known.withColumn(RANGE, F.lit(-1)))
    ranges = Window.partitionBy(*keys).orderBy(RANGE)
    earlier = ranges.rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *part,
        *[_TOTALS[a.kind](values[a.name]).over(earlier).alias(values[a.name]) for a in aggregates],
        F.row_number().over(ranges).alias("_nth"),
    ).where("_nth > 1").drop("_nth")
    if before:
        carried = carried.where(F.col(RANGE) > 0).unionByName(known.withColumn(RANGE, F.lit(0)))

    rows = data.drop("_split").select("*", *[a.column().alias(values[a.name]) for a in aggregates], F.lit(True).alias("_row"))
    both = rows.unionByName(carried.withColumn("_row", F.lit(False)), allowMissingColumns=True)
    ordered = Window.partitionBy(*part).orderBy("_row", *order)
    found = {}
    for a in aggregates:
        last = 0 if a.inclusive or a.kind == "first" else -1
        value = _TOTALS[a.kind](values[a.name]).over(ordered.rowsBetween(Window.unboundedPreceding, last))
        found[a.name] = F.coalesce(value, F.lit(0)) if a.kind in ("count", "sum") else value
    return both.withColumns(found).where("_row").drop(RANGE, "_row", *values.values())


def position_in_key(df: DataFrame, keys: list[str], order: list[str], name: str = "n") -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` (the running count)."""
    return ordered_scan(df, keys, order, [Running(name, "count")])
