"""Folding a caller-supplied reducer in arrival order (the per-row Python part of ``keyed``).

The reducer is arbitrary Python, so it runs inside Arrow-batched functions
(``mapInArrow``, ``applyInArrow``); Spark still partitions, sorts and shuffles
the rows.  Arrow keeps NaN and null apart, which a pandas round trip would not.
"""

from __future__ import annotations

import pickle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .ordered import RANGE, with_ranges


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _fold(rows, reducer, acc=None):
    out = []
    for r in rows:
        acc = r if acc is None else reducer(acc, r)
        out.append(acc)
    return out, acc


def _records(table, fields):
    cols = [table.column(f).to_pylist() for f in fields]
    return list(zip(*cols)) if cols else []


def _table(rows, schema: pa.Schema) -> pa.Table:
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, schema)], schema=schema)


def _sorted(table: pa.Table, order: str) -> pa.Table:
    return table.sort_by([(order, "ascending")])


def _fold_in_order(df: DataFrame, reducer, schema: str, part: list[str], order: str, fields: tuple[str, ...], totals_only: bool = False) -> DataFrame:
    """Fold each group of ``part`` as its sorted rows stream through; memory holds one accumulator.

    A row with a ``_carry`` comes before a group's other rows and gives the
    accumulator to start from.  Gives every step, or with ``totals_only`` each
    group's last accumulator as its ``_carry``.
    """
    if totals_only:
        schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in part) + ", _carry binary"
    out_schema = _arrow_schema(schema)
    staged = df.repartition(*part).sortWithinPartitions(*part, F.col("_carry").isNull(), order)

    def run(batches):
        group, acc, folded = None, None, False
        for batch in batches:
            table = pa.Table.from_batches([batch])
            groups = zip(*(table.column(c).to_pylist() for c in part))
            out = []
            for at, carry, o, row in zip(groups, table.column("_carry").to_pylist(), table.column(order).to_pylist(), _records(table, fields)):
                if at != group:
                    if totals_only and folded:
                        out.append((*group, pickle.dumps(acc)))
                    group, acc, folded = at, None, False
                if carry is not None:
                    acc = pickle.loads(carry)
                    continue
                acc, folded = row if acc is None else reducer(acc, row), True
                if not totals_only:
                    out.append((o, *acc))
            yield from _table(out, out_schema).to_batches()
        if totals_only and folded:
            yield from _table([(*group, pickle.dumps(acc))], out_schema).to_batches()

    return staged.mapInArrow(run, schema=schema)


def fold_sequential(df: DataFrame, reducer, schema: str, key: str, order: str, fields: tuple[str, ...],
                    before: DataFrame | None = None, totals_only: bool = False) -> DataFrame:
    """Fold each key's rows in one task: any reducer will do, and a hot key takes one task's time.

    ``before`` gives keys an accumulator to go on from, as ``totals_only`` returns them: ``key, _carry``.
    """
    rows = df.select(*dict.fromkeys([key, order, *fields])).withColumn("_carry", F.lit(None).cast("binary"))
    if before:
        rows = rows.unionByName(before, allowMissingColumns=True)
    return _fold_in_order(rows, reducer, schema, [key], order, fields, totals_only)


def fold_associative(df: DataFrame, reducer, schema: str, key: str, order: str, fields: tuple[str, ...],
                     before: DataFrame | None = None, totals_only: bool = False) -> DataFrame:
    """Fold an associative reducer in parallel ranges of the order, each starting from what comes before it.

    1. fold every (key, range) on its own and keep its total;
    2. fold the totals of earlier ranges per key, one row per range;
    3. fold each range again, starting from there.
    Only keys that may have several ranges take part in the first two steps (see
    ``ordered.with_ranges``).  ``before`` and ``totals_only`` are as in :func:`fold_sequential`.
    """
    rows = with_ranges(df.select(*dict.fromkeys([key, order, *fields])), [key], [order])
    rows = rows.withColumn("_carry", F.lit(None).cast("binary"))
    part = [key, RANGE]
    totals = _fold_in_order(rows.where("_split"), reducer, schema, part, order, fields, totals_only=True)
    if before:
        split = rows.where("_split").select(F.col(key).alias("_k")).distinct()
        known = before.join(split, before[key].eqNullSafe(split["_k"]), "left_semi")
        totals = totals.unionByName(known.withColumn(RANGE, F.lit(-1).cast("long")))
    carry_schema = f"`{key}` {df.schema[key].dataType.simpleString()}, {RANGE} long, _carry binary"
    carry_arrow = _arrow_schema(carry_schema)

    def carried(table: pa.Table) -> pa.Table:
        acc, out = None, []
        for k, at, total in zip(*(c.to_pylist() for c in table.sort_by(RANGE).columns)):
            if acc is not None:
                out.append((k, at, pickle.dumps(acc)))
            total = pickle.loads(total)
            acc = total if acc is None else reducer(acc, total)
        return _table(out, carry_arrow)

    carries = totals.groupBy(key).applyInArrow(carried, carry_schema)
    if before:
        carries = carries.where(F.col(RANGE) > 0).unionByName(before.withColumn(RANGE, F.lit(0).cast("long")))
    both = rows.drop("_split").unionByName(carries, allowMissingColumns=True)
    found = _fold_in_order(both, reducer, schema, part, order, fields, totals_only)
    if totals_only:
        last = found.groupBy(key).agg(F.max_by("_carry", RANGE).alias("_carry"))
        return last.select(key, "_carry")
    return found


def fold_groups(df: DataFrame, reducer, schema: str, window_keys: tuple[str, ...], order: str, fields: tuple[str, ...]) -> DataFrame:
    """One folded row per group of ``window_keys`` (bounded groups such as windows)."""
    out_schema = _arrow_schema(schema)
    cols = list(dict.fromkeys([*window_keys, order, *fields]))

    def per_group(table: pa.Table) -> pa.Table:
        table = _sorted(table, order)
        _, acc = _fold(_records(table, fields), reducer)
        return _table([(*[table.column(k)[0].as_py() for k in window_keys], *acc)], out_schema)

    return df.select(*cols).groupBy(*window_keys).applyInArrow(per_group, schema=schema)
