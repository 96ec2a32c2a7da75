"""Arrival-order operators on streams that split a hot key's rows of one micro-batch over tasks.

Each micro-batch is scanned like a table (``operators.ordered``), starting from
the totals that earlier batches left per key in a keyed table.  So a batch made
of a single word is counted by many tasks.  Each batch's output and totals appear
whole under its batch id; a restarted query continues from the last of them and
writes nothing twice.  The results equal the batch operators' when micro-batches
come in arrival order.

A batch reads the totals of all keys, so batches should be large beside the
number of keys.  ``streaming.stateful`` keeps state per key in Spark's state
store instead: better for small batches, but a key's rows then meet in one call.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import count_windows, keyed
from ..operators.ordered import Running, ordered_scan
from ..operators.udf_reduce import fold_associative, fold_sequential
from ..operators.words import tokenize
from ..sinks import keyed_tables
from ..sinks.tables import write_batch

BATCH = "as_of_batch"


def _start(stream: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None], available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", os.path.join(checkpoint, "progress")).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def scan_stream(stream: DataFrame, keys: list[str], order: list[str], aggregates: list[Running], path: str, checkpoint: str,
                output: Callable[[DataFrame], DataFrame] = lambda scanned: scanned, available_now: bool = True) -> StreamingQuery:
    """Append ``output`` of each scanned micro-batch to ``path``; totals per key lie beside the checkpoint.

    ``aggregates`` must include the current row, as the last row's values are the totals carried on.
    """
    if not all(a.inclusive for a in aggregates):
        raise ValueError("running aggregates on a stream include the current row")
    totals, names = os.path.join(checkpoint, "totals"), [a.name for a in aggregates]

    def write(batch: DataFrame, batch_id: int) -> None:
        fields = ordered_scan(batch.limit(0), keys, order, aggregates).select(*keys, *names).schema
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + f", {BATCH} long"
        before = keyed_tables.read_current(batch.sparkSession, totals, schema, keys, [BATCH], batch_id - 1)
        scanned = ordered_scan(batch, keys, order, aggregates, before=before).persist()
        try:
            write_batch(output(scanned), path, batch_id)
            last = keyed_tables.newest(scanned.select(*keys, *order, *names), keys, order)
            changed = last.select(*keys, *names, F.lit(batch_id).cast("long").alias(BATCH))
            keyed_tables.write_updates(changed, totals, batch_id, keys, [BATCH])
        finally:
            scanned.unpersist()

    return _start(stream, checkpoint, write, available_now)


def running_word_count(lines: DataFrame, path: str, checkpoint: str, text: str = "value", order: str = "line_no", how: str = "nonword",
                       available_now: bool = True) -> StreamingQuery:
    """For every token of the streamed lines, the count of that word so far."""
    tokens = tokenize(lines, text, how, keep=(order,), with_position=True)
    return scan_stream(tokens, ["word"], [order, "pos"], [Running("cnt", "count")], path, checkpoint, available_now=available_now)


def retract_changelog(readings: DataFrame, path: str, checkpoint: str, key: str = "id", order: str = "seq", available_now: bool = True) -> StreamingQuery:
    """The changelog of each key's running count, as ``operators.keyed.retract_changelog`` gives it for a table."""
    return scan_stream(readings.select(order, key), [key], [order], [Running("_n", "count")], path, checkpoint,
                       lambda numbered: keyed.changes(numbered, key, order), available_now)


def rolling_reduce(readings: DataFrame, path: str, checkpoint: str, key: str = "id", order: str = "seq", ts: str = "ts", available_now: bool = True) -> StreamingQuery:
    """Each reading with its position and its sensor's first ts plus that position minus one."""
    return scan_stream(readings, [key], [order], keyed.rolling_totals(ts), path, checkpoint, lambda scanned: keyed.rolled(scanned, ts), available_now)


def count_window(readings: DataFrame, path: str, checkpoint: str, size: int = 9, slide: int = 3, key: str = "id", order: str = "seq",
                 ts: str = "ts", temperature: str = "temperature", available_now: bool = True) -> StreamingQuery:
    """Per key, on every ``slide``-th row, the first ts and minimum temperature of its last ``size`` rows.

    The rows of a key that windows to come still need, at most ``size - 1``, are
    kept as a list beside its count.
    """
    kept, keys = os.path.join(checkpoint, "kept"), [key]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, kinds = batch.sparkSession, {c: batch.schema[c].dataType.simpleString() for c in (key, ts, temperature)}
        tail = f"array<struct<_n: bigint, {ts}: {kinds[ts]}, {temperature}: {kinds[temperature]}>>"
        schema = f"`{key}` {kinds[key]}, _n long, _tail {tail}, {BATCH} long"
        before = keyed_tables.read_current(spark, kept, schema, keys, [BATCH], batch_id - 1)
        rows = batch.select(key, order, ts, temperature)
        numbered = ordered_scan(rows, keys, [order], [Running("_n", "count")], before=before.select(key, "_n")).persist()
        try:
            old = before.select(key, F.inline("_tail")).withColumn("_new", F.lit(False))
            both = numbered.select(key, "_n", ts, temperature, F.lit(True).alias("_new")).unionByName(old)
            write_batch(count_windows.count_window(both, size, slide, key, ts=ts, temperature=temperature, numbered=True, fires=F.col("_new")), path, batch_id)
            total = numbered.groupBy(F.col(key).alias("_k")).agg(F.max("_n").alias("_total"))
            needed = F.when(F.col("_n") > F.col("_total") - (size - 1), F.struct("_n", ts, temperature))
            tails = both.join(total, both[key].eqNullSafe(total["_k"])).groupBy(key).agg(
                F.max("_total").alias("_n"), F.sort_array(F.collect_list(needed)).alias("_tail")
            )
            changed = tails.withColumn(BATCH, F.lit(batch_id).cast("long"))
            keyed_tables.write_updates(changed, kept, batch_id, keys, [BATCH])
        finally:
            numbered.unpersist()

    return _start(readings, checkpoint, write, available_now)


def reduce_stream(readings: DataFrame, reducer: Callable[[tuple, tuple], tuple], schema: str, path: str, checkpoint: str, key: str = "id", order: str = "seq",
                  fields: tuple[str, ...] = ("id", "ts", "temperature"), associative: bool = False, available_now: bool = True) -> StreamingQuery:
    """Fold a caller's ``reducer`` over each key's rows as they arrive, and append every step to ``path``.

    Accumulators can be any tuple that pickles; they are kept per key between
    batches.  See ``operators.keyed.reduce_rolling`` for the reducer and
    ``associative``, which splits a hot key over tasks.
    """
    totals, fold = os.path.join(checkpoint, "totals"), fold_associative if associative else fold_sequential

    def write(batch: DataFrame, batch_id: int) -> None:
        known = f"`{key}` {batch.schema[key].dataType.simpleString()}, _carry binary, {BATCH} long"
        before = keyed_tables.read_current(batch.sparkSession, totals, known, [key], [BATCH], batch_id - 1).drop(BATCH)
        write_batch(fold(batch, reducer, schema, key, order, fields, before=before), path, batch_id)
        last = fold(batch, reducer, schema, key, order, fields, before=before, totals_only=True)
        keyed_tables.write_updates(last.withColumn(BATCH, F.lit(batch_id).cast("long")), totals, batch_id, [key], [BATCH])

    return _start(readings, checkpoint, write, available_now)
