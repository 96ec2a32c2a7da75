"""Long-running queries: landing folders and topics in, tables out, progress in checkpoints.

Every query takes its checkpoint folder from the caller; ``checkpoint_for``
derives one under the session's ``spark.checkpoint.dir`` (shared storage on a
cluster).  Restarting a query with the same checkpoint continues after the
last committed micro-batch, so sinks see every input row exactly once.
``available_now=True`` processes everything landed so far and stops, which is
how a scheduled job and the tests run them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.predicates import DEFAULT_THRESHOLD
from ..operators import records
from ..operators.time_windows import seconds_to_timestamp
from ..session import checkpoint_root
from ..sinks import keyed_tables
from ..sinks import tables as table_sinks
from ..sources import messages


def checkpoint_for(spark: SparkSession, job: str) -> str:
    """The checkpoint folder of a named job under ``spark.checkpoint.dir``; stable across restarts."""
    return os.path.join(checkpoint_root(spark), "streamkeel", job)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def append_to_table(stream: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = (),
                    available_now: bool = True, processing_time: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to a file table; the file sink's log makes each batch land once."""
    writer = stream.writeStream.format(fmt).option("checkpointLocation", checkpoint).option("path", path).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, available_now, processing_time).start()


def _land_parsed(parsed: DataFrame, good, bad, good_path: str, quarantine_path: str, checkpoint: str,
                 partition_by: tuple[str, ...], available_now: bool, latest_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Write the rows that ``good`` and ``bad`` pick from each parsed micro-batch, which is computed once.

    With ``latest_by``, the good rows update a keyed table: per id, the last one in that order counts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = good(batch.where("ok"))
            if latest_by:
                changed = keyed_tables.newest(rows, ["id"], list(latest_by))
                keyed_tables.write_updates(changed, good_path, batch_id, ["id"], list(latest_by))
            else:
                table_sinks.write_batch(rows, good_path, batch_id, partition_by)
            table_sinks.write_batch(bad(batch.where("not ok")), quarantine_path, batch_id)
        finally:
            batch.unpersist()

    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, None).start()


def parse_and_quarantine(stream: DataFrame, good_path: str, quarantine_path: str, checkpoint: str, mode: str = "trimmed",
                         keep: tuple[str, ...] = ("seq", "file", "landed_at"), threshold: float | None = None,
                         partition_by: tuple[str, ...] = (), available_now: bool = True) -> StreamingQuery:
    """Parse landed lines once per micro-batch; write good readings (optionally only hot ones) and bad lines.

    Each batch lands whole under its batch id, so a replayed batch adds no rows.
    """
    parsed = records.parse_readings(stream, "line", mode, keep=tuple(dict.fromkeys([*keep, "line"])))

    def good(batch: DataFrame) -> DataFrame:
        rows = batch.select(*keep, "id", "ts", "temperature")
        if threshold is not None:
            rows = records.filter_threshold(rows, threshold)
        if "event_date" in partition_by:
            rows = rows.withColumn("event_date", F.to_date(seconds_to_timestamp("ts")))
        return rows

    def bad(batch: DataFrame) -> DataFrame:
        return batch.select(*[c for c in keep if c in ("seq", "file")], F.col("line").alias("text"))

    return _land_parsed(parsed, good, bad, good_path, quarantine_path, checkpoint, partition_by, available_now)


def land_topic_readings(stream: DataFrame, good_path: str, quarantine_path: str, checkpoint: str, mode: str = "csv",
                        topic: str = messages.SENSOR_TOPIC, available_now: bool = True) -> StreamingQuery:
    """Readings carried in a topic's values, with their place in broker order; bad records go to the quarantine."""
    return _land_parsed(
        messages.topic_readings(stream, topic, mode),
        lambda batch: batch.select(*messages.BROKER_ORDER, "id", "ts", "temperature"),
        _bad_records, good_path, quarantine_path, checkpoint, (), available_now,
    )


def _bad_records(batch: DataFrame) -> DataFrame:
    """What the quarantine keeps of a bad record: its place, its text and its original bytes."""
    return batch.select("partition", "offset", F.col("value").alias("text"), F.col("raw").alias("value"))


def threshold_alerts(stream: DataFrame, alerts_path: str, quarantine_path: str, checkpoint: str,
                     threshold: float = DEFAULT_THRESHOLD, available_now: bool = True) -> StreamingQuery:
    """Landed lines in, trimmed parse, alerts for readings above the threshold, bad lines quarantined."""
    return parse_and_quarantine(stream, alerts_path, quarantine_path, checkpoint, "trimmed", ("seq", "file"),
                                threshold=threshold, available_now=available_now)


def event_window_counts(stream: DataFrame, delay: str = "5 seconds", size: str = "10 seconds", key: str = "id", ts: str = "ts") -> DataFrame:
    """Per key and event-time window, row counts emitted once the watermark passes the window end.

    Spark's watermark advances between micro-batches and drops a row only when
    its window closed in an earlier batch; the batch operator
    ``operators.event_time.event_window_count`` applies the per-row rule.
    """
    timed = stream.where(F.col(ts).isNotNull()).withColumn("_event_time", seconds_to_timestamp(ts))
    return (
        timed.withWatermark("_event_time", delay)
        .groupBy(key, F.window("_event_time", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")
    )


def word_totals(lines: DataFrame, text: str = "value", how: str = "nonword") -> DataFrame:
    """Running totals per token; run with output mode ``update`` (changed words per batch) or ``complete``."""
    from ..operators.words import tokenize

    return tokenize(lines, text, how).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def fanout(stream: DataFrame, outputs: dict[str, tuple], checkpoint: str, label_col: str = "label",
           available_now: bool = True) -> StreamingQuery:
    """Send one stream to several labelled outputs: ``outputs[label] = (predicate Column, path)``.

    Each micro-batch is persisted once and every label's rows are written to
    its own path, keyed by batch id so a replay replaces itself.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for label, (predicate, path) in outputs.items():
                table_sinks.write_batch(batch.where(predicate).withColumn(label_col, F.lit(label)), path, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, None).start()


def event_window_report(lines: DataFrame, counts_path: str, report_path: str, raw_path: str, checkpoint: str,
                        delay: str = "5 seconds", size: str = "10 seconds", available_now: bool = True) -> list[StreamingQuery]:
    """Window counts over landed lines (id and ts), one report line per closed window, and the raw lines.

    Two queries share the source: one keeps the raw lines, one counts windows
    under the watermark and writes each closed window's count and report line.
    """
    from ..functions.formatting import window_report_line

    parsed = records.good_readings(lines, "line", "id_ts", keep=("seq",))
    counts = event_window_counts(parsed, delay, size)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            table_sinks.write_batch(batch, counts_path, batch_id)
            report = batch.select("id", window_report_line("window_start", "window_end", "cnt").alias("line"))
            table_sinks.write_batch(report, report_path, batch_id)
        finally:
            batch.unpersist()

    window_query = _trigger(
        counts.writeStream.outputMode("append").option("checkpointLocation", os.path.join(checkpoint, "windows")).foreachBatch(write),
        available_now, None,
    ).start()
    raw_query = append_to_table(lines, raw_path, os.path.join(checkpoint, "raw"), available_now=available_now)
    return [window_query, raw_query]


def count_window_report(lines: DataFrame, windows_path: str, input_path: str, checkpoint: str, size: int = 9, slide: int = 3,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Count windows over landed lines (plain parse), plus the parsed input readings labelled 'input'.

    The window query keeps each sensor's count and last readings as state in
    its checkpoint, so windows continue across micro-batches and restarts.
    """
    from . import stateful

    parsed = records.good_readings(lines, "line", "plain", keep=("seq",))
    windows = stateful.count_window(parsed, size, slide)
    window_query = append_to_table(windows, windows_path, os.path.join(checkpoint, "windows"), available_now=available_now)
    labelled = parsed.withColumn("label", F.lit("input"))
    input_query = append_to_table(labelled, input_path, os.path.join(checkpoint, "input"), available_now=available_now)
    return [window_query, input_query]


def word_totals_table(lines: DataFrame, path: str, checkpoint: str, text: str = "value", how: str = "nonword",
                      available_now: bool = True) -> StreamingQuery:
    """Keep a table of each word's total; :func:`latest_totals` reads it.

    The running aggregate's state is in the checkpoint, so a restart or a
    replayed batch leaves exact totals.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed_tables.write_updates(batch, path, batch_id, ["word"], ["cnt"])

    totals = word_totals(lines, text, how)
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, None).start()


def latest_totals(spark: SparkSession, path: str) -> DataFrame:
    """The current total per word; totals only grow, so it is the largest one written."""
    return keyed_tables.read_current(spark, path, "word string, cnt long", ["word"], ["cnt"])


def sql_over_stream(stream: DataFrame, view: str, sql: str, args: dict | None = None) -> DataFrame:
    """Register a stream as temporary view ``view`` and run ``sql`` over it; the result is a stream.

    An insert-only query (selection, projection) runs in append mode; Spark
    refuses append for an updating result such as a plain GROUP BY.
    """
    stream.createOrReplaceTempView(view)
    return stream.sparkSession.sql(sql, args=args or {})


def upsert_lines(lines: DataFrame, updates_path: str, quarantine_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Landed lines in; each id's latest update kept in a keyed table, bad lines quarantined.

    The target table is ``operators.upsert.merge_latest(initial, latest_updates(...))``:
    the last update in arrival order wins, in whichever micro-batch it came.
    """
    parsed = records.parse_readings(lines, "line", "upsert", keep=("seq", "file", "line"))
    return _land_parsed(
        parsed, lambda batch: batch.select("seq", "id", "temperature"), lambda batch: batch.select("seq", "file", F.col("line").alias("text")),
        updates_path, quarantine_path, checkpoint, (), available_now, ("seq",),
    )


def upsert_records(stream: DataFrame, updates_path: str, quarantine_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Like :func:`upsert_lines` for topic records, in broker order."""
    return _land_parsed(
        messages.topic_readings(stream, messages.SENSOR_TOPIC, "upsert"),
        lambda batch: batch.select(*messages.BROKER_ORDER, "id", "temperature"),
        _bad_records, updates_path, quarantine_path, checkpoint, (), available_now, messages.BROKER_ORDER,
    )


def latest_updates(spark: SparkSession, updates_path: str, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Each id's latest update, read from the last snapshot and what came after it; records have ``order=BROKER_ORDER``."""
    kinds = {"partition": "int"}
    schema = ", ".join(f"`{c}` {kinds.get(c, 'long')}" for c in order) + ", id string, temperature double"
    return keyed_tables.read_current(spark, updates_path, schema, ["id"], list(order))


def process_windows(stream: DataFrame, fn, schema: str, size: str = "10 seconds", delay: str = "5 seconds", key: str = "id", ts: str = "ts",
                    order: str = "seq") -> DataFrame:
    """Hand every row of each (key, event-time window) to ``fn`` once, after the watermark passes the window's end.

    ``fn(key, start, end, rows: pandas.DataFrame) -> pandas.DataFrame`` is the
    function that ``operators.time_windows.process_windows`` takes for tables; it
    may return any number of rows of ``schema``.  Open windows keep their rows as
    a list in the state store, so they go on after a restart.  Run it in append mode.
    """
    columns = [order, *[c for c in stream.columns if c != order]]
    timed = stream.where(F.col(ts).isNotNull()).withColumn("_event_time", seconds_to_timestamp(ts)).where("_event_time is not null")
    closed = (
        timed.withWatermark("_event_time", delay)
        .groupBy(F.col(key).alias("_key"), F.window("_event_time", size).alias("_window"))
        .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("_rows"))
        .select("_key", F.col("_window.start").alias("_start"), F.col("_window.end").alias("_end"), "_rows")
    )
    found = to_arrow_schema(StructType.fromDDL(schema))

    def hand_over(batches):
        import pandas as pd
        import pyarrow as pa

        for batch in batches:
            for k, start, end, rows in zip(*(column.to_pylist() for column in batch.columns)):
                given = pd.DataFrame(rows, columns=columns)
                out = fn(k, pd.Timestamp(start).tz_localize(None), pd.Timestamp(end).tz_localize(None), given)
                yield from pa.Table.from_pandas(out, schema=found, preserve_index=False).to_batches()

    return closed.mapInArrow(hand_over, schema)


def windowed_first_min(stream: DataFrame, size: str = "15 seconds", slide: str | None = None, delay: str = "5 seconds",
                       key: str = "id", ts: str = "ts", order: str = "seq", temperature: str = "temperature") -> DataFrame:
    """Per key and event-time window: first-arrived ts, minimum temperature (NaN if any) and count, emitted when closed.

    Runs in append mode: a window is written once, after the watermark
    (``delay`` behind the newest event) passes its end; rows arriving after
    their window closed are dropped.
    """
    from ..operators.time_windows import window_first_min

    timed = stream.where(F.col(ts).isNotNull() & F.col(temperature).isNotNull()).withColumn("_event_time", seconds_to_timestamp(ts))
    return window_first_min(timed.withWatermark("_event_time", delay), F.col("_event_time"), size, slide, key, order, ts, temperature)


def session_first_min(stream: DataFrame, gap: str = "60 seconds", delay: str = "5 seconds", key: str = "id", ts: str = "ts",
                      order: str = "seq", temperature: str = "temperature") -> DataFrame:
    """Per key, event-time sessions closed by ``gap`` without readings, emitted once the watermark passes their end."""
    from ..functions.predicates import nan_aware_min

    timed = stream.where(F.col(ts).isNotNull() & F.col(temperature).isNotNull()).withColumn("_event_time", seconds_to_timestamp(ts))
    return (
        timed.withWatermark("_event_time", delay)
        .groupBy(key, F.session_window("_event_time", gap).alias("s"))
        .agg(F.min_by(ts, order).alias(ts), nan_aware_min(temperature).alias(temperature), F.count(F.lit(1)).alias("cnt"))
        .select(key, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), ts, temperature, "cnt")
    )
