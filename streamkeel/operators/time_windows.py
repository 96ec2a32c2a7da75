"""Event-time and processing-time windows per key: tumbling, sliding and session windows.

Tumbling and sliding windows are ``groupBy(key, window(...))`` aggregates, so a
hot key is spread over its many windows and combined map-side.  Session
windows are found among the distinct seconds of a key (see ``sessions``) rather
than with Spark's session-window operator, whose batch plan sorts every row of a
key in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.predicates import above, nan_aware_min


# The whole seconds that a TIMESTAMP, a 64-bit count of microseconds, can hold.
MIN_SECONDS = -9223372036854
MAX_SECONDS = 9223372036854


def window_start(ts: Column | str, size_seconds: int) -> Column:
    """Start of the tumbling window holding ``ts``; null where it lies before the first BIGINT."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.try_subtract(ts, F.pmod(ts, F.lit(size_seconds)))


def seconds_to_timestamp(ts: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP (rendered in the session time zone, UTC for these jobs).

    A value that no TIMESTAMP can hold (a corrupt clock) gives null instead of
    failing the whole job with an overflow.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.when(ts.between(MIN_SECONDS, MAX_SECONDS), F.timestamp_seconds(ts))


def window_first_min(
    df: DataFrame,
    time_col: Column,
    size: str,
    slide: str | None = None,
    key: str = "id",
    order: str = "seq",
    ts: str = "ts",
    temperature: str = "temperature",
) -> DataFrame:
    """Per key and window: the ts of the first-arrived row, the minimum temperature (NaN if any NaN) and the row count.

    ``time_col`` may be event time (``timestamp_seconds(ts)``) or arrival time.
    """
    window = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (
        df.groupBy(key, window.alias("w"))
        .agg(
            F.min_by(ts, order).alias(ts),
            nan_aware_min(temperature).alias(temperature),
            F.count(F.lit(1)).alias("cnt"),
        )
        .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), ts, temperature, "cnt")
    )


def event_windows_first_min(
    df: DataFrame,
    size_seconds: int,
    slide_seconds: int | None = None,
    key: str = "id",
    order: str = "seq",
    ts: str = "ts",
    temperature: str = "temperature",
) -> DataFrame:
    """Per key and event-time window of epoch seconds ``[start, start + size)``: first-arrived ts, minimum, count.

    Windows start at multiples of ``slide_seconds`` (default: tumbling).  The
    windows that overlap one another are grouped apart, each in a pass of its own
    over ``df``, so a task that combines rows never holds more groups than it
    reads rows.  Starts are computed on integers; only the output bounds become
    timestamps, so every row counts even when its clock is corrupt (its bounds
    are then null).
    """
    slide = slide_seconds or size_seconds
    overlapping = -(-size_seconds // slide)
    every = overlapping * slide
    known = df.where(F.col(ts).isNotNull())

    def disjoint_windows(first: int) -> DataFrame:
        """The windows that start at ``first`` seconds and at every ``every`` seconds before and after."""
        since_start = F.pmod(F.pmod(ts, F.lit(every)) - F.lit(first), F.lit(every))
        return (
            known.where(since_start < size_seconds)
            .groupBy(key, F.try_subtract(F.col(ts), since_start).alias("_start"))
            .agg(F.min_by(ts, order).alias(ts), nan_aware_min(temperature).alias(temperature), F.count(F.lit(1)).alias("cnt"))
        )

    return reduce(DataFrame.unionAll, map(disjoint_windows, range(0, every, slide))).select(
        key,
        seconds_to_timestamp("_start").alias("window_start"),
        seconds_to_timestamp(F.try_add(F.col("_start"), F.lit(size_seconds))).alias("window_end"),
        ts,
        temperature,
        "cnt",
    )


def hourly_high_counts(df: DataFrame, key: str = "id", ts: str = "ts", col: str = "temperature", threshold: float = 30.0, size_seconds: int = 3600) -> DataFrame:
    """Per key and event-time window, readings above the threshold beside all readings; windows with a hot reading only."""
    start = window_start(ts, size_seconds)
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(key, start.alias("_start"))
        .agg(F.sum(above(col, threshold).cast("long")).alias("cnt_high"), F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt_high") > 0)
        .select(key, seconds_to_timestamp("_start").alias("window_start"), "cnt_high", "cnt")
    )


def window_rows(df: DataFrame, size_seconds: int = 10, key: str = "id", ts: str = "ts", order: str = "seq", value: str = "temperature") -> DataFrame:
    """Per key and event-time window: the rows' order values and values as lists in arrival order.

    The lists are the output itself, so each window's rows meet in one place;
    a window is as large as one sensor's readings in ``size_seconds`` of event time.
    """
    rows = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    start = window_start(ts, size_seconds)
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(key, start.alias("_start"))
        .agg(rows.alias("_rows"))
        .select(
            key,
            seconds_to_timestamp("_start").alias("window_start"),
            seconds_to_timestamp(F.try_add(F.col("_start"), F.lit(size_seconds))).alias("window_end"),
            F.col("_rows.o").alias(f"{order}s"),
            F.col("_rows.v").alias(f"{value}s"),
            F.size("_rows").cast("long").alias("cnt"),
        )
    )


def process_windows(df: DataFrame, fn, schema: str, size_seconds: int = 10, key: str = "id", ts: str = "ts", order: str = "seq") -> DataFrame:
    """Hand each (key, event-time window) with its bounds and rows in arrival order to ``fn``.

    ``fn(key, start, end, rows: pandas.DataFrame) -> pandas.DataFrame`` may emit
    any number of rows of ``schema``.  Runs as ``applyInPandas`` on one group per window.
    """
    start = window_start(ts, size_seconds)

    def bound(seconds: Column) -> Column:
        """A pandas time, which counts nanoseconds; missing outside the years 1678 to 2261."""
        return F.when(F.abs(F.try_add(seconds, F.lit(1))) < 9_214_646_400, F.timestamp_seconds(seconds))

    staged = (
        df.where(F.col(ts).isNotNull())
        .withColumn("_start", start)
        .withColumn("_ws", bound(start))
        .withColumn("_we", bound(F.try_add(start, F.lit(size_seconds))))
    )

    def per_window(pdf):
        pdf = pdf.sort_values(order, kind="stable")
        k, start, end = pdf[key].iloc[0], pdf["_ws"].iloc[0], pdf["_we"].iloc[0]
        return fn(k, start, end, pdf.drop(columns=["_start", "_ws", "_we"]).reset_index(drop=True))

    return staged.groupBy(key, "_start").applyInPandas(per_window, schema=schema)


def sessions(
    df: DataFrame,
    gap_seconds: int = 60,
    key: str = "id",
    ts: str = "ts",
    order: str = "seq",
    temperature: str = "temperature",
) -> DataFrame:
    """Per key, event-time sessions that end after ``gap_seconds`` without a reading.

    A session starts where ts exceeds the previous ts by more than the gap, so
    readings exactly one gap apart share a session, and a session spans
    ``[first ts, last ts + gap)``.  Readings are first reduced to one row per key
    and second, combined map-side.  The windows that then find the sessions hold
    at most one row per second of event time, however many readings a sensor sends.
    """
    seconds = df.groupBy(key, ts).agg(
        F.min(order).alias("_order"), nan_aware_min(temperature).alias(temperature), F.count(F.lit(1)).alias("cnt")
    )
    by_time = Window.partitionBy(key).orderBy(F.col(ts))
    opens = F.coalesce(F.try_subtract(F.col(ts), F.lag(ts).over(by_time)) <= gap_seconds, F.lit(False))
    numbered = seconds.withColumn("_open", (~opens).cast("long")).withColumn("_session", F.sum("_open").over(by_time))
    return (
        numbered.groupBy(key, "_session")
        .agg(
            F.min(ts).alias("_first"),
            F.max(ts).alias("_last"),
            F.min_by(ts, "_order").alias(ts),
            nan_aware_min(temperature).alias(temperature),
            F.sum("cnt").alias("cnt"),
        )
        .select(
            key,
            seconds_to_timestamp("_first").alias("session_start"),
            seconds_to_timestamp(F.try_add(F.col("_last"), F.lit(gap_seconds))).alias("session_end"),
            ts,
            temperature,
            "cnt",
        )
    )


def pauses(df: DataFrame, min_gap_seconds: int = 600, key: str = "id", ts: str = "ts") -> DataFrame:
    """Per key, gaps in event time longer than ``min_gap_seconds`` between consecutive readings (sorted by ts).

    Works on the distinct seconds of a key, so a hot sensor's readings are
    reduced before they meet.  ``seconds`` is null where a gap exceeds a BIGINT.
    """
    seconds = df.where(F.col(ts).isNotNull()).select(key, ts).distinct()
    before = seconds.withColumn("_prev", F.lag(ts).over(Window.partitionBy(key).orderBy(ts))).where("_prev is not null")
    gap = F.try_subtract(F.col(ts), F.col("_prev"))
    return before.where(F.coalesce(gap > min_gap_seconds, F.lit(True))).select(
        key,
        seconds_to_timestamp("_prev").alias("pause_start"),
        seconds_to_timestamp(ts).alias("pause_end"),
        gap.alias("seconds"),
    )
