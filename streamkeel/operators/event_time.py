"""Event-time watermarks and late rows over input taken in arrival order.

The watermark follows the bounded-out-of-orderness rule: at a row it is the
largest event time among rows that arrived before it, over all keys, minus a
fixed delay.  A row is late when the end of its window is at or below the
watermark it meets, so an old row still counts while its window is open.

On a batch input this is computed exactly with the ordered scan
(global prefix maximum without a single-partition window).  On a stream,
``withWatermark`` gives Spark's rule instead, which advances once per
micro-batch (see ``streamkeel.streaming``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordered import Running, ordered_scan
from .time_windows import seconds_to_timestamp


def with_watermark_column(df: DataFrame, delay_seconds: int = 5, ts: str = "ts", order: str | tuple[str, ...] = "seq", name: str = "watermark") -> DataFrame:
    """Attach the watermark each row meets: the largest earlier ``ts`` (nulls ignored) minus the delay, or null.

    ``order`` is the arrival order: one column or several (the first numeric).
    """
    orders = [order] if isinstance(order, str) else list(order)
    scanned = ordered_scan(df, [], orders, [Running("_maxts", "max", ts, inclusive=False)])
    return scanned.withColumn(name, F.try_subtract(F.col("_maxts"), F.lit(delay_seconds))).drop("_maxts")


def window_start_seconds(ts: str, size_seconds: int):
    return F.try_subtract(F.col(ts), F.pmod(F.col(ts), F.lit(size_seconds)))


def bounds(start: str, size_seconds: int) -> list[Column]:
    """The window starting at the epoch seconds ``start``, as the timestamps ``window_start`` and ``window_end``."""
    end = F.try_add(F.col(start), F.lit(size_seconds))
    return [seconds_to_timestamp(start).alias("window_start"), seconds_to_timestamp(end).alias("window_end")]


def mark_late(df: DataFrame, size_seconds: int = 10, delay_seconds: int = 5, ts: str = "ts", order: str | tuple[str, ...] = "seq") -> DataFrame:
    """Rows with a non-null ts, each with its ``watermark`` and ``late`` flag for ``size_seconds`` windows."""
    kept = df.where(F.col(ts).isNotNull())
    marked = with_watermark_column(kept, delay_seconds, ts, order)
    end = F.try_add(window_start_seconds(ts, size_seconds), F.lit(size_seconds))
    return marked.withColumn("late", F.coalesce(end <= F.col("watermark"), F.lit(False)))


def late_rows(df: DataFrame, size_seconds: int = 10, delay_seconds: int = 5, ts: str = "ts", order: str = "seq", key: str = "id") -> DataFrame:
    """The rows a windowed count drops as late, with the watermark each met."""
    return mark_late(df, size_seconds, delay_seconds, ts, order).where("late").select(order, key, ts, "watermark")


def late_counts(df: DataFrame, size_seconds: int = 10, delay_seconds: int = 5, ts: str = "ts", order: str | tuple[str, ...] = "seq", key: str = "id") -> DataFrame:
    """Per key, late rows beside all rows with a ts."""
    marked = mark_late(df, size_seconds, delay_seconds, ts, order)
    return marked.groupBy(key).agg(
        F.sum(F.col("late").cast("long")).alias("late"), F.count(F.lit(1)).alias("total")
    )


def event_window_count(df: DataFrame, size_seconds: int = 10, delay_seconds: int = 5, ts: str = "ts", order: str | tuple[str, ...] = "seq", key: str = "id") -> DataFrame:
    """Per key and event-time window, the rows that were not late; every window with one is emitted."""
    marked = mark_late(df, size_seconds, delay_seconds, ts, order).where(~F.col("late"))
    start = window_start_seconds(ts, size_seconds)
    return (
        marked.groupBy(key, start.alias("_start"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(key, *bounds("_start", size_seconds), "cnt")
    )


def split_marked(marked: DataFrame, size_seconds: int = 10, ts: str = "ts", order: str = "seq", key: str = "id") -> tuple[DataFrame, DataFrame]:
    """From rows marked by :func:`mark_late`: the window count of on-time rows, and the late rows."""
    start = window_start_seconds(ts, size_seconds)
    counts = (
        marked.where(~F.col("late"))
        .groupBy(key, start.alias("_start"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(key, *bounds("_start", size_seconds), "cnt")
    )
    late = marked.where("late").select(order, key, ts, "watermark")
    return counts, late
