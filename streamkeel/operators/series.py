"""Readings in event-time order: episodes above a threshold, and evenly spaced series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.predicates import above
from .ordered import Running, ordered_scan
from .time_windows import seconds_to_timestamp


def episodes(df: DataFrame, threshold: float = 30.0, key: str = "id", ts: str = "ts", order: str = "seq", temperature: str = "temperature") -> DataFrame:
    """Per key, unbroken runs of readings above ``threshold`` by event time, then arrival.

    The scan tells each reading how many readings at or below the threshold
    came before it, which numbers the episodes, and what the reading before it
    was.  Only hot readings and the one that ends an episode are then grouped,
    so neither step gathers a sensor's readings in one task.
    """
    rows = df.select(key, order, ts, temperature, above(temperature, threshold).alias("_hot"))
    scanned = ordered_scan(rows, [key], [ts, order], [
        Running("_episode", "sum", (~F.col("_hot")).cast("long"), inclusive=False),
        Running("_before", "max", F.struct(ts, order, "_hot"), inclusive=False),
    ])
    hot = F.col("_hot")
    return (
        scanned.where(hot | F.col("_before._hot"))
        .groupBy(key, "_episode")
        .agg(
            F.min(F.when(hot, F.struct(ts, order))).alias("_first"),
            F.max(F.when(hot, F.col(ts))).alias("last_ts"),
            F.max(F.when(~hot, F.col(ts))).alias("end_ts"),
            F.max(F.when(hot, F.col(temperature))).alias("peak"),
            F.count(F.when(hot, 1)).alias("cnt"),
        )
        .where("cnt > 0")
        .select(key, F.col(f"_first.{order}").alias("first_seq"), F.col(f"_first.{ts}").alias("start_ts"), "last_ts", "end_ts", "peak", "cnt")
    )


def steps_since_epoch(ts: str, size_seconds: int) -> Column:
    """The number of the step of ``size_seconds`` that holds ``ts``; steps before 1970 are negative."""
    whole = F.expr(f"`{ts}` div {size_seconds}")
    return whole - (F.col(ts) % size_seconds < 0).cast("long")


def filled_series(df: DataFrame, step_seconds: int = 60, longest_carry: int = 10, key: str = "id", ts: str = "ts", order: str = "seq",
                  temperature: str = "temperature") -> DataFrame:
    """One temperature per key and step of time: the step's last one, carried over at most ``longest_carry`` empty steps.

    Nothing is carried beyond a key's last reading, and a gap of years gives
    no more rows than a short one.  Rows are reduced to one per key and step
    before a key's steps meet.
    """
    steps = df.groupBy(key, steps_since_epoch(ts, step_seconds).alias("_step")).agg(
        F.max_by(temperature, F.struct(ts, order)).alias(temperature), F.count(F.lit(1)).alias("cnt")
    )
    following = steps.withColumn("_next", F.lead("_step").over(Window.partitionBy(key).orderBy("_step")))
    # a key's last step has no next one, and nothing is carried from it; least() skips a gap beyond a BIGINT
    empty = F.least(F.try_subtract(F.col("_next"), F.col("_step") + 1), F.lit(longest_carry))
    offsets = F.sequence(F.lit(0).cast("long"), F.when(F.col("_next").isNotNull(), empty).otherwise(0))
    filled = following.withColumn("_offset", F.explode(offsets))
    start = F.try_multiply(F.col("_step") + F.col("_offset"), F.lit(step_seconds))
    return filled.select(
        key, seconds_to_timestamp(start).alias("minute"), temperature, F.when(F.col("_offset") == 0, F.col("cnt")).otherwise(0).alias("cnt")
    )


def window_spikes(df: DataFrame, distance: float, key: str = "id", start: str = "_start", order: str = "seq", temperature: str = "temperature") -> DataFrame:
    """Per key and window ``start``: count, median and the rows further than ``distance`` from it, by ``order``.

    Rows are listed only for windows whose lowest or highest value is that far
    out, so a window of very many rows is counted without holding them.
    """
    windows = df.groupBy(key, start).agg(
        F.count(F.lit(1)).alias("cnt"), F.median(temperature).alias("median"), F.min(temperature).alias("_low"), F.max(temperature).alias("_high")
    )
    far = (F.col("_high") - F.col("median") > distance) | (F.col("median") - F.col("_low") > distance)
    spiky = windows.where(far).select(F.col(key).alias("_k"), F.col(start).alias("_s"), "median")
    rows = df.join(spiky, df[key].eqNullSafe(spiky["_k"]) & (df[start] == spiky["_s"])).where(F.abs(F.col(temperature) - F.col("median")) > distance)
    listed = rows.groupBy("_k", "_s").agg(F.sort_array(F.collect_list(order)).alias("spikes"))
    joined = windows.join(listed, windows[key].eqNullSafe(listed["_k"]) & (windows[start] == listed["_s"]), "left")
    return joined.select(key, start, "cnt", "median", F.coalesce("spikes", F.array().cast("array<bigint>")).alias("spikes"))
