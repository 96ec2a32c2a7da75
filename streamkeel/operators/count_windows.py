"""Count windows: per key, windows of the last ``size`` rows that fire every ``slide`` rows.

Each key's rows are numbered ``n = 1, 2, ...`` in arrival order with the
skew-safe :func:`~streamkeel.operators.ordered.position_in_key`.  A row then
belongs to the windows ending at the multiples of ``slide`` in
``[n, n + size - 1]`` (at most ``ceil(size / slide)`` of them); exploding rows
into their windows turns the count window into a plain grouped aggregate on
``(key, window end)``, which Spark combines map-side.  No task ever holds more
than one window's rows, however hot the key.

The reducer is the reference one: the window's first ``ts`` and its minimum
temperature, NaN when any reading in the window is NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.predicates import nan_aware_min
from .ordered import position_in_key


def first_ts_min_temperature(n_col: str = "_n", ts: str = "ts", temperature: str = "temperature"):
    """Aggregates of the first-ts / minimum-temperature window reducer."""
    return [F.min_by(ts, n_col).alias(ts), nan_aware_min(temperature).alias(temperature)]


def count_window(
    df: DataFrame,
    size: int = 9,
    slide: int = 3,
    key: str = "id",
    order: tuple[str, ...] = ("seq",),
    ts: str = "ts",
    temperature: str = "temperature",
    numbered: bool = False,
    fires: Column | bool = True,
) -> DataFrame:
    """Per key, on every ``slide``-th row, reduce the last ``size`` rows (fewer before the window fills).

    With ``slide == size`` this is the tumbling count window: only full blocks fire.
    Returns ``key, n, ts, temperature`` with ``n`` the row count at firing.
    Pass ``numbered=True`` when ``df`` already has the position column ``_n``.
    Only rows for which ``fires`` holds make a window fire.
    """
    if size < 1 or slide < 1:
        raise ValueError("size and slide must be positive")
    rows = df if numbered else position_in_key(df, [key], list(order), name="_n")
    first_end = F.ceil(F.col("_n") / slide) * slide
    last_end = F.col("_n") + size - 1
    ends = F.when(
        first_end <= last_end, F.sequence(first_end.cast("long"), last_end.cast("long"), F.lit(slide).cast("long"))
    ).otherwise(F.array().cast("array<long>"))
    firing = F.when(fires if isinstance(fires, Column) else F.lit(fires), F.col("_n"))
    exploded = rows.select(key, "_n", ts, temperature, firing.alias("_firing"), F.explode(ends).alias("_end"))
    fired = (
        exploded.groupBy(key, "_end")
        .agg(F.max("_firing").alias("_last"), *first_ts_min_temperature("_n", ts, temperature))
        # a window fires when its last row arrives; ends past the key's last row never fire
        .where(F.col("_last") == F.col("_end"))
    )
    return fired.select(key, F.col("_end").alias("n"), ts, temperature)


def tumbling_count_window(df: DataFrame, size: int = 5, **kw) -> DataFrame:
    """Per key, each full block of ``size`` rows reduced; a partial last block gives nothing."""
    return count_window(df, size=size, slide=size, **kw)
