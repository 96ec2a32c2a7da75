"""Keyed operators in arrival order: rolling reduce, retract changelog and user reducers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordered import Running, ordered_scan, position_in_key


def rolling_reduce(df: DataFrame, key: str = "id", order: str = "seq", ts: str = "ts") -> DataFrame:
    """The keyed fold ``(x.id, x.ts + 1, y.temperature)`` emitted at every reading.

    The n-th reading of a key comes out as ``(id, first ts + n - 1, its own
    temperature)``: the closed form of the fold, computed with the skew-safe
    ordered scan instead of a sequential pass per key.  A sum beyond the last
    BIGINT gives null.
    """
    return rolled(ordered_scan(df, [key], [order], rolling_totals(ts)), ts)


def rolling_totals(ts: str = "ts") -> list[Running]:
    """What :func:`rolled` needs to know at each reading: its position and the key's first ts."""
    return [Running("n", "count"), Running("_first_ts", "first", ts)]


def rolled(scanned: DataFrame, ts: str = "ts") -> DataFrame:
    """``scanned`` readings as the fold gives them."""
    return scanned.withColumn(ts, F.try_add(F.col("_first_ts"), F.col("n") - 1)).drop("_first_ts")


def retract_changelog(df: DataFrame, key: str = "id", order: str = "seq", count_name: str = "cn") -> DataFrame:
    """The changelog of a per-key running count, as a retract stream.

    A key's first row gives ``(is_add=true, key, 1)``; its n-th gives
    ``(false, key, n - 1)`` then ``(true, key, n)``.  N rows over K keys give
    2N - K changes; applying them in ``(order, is_add)`` order leaves each key's count.
    """
    return changes(position_in_key(df.select(order, key), [key], [order], name="_n"), key, order, count_name)


def changes(numbered: DataFrame, key: str = "id", order: str = "seq", count_name: str = "cn") -> DataFrame:
    """The changelog of rows whose position in their key is ``_n``."""
    retract = F.struct(F.lit(False).alias("is_add"), (F.col("_n") - 1).alias(count_name))
    add = F.struct(F.lit(True).alias("is_add"), F.col("_n").alias(count_name))
    both = F.when(F.col("_n") == 1, F.array(add)).otherwise(F.array(retract, add))
    return numbered.select(order, key, F.explode(both).alias("_c")).select(
        order, "_c.is_add", key, F.col(f"_c.{count_name}").cast("long").alias(count_name)
    )


def reduce_rolling(
    df: DataFrame,
    reducer: Callable[[tuple, tuple], tuple],
    schema: str,
    key: str = "id",
    order: str = "seq",
    fields: tuple[str, ...] = ("id", "ts", "temperature"),
    associative: bool = False,
) -> DataFrame:
    """Fold a caller's two-argument ``reducer`` over each key's rows in arrival order, emitting every step.

    ``reducer(acc, row) -> acc`` works on tuples of ``fields``; the output row
    for each input row is ``(order, *acc)``.  With ``associative=True`` the fold
    runs range by range in parallel (the combine of range totals is again the
    reducer), so a hot key is split across tasks; otherwise a key's rows meet in
    one task.  Either way rows stream through in order, and memory holds one
    accumulator.
    """
    from .udf_reduce import fold_associative, fold_sequential

    fn = fold_associative if associative else fold_sequential
    return fn(df, reducer, schema, key, order, fields)


def reduce_windows(
    df: DataFrame,
    reducer: Callable[[tuple, tuple], tuple],
    schema: str,
    window_keys: tuple[str, ...],
    order: str = "seq",
    fields: tuple[str, ...] = ("id", "ts", "temperature"),
) -> DataFrame:
    """Fold ``reducer`` over the rows of each window group (keys in ``window_keys``) in arrival order.

    Windows are bounded groups, so each is folded where its rows meet
    (``applyInPandas``); the output is one row ``(*window_keys, *acc)`` per window.
    """
    from .udf_reduce import fold_groups

    return fold_groups(df, reducer, schema, window_keys, order, fields)
