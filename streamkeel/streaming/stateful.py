"""Keyed state on streams: operators that emit one row per input row, in arrival order.

Spark's ``update`` output mode gives one row per key per micro-batch; these
operators instead give the per-record output of a keyed rolling operator (a
running count for every token, a changelog pair for every reading, a count
window every ``slide`` readings).  Each is ``groupBy(key).applyInPandasWithState``:
the function receives all of a key's rows of one micro-batch, sorts them by
the arrival-order columns and continues from the key's stored state.  State
lives in the query's checkpoint, so a restarted query continues where it
stopped.  A hot key's rows of one micro-batch meet in one call, which the
trigger size (``maxFilesPerTrigger`` / ``maxOffsetsPerTrigger``) bounds.

The output equals the batch operators of ``streamkeel.operators`` when
micro-batches arrive in arrival order.  Doubles leave the pandas function with
a NaN flag beside them, because pandas output turns NaN into null.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

NO_TIMEOUT = GroupStateTimeout.NoTimeout


def _batch_rows(pdfs, order: list[str]) -> pd.DataFrame:
    pdf = pd.concat(list(pdfs), ignore_index=True)
    return pdf.sort_values(order, kind="stable").reset_index(drop=True)


def _flag_nan(df: DataFrame, col: str) -> DataFrame:
    """Mark NaN in Spark, before pandas conversion turns both NaN and null into NaN."""
    return df.withColumn(f"_{col}_nan", F.coalesce(F.isnan(col), F.lit(False)))


def _restore_nan(df: DataFrame, col: str) -> DataFrame:
    flag = f"_{col}_nan"
    return df.withColumn(col, F.when(F.col(flag), F.lit(float("nan"))).otherwise(F.col(col))).drop(flag)


def running_count(stream: DataFrame, key: str, order: list[str], name: str = "cnt") -> DataFrame:
    """For every row, the number of rows of its key so far (itself included)."""
    cols = [*order, key]
    fields = ", ".join(f"{c} {stream.schema[c].dataType.simpleString()}" for c in cols)
    out_schema = f"{fields}, {name} long"

    def fn(k, pdfs, state):
        pdf = _batch_rows(pdfs, order)
        start = state.get[0] if state.exists else 0
        pdf[name] = start + np.arange(1, len(pdf) + 1, dtype="int64")
        state.update((int(start + len(pdf)),))
        yield pdf[[*cols, name]]

    return stream.select(*cols).groupBy(key).applyInPandasWithState(fn, out_schema, "n long", "append", NO_TIMEOUT)


def retract_changelog(stream: DataFrame, key: str = "id", order: str = "seq", name: str = "cn") -> DataFrame:
    """The retract changelog of a per-key running count: (false, n - 1) then (true, n) per row after the first."""
    key_type = stream.schema[key].dataType.simpleString()
    out_schema = f"{order} long, is_add boolean, {key} {key_type}, {name} long"

    def fn(k, pdfs, state):
        pdf = _batch_rows(pdfs, [order])
        n = state.get[0] if state.exists else 0
        rows = []
        for o in pdf[order]:
            n += 1
            if n > 1:
                rows.append((o, False, k[0], n - 1))
            rows.append((o, True, k[0], n))
        state.update((int(n),))
        yield pd.DataFrame(rows, columns=[order, "is_add", key, name])

    return stream.select(order, key).groupBy(key).applyInPandasWithState(fn, out_schema, "n long", "append", NO_TIMEOUT)


def rolling_reduce(stream: DataFrame, key: str = "id", order: str = "seq", ts: str = "ts", temperature: str = "temperature") -> DataFrame:
    """Per key, every reading as (n, first ts + n - 1, its own temperature); state holds (first ts, n)."""
    key_type = stream.schema[key].dataType.simpleString()
    out_schema = f"{order} long, {key} {key_type}, n long, {ts} long, {temperature} double, _{temperature}_nan boolean"

    def fn(k, pdfs, state):
        pdf = _batch_rows(pdfs, [order])
        first, n = state.get if state.exists else (int(pdf[ts].iloc[0]), 0)
        ns = n + np.arange(1, len(pdf) + 1, dtype="int64")
        out = pd.DataFrame({
            order: pdf[order], key: k[0], "n": ns, ts: first + ns - 1,
            temperature: pdf[temperature], f"_{temperature}_nan": pdf[f"_{temperature}_nan"],
        })
        state.update((int(first), int(n + len(pdf))))
        yield out

    out = _flag_nan(stream.select(order, key, ts, temperature), temperature).groupBy(key).applyInPandasWithState(
        fn, out_schema, "first_ts long, n long", "append", NO_TIMEOUT
    )
    return _restore_nan(out, temperature)


def count_window(stream: DataFrame, size: int = 9, slide: int = 3, key: str = "id", order: str = "seq", ts: str = "ts", temperature: str = "temperature") -> DataFrame:
    """Per key, on every ``slide``-th row, the first ts and minimum temperature of the last ``size`` rows.

    State holds the key's row count and its last ``size - 1`` (ts, temperature)
    pairs, so it stays small however long the stream runs.  Temperatures are
    kept in state as their exact text (``repr``), which also carries NaN.
    """
    key_type = stream.schema[key].dataType.simpleString()
    out_schema = f"{key} {key_type}, n long, {ts} long, {temperature} double, _{temperature}_nan boolean"
    keep = size - 1

    def fn(k, pdfs, state):
        pdf = _batch_rows(pdfs, [order])
        if state.exists:
            n, tail_ts, tail_t = state.get
            tail_ts, tail_t = list(tail_ts), [float(x) for x in tail_t]
        else:
            n, tail_ts, tail_t = 0, [], []
        out = []
        for t_s, t_v in zip(pdf[ts].tolist(), pdf[temperature].tolist()):
            n += 1
            tail_ts.append(int(t_s))
            tail_t.append(float(t_v))
            window_ts, window_t = tail_ts[-size:], tail_t[-size:]
            if n % slide == 0 and (slide < size or len(window_t) == size):
                low = float("nan") if any(v != v for v in window_t) else min(window_t)
                out.append((k[0], n, window_ts[0], low, low != low))
            tail_ts, tail_t = tail_ts[-keep:] if keep else [], tail_t[-keep:] if keep else []
        state.update((int(n), tail_ts, [repr(v) for v in tail_t]))
        yield pd.DataFrame(out, columns=[key, "n", ts, temperature, f"_{temperature}_nan"])

    out = stream.select(order, key, ts, temperature).groupBy(key).applyInPandasWithState(
        fn, out_schema, "n long, tail_ts array<long>, tail_t array<string>", "append", NO_TIMEOUT
    )
    return _restore_nan(out, temperature)


def first_arrivals(stream: DataFrame, keys: tuple[str, ...] = ("id", "ts", "temperature"), order: str = "seq",
                   keep_for_seconds: int | None = None) -> DataFrame:
    """Drop re-deliveries: each key combination is emitted once, as its first arrival; seen keys stay in state.

    By default a key is remembered for the life of the query, which is exact
    but lets state grow with the number of distinct readings.  With
    ``keep_for_seconds`` a key is forgotten that long after its last delivery,
    by the clock of the cluster; a re-delivery after that is emitted again.  No
    reading is dropped for its event time, however old.  Spark then runs empty
    batches to expire keys; a query with an ``availableNow`` trigger ends only if
    ``spark.sql.streaming.noDataMicroBatches.enabled`` is false.
    """
    cols = stream.columns
    doubles = [c for c in cols if stream.schema[c].dataType.simpleString() == "double"]
    fields = ", ".join(f"{c} {stream.schema[c].dataType.simpleString()}" for c in cols)
    out_schema = fields + "".join(f", _{c}_nan boolean" for c in doubles)

    def fn(k, pdfs, state):
        if state.hasTimedOut:
            state.remove()
            return
        pdf = _batch_rows(pdfs, [order])
        if keep_for_seconds is not None:
            state.setTimeoutDuration(keep_for_seconds * 1000)
        if state.exists:
            return
        state.update((True,))
        yield pdf.iloc[[0]][[*cols, *[f"_{c}_nan" for c in doubles]]]

    flagged = stream
    for c in doubles:
        flagged = _flag_nan(flagged, c)
    timeout = NO_TIMEOUT if keep_for_seconds is None else GroupStateTimeout.ProcessingTimeTimeout
    grouped = flagged.groupBy(*[F.col(k) for k in keys])
    out = grouped.applyInPandasWithState(fn, out_schema, "seen boolean", "append", timeout)
    for c in doubles:
        out = _restore_nan(out, c)
    return out
