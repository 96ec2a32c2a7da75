"""Per-record operators: parse, filter, project, tag, route, merge and label readings."""

from __future__ import annotations

from functools import reduce

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.formatting import record_message
from ..functions.parsing import parse_lines
from ..functions.predicates import DEFAULT_THRESHOLD, HIGH, LOW, above, high_low

def parse_readings(df: DataFrame, line_col: str = "line", mode: str = "plain", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``line_col`` into ``ok, id, ts, temperature`` next to the ``keep`` columns.

    Every input row stays; ``ok`` tells good from bad so one pass feeds both the
    typed table and the quarantine (see :func:`split_good_bad`).
    """
    return parse_lines(df, line_col, mode, keep)


def good_readings(df: DataFrame, line_col: str = "line", mode: str = "plain", keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the lines that parse, as typed readings; bad lines are skipped without failing."""
    return parse_readings(df, line_col, mode, keep).where("ok").drop("ok")


def split_good_bad(parsed: DataFrame, quarantine_cols: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Good readings and the quarantine rows (``quarantine_cols`` of the bad lines) of a parsed frame."""
    good = parsed.where("ok").drop("ok")
    bad = parsed.where(~F.col("ok")).select(*quarantine_cols)
    return good, bad


def filter_threshold(df: DataFrame, threshold: float = DEFAULT_THRESHOLD, col: str = "temperature") -> DataFrame:
    """Readings strictly above ``threshold``; NaN and null are not above.  Pushed into the scan when possible."""
    return df.where(above(col, threshold))


def project_filter(df: DataFrame, sensor: str, columns: tuple[str, ...] = ("id", "temperature"), key: str = "id") -> DataFrame:
    """One sensor's rows, projected to ``columns``; the equality reaches the Parquet scan."""
    return df.where(F.col(key) == F.lit(sensor)).select(*columns)


def split_tag(df: DataFrame, threshold: float = DEFAULT_THRESHOLD, col: str = "temperature", tags_col: str = "tags") -> DataFrame:
    """Tag each reading with its routes: ``['high']`` above the threshold, else ``['low']``."""
    return df.withColumn(tags_col, F.array(high_low(col, threshold)))


def select_tags(df: DataFrame, wanted: tuple[str, ...], tags_col: str = "tags") -> DataFrame:
    """Readings carrying any of the ``wanted`` tags."""
    return df.where(F.arrays_overlap(F.col(tags_col), F.array(*[F.lit(t) for t in wanted])))


def union_streams(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Merge same-shaped frames or streams by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), others, first)


def route_with_all(df: DataFrame, tags_col: str = "tags", route_col: str = "route", all_route: str = "all") -> DataFrame:
    """Each reading once under each of its tags and once under ``all_route``, in one pass.

    Equal to the union of ``select_tags`` for every tag and the whole input,
    but the input is read once instead of once per branch.
    """
    routes = F.array_union(F.col(tags_col), F.array(F.lit(all_route)))
    return df.withColumn(route_col, F.explode(routes)).drop(tags_col)


def connect_map(first: DataFrame, second: DataFrame, map_first, map_second) -> DataFrame:
    """Merge two differently shaped frames after mapping each with its own function.

    Columns one side lacks are null on its rows.
    """
    return map_first(first).unionByName(map_second(second), allowMissingColumns=True)


def warning_health(df: DataFrame, threshold: float = DEFAULT_THRESHOLD, col: str = "temperature") -> DataFrame:
    """High readings as (temperature, 'warning'), the rest as (null temperature, 'health'), in one projection."""
    hot = above(col, threshold)
    return df.withColumn(col, F.when(hot, F.col(col))).withColumn(
        "status", F.when(hot, F.lit("warning")).otherwise(F.lit("health"))
    )


def label_outputs(df: DataFrame, labels: dict[str, Column], label_col: str = "label") -> DataFrame:
    """One row per (row, label) whose predicate holds; the input is read once for every label."""
    tagged = F.array(*[F.when(pred, F.lit(name)) for name, pred in labels.items()])
    return df.withColumn(label_col, F.explode(tagged)).where(F.col(label_col).isNotNull())


def format_records(df: DataFrame, keep: tuple[str, ...] = (), value_col: str = "value") -> DataFrame:
    """Render readings as ``CaseClass(id,ts,temperature)`` text messages."""
    return df.select(*keep, record_message().alias(value_col))


__all__ = [
    "HIGH", "LOW", "parse_readings", "good_readings", "split_good_bad",
    "filter_threshold", "project_filter", "split_tag", "select_tags", "union_streams",
    "route_with_all", "connect_map", "warning_health", "label_outputs", "format_records",
]


def filter_with(df: DataFrame, predicate, column: str | None = None) -> DataFrame:
    """Keep rows passing a user predicate.

    ``predicate`` is a Column (stays in generated code), or a Python function
    of one value returning a boolean, applied to ``column`` as a vectorised
    pandas function (Arrow batches, not one call per row).
    """
    if isinstance(predicate, Column):
        return df.where(predicate)
    if column is None:
        raise ValueError("a Python predicate needs the column it reads")

    @F.pandas_udf("boolean")
    def keep(values: pd.Series) -> pd.Series:
        return values.map(lambda v: bool(predicate(v)) if v is not None else False)

    return df.where(keep(F.col(column)))
