"""Comparing Spark results with reference SQL run by DuckDB over the same tables, as multisets.

Both sides are read through Arrow, so nulls stay nulls and NaN stays NaN.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pyarrow as pa

TABLES = ("sensor_readings", "sensor_lines", "sensor_messages", "word_lines", "sensor_sink")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duckdb_table(sql: str, data_dir: str) -> pa.Table:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def spark_table(df) -> pa.Table:
    return df.toArrow()


def _norm(v, digits=None):
    if isinstance(v, float) and digits is not None and math.isfinite(v):
        return round(v, digits)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(table: pa.Table, digits: int | None = None) -> Counter:
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return Counter(tuple(_norm(c[i], digits) for c in cols) for i in range(table.num_rows))


def diff(spark: pa.Table, reference: pa.Table, limit: int = 5, digits: int | None = None) -> str | None:
    """None when equal as multisets with equal column names; otherwise a short description."""
    if spark.column_names != reference.column_names:
        return f"columns differ: {spark.column_names} vs {reference.column_names}"
    a, b = rows(spark, digits), rows(reference, digits)
    if a == b:
        return None
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"rows {sum(a.values())} vs {sum(b.values())}; only spark: {only_a}; only reference: {only_b}"
