"""Last-write-wins upsert of keyed values into a target table without a primary key.

Applying readings one at a time in arrival order (update every target row
with the reading's id; insert one row when none matched) leaves, for each id
that appears in the updates, all its pre-existing rows (or one new row) holding
the id's last value, and every other row untouched.  ``merge_latest`` computes
that final table set-wise: reduce the updates to the last value per id (a
partial aggregate), then one full outer join updates matching rows, keeps the
others and adds the ids that matched none.  The updates are read and reduced once.
Replaying the same updates changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .aggregates import latest_per_key


def merge_latest(target: DataFrame, updates: DataFrame, key: str = "id", value: str = "temperature", order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The target table after applying ``updates`` in ``order``; columns ``key, value``."""
    latest = latest_per_key(updates, key, value, order).select(
        F.col(key).alias("_k"), F.col(value).alias("_v"), F.lit(True).alias("_hit")
    )
    t = target.select(key, value)
    return t.join(latest, t[key] == latest["_k"], "full_outer").select(
        F.coalesce(key, "_k").alias(key), F.when(F.col("_hit"), F.col("_v")).otherwise(F.col(value)).alias(value)
    )
