"""Keyed tables that streams update: changes per micro-batch, folded into a whole snapshot now and then.

A table is a folder with two parts.  ``updates/batch_id=<n>`` holds the rows that
batch ``n`` changed, ``snapshots/batch_id=<n>`` the whole table after batch ``n``.
Reading takes the newest snapshot and the updates after it, so it never goes
through all updates ever made.  Every part appears whole by one rename (see
``sinks.tables``): the newest complete snapshot is the one that counts, and a
stop at any step leaves a table that reads as before or after the batch.
Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import BATCH_COL, write_batch

FOLD_EVERY = 20


def batches(spark: SparkSession, path: str) -> list[int]:
    """The batches that lie complete under ``path``, in order."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = (status.getPath().getName() for status in files.listStatus(folder))
    return sorted(int(name.partition("=")[2]) for name in names if name.startswith(f"{BATCH_COL}="))


def newest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Each key's row that is last in ``order``; null keys are one key."""
    others = [c for c in rows.columns if c not in (*keys, *order)]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*order, *others), F.struct(*order)).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in rows.columns])


def read_current(spark: SparkSession, path: str, schema: str, keys: list[str], order: list[str], upto: int | None = None) -> DataFrame:
    """The table after batch ``upto`` (default: the last one), one row per key; empty where nothing was written yet.

    The row that is last in ``order`` counts, in whichever batch it came.
    """

    def known(part: str) -> list[int]:
        return [n for n in batches(spark, f"{path}/{part}") if upto is None or n <= upto]

    base = known("snapshots")[-1:]
    later = [n for n in known("updates") if not base or n > base[0]]
    files = [f"{path}/snapshots/{BATCH_COL}={n}" for n in base] + [f"{path}/updates/{BATCH_COL}={n}" for n in later]
    if not files:
        return spark.createDataFrame([], schema)
    return newest(spark.read.schema(schema).parquet(*files), keys, order)


def write_updates(updates: DataFrame, path: str, batch_id: int, keys: list[str], order: list[str], fold_every: int = FOLD_EVERY) -> None:
    """Add one micro-batch's changed rows; after every ``fold_every``-th batch, write a new snapshot too.

    A replayed batch changes nothing, and makes up for a snapshot that a stop left out.
    """
    write_batch(updates, f"{path}/updates", batch_id)
    if (batch_id + 1) % fold_every == 0:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in updates.schema)
        write_batch(read_current(updates.sparkSession, path, schema, keys, order, batch_id), f"{path}/snapshots", batch_id)
