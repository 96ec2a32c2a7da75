"""File-table writers that stay correct when a micro-batch is replayed.

A streaming query that fails after writing a batch but before committing it
replays the batch on restart.  Each attempt is written to a hidden folder of
its own, which readers skip, and then renamed to the batch's folder
(``batch_id=<n>``) in one step.  So a batch is there whole or not at all, and a
replay of one that is there writes nothing.  What a failed attempt leaves is
never read.  Nothing is deleted.

Renaming a folder is one step on HDFS and local file systems.  On object
stores that copy instead, use a table format with its own commits.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

BATCH_COL = "batch_id"


def publish(spark: SparkSession, attempt: str, target: str) -> None:
    """Rename the finished folder ``attempt`` to ``target``, on any Hadoop file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.rename(path(attempt), path(target)):
        raise OSError(f"cannot rename {attempt} to {target}")


def exists(spark: SparkSession, target: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch to ``path/batch_id=<n>``, whole and once; a replay of a written batch writes nothing."""
    spark, target = df.sparkSession, f"{path}/{BATCH_COL}={batch_id}"
    if exists(spark, target):
        return
    attempt = f"{path}/_attempt-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(attempt)
    publish(spark, attempt, target)


def write_labelled(df: DataFrame, path: str, label_col: str = "label", mode: str = "errorifexists") -> None:
    """Send every label's rows to its own folder ``path/<label_col>=<label>`` in one job over one read."""
    df.write.mode(mode).partitionBy(label_col).parquet(path)
