"""Session helpers: time zone, checkpoint root and a local session for tests and tools."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Event times are epoch seconds meant as UTC; render them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage that every executor and the
    driver can reach, and a session without it is refused: files in a machine's
    own temp folder would be lost to the other machines.  A local session runs
    on one machine, so there a fresh temp folder is set for it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="streamkeel-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at storage that all executors share")
    return root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under :func:`checkpoint_root` and read back.

    Cuts the lineage a lost executor would have to replay, and gives the
    planner the measured size, so that it broadcasts a join side only when the
    side is known to be small.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(app: str = "streamkeel", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, few shuffle partitions)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_CONF, None):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
