"""Text and CSV landing folders, as tables or as streams of newly landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_lines
from ..session import ensure_utc

READINGS_SCHEMA = "id STRING, ts BIGINT, temperature DOUBLE"


def scan_text(spark: SparkSession, path: str, with_file: bool = True) -> DataFrame:
    """Read text files as one row per line (``value``), with the source file path."""
    ensure_utc(spark)
    df = spark.read.text(path)
    return df.select("value", F.col("_metadata.file_path").alias("file")) if with_file else df


DEFAULT_FILES_PER_TRIGGER = 1000


def stream_text(spark: SparkSession, folder: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER, with_file: bool = True) -> DataFrame:
    """Newly landed text files in ``folder`` as a stream of lines; each file is taken up once.

    Micro-batches take at most ``max_files_per_trigger`` files (also under
    ``availableNow``), which bounds what a stateful operator sees of one key per batch.
    """
    ensure_utc(spark)
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(folder)
    return df.select("value", F.col("_metadata.file_path").alias("file")) if with_file else df


def csv_rows(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Headerless ``id,ts,temperature`` CSV lines as typed rows plus an ``ok`` flag.

    A line gives a row only with exactly three fields, an integer ts and a
    number (decimal, exponent, NaN or signed Infinity) with nothing around
    them; an empty id field is null.
    """
    staged = lines.select(*keep, F.col(line_col), F.col(line_col).alias("_text"))
    return parse_lines(staged, "_text", "csv", keep=(*keep, line_col))


def register_csv_table(lines: DataFrame, name: str, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> tuple[DataFrame, DataFrame]:
    """Register the good CSV rows as temporary view ``name``; return (table, quarantine).

    The quarantine holds the ``keep`` columns and text of every bad line.
    """
    rows = csv_rows(lines, line_col, keep)
    table = rows.where("ok").select(*keep, "id", "ts", "temperature")
    table.createOrReplaceTempView(name)
    quarantine = rows.where(~F.col("ok")).select(*keep, F.col(line_col).alias("text"))
    return table, quarantine


def read_csv_table(spark: SparkSession, path: str, name: str, streaming: bool = False) -> tuple[DataFrame, DataFrame]:
    """Headerless ``id,ts,temperature`` CSV files under ``path`` as the typed view ``name``, and the quarantine.

    Lines are read as text (a stream of newly landed files when ``streaming``)
    and parsed with the strict CSV rules, so the same rules hold for files,
    landed-line tables and topic values.  Rows keep their source ``file``.
    """
    lines = stream_text(spark, path) if streaming else scan_text(spark, path)
    return register_csv_table(lines.withColumnRenamed("value", "line"), name, "line", keep=("file",))
