"""Loaders for the input tables of the sensor and word-count jobs.

Each loader takes the folder that holds the tables and returns a lazy DataFrame;
column selection and filters applied later are pushed into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import ensure_utc

SENSOR_READINGS = "sensor_readings"
SENSOR_LINES = "sensor_lines"
SENSOR_MESSAGES = "sensor_messages"
WORD_LINES = "word_lines"
SENSOR_SINK = "sensor_sink"

# Schemas as the tables deliver them; streaming reads need them up front.
SCHEMAS = {
    SENSOR_READINGS: "seq BIGINT, id STRING, ts BIGINT, temperature DOUBLE, received_at TIMESTAMP_NTZ",
    SENSOR_LINES: "seq BIGINT, landed_at TIMESTAMP_NTZ, file STRING, line STRING",
    SENSOR_MESSAGES: (
        "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP_NTZ, "
        "timestamp_type INT, key BINARY, value BINARY"
    ),
    WORD_LINES: "line_no BIGINT, file STRING, value STRING",
    SENSOR_SINK: "id STRING, temperature DOUBLE",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """The same table as an append-only stream of its files, with the fixed schema; bounded micro-batches."""
    ensure_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, name))


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SENSOR_READINGS)


def sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SENSOR_LINES)


def sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SENSOR_MESSAGES)


def word_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WORD_LINES)


def sensor_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SENSOR_SINK)
