"""Message-broker records: reading a topic and decoding values.

Frames carry the broker source layout: ``topic, partition, offset,
timestamp, timestamp_type, key, value``.  ``kafka_stream`` opens a real
subscription (it needs Spark's Kafka connector on the classpath); the other
functions work on any frame of that layout, streaming or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_lines
from ..functions.text import decode_utf8

SENSOR_TOPIC = "sensor-csv"
TEXT_TOPIC = "text-lines"
# Broker order of records: time, then partition, then offset.
BROKER_ORDER = ("_broker_us", "partition", "offset")


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str], starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = 10_000_000) -> DataFrame:
    """Subscribe to ``topics`` from the earliest offsets; progress is kept in the query checkpoint.

    Micro-batches take at most ``max_offsets_per_trigger`` records, which
    bounds what a stateful operator sees of one key per batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def decoded(df: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Records of ``topics`` with the value decoded as UTF-8 text (``value`` STRING; null stays null); ``raw`` has its bytes."""
    if topics:
        df = df.where(F.col("topic").isin(*topics))
    return df.select(
        "topic", "partition", "offset", "timestamp",
        decode_utf8("value").alias("value"), F.col("value").alias("raw"),
        # broker time in microseconds, the first part of the broker order
        F.unix_micros(F.col("timestamp").cast("timestamp")).alias("_broker_us"),
    )


def topic_values(df: DataFrame, topic: str) -> DataFrame:
    """Non-null decoded values of one topic."""
    return decoded(df, [topic]).where(F.col("value").isNotNull())


def topic_readings(df: DataFrame, topic: str = SENSOR_TOPIC, mode: str = "plain") -> DataFrame:
    """Parsed readings of a CSV topic, with ``ok`` and the record position."""
    vals = topic_values(df, topic).select("partition", "offset", "_broker_us", "value", "raw", F.col("value").alias("_v"))
    return parse_lines(vals, "_v", mode, keep=("partition", "offset", "_broker_us", "value", "raw"))


def deletions(df: DataFrame) -> DataFrame:
    """Deletion markers, records without a value, with the ``id`` that their key holds as text."""
    marks = df.where(F.col("value").isNull() & F.col("key").isNotNull()).withColumn("id", decode_utf8("key"))
    return marks.select("partition", "offset", F.unix_micros(F.col("timestamp").cast("timestamp")).alias("_broker_us"), "id")


def csv_topic_table(records: DataFrame, name: str, topic: str = SENSOR_TOPIC) -> tuple[DataFrame, DataFrame]:
    """CSV readings carried in ``topic`` values as the temporary view ``name``, and the quarantine.

    Works on a batch frame and on a stream: the view is then a streaming table
    that SQL can query.  The quarantine keeps each bad record's position and text.
    """
    recs = topic_readings(records, topic, "csv")
    table = recs.where("ok").select("partition", "offset", "id", "ts", "temperature")
    table.createOrReplaceTempView(name)
    quarantine = recs.where(~F.col("ok")).select("partition", "offset", F.col("value").alias("text"))
    return table, quarantine
