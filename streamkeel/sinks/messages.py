"""Publishing text messages to a broker topic with Spark's Kafka sink.

Needs Spark's Kafka connector on the classpath; the value column is sent as
UTF-8 bytes with a null key, so the broker spreads messages over partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def as_messages(df: DataFrame, value_col: str = "value") -> DataFrame:
    """The broker sink's layout: null key, UTF-8 value bytes."""
    return df.select(F.lit(None).cast("binary").alias("key"), F.encode(F.col(value_col), "UTF-8").alias("value"))


def publish(df: DataFrame, bootstrap_servers: str, topic: str, value_col: str = "value") -> None:
    """Write a batch frame's messages to ``topic``."""
    as_messages(df, value_col).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option(
        "topic", topic
    ).save()


def publish_stream(stream: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, value_col: str = "value") -> StreamingQuery:
    """Publish a stream's messages; the checkpoint records which input offsets were sent."""
    return (
        as_messages(stream, value_col)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
