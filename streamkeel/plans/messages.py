"""Jobs on message-broker records and upserts into the relational target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_lines
from ..operators import keyed, records, upsert, words
from ..sinks import keyed_tables
from ..sinks.tables import write_batch
from ..sources import messages, tables

THRESHOLD = 30.0


def kafka_text_ingest(spark: SparkSession, data_dir: str, topics: tuple[str, ...] = (messages.SENSOR_TOPIC, messages.TEXT_TOPIC)) -> DataFrame:
    """Raw records of the subscribed topics with values decoded as UTF-8."""
    recs = messages.decoded(tables.sensor_messages(spark, data_dir), list(topics))
    return recs.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "value")


def kafka_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token of the text topic (split on non-word runs), its total count."""
    vals = messages.topic_values(tables.sensor_messages(spark, data_dir), messages.TEXT_TOPIC)
    return words.word_count(vals, "value", how="nonword")


def kafka_threshold_alerts(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Hot sensor-topic readings rendered as CaseClass(id,ts,temperature) messages."""
    recs = messages.topic_readings(tables.sensor_messages(spark, data_dir), messages.SENSOR_TOPIC, "plain")
    hot = records.filter_threshold(recs.where("ok"), threshold)
    return records.format_records(hot, keep=("partition", "offset"))


def topic_quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-topic records that the typed topic table rejects, with the reading that the trimmed parse finds in them."""
    return repaired(tables.sensor_messages(spark, data_dir))


def repaired(topic_records: DataFrame) -> DataFrame:
    """Parse the records again that the strict CSV parse rejects; ``value`` keeps their original bytes."""
    rejected = messages.topic_readings(topic_records, messages.SENSOR_TOPIC, "csv").where("not ok")
    again = parse_lines(rejected.select("partition", "offset", "raw", "value"), "value", "trimmed", keep=("partition", "offset", "raw"))
    return again.select("partition", "offset", F.col("raw").alias("value"), F.col("ok").alias("repaired"), "id", "ts", "temperature")


def write_repairs(topic_records: DataFrame, quarantine_path: str, table_path: str) -> None:
    """Add rejected records to the quarantine, and the readings repaired from them to the typed table.

    Records found there already, by partition and offset, are left out: running
    this again, after a stop too, adds nothing twice.
    """
    found, place = repaired(topic_records), ["partition", "offset"]
    reading = found.where("repaired").select(*place, "id", "ts", "temperature")
    for rows, path in ((found.select(*place, "value"), quarantine_path), (reading, table_path)):
        spark, written = rows.sparkSession, keyed_tables.batches(rows.sparkSession, path)
        if written:
            rows = rows.join(spark.read.parquet(path).select(*place), place, "left_anti")
        if not rows.isEmpty():
            write_batch(rows, path, written[-1] + 1 if written else 0)


def kafka_record_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good landed line (plain parse) as a CaseClass(id,ts,temperature) message."""
    good = records.good_readings(tables.sensor_lines(spark, data_dir), "line", "plain", keep=("seq",))
    return records.format_records(good, keep=("seq",))


def latest_temperature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target table after applying landed readings in arrival order (update all rows of an id, else insert)."""
    lines = tables.sensor_lines(spark, data_dir)
    good = records.good_readings(lines, "line", "upsert", keep=("seq",)).select("seq", "id", "temperature")
    return upsert.merge_latest(tables.sensor_sink(spark, data_dir), good, order=("seq",))


def kafka_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target table after applying sensor-topic readings in broker order."""
    recs = messages.topic_readings(tables.sensor_messages(spark, data_dir), messages.SENSOR_TOPIC, "upsert")
    good = recs.where("ok").select(*messages.BROKER_ORDER, "id", "temperature")
    return upsert.merge_latest(tables.sensor_sink(spark, data_dir), good, order=messages.BROKER_ORDER)


def stream_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines as the raw line table, unchanged."""
    return tables.sensor_lines(spark, data_dir).select("seq", "file", "landed_at", "line")


def rolling_reduce_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, every reading as (first ts + position - 1, its own temperature), in arrival order."""
    good = records.good_readings(tables.sensor_lines(spark, data_dir), "line", "plain", keep=("seq",))
    rolled = keyed.rolling_reduce(good.select("seq", "id", "ts", "temperature"))
    return rolled.select("seq", "id", F.col("n").cast("long").alias("n"), "ts", "temperature")
