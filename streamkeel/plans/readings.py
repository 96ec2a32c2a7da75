"""Jobs over typed readings and landed reading lines: parse, land, route, de-duplicate, count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.predicates import above
from ..operators import aggregates as agg
from ..operators import records
from ..operators.time_windows import hourly_high_counts, seconds_to_timestamp
from ..sources import messages, tables

THRESHOLD = 30.0


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line with its trimmed parse and a good/bad flag."""
    lines = tables.sensor_lines(spark, data_dir)
    return records.parse_readings(lines, "line", "trimmed", keep=("seq",))


def land_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines as typed readings with arrival order, source file and UTC event date (the partition column)."""
    lines = tables.sensor_lines(spark, data_dir)
    good = records.good_readings(lines, "line", "trimmed", keep=("seq", "file", "landed_at"))
    return good.withColumn("event_date", F.to_date(seconds_to_timestamp("ts")))


def threshold_alert_stream(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Good lines (trimmed parse) hotter than the threshold."""
    lines = tables.sensor_lines(spark, data_dir)
    good = records.good_readings(lines, "line", "trimmed", keep=("seq",))
    return records.filter_threshold(good, threshold)


def redelivered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered more than once (same id, ts and temperature), with copies and first/last seq."""
    r = tables.sensor_readings(spark, data_dir).where(F.col("ts").isNotNull() & F.col("temperature").isNotNull())
    return agg.redelivered(r, ("id", "ts", "temperature"), "seq")


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (id, ts, temperature) once, as its first arrival."""
    r = tables.sensor_readings(spark, data_dir)
    return agg.dedup_first(r, ("id", "ts", "temperature"), "seq")


def latest_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the temperature and seq of its last-arrived reading."""
    r = tables.sensor_readings(spark, data_dir).select("id", "temperature", "seq")
    return agg.latest_per_key(r, "id", "temperature", ("seq",))


def high_readings_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and event-time hour with a hot reading: hot readings beside all readings."""
    r = tables.sensor_readings(spark, data_dir).select("id", "ts", "temperature")
    return hourly_high_counts(r, threshold=THRESHOLD, size_seconds=3600)


def high_low_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, readings tagged high and low."""
    r = tables.sensor_readings(spark, data_dir).select("id", "temperature")
    return agg.high_low_counts(r, threshold=THRESHOLD)


def high_low_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each good line under its tag (high or low) and under 'all', read once."""
    lines = tables.sensor_lines(spark, data_dir)
    good = records.good_readings(lines, "line", "plain", keep=("seq",))
    routed = records.route_with_all(records.split_tag(good, THRESHOLD))
    return routed.select("seq", "route", "id", "ts", "temperature")


def connect_comap(spark: SparkSession, data_dir: str) -> DataFrame:
    """High readings as (id, temperature, 'warning'), the others as (id, 'health')."""
    r = tables.sensor_readings(spark, data_dir).where(F.col("temperature").isNotNull())
    return records.warning_health(r.select("seq", "id", "temperature"), THRESHOLD)


def labelled_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading labelled 'input', and hot readings also labelled 'high', from one read."""
    r = tables.sensor_readings(spark, data_dir).select("seq", "id", "ts", "temperature")
    labelled = records.label_outputs(r, {"input": F.lit(True), "high": above("temperature", THRESHOLD)})
    return labelled.select("label", "seq", "id", "ts", "temperature")


def merged_readings_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings parsed from landed lines and from the sensor topic, in one schema, duplicates kept."""
    lines = tables.sensor_lines(spark, data_dir)
    from_files = records.good_readings(lines, "line", "plain", keep=("seq",)).select(
        F.lit("file").alias("source"), F.lit(-1).alias("partition"), F.col("seq").alias("position"), "id", "ts", "temperature"
    )
    topic = messages.topic_readings(tables.sensor_messages(spark, data_dir), messages.SENSOR_TOPIC, "plain")
    from_topic = topic.where("ok").select(
        F.lit("topic").alias("source"), "partition", F.col("offset").alias("position"), "id", "ts", "temperature"
    )
    return records.union_streams(from_files, from_topic)


def clock_fault_readings(spark: SparkSession, data_dir: str, max_offset_seconds: int = 86_400) -> DataFrame:
    """Readings whose event time is more than a day from their arrival time: reset or runaway sensor clocks.

    The offset is null where it exceeds a BIGINT.
    """
    r = tables.sensor_readings(spark, data_dir).where(F.col("ts").isNotNull())
    arrived = F.unix_seconds(F.col("received_at").cast("timestamp"))
    offset = F.try_subtract(F.col("ts"), arrived)
    return r.select("seq", "id", "ts", "received_at", offset.alias("offset_seconds")).where(
        ~F.coalesce(F.col("offset_seconds").between(-max_offset_seconds, max_offset_seconds), F.lit(False))
    )


def write_parsed(spark: SparkSession, data_dir: str, root: str) -> None:
    """Land parsed lines in one pass: typed readings under ``ok=true`` and bad lines under ``ok=false``.

    Good rows carry seq, file, landed_at, id, ts, temperature and event_date;
    bad rows carry seq, file, landed_at and the line as ``text``.  One job reads
    the lines once and writes both partitions; read ``root/ok=true`` for the
    readings and ``root/ok=false`` for the quarantine.
    """
    lines = tables.sensor_lines(spark, data_dir)
    parsed = records.parse_readings(lines, "line", "trimmed", keep=("seq", "file", "landed_at", "line"))
    ok = F.col("ok")
    out = parsed.select(
        "seq", "file", "landed_at",
        F.when(~ok, F.col("line")).alias("text"),
        "id", "ts", "temperature",
        F.to_date(seconds_to_timestamp("ts")).alias("event_date"),
        "ok",
    )
    out.write.partitionBy("ok").parquet(root)
