"""Event-time jobs: watermarks, late rows and window counts that drop them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.formatting import window_report_line
from ..operators import event_time, records
from ..session import stored
from ..sources import messages, tables

SIZE_SECONDS = 10
DELAY_SECONDS = 5


def event_time_watermark(spark: SparkSession, data_dir: str, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Each reading with the watermark it meets (largest earlier ts over all sensors minus the delay)."""
    r = tables.sensor_readings(spark, data_dir).select("seq", "id", "ts")
    return event_time.with_watermark_column(r, delay_seconds).select("seq", "id", "ts", "watermark")


def event_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 10-second window, readings that were not late under a 5-second watermark."""
    r = tables.sensor_readings(spark, data_dir).select("seq", "id", "ts")
    return event_time.event_window_count(r, SIZE_SECONDS, DELAY_SECONDS)


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings dropped as late, with the watermark each met."""
    r = tables.sensor_readings(spark, data_dir).select("seq", "id", "ts")
    return event_time.late_rows(r, SIZE_SECONDS, DELAY_SECONDS)


def late_rows_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, late readings beside all readings with a ts."""
    r = tables.sensor_readings(spark, data_dir).select("seq", "id", "ts")
    return event_time.late_counts(r, SIZE_SECONDS, DELAY_SECONDS)


def _line_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.sensor_lines(spark, data_dir)
    return records.good_readings(lines, "line", "id_ts", keep=("seq",)).select("seq", "id", "ts")


def event_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window counts over id and ts parsed from landed lines (at least two fields)."""
    return event_time.event_window_count(_line_readings(spark, data_dir), SIZE_SECONDS, DELAY_SECONDS)


def event_window_report_lines(counts: DataFrame) -> DataFrame:
    """The report output: one text line per window with its start, end and count."""
    return counts.select("id", window_report_line("window_start", "window_end", "cnt").alias("line"))


def window_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event-window report as text: one line per sensor and 10-second window with its start, end and count."""
    line = window_report_line("window_start", "window_end", "cnt")
    return event_window_report(spark, data_dir).select("id", "window_start", line.alias("report"))


def write_report_text(report: DataFrame, path: str) -> None:
    """Write the lines of a :func:`window_report_text` as text files, one line per window."""
    report.select("report").write.text(path)


def kafka_event_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window counts over sensor-topic records taken in broker order (time, partition, offset)."""
    recs = messages.topic_readings(tables.sensor_messages(spark, data_dir), messages.SENSOR_TOPIC, "id_ts")
    good = recs.where("ok").select(*messages.BROKER_ORDER, "id", "ts")
    return event_time.event_window_count(good, SIZE_SECONDS, DELAY_SECONDS, order=messages.BROKER_ORDER)


def write_window_counts_and_late_rows(spark: SparkSession, data_dir: str, counts_path: str, late_path: str) -> None:
    """Write the window count and, as a side output, the rows it dropped as late; the watermark is computed once."""
    r = tables.sensor_readings(spark, data_dir).select("seq", "id", "ts")
    marked = stored(event_time.mark_late(r, SIZE_SECONDS, DELAY_SECONDS), "marked-readings")
    counts, late = event_time.split_marked(marked, SIZE_SECONDS)
    counts.write.parquet(counts_path)
    late.write.parquet(late_path)
