"""Windowed jobs over readings: count windows, event-time and arrival-time windows, sessions, user reducers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import count_windows, keyed, records, time_windows
from ..sources import tables


def _readings_with_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.sensor_readings(spark, data_dir).where(
        F.col("ts").isNotNull() & F.col("temperature").isNotNull()
    ).select("seq", "id", "ts", "temperature")


def count_window_sliding(spark: SparkSession, data_dir: str, size: int = 9, slide: int = 3) -> DataFrame:
    """On every third reading of a sensor: the first ts and minimum temperature of its last nine."""
    return count_windows.count_window(_readings_with_values(spark, data_dir), size, slide)


def count_window_tumbling(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Each full block of five readings of a sensor: first ts and minimum temperature."""
    return count_windows.tumbling_count_window(_readings_with_values(spark, data_dir), size)


def count_window_min_stream(spark: SparkSession, data_dir: str, size: int = 9, slide: int = 3) -> DataFrame:
    """The sliding count window over readings parsed from landed lines (plain parse)."""
    lines = tables.sensor_lines(spark, data_dir)
    good = records.good_readings(lines, "line", "plain", keep=("seq",))
    return count_windows.count_window(good, size, slide)


def time_window_tumbling(spark: SparkSession, data_dir: str, size_seconds: int = 15) -> DataFrame:
    """Per sensor and 15-second event-time window: first-arrived ts, minimum temperature, count."""
    return time_windows.event_windows_first_min(_readings_with_values(spark, data_dir), size_seconds)


def time_window_sliding(spark: SparkSession, data_dir: str, size_seconds: int = 15, slide_seconds: int = 5) -> DataFrame:
    """Per sensor, 15-second event-time windows every 5 seconds: first-arrived ts, minimum, count."""
    return time_windows.event_windows_first_min(_readings_with_values(spark, data_dir), size_seconds, slide_seconds)


def session_window(spark: SparkSession, data_dir: str, gap_seconds: int = 60) -> DataFrame:
    """Per sensor, event-time sessions closed by a minute without readings."""
    return time_windows.sessions(_readings_with_values(spark, data_dir), gap_seconds)


def processing_time_window_min(spark: SparkSession, data_dir: str, size: str = "15 seconds") -> DataFrame:
    """Per sensor and 15-second window of arrival time: first-arrived ts, minimum temperature, count."""
    r = tables.sensor_readings(spark, data_dir).where(F.col("temperature").isNotNull()).select(
        "seq", "id", "ts", "temperature", "received_at"
    )
    return time_windows.window_first_min(r, F.col("received_at"), size)


def process_window_rows(spark: SparkSession, data_dir: str, size_seconds: int = 10) -> DataFrame:
    """Per sensor and 10-second event-time window: its rows' seqs and temperatures in arrival order."""
    r = tables.sensor_readings(spark, data_dir).select("seq", "id", "ts", "temperature")
    return time_windows.window_rows(r, size_seconds)


def first_ts_min_temperature(acc: tuple, row: tuple) -> tuple:
    """The window reducer of the sensor jobs: keep the first ts, take the smaller temperature.

    NaN wins, as a pairwise ``min`` on doubles would make it.
    """
    a, b = acc[2], row[2]
    if a != a or b != b:
        low = float("nan")
    else:
        low = min(a, b)
    return (acc[0], acc[1], low)


def udf_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold a caller-supplied reducer over each sensor's readings in arrival order, one output per reading.

    The reducer here is ``first_ts_min_temperature`` (associative, so the fold
    runs in parallel ranges of arrival order): each reading comes out with
    its sensor's first ts and the minimum temperature so far.
    """
    r = _readings_with_values(spark, data_dir)
    return keyed.reduce_rolling(
        r, first_ts_min_temperature, "seq long, id string, ts long, temperature double", associative=True
    )


def sensor_pauses(spark: SparkSession, data_dir: str, min_gap_seconds: int = 600) -> DataFrame:
    """Per sensor, pauses: event-time gaps of more than ten minutes between consecutive readings."""
    r = tables.sensor_readings(spark, data_dir).select("seq", "id", "ts")
    return time_windows.pauses(r, min_gap_seconds)
