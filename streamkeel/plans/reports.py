"""Reports over readings, lines and topic texts: episodes, series, daily summaries, top words, histories and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.predicates import finite
from ..operators import aggregates, event_time, history, ranking, records, series
from ..operators.time_windows import seconds_to_timestamp, window_start
from ..sources import messages, tables


def overheat_episodes(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Per sensor, consecutive readings above the threshold as one episode with start, end and peak."""
    readings = tables.sensor_readings(spark, data_dir).where("ts IS NOT NULL AND temperature IS NOT NULL")
    return series.episodes(readings, threshold)


def minute_temperature_series(spark: SparkSession, data_dir: str, longest_carry: int = 10) -> DataFrame:
    """Per sensor, one temperature per minute; the last one is carried over gaps of up to ten minutes."""
    readings = tables.sensor_readings(spark, data_dir).where(F.col("ts").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    return series.filled_series(readings, 60, longest_carry)


def hourly_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each hour of the text topic, its ten most frequent words."""
    texts = messages.topic_values(tables.sensor_messages(spark, data_dir), messages.TEXT_TOPIC)
    hours = texts.select(F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("window_start"), "value")
    return ranking.top_words(hours, "window_start", k=k).select("window_start", "rank", "word", "cnt")


def file_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each text file, the ten words that set it apart from the other files."""
    return ranking.keywords(tables.word_lines(spark, data_dir), "file", "value", k)


def daily_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day, the landed readings' number, range, mean and median; re-delivered lines count once."""
    good = records.good_readings(tables.sensor_lines(spark, data_dir), "line", "trimmed")
    once = good.where(finite("temperature")).select("id", "ts", "temperature").distinct()
    value = F.col("temperature")
    return once.groupBy("id", F.to_date(seconds_to_timestamp("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("cnt"), F.min(value).alias("lowest"), F.max(value).alias("highest"), F.avg(value).alias("mean"), F.median(value).alias("median")
    )


def sensor_temperature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's temperatures from the topic with their periods of validity; a deletion marker ends one."""
    records_ = tables.sensor_messages(spark, data_dir).where(F.col("topic") == messages.SENSOR_TOPIC)
    set_ = messages.topic_readings(records_, mode="upsert").where("ok").select(*messages.BROKER_ORDER, "id", "temperature")
    deleted = messages.deletions(records_).select(*messages.BROKER_ORDER, "id", F.lit(None).cast("double").alias("temperature"))
    events = set_.unionByName(deleted).withColumn("at", F.timestamp_micros("_broker_us").cast("timestamp_ntz"))
    return history.validity_periods(events, "id", "temperature", "at", list(messages.BROKER_ORDER), ["partition", "offset"])


def window_count_corrections(spark: SparkSession, data_dir: str, size_seconds: int = 10, delay_seconds: int = 5) -> DataFrame:
    """Windows that the event-window report counts too low for late readings, or misses, with the right count."""
    good = records.good_readings(tables.sensor_lines(spark, data_dir), "line", "id_ts", keep=("seq",)).select("seq", "id", "ts")
    marked = event_time.mark_late(good, size_seconds, delay_seconds)
    counts = marked.groupBy("id", window_start("ts", size_seconds).alias("_start")).agg(
        F.count(F.when(~F.col("late"), 1)).alias("reported"), F.count(F.lit(1)).alias("cnt")
    )
    return counts.where("reported < cnt").select("id", *event_time.bounds("_start", size_seconds), "reported", "cnt")


def window_median_spikes(spark: SparkSession, data_dir: str, size_seconds: int = 600, delay_seconds: int = 5, distance: float = 20.0) -> DataFrame:
    """Per sensor and ten-minute window, the median temperature and the readings more than 20 degrees from it."""
    readings = tables.sensor_readings(spark, data_dir).where(F.col("ts").isNotNull() & finite("temperature")).select("seq", "id", "ts", "temperature")
    kept = event_time.mark_late(readings, size_seconds, delay_seconds).where("not late").withColumn("_start", window_start("ts", size_seconds))
    return series.window_spikes(kept, distance).select("id", *event_time.bounds("_start", size_seconds), "cnt", "median", "spikes")


def upsert_target_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the target table's rows beside the temperature they should hold, to find missing and wrong rows."""
    return audit(records.good_readings(tables.sensor_lines(spark, data_dir), "line", "upsert", keep=("seq",)), tables.sensor_sink(spark, data_dir))


def audit(good: DataFrame, target: DataFrame) -> DataFrame:
    """Compare ``target`` (id, temperature) with the latest of the ``good`` updates (seq, id, temperature) per id."""
    expected = aggregates.latest_per_key(good, "id", "temperature", ("seq",)).select(F.col("id").alias("_id"), F.col("temperature").alias("expected"))
    held = target.where("id IS NOT NULL").groupBy("id", "temperature").agg(F.count(F.lit(1)).alias("rows"))
    wrong = F.col("expected").isNotNull() & ~F.col("temperature").eqNullSafe(F.col("expected"))
    both = held.join(expected, held["id"] == expected["_id"], "full_outer")
    return both.groupBy(F.coalesce("id", "_id").alias("id")).agg(
        F.max("expected").alias("expected"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("target_rows"),
        F.coalesce(F.sum(F.when(wrong, F.col("rows"))), F.lit(0)).alias("wrong_rows"),
    )
