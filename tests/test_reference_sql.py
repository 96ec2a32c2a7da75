"""Every job with reference SQL returns the same multiset of rows as DuckDB over the same tables."""

import os

import pytest

from compare import diff, duckdb_table, spark_table
from streamkeel.plans import reference_sql
from streamkeel.plans.catalog import jobs

STATEMENTS = reference_sql.statements()
# jobs built on ordered scans; also run with tiny ranges to exercise the plan with several ranges
SCAN_JOBS = [
    "rolling_reduce_stream", "streaming_word_count", "sql_filter_count_retract", "sensor_count_changelog",
    "event_time_watermark", "late_rows_report", "late_rows_per_sensor", "count_window_tumbling",
    "count_window_sliding", "count_window_min_stream", "session_window", "event_window_count",
    "event_window_report", "kafka_event_window_count", "overheat_episodes", "sensor_temperature_history",
    "window_count_corrections", "window_median_spikes", "window_report_text",
]
# a mean of doubles depends in its last digits on the order they are added in
DIGITS = {"daily_sensor_summary": 9}


def test_every_statement_names_a_job():
    assert set(STATEMENTS) <= set(jobs())


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sf001(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.01")
    problem = diff(spark_table(jobs()[name](spark, data_dir)), duckdb_table(STATEMENTS[name], data_dir), digits=DIGITS.get(name))
    assert problem is None, problem


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_odd_rows(spark, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("no odd-row tables beside the scale folders")
    problem = diff(spark_table(jobs()[name](spark, data_dir)), duckdb_table(STATEMENTS[name], data_dir), digits=DIGITS.get(name))
    assert problem is None, problem


@pytest.mark.parametrize("name", SCAN_JOBS)
def test_split_scan_matches_reference(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.001")
    spark.conf.set("streamkeel.scan.rowsPerRange", "150")
    try:
        problem = diff(spark_table(jobs()[name](spark, data_dir)), duckdb_table(STATEMENTS[name], data_dir), digits=DIGITS.get(name))
    finally:
        spark.conf.unset("streamkeel.scan.rowsPerRange")
    assert problem is None, problem
