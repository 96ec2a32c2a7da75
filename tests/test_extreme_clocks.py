"""Readings whose clock is far off still count, each in a window of its own."""

import os

import pytest

from streamkeel.operators import event_time, time_windows
from streamkeel.plans.catalog import jobs

LOW, HIGH = -(1 << 63), (1 << 63) - 1
YEAR_12000 = 316_516_204_800


def test_windows_survive_clocks_at_the_limits(spark):
    clocks = [LOW, LOW + 100, 0, 5, YEAR_12000, YEAR_12000 + 10, HIGH - 100, HIGH]
    rows = [(i, "s", ts, 1.0) for i, ts in enumerate(clocks)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, temperature double")
    tumbling = time_windows.event_windows_first_min(df, 10).select("ts", "cnt").collect()
    assert sorted(map(tuple, tumbling)) == [(ts, 2 if ts == 0 else 1) for ts in clocks if ts != 5]
    assert time_windows.event_windows_first_min(df, 15, 5).count() >= len(clocks)
    assert event_time.event_window_count(df).count() > 0
    seen = time_windows.process_windows(df, lambda k, start, end, rows: rows[["seq"]].tail(1), "seq long").collect()
    assert sorted(r.seq for r in seen) == [0, 1, 3, 4, 5, 6, 7]


@pytest.fixture(scope="module")
def far_clocks(spark, data_root, tmp_path_factory):
    """The smallest tables, with readings and lines added whose clocks lie at both ends of a BIGINT (made up for the test)."""
    source, folder = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("far-clocks"))
    for name in os.listdir(source):
        os.symlink(os.path.join(source, name), os.path.join(folder, name))
    clocks = [LOW, LOW + 1, -1, HIGH - 1, HIGH] * 2
    received = "timestamp_ntz'2023-03-06 00:00:00'"
    more = {
        "sensor_readings": spark.createDataFrame([(i + 1, "sensor_1", ts, 31.0) for i, ts in enumerate(clocks)], "seq long, id string, ts long, temperature double")
        .selectExpr("*", f"{received} as received_at"),
        "sensor_lines": spark.createDataFrame([(i + 1, f"sensor_1,{ts},31.0") for i, ts in enumerate(clocks)], "seq long, line string")
        .selectExpr("seq", f"{received} as landed_at", "'f' as file", "line"),
    }
    for name, rows in more.items():
        path = os.path.join(folder, f"{name}.parquet")
        known = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        os.unlink(path)
        known.unionByName(rows).write.parquet(path)
    return folder


@pytest.mark.parametrize("name", sorted(jobs()))
def test_every_job_runs_with_clocks_at_the_limits(spark, far_clocks, name):
    jobs()[name](spark, far_clocks).write.format("noop").mode("overwrite").save()
