"""Physical plans: built-ins stay on the JVM, filters reach the scan, no window runs in a single partition."""

import os

import pytest

from streamkeel.plans.catalog import jobs
from streamkeel.sinks.tables import write_labelled

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInArrow", "FlatMapGroupsInPandas", "MapInArrow", "MapInPandas")
# jobs whose semantics call a caller's Python function
PYTHON_JOBS = {"udf_reduce"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(jobs()) - PYTHON_JOBS))
def test_no_python_in_plan(spark, data_root, name):
    plan = plan_text(jobs()[name](spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", ["event_time_watermark", "count_window_sliding", "session_window", "streaming_word_count"])
def test_split_scans_avoid_single_partition(spark, data_root, name):
    spark.conf.set("streamkeel.scan.rowsPerRange", "200")
    try:
        df = jobs()[name](spark, os.path.join(data_root, "sf0.001"))
        df.count()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("streamkeel.scan.rowsPerRange")
    # a keyless scan carries totals over its totals (one row per range) in one partition;
    # raw rows never go there
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[_range" in lines[i + 1], "\n".join(lines[i : i + 3])


def test_running_word_count_carries_totals_past_empty_and_null_lines(spark):
    from streamkeel.operators.words import running_word_count

    lines = [(i, text) for i, text in enumerate(["a b a", "", None, "--", "a", "", "b a", " a", "a a a a a a a a", "b"])] + [(None, "a b")]
    spark.conf.set("streamkeel.scan.rowsPerRange", "2")
    try:
        found = running_word_count(spark.createDataFrame(lines, "line_no long, value string"))
        got = [tuple(r) for r in found.orderBy("line_no", "pos").collect()]
    finally:
        spark.conf.unset("streamkeel.scan.rowsPerRange")
    so_far, want = {}, []
    tokens = [(None, "a b"), (0, "a b a"), (1, ""), (4, "a"), (5, ""), (6, "b a"), (7, " a"), (8, "a a a a a a a a"), (9, "b")]
    for line_no, pos, word in [(n, i, w) for n, text in tokens for i, w in enumerate(text.split(" "), 1)]:
        so_far[word] = so_far.get(word, 0) + 1
        want.append((line_no, pos, word, so_far[word]))
    assert got == want


def test_sensor_filter_reaches_scan(spark, data_root):
    plan = plan_text(jobs()["sql_select_where"](spark, os.path.join(data_root, "sf0.001")))
    assert "EqualTo(id,sensor_1)" in plan


def test_substring_filter_reaches_scan(spark, data_root):
    plan = plan_text(jobs()["contains_filter_lines"](spark, os.path.join(data_root, "sf0.001")))
    assert "StringContains(value,the)" in plan


def test_only_needed_columns_are_read(spark, data_root):
    plan = plan_text(jobs()["readings_per_sensor"](spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<id:string>" in plan


def test_labelled_outputs_land_in_their_own_folders(spark, data_root, scratch_dir):
    df = jobs()["labelled_fanout"](spark, os.path.join(data_root, "sf0.001"))
    out = os.path.join(scratch_dir, "fanout")
    write_labelled(df, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("label=")) == ["label=high", "label=input"]
    assert spark.read.parquet(os.path.join(out, "label=input")).count() == df.where("label = 'input'").count()


def test_sql_outputs_each_under_own_label(spark, data_root, scratch_dir):
    from streamkeel.plans.tables import sql_filter_count_retract, write_sql_outputs

    d = os.path.join(data_root, "sf0.001")
    folders = write_sql_outputs(spark, d, os.path.join(scratch_dir, "sql"))
    assert set(folders) == {"selected", "projected", "counts", "changelog"}
    selected = spark.read.parquet(folders["selected"])
    assert selected.columns == ["seq", "id", "ts", "temperature"] and selected.where("id <> 'sensor_1'").count() == 0
    assert spark.read.parquet(folders["projected"]).count() == selected.count()
    assert spark.read.parquet(folders["changelog"]).count() == sql_filter_count_retract(spark, d).count()


def test_parsed_lines_land_in_one_pass(spark, data_root, scratch_dir):
    from streamkeel.plans.readings import land_readings_table, parse_readings, write_parsed

    d = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch_dir, "parsed")
    write_parsed(spark, d, root)
    good = spark.read.parquet(os.path.join(root, "ok=true")).select("seq", "file", "landed_at", "id", "ts", "temperature", "event_date")
    from compare import diff, spark_table

    assert diff(spark_table(good), spark_table(land_readings_table(spark, d))) is None
    bad = spark.read.parquet(os.path.join(root, "ok=false"))
    assert bad.count() == parse_readings(spark, d).where("not ok").count() and bad.where("text IS NULL").count() == 0


def test_deduplication_hashes_rows_instead_of_sorting_them(spark, data_root):
    from streamkeel.plans.readings import dedup_readings

    plan = plan_text(dedup_readings(spark, os.path.join(data_root, "sf0.001")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_deduplication_carries_no_copy_of_whole_number_keys(spark):
    from streamkeel.operators.aggregates import dedup_first

    nan = float("nan")
    data = [(7, "a", 1, 0.0, 70), (3, "a", 1, -0.0, 30), (4, None, None, None, 40), (5, None, None, None, 50), (6, "a", None, nan, 60), (8, "a", None, nan, 80), (9, "", 1, 0.0, None)]
    found = dedup_first(spark.createDataFrame(data, "seq long, id string, ts long, temperature double, received_at long"))
    assert [str(tuple(r)) for r in found.orderBy("seq").collect()] == [
        "(3, 'a', 1, -0.0, 30)", "(4, None, None, None, 40)", "(6, 'a', None, nan, 60)", "(9, '', 1, 0.0, None)",
    ]
    plan = plan_text(found)
    assert "min_by(received_at" in plan and "min_by(ts" not in plan, plan
