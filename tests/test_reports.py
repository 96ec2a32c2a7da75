"""Reports on a few hand-worked rows, all made up for the tests."""

import os

from pyspark.sql import functions as F

from streamkeel.operators import history, ranking, series, time_windows
from streamkeel.plans import messages as jobs
from streamkeel.plans import readings, reports
from streamkeel.sinks.messages import as_messages

SENSOR = "seq long, id string, ts long, temperature double"
NAN = float("nan")


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_episodes_go_by_event_time_and_end_at_the_next_reading(spark):
    spark.conf.set("streamkeel.scan.rowsPerRange", "3")
    try:
        # seq 9 arrives last but belongs between ts 20 and 30; 30.0 and NaN are not hot; ts ties go by seq
        data = [(1, "a", 10, 31.0), (2, "a", 20, 35.0), (3, "a", 30, 32.0), (4, "a", 40, 30.0), (5, "a", 50, float("inf")), (6, "a", 50, NAN),
                (7, "a", 60, 33.0), (8, "b", 5, 40.0), (9, "a", 25, 1.0), (10, None, 7, 50.0), (11, None, 8, 10.0)]
        found = series.episodes(spark.createDataFrame(data, SENSOR))
        assert rows(found, F.asc_nulls_first("id"), "start_ts") == [
            (None, 10, 7, 7, 8, 50.0, 1), ("a", 1, 10, 20, 25, 35.0, 2), ("a", 3, 30, 30, 40, 32.0, 1),
            ("a", 5, 50, 50, 50, float("inf"), 1), ("a", 7, 60, 60, None, 33.0, 1), ("b", 8, 5, 5, None, 40.0, 1),
        ]
    finally:
        spark.conf.unset("streamkeel.scan.rowsPerRange")


def test_a_series_carries_values_over_short_gaps_only(spark):
    minute, far = 60, 60 * 10**7
    data = [(1, "a", 5, 1.0), (2, "a", 59, 2.0), (3, "a", 3 * minute, 3.0), (4, "a", far, 4.0), (5, "b", -1, 5.0), (6, "b", -61, 6.0)]
    found = series.filled_series(spark.createDataFrame(data, SENSOR), longest_carry=4).withColumn("minute", F.unix_seconds("minute") / 60)
    assert rows(found, "id", "minute") == [
        ("a", 0, 2.0, 2), ("a", 1, 2.0, 0), ("a", 2, 2.0, 0), ("a", 3, 3.0, 1),
        ("a", 4, 3.0, 0), ("a", 5, 3.0, 0), ("a", 6, 3.0, 0), ("a", 7, 3.0, 0), ("a", far / 60, 4.0, 1),
        ("b", -2, 6.0, 1), ("b", -1, 5.0, 1),
    ]


def test_top_words_rank_ties_by_word_and_cut_rows_before_the_exchange(spark):
    lines = spark.createDataFrame([("f", "b a é b Z a"), ("f", "c"), ("g", " ... "), ("h", "a A")], "file string, value string")
    top = ranking.top_words(lines, "file", k=3)
    assert rows(top.select("file", "rank", "word", "cnt"), "file", "rank") == [
        ("f", 1, "a", 2), ("f", 2, "b", 2), ("f", 3, "Z", 1), ("h", 1, "A", 1), ("h", 2, "a", 1)]
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # three files, one without words: 'a' is in two of them, 'b' in one
    assert rows(ranking.keywords(lines, k=2), "file", "rank") == [
        ("f", 1, "b", 2, 1, 2.197225), ("f", 2, "c", 1, 1, 1.098612), ("h", 1, "a", 2, 2, 0.81093)]


def test_keywords_split_and_exchange_the_words_once(spark):
    lines = spark.createDataFrame([("f", "b a b"), ("f", None), (None, "a c"), ("g", ""), ("g", "A"), ("g", "A")], "file string, value string")
    found = ranking.keywords(lines, k=2)
    # the null file and lines that come twice count; 'a' is in all three files
    assert rows(found, F.asc_nulls_first("file"), "rank") == [
        (None, 1, "c", 1, 1, 1.098612), (None, 2, "a", 1, 3, 0.0),
        ("f", 1, "b", 2, 1, 2.197225), ("f", 2, "a", 1, 3, 0.0), ("g", 1, "a", 2, 3, 0.0),
    ]
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Generate explode") == 1 and "ReusedExchange" in plan, plan


def test_a_history_leaves_out_what_changes_nothing(spark):
    spark.conf.set("streamkeel.scan.rowsPerRange", "2")
    try:
        data = [(1, "a", 1.0), (2, "a", 1.0), (3, "a", 2.0), (4, "a", None), (5, "a", None), (6, "a", 2.0), (7, "b", None), (8, None, 3.0)]
        events = spark.createDataFrame(data, "at long, id string, v double")
        found = history.validity_periods(events, "id", "v", "at", ["at"], [])
        assert rows(found, "valid_from") == [("a", 1.0, 1, 3), ("a", 2.0, 3, 4), ("a", 2.0, 6, None), (None, 3.0, 8, None)]
        assert [rows(history.as_of(found, F.lit(at)).select("id", "v"), "id") for at in (0, 3, 4, 8)] == [[], [("a", 2.0)], [], [(None, 3.0), ("a", 2.0)]]
    finally:
        spark.conf.unset("streamkeel.scan.rowsPerRange")


def test_spikes_are_listed_beside_their_window(spark):
    data = [(5, "a", 0, 60.0), (1, "a", 0, 20.0), (2, "a", 0, 21.0), (3, "a", 0, 22.0), (4, "a", 0, -9.0), (6, "b", 0, 1.0), (7, "b", 0, 41.0), (8, None, 0, 5.0)]
    found = series.window_spikes(spark.createDataFrame(data, "seq long, id string, _start long, temperature double"), 20.0)
    assert rows(found.drop("_start"), F.asc_nulls_first("id")) == [(None, 1, 5.0, []), ("a", 5, 21.0, [4, 5]), ("b", 2, 21.0, [])]


def test_audit_finds_missing_wrong_and_repeated_rows(spark):
    good = spark.createDataFrame([(2, "a", 2.0), (1, "a", 9.0), (3, "new", 3.0), (4, "", 4.0)], "seq long, id string, temperature double")
    target = spark.createDataFrame([("a", 2.0), ("a", None), ("a", NAN), ("old", 1.0), (None, 1.0), ("", 4.0)], "id string, temperature double")
    assert rows(reports.audit(good, target), "id") == [("", 4.0, 1, 0), ("a", 2.0, 3, 2), ("new", 3.0, 0, 0), ("old", None, 1, 0)]


def test_the_target_that_an_upsert_leaves_passes_its_audit(spark, data_root):
    from streamkeel.plans.messages import latest_temperature_upsert
    from streamkeel.sources import tables

    d = os.path.join(data_root, "sf0.001")
    good = reports.records.good_readings(tables.sensor_lines(spark, d), "line", "upsert", keep=("seq",))
    assert reports.audit(good, latest_temperature_upsert(spark, d)).where("wrong_rows > 0 OR target_rows = 0").count() == 0


def test_repairs_add_nothing_when_run_again(spark, scratch_dir):
    values = [b"a,1,2.0", b" b , 2,3.5,", b"c,x,1", b"\xff,3,4.0 ", None, b""]
    data = [(0, i, bytearray(v) if v is not None else None) for i, v in enumerate(values)]
    topic = spark.createDataFrame(data, "partition int, offset long, value binary").selectExpr(
        "'sensor-csv' AS topic", "*", "TIMESTAMP_NTZ'2023-03-06 00:00:00' AS timestamp", "CAST(NULL AS BINARY) AS key")
    found = rows(jobs.repaired(topic), "offset")
    assert [(r[1], bytes(r[2]), *r[3:]) for r in found] == [
        (1, values[1], True, "b", 2, 3.5), (2, values[2], False, None, None, None), (3, values[3], True, "�", 3, 4.0), (5, b"", False, None, None, None)]
    bad, table = os.path.join(scratch_dir, "bad"), os.path.join(scratch_dir, "table")
    for records in (topic.where("offset < 3"), topic, topic):
        jobs.write_repairs(records, bad, table)
    assert rows(spark.read.parquet(bad).select("offset"), "offset") == [(1,), (2,), (3,), (5,)]
    assert rows(spark.read.parquet(table).select("offset", "id", "temperature"), "offset") == [(1, "b", 3.5), (3, "�", 4.0)]


def test_messages_have_no_key_and_utf8_values(spark):
    sent = as_messages(spark.createDataFrame([("é 漢",), ("",), (None,)], "value string"))
    assert [(f.name, f.dataType.simpleString()) for f in sent.schema] == [("key", "binary"), ("value", "binary")]
    assert [(r.key, r.value and bytes(r.value)) for r in sent.collect()] == [(None, "é 漢".encode()), (None, bytearray()), (None, None)]


def test_pauses_and_faulty_clocks(spark, scratch_dir):
    clock = 1_678_060_800
    data = [(1, "a", clock, 1.0), (2, "a", clock + 600, 1.0), (3, "a", clock + 1201, 1.0), (4, "a", clock, 1.0), (5, "b", 0, 1.0), (6, "b", None, 1.0)]
    df = spark.createDataFrame(data, SENSOR)
    assert [(r.id, r.pause_end.timestamp() - r.pause_start.timestamp(), r.seconds) for r in time_windows.pauses(df).collect()] == [("a", 601.0, 601)]
    df.selectExpr("*", "TIMESTAMP_NTZ'2023-03-06 00:00:00' AS received_at").write.parquet(f"{scratch_dir}/sensor_readings.parquet")
    found = readings.clock_fault_readings(spark, scratch_dir).select("seq", "offset_seconds").collect()
    assert list(map(tuple, found)) == [(5, -clock)]
