"""Streams equal batch: stateful operators across micro-batches and a restart, and the streaming jobs."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff, spark_table
from streamkeel.operators import aggregates, count_windows, keyed, records, words
from streamkeel.sources import tables
from streamkeel.streaming import jobs, stateful

CHUNKS = 4


def land_in_order(df, folder, order, chunks=CHUNKS):
    """Write ``df`` as ``chunks`` files in ``order``, one write after another, so files land in arrival order."""
    df = df.persist()
    bounds = df.approxQuantile(order, [i / chunks for i in range(1, chunks)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(chunks):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order) <= edges[i + 1])
        path = os.path.join(folder, f"chunk-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    df.unpersist()
    return paths


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def run_twice(spark, scratch, source_df, order, build, schema):
    """Run ``build(stream)`` over the first half of the chunks, stop, land the rest, run again from the checkpoint."""
    staging = os.path.join(scratch, "staging")
    landing = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    chunk_paths = land_in_order(source_df, staging, order)
    os.makedirs(landing)
    for i, p in enumerate(chunk_paths):
        if i == CHUNKS // 2:
            q = jobs.append_to_table(build(stream_of(spark, landing, schema)), out, ckpt)
            q.awaitTermination()
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    q = jobs.append_to_table(build(stream_of(spark, landing, schema)), out, ckpt)
    q.awaitTermination()
    return spark.read.parquet(out)


@pytest.fixture(scope="module")
def readings(spark, data_root):
    return tables.sensor_readings(spark, os.path.join(data_root, "sf0.001"))


SCHEMA = tables.SCHEMAS[tables.SENSOR_READINGS]


def test_changelog_stream_equals_batch(spark, readings, scratch_dir):
    got = run_twice(spark, scratch_dir, readings, "seq", lambda s: stateful.retract_changelog(s), SCHEMA)
    want = keyed.retract_changelog(readings)
    assert diff(spark_table(got.select(*want.columns)), spark_table(want)) is None


def test_rolling_reduce_stream_equals_batch(spark, readings, scratch_dir):
    src = readings.where(F.col("ts").isNotNull())
    got = run_twice(spark, scratch_dir, src, "seq", lambda s: stateful.rolling_reduce(s.where(F.col("ts").isNotNull())), SCHEMA)
    want = keyed.rolling_reduce(src.select("seq", "id", "ts", "temperature")).select("seq", "id", F.col("n").cast("long"), "ts", "temperature")
    assert diff(spark_table(got.select(*want.columns)), spark_table(want)) is None


def test_count_window_stream_equals_batch(spark, readings, scratch_dir):
    kept = readings.where(F.col("ts").isNotNull() & F.col("temperature").isNotNull())
    cond = F.col("ts").isNotNull() & F.col("temperature").isNotNull()
    got = run_twice(spark, scratch_dir, readings, "seq", lambda s: stateful.count_window(s.where(cond), 9, 3), SCHEMA)
    want = count_windows.count_window(kept.select("seq", "id", "ts", "temperature"), 9, 3)
    assert diff(spark_table(got.select(*want.columns)), spark_table(want)) is None


def test_dedup_stream_equals_batch(spark, readings, scratch_dir):
    got = run_twice(spark, scratch_dir, readings, "seq", lambda s: stateful.first_arrivals(s), SCHEMA)
    want = aggregates.dedup_first(readings)
    assert diff(spark_table(got.select(*want.columns)), spark_table(want)) is None


def test_running_word_count_stream_equals_batch(spark, data_root, scratch_dir):
    lines = tables.word_lines(spark, os.path.join(data_root, "sf0.001"))

    def build(s):
        toks = words.tokenize(s, "value", "nonword", keep=("line_no",), with_position=True)
        return stateful.running_count(toks, "word", ["line_no", "pos"], "cnt")

    got = run_twice(spark, scratch_dir, lines, "line_no", build, tables.SCHEMAS[tables.WORD_LINES])
    want = words.running_word_count(lines)
    assert diff(spark_table(got.select(*want.columns)), spark_table(want)) is None


def test_alert_stream_quarantines_and_resumes(spark, data_root, scratch_dir):
    lines = tables.sensor_lines(spark, os.path.join(data_root, "sf0.001"))
    alerts, bad = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "bad")
    staging, landing = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "landing")
    ckpt = os.path.join(scratch_dir, "ckpt")
    paths = land_in_order(lines, staging, "seq")
    os.makedirs(landing)
    schema = tables.SCHEMAS[tables.SENSOR_LINES]
    for i, p in enumerate(paths):
        if i == CHUNKS // 2:
            jobs.threshold_alerts(stream_of(spark, landing, schema), alerts, bad, ckpt).awaitTermination()
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    jobs.threshold_alerts(stream_of(spark, landing, schema), alerts, bad, ckpt).awaitTermination()
    got = spark.read.parquet(alerts).select("seq", "id", "ts", "temperature")
    good = records.good_readings(lines, "line", "trimmed", keep=("seq",))
    want = records.filter_threshold(good)
    assert diff(spark_table(got), spark_table(want)) is None
    parsed = records.parse_readings(lines, "line", "trimmed", keep=("seq",))
    assert spark.read.parquet(bad).count() == parsed.where("not ok").count()


def test_event_window_stream_emits_closed_windows(spark, scratch_dir):
    # one reading per micro-batch: ts 101 then 115 closes [100, 110) and leaves [110, 120) open
    landing = os.path.join(scratch_dir, "landing")
    for i, ts in enumerate([101, 115]):
        spark.createDataFrame([(i + 1, "k", ts, 1.0)], "seq long, id string, ts long, temperature double").coalesce(1).write.parquet(
            os.path.join(landing, f"b{i}")
        )
    s = stream_of(spark, landing, "seq long, id string, ts long, temperature double")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    jobs.append_to_table(jobs.event_window_counts(s), out, ckpt).awaitTermination()
    got = [(r.window_start.timestamp(), r.cnt) for r in spark.read.parquet(out).collect()]
    assert got == [(100, 1)]


def test_a_batch_that_stopped_halfway_is_written_once(spark, scratch_dir, monkeypatch):
    from streamkeel.sinks import tables as sinks

    path, rows = os.path.join(scratch_dir, "out"), spark.range(4)

    def stop(*args):
        raise OSError("made up for the test: the run stops before the batch is in place")

    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "publish", stop)
        with pytest.raises(OSError):
            sinks.write_batch(rows, path, 0)
    for _ in range(2):  # the replay, and a replay of that
        sinks.write_batch(rows, path, 0)
    sinks.write_batch(rows, path, 1)
    assert spark.read.parquet(path).groupBy("batch_id").count().orderBy("batch_id").collect() == [(0, 4), (1, 4)]


def test_an_earlier_record_in_a_later_batch_does_not_win(spark, scratch_dir):
    from streamkeel.operators.upsert import merge_latest
    from streamkeel.sources.messages import BROKER_ORDER

    landing, updates, bad, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "updates", "bad", "ckpt"))
    schema = tables.SCHEMAS[tables.SENSOR_MESSAGES]
    # made-up records: the second batch brings an older reading of the same sensor, and a bad one
    batches = [[(0, 7, "12:00:05", "s1,1,20.0")], [(1, 3, "12:00:01", "s1,1,10.0"), (1, 4, "12:00:02", "s1,1,n/a")]]
    for batch in batches:
        rows = spark.createDataFrame(batch, "partition int, offset long, time string, text string").selectExpr(
            "'sensor-csv' AS topic", "partition", "offset", "CAST('2023-03-06 ' || time AS TIMESTAMP_NTZ) AS timestamp",
            "0 AS timestamp_type", "CAST(NULL AS BINARY) AS key", "CAST(text AS BINARY) AS value",
        )
        rows.write.mode("append").parquet(landing)
        jobs.upsert_records(stream_of(spark, landing, schema), updates, bad, ckpt).awaitTermination()
    target = spark.createDataFrame([("s1", 1.0), ("s2", 2.0)], "id string, temperature double")
    merged = merge_latest(target, jobs.latest_updates(spark, updates, BROKER_ORDER), order=BROKER_ORDER)
    assert sorted(merged.collect()) == [("s1", 20.0), ("s2", 2.0)]
    assert spark.read.parquet(bad).select("partition", "offset", "text").collect() == [(1, 4, "s1,1,n/a")]


def test_topic_table_and_quarantine_hold_every_record(spark, data_root, scratch_dir):
    from streamkeel.plans.tables import kafka_csv_table_scan
    from streamkeel.sources.messages import topic_readings

    d = os.path.join(data_root, "sf0.001")
    landing, good, bad, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "good", "bad", "ckpt"))
    tables.sensor_messages(spark, d).write.parquet(landing)
    jobs.land_topic_readings(stream_of(spark, landing, tables.SCHEMAS[tables.SENSOR_MESSAGES]), good, bad, ckpt).awaitTermination()
    want = kafka_csv_table_scan(spark, d)
    assert diff(spark_table(spark.read.parquet(good).select(*want.columns)), spark_table(want)) is None
    rejected = topic_readings(tables.sensor_messages(spark, d), mode="csv").where("not ok")
    want = rejected.select("partition", "offset", F.col("value").alias("text"))
    assert diff(spark_table(spark.read.parquet(bad).select(*want.columns)), spark_table(want)) is None


def test_high_low_and_all_are_separate_outputs_and_one_union(spark, data_root, scratch_dir):
    from streamkeel.plans.readings import high_low_routing
    from streamkeel.sinks.tables import write_labelled

    routed = high_low_routing(spark, os.path.join(data_root, "sf0.001"))
    path = os.path.join(scratch_dir, "routes")
    write_labelled(routed, path, "route")
    assert diff(spark_table(spark.read.parquet(path).select(*routed.columns)), spark_table(routed)) is None
    for route in ("high", "low", "all"):
        one = routed.where(F.col("route") == route).drop("route")
        assert diff(spark_table(spark.read.parquet(f"{path}/route={route}").select(*one.columns)), spark_table(one)) is None


def test_fanout_writes_each_label(spark, readings, scratch_dir):
    from streamkeel.functions.predicates import above

    landing = os.path.join(scratch_dir, "landing")
    land_in_order(readings, landing, "seq")
    s = stream_of(spark, landing, SCHEMA)
    outs = {"input": (F.lit(True), os.path.join(scratch_dir, "input")), "high": (above("temperature"), os.path.join(scratch_dir, "high"))}
    jobs.fanout(s, outs, os.path.join(scratch_dir, "ckpt")).awaitTermination()
    assert spark.read.parquet(outs["input"][1]).count() == readings.count()
    assert spark.read.parquet(outs["high"][1]).count() == records.filter_threshold(readings).count()


def test_count_window_report_job(spark, data_root, scratch_dir):
    lines = tables.sensor_lines(spark, os.path.join(data_root, "sf0.001"))
    landing = os.path.join(scratch_dir, "landing")
    land_in_order(lines, landing, "seq")
    s = stream_of(spark, landing, tables.SCHEMAS[tables.SENSOR_LINES])
    wpath, ipath = os.path.join(scratch_dir, "windows"), os.path.join(scratch_dir, "input")
    for q in jobs.count_window_report(s, wpath, ipath, os.path.join(scratch_dir, "ckpt")):
        q.awaitTermination()
    good = records.good_readings(lines, "line", "plain", keep=("seq",))
    want = count_windows.count_window(good, 9, 3)
    assert diff(spark_table(spark.read.parquet(wpath).select(*want.columns)), spark_table(want)) is None
    assert spark.read.parquet(ipath).where("label = 'input'").count() == good.count()


def test_event_window_report_job(spark, data_root, scratch_dir):
    lines = tables.sensor_lines(spark, os.path.join(data_root, "sf0.001"))
    landing = os.path.join(scratch_dir, "landing")
    land_in_order(lines, landing, "seq")
    s = stream_of(spark, landing, tables.SCHEMAS[tables.SENSOR_LINES])
    paths = [os.path.join(scratch_dir, p) for p in ("counts", "report", "raw")]
    for q in jobs.event_window_report(s, *paths, os.path.join(scratch_dir, "ckpt")):
        q.awaitTermination()
    counts, report, raw = (spark.read.parquet(p) for p in paths)
    assert raw.count() == lines.count()
    assert report.count() == counts.count() > 0
    assert report.where(F.col("line").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d~.* 这段窗口内共有  \d+ 个元素！$")).count() == report.count()


def test_word_totals_table_across_restart(spark, data_root, scratch_dir):
    lines = tables.word_lines(spark, os.path.join(data_root, "sf0.001"))
    staging, landing = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "landing")
    root, ckpt = os.path.join(scratch_dir, "totals"), os.path.join(scratch_dir, "ckpt")
    paths = land_in_order(lines, staging, "line_no")
    os.makedirs(landing)
    schema = tables.SCHEMAS[tables.WORD_LINES]
    for i, p in enumerate(paths):
        if i == CHUNKS // 2:
            jobs.word_totals_table(stream_of(spark, landing, schema), root, ckpt).awaitTermination()
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    jobs.word_totals_table(stream_of(spark, landing, schema), root, ckpt).awaitTermination()
    want = words.word_count(lines, how="nonword")
    assert diff(spark_table(jobs.latest_totals(spark, root)), spark_table(want)) is None


def test_text_files_are_taken_up_once(spark, scratch_dir):
    from streamkeel.sources.files import stream_text

    landing, out, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "raw", "ckpt"))
    os.makedirs(landing)
    # made-up landed files of sensor lines, one of them with a bad line
    files = {"a.csv": ["sensor_1,100,20.5", "sensor_2,101,21.0"], "b.csv": ["sensor_1,102,n/a", ""], "c.csv": ["sensor_3,103,19.9"]}
    for i, (name, content) in enumerate(files.items()):
        if i == 2:
            jobs.append_to_table(stream_text(spark, landing), out, ckpt).awaitTermination()
        with open(os.path.join(landing, name), "w") as fh:
            fh.write("\n".join(content) + "\n")
    jobs.append_to_table(stream_text(spark, landing), out, ckpt).awaitTermination()
    got = sorted((os.path.basename(r.file), r.value) for r in spark.read.parquet(out).collect())
    want = sorted((name, line) for name, content in files.items() for line in content)
    assert got == want


def test_sql_over_parsed_stream_equals_batch(spark, data_root, scratch_dir):
    from streamkeel.plans import tables as table_jobs

    d = os.path.join(data_root, "sf0.001")
    lines = tables.sensor_lines(spark, d)
    landing = os.path.join(scratch_dir, "landing")
    land_in_order(lines, landing, "seq")
    parsed = records.good_readings(stream_of(spark, landing, tables.SCHEMAS[tables.SENSOR_LINES]), "line", "plain", keep=("seq",))
    sql = table_jobs.SELECT_ID_TEMPERATURE_SQL.format(view="parsed_stream")
    result = jobs.sql_over_stream(parsed, "parsed_stream", sql, {"sensor": "sensor_1"})
    out = os.path.join(scratch_dir, "out")
    jobs.append_to_table(result, out, os.path.join(scratch_dir, "ckpt")).awaitTermination()
    want = table_jobs.stream_sql_sensor_select(spark, d)
    assert diff(spark_table(spark.read.parquet(out).select(*want.columns)), spark_table(want)) is None
    dsl = table_jobs.stream_sql_sensor_select(spark, d, use_sql=False)
    assert diff(spark_table(dsl), spark_table(want)) is None


def test_land_readings_partitioned_with_quarantine(spark, data_root, scratch_dir):
    from streamkeel.plans.readings import land_readings_table

    d = os.path.join(data_root, "sf0.001")
    lines = tables.sensor_lines(spark, d)
    staging, landing = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "landing")
    good_path, bad_path, ckpt = (os.path.join(scratch_dir, p) for p in ("good", "bad", "ckpt"))
    paths = land_in_order(lines, staging, "seq")
    os.makedirs(landing)
    schema = tables.SCHEMAS[tables.SENSOR_LINES]
    for i, p in enumerate(paths):
        if i == CHUNKS // 2:
            jobs.parse_and_quarantine(stream_of(spark, landing, schema), good_path, bad_path, ckpt, partition_by=("event_date",)).awaitTermination()
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    jobs.parse_and_quarantine(stream_of(spark, landing, schema), good_path, bad_path, ckpt, partition_by=("event_date",)).awaitTermination()
    want = land_readings_table(spark, d)
    got = spark.read.parquet(good_path).select(*want.columns)
    assert diff(spark_table(got), spark_table(want)) is None
    assert spark.read.parquet(good_path).count() + spark.read.parquet(bad_path).count() == lines.count()


def test_window_count_side_output(spark, data_root, scratch_dir):
    from streamkeel.plans import event_time as plans_event_time

    d = os.path.join(data_root, "sf0.001")
    counts_path, late_path = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "late")
    plans_event_time.write_window_counts_and_late_rows(spark, d, counts_path, late_path)
    assert diff(spark_table(spark.read.parquet(counts_path)), spark_table(plans_event_time.event_window_count(spark, d))) is None
    assert diff(spark_table(spark.read.parquet(late_path)), spark_table(plans_event_time.late_rows_report(spark, d))) is None


def test_topic_table_stream_equals_batch(spark, data_root, scratch_dir):
    from streamkeel.plans.tables import kafka_csv_table_scan
    from streamkeel.sources.messages import csv_topic_table

    d = os.path.join(data_root, "sf0.001")
    msgs = tables.sensor_messages(spark, d)
    landing = os.path.join(scratch_dir, "landing")
    land_in_order(msgs.withColumn("_pos", F.col("offset")), landing, "_pos")
    s = stream_of(spark, landing, tables.SCHEMAS[tables.SENSOR_MESSAGES] + ", _pos BIGINT")
    table, bad = csv_topic_table(s.drop("_pos"), "topic_stream")
    out = os.path.join(scratch_dir, "out")
    jobs.append_to_table(spark.sql("SELECT * FROM topic_stream"), out, os.path.join(scratch_dir, "ckpt")).awaitTermination()
    want = kafka_csv_table_scan(spark, d)
    assert diff(spark_table(spark.read.parquet(out).select(*want.columns)), spark_table(want)) is None


def test_message_ingest_stream_equals_batch(spark, data_root, scratch_dir):
    from streamkeel.plans.messages import kafka_text_ingest
    from streamkeel.sources.messages import decoded

    d = os.path.join(data_root, "sf0.001")
    msgs = tables.sensor_messages(spark, d).withColumn("_pos", F.col("offset"))

    def build(s):
        return decoded(s.drop("_pos")).select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "value")

    got = run_twice(spark, scratch_dir, msgs, "_pos", build, tables.SCHEMAS[tables.SENSOR_MESSAGES] + ", _pos BIGINT")
    want = kafka_text_ingest(spark, d)
    assert diff(spark_table(got.select(*want.columns)), spark_table(want)) is None


def test_upsert_lines_stream_equals_batch(spark, data_root, scratch_dir):
    from streamkeel.operators.upsert import merge_latest
    from streamkeel.plans.messages import latest_temperature_upsert

    d = os.path.join(data_root, "sf0.001")
    lines = tables.sensor_lines(spark, d)
    sink = tables.sensor_sink(spark, d)
    staging, landing = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "landing")
    updates, bad, ckpt = (os.path.join(scratch_dir, p) for p in ("updates", "bad", "ckpt"))
    paths = land_in_order(lines, staging, "seq")
    os.makedirs(landing)
    schema = tables.SCHEMAS[tables.SENSOR_LINES]
    for i, p in enumerate(paths):
        if i == CHUNKS // 2:
            jobs.upsert_lines(stream_of(spark, landing, schema), updates, bad, ckpt).awaitTermination()
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    jobs.upsert_lines(stream_of(spark, landing, schema), updates, bad, ckpt).awaitTermination()
    assert diff(spark_table(merge_latest(sink, jobs.latest_updates(spark, updates))), spark_table(latest_temperature_upsert(spark, d))) is None
    parsed = records.parse_readings(lines, "line", "upsert", keep=("seq",))
    assert spark.read.parquet(bad).count() == parsed.where("not ok").count()


def test_dedup_stream_with_expiry_equals_batch_while_keys_are_kept(spark, readings, scratch_dir):
    def build(s):
        return stateful.first_arrivals(s, keep_for_seconds=30 * 86_400)

    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        got = run_twice(spark, scratch_dir, readings, "seq", build, SCHEMA)
    finally:
        spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
    want = aggregates.dedup_first(readings)
    assert diff(spark_table(got.select(*want.columns)), spark_table(want)) is None


def _in_event_order_with_sentinel(spark, readings):
    """Readings re-sequenced in event-time order, plus a made-up far-future reading that closes every window."""
    kept = readings.where(F.col("ts").isNotNull() & F.col("temperature").isNotNull())
    ordered = kept.select(F.row_number().over(Window.orderBy("ts", "seq")).cast("long").alias("seq"), "id", "ts", "temperature")
    sentinel = spark.createDataFrame([(10**15, "sentinel", 4_000_000_000, 0.0)], "seq long, id string, ts long, temperature double")
    return ordered, ordered.unionByName(sentinel)


def test_time_and_session_windows_stream_equal_batch_without_late_rows(spark, readings, scratch_dir):
    from streamkeel.operators.time_windows import sessions, window_first_min

    ordered, with_sentinel = _in_event_order_with_sentinel(spark, readings)
    schema = "seq long, id string, ts long, temperature double"
    cases = {
        "tumbling": (lambda s: jobs.windowed_first_min(s, "15 seconds"), window_first_min(ordered, F.timestamp_seconds("ts"), "15 seconds")),
        "sliding": (lambda s: jobs.windowed_first_min(s, "15 seconds", "5 seconds"), window_first_min(ordered, F.timestamp_seconds("ts"), "15 seconds", "5 seconds")),
        "session": (lambda s: jobs.session_first_min(s, "60 seconds"), sessions(ordered, 60)),
    }
    for name, (build, want) in cases.items():
        folder = os.path.join(scratch_dir, name)
        got = run_twice(spark, folder, with_sentinel, "seq", build, schema).where("id <> 'sentinel'")
        assert diff(spark_table(got.select(*want.columns)), spark_table(want)) is None, name


def test_topic_alert_messages_stream_equals_batch(spark, data_root, scratch_dir):
    from streamkeel.plans.messages import kafka_threshold_alerts
    from streamkeel.sources.messages import SENSOR_TOPIC, topic_readings

    d = os.path.join(data_root, "sf0.001")
    msgs = tables.sensor_messages(spark, d).withColumn("_pos", F.col("offset"))

    def build(s):
        recs = topic_readings(s.drop("_pos"), SENSOR_TOPIC, "plain")
        return records.format_records(records.filter_threshold(recs.where("ok")), keep=("partition", "offset"))

    got = run_twice(spark, scratch_dir, msgs, "_pos", build, tables.SCHEMAS[tables.SENSOR_MESSAGES] + ", _pos BIGINT")
    want = kafka_threshold_alerts(spark, d)
    assert diff(spark_table(got.select(*want.columns)), spark_table(want)) is None


def test_every_window_is_handed_over_once_after_it_closed(spark, readings, scratch_dir):
    import pandas as pd

    from streamkeel.operators.time_windows import process_windows

    def widest_steps(key, start, end, rows):
        """Any number of rows per window: none for single readings, else first and last seq."""
        assert (rows["id"] == key).all() and end - start == pd.Timedelta(minutes=10) and rows["seq"].is_monotonic_increasing
        ends = rows["seq"].iloc[[0, -1]] if len(rows) > 1 else rows["seq"].iloc[:0]
        return pd.DataFrame([(key, str(start), seq, len(rows)) for seq in ends], columns=["id", "start", "seq", "n"], dtype=object)

    out = "id string, start string, seq long, n long"
    ordered, with_sentinel = _in_event_order_with_sentinel(spark, readings)
    got = run_twice(spark, scratch_dir, with_sentinel, "seq", lambda s: jobs.process_windows(s, widest_steps, out, "10 minutes"),
                    "seq long, id string, ts long, temperature double")
    want = process_windows(ordered, widest_steps, out, 600)
    assert diff(spark_table(got), spark_table(want)) is None
