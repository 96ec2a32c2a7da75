"""Small hand-checked inputs: the sample readings and word lines, and boundary cases of each operator."""

import math

import pytest
from pyspark.sql import functions as F

from streamkeel.operators import aggregates, count_windows, event_time, keyed, records, time_windows, words

# Sample sensor readings (id, ts in epoch seconds, temperature) in arrival order;
# seq is the arrival position.
SAMPLE = [
    (1, "sensor_1", 1547718199, 35.8), (2, "sensor_6", 1547718201, 15.4), (3, "sensor_7", 1547718202, 26.7),
    (4, "sensor_8", 1547718205, 38.1), (5, "sensor_1", 1547718258, 25.8), (6, "sensor_1", 1547718379, 45.8),
    (7, "sensor_1", 1547718888, 15.8), (8, "sensor_8", 1547718505, 18.1), (9, "sensor_8", 1547718805, 28.1),
    (10, "sensor_8", 1547719905, 48.1), (11, "sensor_1", 1639534161, 37.2),
]
# Sample word lines.
WORDS = ["hello world", "hello java", "hello spark", "hello scala", "how are you", "fine thank you", "and you"]
SCHEMA = "seq long, id string, ts long, temperature double"


@pytest.fixture
def sample(spark):
    return spark.createDataFrame(SAMPLE, SCHEMA)


@pytest.fixture
def word_lines(spark):
    return spark.createDataFrame([(i, w) for i, w in enumerate(WORDS)], "line_no long, value string")


def single_key(spark, temps, ts=None):
    ts = ts or list(range(1, len(temps) + 1))
    return spark.createDataFrame([(i + 1, "k", t, float(v)) for i, (t, v) in enumerate(zip(ts, temps))], SCHEMA)


def test_threshold_routing(sample):
    high = records.filter_threshold(sample).select("seq").collect()
    assert sorted(r.seq for r in high) == [1, 4, 6, 10, 11]
    tagged = records.split_tag(sample)
    low = records.select_tags(tagged, ("low",)).count()
    assert low == 6
    assert records.union_streams(sample, sample).count() == 22


def test_threshold_boundary_is_low(spark):
    df = spark.createDataFrame([(1, "a", 1, 30.0), (2, "a", 2, float("nan")), (3, "a", 3, None)], SCHEMA)
    tags = [r.tags[0] for r in records.split_tag(df).orderBy("seq").collect()]
    assert tags == ["low", "low", "low"]


def test_connect_and_messages(sample):
    merged = records.warning_health(sample)
    assert merged.where("status = 'warning'").count() == 5 and merged.where("status = 'health'").count() == 6
    msg = records.format_records(sample.where("seq = 3")).first().value
    assert msg == "CaseClass(sensor_7,1547718202,26.7)"


def test_rolling_reduce(sample):
    rows = {r.seq: (r.ts, r.temperature) for r in keyed.rolling_reduce(sample).collect()}
    assert [rows[s][0] for s in (1, 5, 6, 7, 11)] == list(range(1547718199, 1547718204))
    assert [rows[s][0] for s in (4, 8, 9, 10)] == list(range(1547718205, 1547718209))
    assert all(rows[s][1] == t for s, _, _, t in SAMPLE)


def test_counts_and_latest(sample):
    counts = {r.id: r.cn for r in aggregates.group_count(sample).collect()}
    assert counts == {"sensor_1": 5, "sensor_6": 1, "sensor_7": 1, "sensor_8": 4}
    latest = {r.id: r.temperature for r in aggregates.latest_per_key(sample).collect()}
    assert latest == {"sensor_1": 37.2, "sensor_6": 15.4, "sensor_7": 26.7, "sensor_8": 48.1}


def test_count_windows_on_sample(sample):
    w1 = {(r.id, r.ts, r.temperature) for r in count_windows.count_window(sample, 9, 3).collect()}
    assert w1 == {("sensor_1", 1547718199, 25.8), ("sensor_8", 1547718205, 18.1)}
    w2 = [(r.id, r.ts, r.temperature) for r in count_windows.tumbling_count_window(sample, 5).collect()]
    assert w2 == [("sensor_1", 1547718199, 15.8)]


def test_count_window_eviction(spark):
    df = single_key(spark, [1, 9, 8, 7, 6, 5, 9, 9, 9, 9, 9, 9, 0])
    w1 = sorted((r.n, r.ts, r.temperature) for r in count_windows.count_window(df, 9, 3).collect())
    assert w1 == [(3, 1, 1.0), (6, 1, 1.0), (9, 1, 1.0), (12, 4, 5.0)]
    w2 = sorted((r.n, r.ts, r.temperature) for r in count_windows.tumbling_count_window(df, 5).collect())
    assert w2 == [(5, 1, 1.0), (10, 6, 5.0)]


def test_count_window_nan_wins(spark):
    df = single_key(spark, [5, float("nan"), 7])
    out = count_windows.count_window(df, 9, 3).first()
    assert math.isnan(out.temperature)


def test_event_windows_and_late_rows(sample):
    counts = event_time.event_window_count(sample, 10, 5)
    assert counts.count() == 9
    late = sorted(r.seq for r in event_time.late_rows(sample, 10, 5).collect())
    assert late == [8, 9]


def test_window_edges(spark):
    df = single_key(spark, [1, 2, 3, 4], ts=[-1, 0, 9, 10])
    starts = sorted(r["_start"] for r in df.select(event_time.window_start_seconds("ts", 10).alias("_start")).collect())
    assert starts == [-10, 0, 0, 10]


def test_late_rows_follow_window_end(spark):
    df = single_key(spark, [1] * 7, ts=[101, 114, 102, 115, 103, 104, 125])
    counts = {r.window_start.timestamp(): r.cnt for r in event_time.event_window_count(df, 10, 5).collect()}
    assert counts[100] == 2


def test_time_windows_on_sample(sample):
    t = F.timestamp_seconds("ts")
    assert time_windows.window_first_min(sample, t, "15 seconds").count() == 11
    assert time_windows.window_first_min(sample, t, "15 seconds", "5 seconds").count() == 33


def test_sessions(sample, spark):
    s = time_windows.sessions(sample, 60)
    assert s.count() == 10
    merged = s.where("cnt = 2").first()
    assert merged.session_start.timestamp() == 1547718199 and merged.session_end.timestamp() == 1547718318
    assert merged.temperature == 25.8
    edge = time_windows.sessions(single_key(spark, [1, 2, 3], ts=[0, 60, 121]), 60)
    got = sorted((r.session_start.timestamp(), r.session_end.timestamp(), r.cnt) for r in edge.collect())
    assert got == [(0, 120, 2), (121, 181, 1)]


def test_retract_changelog(sample):
    changes = keyed.retract_changelog(sample).collect()
    assert len(changes) == 18
    assert sum(c.is_add for c in changes) == 11
    final = {}
    for c in sorted(changes, key=lambda c: (c.seq, c.is_add)):
        final[c.id] = c.cn if c.is_add else final.get(c.id)
    assert final == {"sensor_1": 5, "sensor_6": 1, "sensor_7": 1, "sensor_8": 4}


def test_word_counts(word_lines):
    assert words.tokenize(word_lines, how="space").count() == 16
    assert words.tokenize(word_lines, how="nonword").count() == 16
    counts = {r.word: r.cnt for r in words.word_count(word_lines).collect()}
    assert len(counts) == 11 and counts["hello"] == 4 and counts["you"] == 3
    running = words.running_word_count(word_lines)
    assert running.count() == 16
    assert running.groupBy("word").agg(F.max("cnt").alias("m")).where("word = 'hello'").first().m == 4
    assert words.lines_containing(word_lines, "hello").count() == 4


def test_token_edges(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), ("  ",), ("hi, café!",)], "value string")
    space = [r.t for r in df.select(words.TOKENIZERS["space"]("value").alias("t")).collect()]
    assert space[:3] == [["", "a", "", "b"], [""], []]
    nonword = [r.t for r in df.select(words.TOKENIZERS["nonword"]("value").alias("t")).collect()]
    assert nonword[3] == ["hi", "caf"]


def test_parse_bad_lines(spark):
    df = spark.createDataFrame([("a,1,2.0,x",), ("a,1",), ("a,x,2.0",)], "line string")
    ok = [r.ok for r in records.parse_readings(df, "line", "plain").collect()]
    assert ok == [True, False, False]


def test_text_files_as_lines_and_word_count(spark, tmp_path):
    from streamkeel.sources.files import scan_text

    # made-up text files, one with a trailing space and an empty line
    (tmp_path / "a.txt").write_text("hello world\nhello java \n")
    (tmp_path / "b.txt").write_text("\nhow are you\n")
    lines = scan_text(spark, str(tmp_path))
    assert lines.count() == 4
    assert sorted({r.file.rsplit("/", 1)[-1] for r in lines.collect()}) == ["a.txt", "b.txt"]
    counts = {r.word: r.cnt for r in words.word_count(lines).collect()}
    assert counts == {"hello": 2, "world": 1, "java": 1, "": 1, "how": 1, "are": 1, "you": 1}


def test_csv_files_as_named_table(spark, tmp_path):
    from streamkeel.sources.files import read_csv_table

    # made-up landed CSV files with a header, a padded line and an empty id
    (tmp_path / "a.csv").write_text("id,ts,temperature\nsensor_1,100,20.5\nsensor_2, 101,21.0\n")
    (tmp_path / "b.csv").write_text(",102,NaN\nsensor_1,103,1e1\n")
    table, bad = read_csv_table(spark, str(tmp_path), "landed_csv")
    got = sorted((r.id or "", r.ts) for r in spark.sql("SELECT * FROM landed_csv").collect())
    assert got == [("", 102), ("sensor_1", 100), ("sensor_1", 103)]
    assert sorted(r.text for r in bad.collect()) == ["id,ts,temperature", "sensor_2, 101,21.0"]


def test_process_windows_hands_each_window_to_a_function(sample):
    import pandas as pd

    from streamkeel.operators.time_windows import process_windows, window_rows

    def report(key, start, end, rows):
        # one text line per window, without the key
        return pd.DataFrame({"line": [f"{start}~{end} window holds {len(rows)} rows"], "first_seq": [int(rows["seq"].iloc[0])]})

    out = process_windows(sample, report, "line string, first_seq long", 10)
    lines = {r.first_seq: r.line for r in out.collect()}
    expected = {r.seqs[0]: r.cnt for r in window_rows(sample, 10).collect()}
    assert set(lines) == set(expected)
    assert all(lines[s].endswith(f"holds {n} rows") for s, n in expected.items())


def test_corrupt_clock_does_not_fail_jobs(spark):
    # made-up reading with a clock value far beyond year 9999
    df = spark.createDataFrame([(1, "a", 10**15, 1.0), (2, "a", 100, 2.0)], SCHEMA)
    windows = time_windows.event_windows_first_min(df, 15).collect()
    assert len(windows) == 2 and sum(w.cnt for w in windows) == 2
    # the corrupt reading arrives first and pushes the watermark far ahead, so the next one is late
    counts = event_time.event_window_count(df, 10, 5).collect()
    assert [(c.window_start is None, c.cnt) for c in counts] == [(True, 1)]
    assert [r.seq for r in event_time.late_rows(df, 10, 5).collect()] == [2]
