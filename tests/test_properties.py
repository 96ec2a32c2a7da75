"""Random small inputs against row-by-row Python models, with small ranges so that scans carry totals."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streamkeel.operators import count_windows, event_time, keyed, ordered, records, time_windows

KEYS = st.sampled_from(["hot", "hot", "hot", "a", "b", ""])
TEMPS = st.one_of(st.floats(min_value=-50, max_value=130, allow_nan=False).map(lambda v: round(v, 1)), st.just(float("nan")))
ROWS = st.lists(st.tuples(KEYS, st.integers(min_value=0, max_value=200), TEMPS), min_size=1, max_size=60)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    data = [(10 * (i + 1), k, ts, t) for i, (k, ts, t) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, id string, ts long, temperature double"), data


@pytest.fixture
def tiny_ranges(spark):
    spark.conf.set("streamkeel.scan.rowsPerRange", "7")
    yield
    spark.conf.unset("streamkeel.scan.rowsPerRange")


def norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def model_count_window(data, size, slide):
    per_key, out = {}, set()
    for seq, k, ts, t in data:
        rows = per_key.setdefault(k, [])
        rows.append((ts, t))
        n = len(rows)
        if n % slide == 0 and (slide < size or n >= size):
            w = rows[-size:]
            low = float("nan") if any(math.isnan(x) for _, x in w) else min(x for _, x in w)
            out.add((k, n, w[0][0], norm(low)))
    return out


@SLOW
@given(rows=ROWS)
def test_count_windows_match_model(spark, tiny_ranges, rows):
    df, data = frame(spark, rows)
    for size, slide in ((9, 3), (5, 5)):
        got = {(r.id, r.n, r.ts, norm(r.temperature)) for r in count_windows.count_window(df, size, slide).collect()}
        assert got == model_count_window(data, size, slide)


@SLOW
@given(rows=ROWS)
def test_changelog_and_rolling_reduce_match_model(spark, tiny_ranges, rows):
    df, data = frame(spark, rows)
    counts, first, changes, rolled = {}, {}, [], {}
    for seq, k, ts, t in data:
        counts[k] = counts.get(k, 0) + 1
        first.setdefault(k, ts)
        n = counts[k]
        if n > 1:
            changes.append((seq, False, k, n - 1))
        changes.append((seq, True, k, n))
        rolled[seq] = (k, n, first[k] + n - 1)
    got = sorted(tuple(r) for r in keyed.retract_changelog(df).collect())
    assert got == sorted(changes)
    got_rolled = {r.seq: (r.id, r.n, r.ts) for r in keyed.rolling_reduce(df).collect()}
    assert got_rolled == rolled


@SLOW
@given(rows=ROWS)
def test_late_rows_match_model(spark, tiny_ranges, rows):
    df, data = frame(spark, rows)
    high, late = None, set()
    for seq, k, ts, t in data:
        wm = None if high is None else high - 5
        if wm is not None and (ts - ts % 10) + 10 <= wm:
            late.add((seq, k, ts, wm))
        high = ts if high is None else max(high, ts)
    got = {tuple(r) for r in event_time.late_rows(df, 10, 5).collect()}
    assert got == late


def test_python_predicate_filter(spark):
    df = spark.createDataFrame([("hello world",), ("Hello",), ("nihaohelloworld",), (None,)], "value string")
    kept = [r.value for r in records.filter_with(df, lambda s: "hello" in s, "value").collect()]
    assert sorted(kept) == ["hello world", "nihaohelloworld"]


@SLOW
@given(rows=ROWS)
def test_sessions_match_model(spark, tiny_ranges, rows):
    df, data = frame(spark, rows)
    per_key = {}
    for seq, k, ts, t in data:
        per_key.setdefault(k, []).append((ts, seq, t))
    want = set()
    for k, rs in per_key.items():
        rs.sort()
        groups, cur = [], [rs[0]]
        for r in rs[1:]:
            if r[0] - cur[-1][0] > 60:
                groups.append(cur)
                cur = [r]
            else:
                cur.append(r)
        groups.append(cur)
        for g in groups:
            temps = [t for _, _, t in g]
            low = float("nan") if any(math.isnan(x) for x in temps) else min(temps)
            first_ts = min(g, key=lambda r: r[1])[0]
            want.add((k, g[0][0], g[-1][0] + 60, first_ts, norm(low), len(g)))
    got = {
        (r.id, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.ts, norm(r.temperature), r.cnt)
        for r in time_windows.sessions(df, 60).collect()
    }
    assert got == want


def test_a_stuck_clock_gives_one_session(spark):
    # made-up stuck sensor: 300 readings stamped with the same second, with arrival numbers of realistic size
    base = 50_000_000_000_000
    rows = [(base + i * 100_000_000, "stuck", 1_678_060_800, float(i % 7)) for i in range(300)]
    rows += [(base + 10**12 + i, "other", 1_678_065_000 + 100 * i, 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, temperature double")
    out = [(r.id, r.cnt, r.temperature) for r in time_windows.sessions(df, 60).collect()]
    assert sorted(out) == [("other", 1, 1.0)] * 5 + [("stuck", 300, 0.0)]


def test_ranges_stay_level_as_rows_grow(spark, tiny_ranges):
    from pyspark.sql import functions as F

    for rows in (70, 700, 7000):
        # made-up rows: one key holds them all but for a few
        df = spark.range(rows).select((F.col("id") * 1000 + 5 * 10**13).alias("seq"), F.when(F.col("id") % 50 > 0, "hot").alias("id"))
        sizes = ordered.with_ranges(df, ["id"], ["seq"]).where("id = 'hot'").groupBy("_range").count()
        most, ranges = sizes.agg(F.max("count"), F.count("*")).first()
        assert most <= 9 and ranges >= rows / 9


def test_null_hot_key_is_split_exactly(spark, tiny_ranges):
    # made-up rows: the null id is the hot group
    data = [(10 * (i + 1), None if i % 3 else "a", 100 + i, 1.0) for i in range(90)]
    df = spark.createDataFrame(data, "seq long, id string, ts long, temperature double")
    counts, want = {}, []
    for seq, k, ts, t in data:
        counts[k] = counts.get(k, 0) + 1
        n = counts[k]
        if n > 1:
            want.append((seq, False, k, n - 1))
        want.append((seq, True, k, n))
    got = sorted((tuple(r) for r in keyed.retract_changelog(df).collect()), key=lambda r: (r[0], r[1]))
    assert got == sorted(want, key=lambda r: (r[0], r[1]))


def test_scan_over_ties_nulls_and_other_columns(spark, tiny_ranges):
    # made-up tokens: the order's first column ties, a key and a value are null, and columns of the scan's own names exist
    rows = [(i // 9, i % 9, None if i % 4 else "k", None if i % 5 == 0 else i * 7 % 31, i) for i in range(200)]
    df = spark.createDataFrame(rows, "line long, pos long, id string, v long, n long")
    aggregates = [
        ordered.Running("rows", "count"), ordered.Running("before", "count", inclusive=False), ordered.Running("total", "sum", "v"),
        ordered.Running("low", "min", "v"), ordered.Running("high", "max", "v", inclusive=False), ordered.Running("head", "first", "v"),
    ]
    got = {r.n: tuple(r)[5:] for r in ordered.ordered_scan(df, ["id"], ["line", "pos"], aggregates).collect()}
    seen, want = {}, {}
    for _, _, k, v, n in rows:
        past = seen.setdefault(k, [])
        known = [x for x in past if x is not None]
        upto = known + ([v] if v is not None else [])
        want[n] = (len(past) + 1, len(past), sum(upto), min(upto, default=None), max(known, default=None), (past + [v])[0])
        past.append(v)
    assert got == want
