"""Folding a caller's reducer: parallel (associative) and sequential plans against a plain Python fold."""

import random

import pytest
from pyspark.sql import functions as F

from streamkeel.operators import keyed
from streamkeel.plans.windows import first_ts_min_temperature


def _rows(n=400, keys=5, seed=7):
    rnd = random.Random(seed)
    # made-up readings: one hot key, as many without a key, a few others, repeated values and a NaN
    out = []
    for seq in range(1, n + 1):
        k = rnd.choice(["hot", "hot", None, f"k{rnd.randrange(keys)}"])
        t = float("nan") if seq == 37 else round(rnd.uniform(-10, 40), 1)
        out.append((seq * 10, k, 1000 + rnd.randrange(100), t))
    return out


def _brute(rows, reducer):
    acc, out = {}, {}
    for seq, k, ts, t in sorted(rows):
        row = (k, ts, t)
        acc[k] = row if k not in acc else reducer(acc[k], row)
        out[seq] = acc[k]
    return out


def _norm(t):
    return tuple("NaN" if isinstance(x, float) and x != x else x for x in t)


@pytest.mark.parametrize("associative", [True, False])
def test_rolling_fold_matches_python(spark, associative):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, id string, ts long, temperature double")
    spark.conf.set("streamkeel.scan.rowsPerRange", "40")
    try:
        out = keyed.reduce_rolling(
            df, first_ts_min_temperature, "seq long, id string, ts long, temperature double", associative=associative
        ).collect()
    finally:
        spark.conf.unset("streamkeel.scan.rowsPerRange")
    want = _brute(rows, first_ts_min_temperature)
    assert len(out) == len(rows)
    assert {r.seq: _norm((r.id, r.ts, r.temperature)) for r in out} == {k: _norm(v) for k, v in want.items()}


def test_non_associative_sequential_fold(spark):
    # the rolling reducer of the sensor jobs: keep id, ts + 1, take the new temperature
    def bump(acc, row):
        return (acc[0], acc[1] + 1, row[2])

    rows = _rows(150)
    df = spark.createDataFrame(rows, "seq long, id string, ts long, temperature double")
    out = keyed.reduce_rolling(df, bump, "seq long, id string, ts long, temperature double").collect()
    want = _brute(rows, bump)
    assert {r.seq: _norm((r.id, r.ts, r.temperature)) for r in out} == {k: _norm(v) for k, v in want.items()}


def test_window_fold(spark):
    rows = _rows(120)
    df = spark.createDataFrame(rows, "seq long, id string, ts long, temperature double")
    df = df.withColumn("w", F.col("ts") - F.col("ts") % 10)
    out = keyed.reduce_windows(df, first_ts_min_temperature, "id string, w long, rid string, ts long, temperature double", ("id", "w")).collect()
    groups = {}
    for seq, k, ts, t in sorted(rows):
        groups.setdefault((k, ts - ts % 10), []).append((k, ts, t))
    want = {}
    for g, rs in groups.items():
        acc = rs[0]
        for r in rs[1:]:
            acc = first_ts_min_temperature(acc, r)
        want[g] = _norm(acc)
    assert {(r.id, r.w): _norm((r.rid, r.ts, r.temperature)) for r in out} == want


def test_registered_job_matches_python_fold_on_table(spark, data_root):
    import os

    from streamkeel.plans.windows import udf_reduce
    from streamkeel.sources import tables

    d = os.path.join(data_root, "sf0.001")
    src = tables.sensor_readings(spark, d).where("ts IS NOT NULL AND temperature IS NOT NULL")
    rows = [(r.seq, r.id, r.ts, r.temperature) for r in src.collect()]
    want = _brute(rows, first_ts_min_temperature)
    got = {r.seq: _norm((r.id, r.ts, r.temperature)) for r in udf_reduce(spark, d).collect()}
    assert got == {k: _norm(v) for k, v in want.items()}
