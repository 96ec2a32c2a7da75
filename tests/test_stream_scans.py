"""Streams that split hot keys over tasks equal the batch operators, across micro-batches and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_table
from streamkeel.operators import count_windows, keyed, words
from streamkeel.sinks import keyed_tables
from streamkeel.streaming import scans

SCHEMA = "seq long, id string, ts long, temperature double"


@pytest.fixture(autouse=True)
def small_ranges(spark):
    spark.conf.set("streamkeel.scan.rowsPerRange", "20")
    yield
    spark.conf.unset("streamkeel.scan.rowsPerRange")


def readings(spark, rows=300):
    # made-up readings: one hot sensor, many without an id, a few others, a NaN
    ids = ["hot", "hot", "hot", None, "a", "b"]
    data = [(10 * i, ids[i * i % 6], 1000 + i * 7 % 50, float("nan") if i == 41 else i * 13 % 60 / 2) for i in range(rows)]
    return spark.createDataFrame(data, SCHEMA)


def streamed(spark, scratch_dir, table, schema, order, start, parts=5):
    """Land ``table`` in ``parts`` files by order; run the job after the second file, and again after the last one."""
    landing, out, progress = (os.path.join(scratch_dir, p) for p in ("landing", "out", "progress"))
    most = table.agg(F.max(order)).first()[0] + 1
    for i in range(parts):
        part = table.where((F.col(order) >= most * i // parts) & (F.col(order) < most * (i + 1) // parts))
        part.coalesce(1).write.mode("append").parquet(landing)
        if i in (1, parts - 1):
            start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing), out, progress).awaitTermination()
    return spark.read.parquet(out).drop("batch_id")


def same(got, want):
    assert want.count() > 0
    assert diff(spark_table(got.select(*want.columns)), spark_table(want)) is None


def test_a_stream_of_one_word_uses_several_tasks(spark, scratch_dir):
    lines = spark.range(400).select(F.col("id").alias("line_no"), F.when(F.col("id") % 97 == 0, "another word").otherwise("the the the").alias("value"))

    def start(stream, out, progress):
        return scans.scan_stream(
            words.tokenize(stream, how="nonword", keep=("line_no",), with_position=True), ["word"], ["line_no", "pos"],
            [scans.Running("cnt", "count")], out, progress, lambda scanned: scanned.withColumn("task", F.spark_partition_id()),
        )

    got = streamed(spark, scratch_dir, lines, "line_no long, value string", "line_no", start)
    same(got, words.running_word_count(lines))
    tasks = spark.read.parquet(os.path.join(scratch_dir, "out")).where("word = 'the'").groupBy("batch_id").agg(F.countDistinct("task").alias("n"))
    assert tasks.agg(F.min("n")).first()[0] > 1


def test_changelog_rolling_fold_and_count_windows(spark, scratch_dir):
    table = readings(spark)
    for name, start, want in (
        ("changes", scans.retract_changelog, keyed.retract_changelog(table)),
        ("rolled", scans.rolling_reduce, keyed.rolling_reduce(table)),
        ("sliding", scans.count_window, count_windows.count_window(table, 9, 3)),
        ("single", lambda *a: scans.count_window(*a, size=1, slide=1), count_windows.count_window(table, 1, 1)),
        ("gaps", lambda *a: scans.count_window(*a, size=2, slide=5), count_windows.count_window(table, 2, 5)),
    ):
        same(streamed(spark, os.path.join(scratch_dir, name), table, SCHEMA, "seq", start), want)


@pytest.mark.parametrize("associative", [True, False])
def test_any_accumulator_is_carried_between_batches(spark, scratch_dir, associative):
    def longest(acc, row):
        """Keeps the first id and the sum of all ts; NaN wins over lower temperatures."""
        return acc[0], acc[1] + row[1], max(acc[2], row[2]) if acc[2] == acc[2] and row[2] == row[2] else float("nan")

    out = "seq long, first_id string, total long, high double"

    def start(stream, path, progress):
        return scans.reduce_stream(stream, longest, out, path, progress, associative=associative)

    table = readings(spark, 200)
    same(streamed(spark, scratch_dir, table, SCHEMA, "seq", start), keyed.reduce_rolling(table, longest, out))


def test_a_keyed_table_reads_as_after_any_batch(spark, scratch_dir, monkeypatch):
    schema, keys, order = "id string, seq long, v double", ["id"], ["seq"]
    table = os.path.join(scratch_dir, "table")
    assert keyed_tables.read_current(spark, table, schema, keys, order).count() == 0

    def write(n, rows):
        keyed_tables.write_updates(spark.createDataFrame(rows, schema), table, n, keys, order, fold_every=3)

    want = {}
    for n in range(8):
        rows = [("a", 10 * n, float(n)), (None, 5, 1.0), (f"k{n % 3}", 100 - n, float(n))]  # k's rows come in falling order
        for k, seq, v in rows:
            if k not in want or want[k][0] < seq:
                want[k] = (seq, v)
        if n == 5:  # a stop after the updates, before the snapshot
            with monkeypatch.context() as stop:
                stop.setattr(keyed_tables, "read_current", lambda *a: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    write(n, rows)
            assert keyed_tables.read_current(spark, table, schema, keys, order).count() == len(want)
        write(n, rows)
        write(n, [("replayed", 1, 1.0)])  # a replayed batch changes nothing
        got = {r.id: (r.seq, r.v) for r in keyed_tables.read_current(spark, table, schema, keys, order).collect()}
        assert got == want
    assert keyed_tables.batches(spark, f"{table}/snapshots") == [2, 5]
    assert {r.id for r in keyed_tables.read_current(spark, table, schema, keys, order, upto=0).collect()} == {"a", None, "k0"}
    files = keyed_tables.read_current(spark, table, schema, keys, order).inputFiles()
    assert not any("updates/batch_id=4" in f for f in files)  # older updates are not read again
