"""The JDBC upsert's two statements, run in-process by DuckDB, leave the same table as the Spark merge."""

import os

import duckdb

from compare import diff, spark_table
from streamkeel.operators.aggregates import latest_per_key
from streamkeel.operators.records import good_readings
from streamkeel.operators.upsert import merge_latest
from streamkeel.sinks.jdbc import INSERT_SQL, UPDATE_SQL
from streamkeel.sources import tables


def test_statements_match_set_based_merge(spark, data_root):
    d = os.path.join(data_root, "odd")
    if not os.path.isdir(d):
        d = os.path.join(data_root, "sf0.01")
    sink = tables.sensor_sink(spark, d)
    updates = good_readings(tables.sensor_lines(spark, d), "line", "upsert", keep=("seq",)).select("seq", "id", "temperature")
    staged = latest_per_key(updates, "id", "temperature", ("seq",)).select("id", "temperature")

    con = duckdb.connect()
    target_rows = spark_table(sink)
    staging_rows = spark_table(staged)
    con.register("target_in", target_rows)
    con.register("staging_in", staging_rows)
    con.execute("CREATE TABLE sensor_target AS SELECT id, temperature FROM target_in")
    con.execute("CREATE TABLE sensor_target_staging AS SELECT id, temperature FROM staging_in")
    names = {"target": "sensor_target", "staging": "sensor_target_staging", "key": "id", "value": "temperature"}
    for _ in range(2):  # applying the same staged batch twice changes nothing
        con.execute("BEGIN")
        con.execute(UPDATE_SQL.format(**names))
        con.execute(INSERT_SQL.format(**names))
        con.execute("COMMIT")
    result = con.sql("SELECT id, temperature FROM sensor_target").to_arrow_table()
    assert diff(result, spark_table(merge_latest(sink, updates))) is None
