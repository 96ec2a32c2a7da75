"""Table and SQL jobs: CSV tables, named views, SQL selections, grouped counts and changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates, keyed, records
from ..sources import files, messages, tables

SENSOR = "sensor_1"
CSV_TABLE = "sensor_csv"
READINGS_VIEW = "sensor_readings"
PARSED_VIEW = "parsed_readings"
TOPIC_TABLE = "sensor_topic"

# Selections over a named readings view; the sensor is a bound parameter.
SELECT_STAR_SQL = "SELECT * FROM {view} WHERE id = :sensor"
SELECT_COLUMNS_SQL = "SELECT seq, id, ts, temperature, received_at FROM {view} WHERE id = :sensor"
SELECT_ID_TEMPERATURE_SQL = "SELECT seq, id, temperature FROM {view} WHERE id = :sensor"
COUNT_PER_ID_SQL = "SELECT id, count(*) AS cn FROM {view} GROUP BY id"


def csv_table(spark: SparkSession, data_dir: str, name: str = CSV_TABLE) -> tuple[DataFrame, DataFrame]:
    """Landed lines as the typed CSV table ``name`` (registered) and its quarantine."""
    return files.register_csv_table(tables.sensor_lines(spark, data_dir), name)


def csv_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole CSV table, read back by name with SQL."""
    csv_table(spark, data_dir)
    return spark.sql(f"SELECT * FROM {CSV_TABLE}")


def group_count_dsl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id of the CSV table, the count of non-null ids (the null id's group counts 0)."""
    table, _ = csv_table(spark, data_dir)
    return aggregates.group_count(table, "id", "cn", count_nulls=False)


def sql_filter_count_retract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-id row count of the CSV table as a retract changelog in arrival order."""
    table, _ = csv_table(spark, data_dir)
    return keyed.retract_changelog(table, "id", "seq", "cn")


def _readings_view(spark: SparkSession, data_dir: str, name: str = READINGS_VIEW) -> DataFrame:
    r = tables.sensor_readings(spark, data_dir)
    r.createOrReplaceTempView(name)
    return r


def readings_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor with SQL GROUP BY over the named view."""
    _readings_view(spark, data_dir)
    return spark.sql(COUNT_PER_ID_SQL.format(view=READINGS_VIEW))


def sql_select_where(spark: SparkSession, data_dir: str, sensor: str = SENSOR, star: bool = True) -> DataFrame:
    """One sensor's readings from the named view, by star or by column list; the id is a bound parameter."""
    _readings_view(spark, data_dir)
    sql = SELECT_STAR_SQL if star else SELECT_COLUMNS_SQL
    return spark.sql(sql.format(view=READINGS_VIEW), args={"sensor": sensor})


def stream_sql_sensor_select(spark: SparkSession, data_dir: str, sensor: str = SENSOR, use_sql: bool = True) -> DataFrame:
    """One sensor's (seq, id, temperature) from the parsed readings view, in SQL or the DataFrame form."""
    lines = tables.sensor_lines(spark, data_dir)
    parsed = records.good_readings(lines, "line", "plain", keep=("seq",))
    if not use_sql:
        return parsed.where(F.col("id") == F.lit(sensor)).select("seq", "id", "temperature")
    parsed.createOrReplaceTempView(PARSED_VIEW)
    return spark.sql(SELECT_ID_TEMPERATURE_SQL.format(view=PARSED_VIEW), args={"sensor": sensor})


def sensor_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-sensor reading count as a retract changelog in arrival order."""
    r = tables.sensor_readings(spark, data_dir).select("seq", "id")
    return keyed.retract_changelog(r, "id", "seq", "cn")


def kafka_csv_table(spark: SparkSession, data_dir: str, name: str = TOPIC_TABLE) -> tuple[DataFrame, DataFrame]:
    """CSV readings in sensor-topic values as the named table ``name`` and the quarantine of bad records."""
    return messages.csv_topic_table(tables.sensor_messages(spark, data_dir), name)


def kafka_csv_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole topic table, read back by name."""
    kafka_csv_table(spark, data_dir)
    return spark.table(TOPIC_TABLE)


def write_sql_outputs(spark: SparkSession, data_dir: str, root: str, sensor: str = SENSOR) -> dict[str, str]:
    """Write the SQL job's outputs over the CSV table, each under its own label folder in ``root``.

    ``selected``: all columns of one sensor's rows; ``projected``: their id and
    temperature; ``counts``: rows per id; ``changelog``: the per-id count as a
    retract changelog.  Returns label -> folder.
    """
    import os

    csv_table(spark, data_dir)
    outputs = {
        "selected": spark.sql(f"SELECT * FROM {CSV_TABLE} WHERE id = :sensor", args={"sensor": sensor}),
        "projected": spark.sql(f"SELECT id, temperature FROM {CSV_TABLE} WHERE id = :sensor", args={"sensor": sensor}),
        "counts": spark.sql(COUNT_PER_ID_SQL.format(view=CSV_TABLE)),
        "changelog": sql_filter_count_retract(spark, data_dir),
    }
    folders = {}
    for label, df in outputs.items():
        folders[label] = os.path.join(root, f"label={label}")
        df.write.parquet(folders[label])
    return folders
