"""Relational upsert through JDBC: stage a batch in parallel, then merge it in one transaction.

Spark's JDBC writer has no upsert mode and the target table has no primary
key, so each micro-batch is reduced to the last value per id, written in
parallel to a staging table, and applied with two set-based statements in one
transaction: an UPDATE of every target row whose id has a staged value, then
an INSERT of staged ids with no target row.  Null ids never match.  Replaying
the batch writes the same values again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators.aggregates import latest_per_key

# Applies the staged values to every matching target row.
UPDATE_SQL = (
    "UPDATE {target} SET {value} = (SELECT s.{value} FROM {staging} s WHERE s.{key} = {target}.{key}) "
    "WHERE EXISTS (SELECT 1 FROM {staging} s WHERE s.{key} = {target}.{key})"
)
# Inserts staged ids that no target row has.
INSERT_SQL = (
    "INSERT INTO {target} ({key}, {value}) SELECT s.{key}, s.{value} FROM {staging} s "
    "WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{key} = s.{key})"
)


def stage_latest(batch: DataFrame, url: str, staging: str, properties: dict, key: str = "id", value: str = "temperature",
                 order: tuple[str, ...] = ("seq",)) -> None:
    """Write the batch's last value per id to the staging table, replacing its contents."""
    latest = latest_per_key(batch, key, value, order).select(key, value)
    latest.write.jdbc(url, staging, mode="overwrite", properties=properties)


def apply_staged(spark, url: str, target: str, staging: str, properties: dict, key: str = "id", value: str = "temperature") -> None:
    """Run the update and the insert in one transaction on the driver's JDBC connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        names = {"target": target, "staging": staging, "key": key, "value": value}
        stmt.executeUpdate(UPDATE_SQL.format(**names))
        stmt.executeUpdate(INSERT_SQL.format(**names))
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def upsert_batch(batch: DataFrame, batch_id: int, url: str, target: str, properties: dict, key: str = "id",
                 value: str = "temperature", order: tuple[str, ...] = ("seq",)) -> None:
    """``foreachBatch`` body: stage, then merge.  The staging table is named after the target."""
    staging = f"{target}_staging"
    stage_latest(batch, url, staging, properties, key, value, order)
    apply_staged(batch.sparkSession, url, target, staging, properties, key, value)
