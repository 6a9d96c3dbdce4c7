"""The current stations and sensors as four stored tables with checked primary keys."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.changes import dimension_snapshot, key_id_column
from telemetra.session import materialize, scratch_path

STATION, SENSOR = ["id as roadstationid", "name", "latitude", "longitude"], ["id as sensorid", "name", "unit"]
#: Stored tables by name: the captured table they hold, and their columns with the primary key first.
TABLES = {
    "weather_stations": ("weather_stations", STATION),
    "traffic_stations": ("tms_stations", STATION),
    "weather_sensors": ("weather_sensors", [*SENSOR, "accuracy"]),
    "traffic_sensors": ("tms_sensors", SENSOR),
}


VALUES = ["name", "latitude", "longitude", "unit", "accuracy"]
TYPES = {"roadstationid": "int", "sensorid": "int", "name": "string", "latitude": "double", "longitude": "double", "unit": "string", "accuracy": "smallint"}


class KeyViolation(ValueError):
    """A table's primary key is null or repeated."""


def count_keys(table: DataFrame, key: str) -> tuple[int, int]:
    """Rows and distinct non-null keys of ``table``."""
    row = table.agg(F.count("*"), F.count_distinct(key)).first()
    return row[0], row[1]


def replace_table(rows: DataFrame, key: str, path: str) -> tuple[int, int]:
    """Replaces the table at ``path`` by ``rows`` if ``key`` is never null and never twice; returns its rows and keys.

    The rows are written aside and checked there, so the stored table stays as
    it was when the check, or the job that makes the rows, fails.
    """
    spark, aside = rows.sparkSession, scratch_path(rows.sparkSession, "dimension")
    rows.write.parquet(aside)
    rows = spark.read.schema(rows.schema).parquet(aside)
    n, keys = count_keys(rows, key)
    if n != keys:
        raise KeyViolation(f"{path} stays as it was: {n} rows have {keys} different values of {key}")
    rows.write.mode("overwrite").parquet(path)
    return count_keys(spark.read.schema(rows.schema).parquet(path), key)


def write_dimension_tables(spark: SparkSession, changes: DataFrame, path: str) -> DataFrame:
    """Stores the state of the change log as the four TABLES below ``path``; reports (table_name, row_count, key_count, removed).

    ``removed`` counts ids that the log mentions but whose row is deleted.
    """
    ids = changes.select("source_table", key_id_column(changes).alias("id"))
    mentioned = dict(ids.groupBy("source_table").agg(F.count_distinct("id")).collect())
    state, report = dimension_snapshot(changes), []
    for name, (source, columns) in TABLES.items():
        rows = state.filter(F.col("source_table") == source).selectExpr(*columns)
        n, keys = replace_table(rows, rows.columns[0], os.path.join(path, name))
        report.append((name, n, keys, mentioned.get(source, 0) - keys))
    return spark.createDataFrame(report, "table_name string, row_count bigint, key_count bigint, removed bigint")


def read_tables(spark: SparkSession, path: str) -> DataFrame:
    """The four stored tables below ``path`` as one: source_table, id and VALUES, null where a table has no such column."""
    out = None
    for name, (source, columns) in TABLES.items():
        key, *rest = [c.split(" as ")[-1] for c in columns]
        rows = spark.read.schema(", ".join(f"{c} {TYPES[c]}" for c in (key, *rest))).parquet(os.path.join(path, name))
        missing = [F.lit(None).cast(TYPES[c]).alias(c) for c in VALUES if c not in rest]
        rows = rows.select(F.lit(source).alias("source_table"), F.col(key).alias("id"), *rest, *missing).select("source_table", "id", *VALUES)
        out = rows if out is None else out.unionByName(rows)
    return out


def find_changes(current: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row per source_table and id whose row must change for ``current`` to become ``wanted``.

    ``action`` is ``insert``, ``update`` or ``delete``; the other columns hold the
    wanted values, or those that go.  Two nulls are equal.  A table of which
    ``wanted`` has no row is left alone: its download may have failed.
    """
    keys, row = ["source_table", "id"], F.struct(*VALUES)
    arrived = wanted.select("source_table").distinct()  # at most one row per table
    current = current.join(F.broadcast(arrived), "source_table", "left_semi")
    both = current.select(*keys, row.alias("old")).join(wanted.select(*keys, row.alias("new")), keys, "full_outer")
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(~F.col("old").eqNullSafe(F.col("new")), "update")
    return both.select(*keys, action.alias("action"), F.coalesce("new", "old").alias("row")).filter("action is not null").select(*keys, "action", "row.*")


def sync_tables(spark: SparkSession, wanted: DataFrame, path: str) -> DataFrame:
    """Brings the four stored tables below ``path`` up to ``wanted`` and returns the changes made.

    A table without changes keeps its files.  Keys are checked before a table is
    replaced, as in replace_table().
    """
    current = read_tables(spark, path)
    changes = materialize(find_changes(current, wanted))  # the tables that it is read from are about to change
    touched = {r[0] for r in changes.select("source_table").distinct().collect()}
    stay = current.join(changes, ["source_table", "id"], "left_anti")
    after = stay.unionByName(changes.filter("action != 'delete'").drop("action"))
    for name, (source, columns) in TABLES.items():
        if source in touched:
            rows = after.filter(F.col("source_table") == source).selectExpr(*columns)
            replace_table(rows, rows.columns[0], os.path.join(path, name))
    return changes
