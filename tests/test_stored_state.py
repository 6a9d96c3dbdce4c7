"""Stored tables that change while they are read, catalogues that are synced, and what logs become, on rows that the tests make up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from telemetra.operators import dimensions
from telemetra.session import scratch_path

ENRICHED = "station_id int, sensor_id int, sensor_name string, value double, unit string, ts timestamp, topic string, partition int, offset long"
STATE = "source_table string, id int, name string, latitude double, longitude double, unit string, accuracy smallint"


def reading(station, minute, value, offset, month=3):
    return (station, 1, "ILMA", value, "C", dt.datetime(2026, month, 2) + dt.timedelta(minutes=minute), "t", 0, offset)


@pytest.fixture
def stored(spark):
    """Two weather stations and a traffic sensor, in stored tables."""
    path = scratch_path(spark, "dimensions")
    state = spark.createDataFrame(
        [("weather_stations", 1, "a", 60.0, None, None, None), ("weather_stations", 2, None, 61.0, 25.0, None, None), ("tms_sensors", 7, "v", None, None, "km/h", None)], STATE
    )
    for name, (source, columns) in dimensions.TABLES.items():
        rows = state.filter(F.col("source_table") == source).selectExpr(*columns)
        dimensions.replace_table(rows, rows.columns[0], f"{path}/{name}")
    return path


def test_sync_applies_each_change_once(spark, stored):
    wanted = spark.createDataFrame(
        [("weather_stations", 1, "a ", 60.0, None, None, None), ("weather_stations", 3, "c", None, None, None, None), ("weather_sensors", 5, "t", None, None, "C", 2)], STATE
    )
    changes = dimensions.sync_tables(spark, wanted, stored)
    assert {tuple(r)[:4] for r in changes.collect()} == {
        ("weather_stations", 1, "update", "a "), ("weather_stations", 2, "delete", None), ("weather_stations", 3, "insert", "c"), ("weather_sensors", 5, "insert", "t")
    }
    left_alone = dimensions.read_tables(spark, stored).filter("source_table = 'tms_sensors'")
    assert rows_of_spark(dimensions.read_tables(spark, stored)) == rows_of_spark(wanted.unionByName(left_alone)) and left_alone.count() == 1
    assert dimensions.sync_tables(spark, wanted, stored).count() == 0


def test_equal_nulls_are_no_change_and_doubled_ids_change_nothing(spark, stored):
    current = dimensions.read_tables(spark, stored)
    assert dimensions.find_changes(current, current).count() == 0
    before = rows_of_spark(current)
    with pytest.raises(dimensions.KeyViolation):
        dimensions.sync_tables(spark, spark.createDataFrame([("tms_sensors", 8, n, None, None, None, None) for n in "xy"], STATE), stored)
    assert rows_of_spark(dimensions.read_tables(spark, stored)) == before
