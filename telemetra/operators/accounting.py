"""What became of every raw record: enriched, rejected, or without a station or sensor.

Each distinct record is traced once, so the numbers of all outcomes add up to
the log.  Records that don't match a dimension version stay, with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.operators.enrich import ENRICHED_COLUMNS, feed_of_topic, sensor_versions, station_versions
from telemetra.operators.observations import LOG_COORDINATES, classify_raw

ENRICHED = "enriched"


def _current(versions: DataFrame, key: str, readings: DataFrame) -> Column:
    """The version of the reading's ``key`` that was valid when the reading arrived."""
    arrived_ms = F.floor(F.unix_micros(readings["arrived"]) / 1000)
    return (
        (readings["feed"] == versions["feed"]) & (readings[key] == versions[key]) & (versions["valid_from_ms"] <= arrived_ms)
        & (versions["valid_to_ms"].isNull() | (arrived_ms < versions["valid_to_ms"]))
    )


def describe_records(raw: DataFrame) -> DataFrame:
    """Raw records as typed readings with ``error``; ``key`` and ``payload`` only where there is one."""
    invalid = F.col("error").isNotNull()
    return classify_raw(raw).select(
        *LOG_COORDINATES, "error", "station_id", "sensor_id", F.col("reading_value").alias("value"), "ts", F.col("timestamp").alias("arrived"),
        F.when(invalid, F.col("key")).alias("key"), F.when(invalid, F.col("value")).alias("payload"),
    )


def add_outcome(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Joins records of describe_records() to the station and sensor versions current at arrival and adds ``outcome``.

    ``outcome`` is ``enriched``, the first failing check of an invalid record,
    or ``unknown_station``, ``deleted_station``, ``unknown_sensor`` or
    ``deleted_sensor``: the station or sensor had no change before the record
    arrived, or its latest one was a delete.  Topics without dimension tables
    only have unknown stations.

    Both joins keep the reading's side whole, so ``records`` may be a stream.
    They are equi-joins with a range test: Spark broadcasts the versions if they
    are small and else splits the readings of a busy station.
    """
    others = [c for c in records.columns if c not in (*ENRICHED_COLUMNS, "error")]
    records = records.withColumn("feed", F.when(F.col("error").isNull(), feed_of_topic()))
    stations, sensors = station_versions(changes), sensor_versions(changes)
    found = records.join(stations, _current(stations, "station_id", records), "left").drop(stations["feed"], stations["station_id"])
    found = found.drop("valid_from_ms", "valid_to_ms")
    found = found.join(sensors, _current(sensors, "sensor_id", found), "left").drop(sensors["feed"], sensors["sensor_id"])
    outcome = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("station_deleted").isNull(), "unknown_station").when(F.col("station_deleted"), "deleted_station")
        .when(F.col("sensor_deleted").isNull(), "unknown_sensor").when(F.col("sensor_deleted"), "deleted_sensor")
        .otherwise(ENRICHED)
    )
    return found.select(*ENRICHED_COLUMNS, *others, outcome.alias("outcome"))


def trace_readings(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Every distinct record of the raw log with its ``outcome``; ``copies`` counts its redelivered rows."""
    records = describe_records(raw)
    rest = [c for c in records.columns if c not in LOG_COORDINATES]
    records = records.groupBy(*LOG_COORDINATES).agg(F.any_value(F.struct(*rest)).alias("record"), (F.count("*") - 1).alias("copies"))
    return add_outcome(records.select(*LOG_COORDINATES, "copies", "record.*"), changes)


def count_outcomes(traced: DataFrame) -> DataFrame:
    """Records and their redelivered copies per topic, UTC day of arrival and outcome."""
    return traced.groupBy("topic", F.to_date("arrived").alias("day"), "outcome").agg(
        F.count("*").alias("records"), F.sum("copies").cast("long").alias("copies")
    )
