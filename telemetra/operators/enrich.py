"""Enrichment of parsed readings with station and sensor attributes.

Dimension sides are small next to the readings.  They are broadcast only
after their row count is checked; beyond the limit the join becomes a
shuffle join whose small side is replicated over a few salt values, so that
a station holding a large share of all readings is spread over several
tasks (adaptive execution's skew handling then splits what remains).
Derived attributes such as the geohash are computed on the dimension side,
once per version, never once per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.geo import add_geohash
from telemetra.operators.changes import (
    SENSOR_TABLES,
    STATION_TABLES,
    TOPIC_FEEDS,
    dimension_snapshot,
    version_intervals,
)
from telemetra.operators.observations import parse_observations
from telemetra.session import BROADCAST_MAX_ROWS, fits_broadcast

# Number of salt values used when a dimension side is too large to broadcast.
SHUFFLE_SALT = 16


def feed_of_topic(topic_col: str = "topic"):
    m = F.create_map(*[x for topic, feed in TOPIC_FEEDS.items() for x in (F.lit(topic), F.lit(feed))])
    return m[F.col(topic_col)]


def _join_small(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    condition=None,
    max_rows: int = BROADCAST_MAX_ROWS,
    salt_cols=("topic", "partition", "offset"),
):
    """Inner join of ``big`` with ``small`` on equal ``on`` columns plus an optional extra condition.

    ``salt_cols`` identify a row of ``big``; their hash picks its salt, so
    the salt is deterministic and a recomputed task sees the same rows.
    """
    if fits_broadcast(small, max_rows):
        right = F.broadcast(small)
        cond = [big[c] == right[c] for c in on]
        if condition is not None:
            cond.append(condition(big, right))
        return big.join(right, cond, "inner").drop(*[right[c] for c in on])
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(SHUFFLE_SALT)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SHUFFLE_SALT - 1))).cast("long"))
    cond = [salted_big[c] == salted_small[c] for c in on + ["_salt"]]
    if condition is not None:
        cond.append(condition(salted_big, salted_small))
    return (
        salted_big.join(salted_small, cond, "inner")
        .drop(*[salted_small[c] for c in on + ["_salt"]])
        .drop("_salt")
    )


def station_table(changes: DataFrame) -> DataFrame:
    """Current stations of both feeds with their geohash."""
    snap = dimension_snapshot(changes)
    feed_of = F.create_map(*[x for feed, t in STATION_TABLES.items() for x in (F.lit(t), F.lit(feed))])
    stations = snap.filter(F.col("source_table").isin(list(STATION_TABLES.values()))).select(
        "source_table",
        feed_of[F.col("source_table")].alias("feed"),
        F.col("id").alias("station_id"),
        "latitude",
        "longitude",
    )
    return add_geohash(stations, "latitude", "longitude")


def sensor_table(changes: DataFrame) -> DataFrame:
    """Current sensors of both feeds."""
    snap = dimension_snapshot(changes)
    feed_of = F.create_map(*[x for feed, t in SENSOR_TABLES.items() for x in (F.lit(t), F.lit(feed))])
    return snap.filter(F.col("source_table").isin(list(SENSOR_TABLES.values()))).select(
        feed_of[F.col("source_table")].alias("feed"),
        F.col("id").alias("sensor_id"),
        F.col("name").alias("sensor_name"),
        "unit",
    )


def geohash_index(changes: DataFrame, precision: int = 6) -> DataFrame:
    """Every current station with its geohash."""
    return station_table(changes).select("source_table", "station_id", "latitude", "longitude", "geohash")


def join_stations(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner equi-join of parsed readings with the current station table of their feed."""
    left = obs.withColumn("feed", feed_of_topic())
    right = stations.select("feed", "station_id", "latitude", "longitude", "geohash")
    out = _join_small(left, right, ["feed", "station_id"])
    return out.select(
        "topic", "partition", "offset", "station_id", "sensor_id", "value", "ts", "latitude", "longitude", "geohash"
    )


def join_sensors(obs: DataFrame, sensors: DataFrame) -> DataFrame:
    """Inner foreign-key lookup of sensor name and unit in the sensor table of the reading's feed."""
    left = obs.withColumn("feed", feed_of_topic())
    right = sensors.select("feed", "sensor_id", "sensor_name", "unit")
    out = _join_small(left, right, ["feed", "sensor_id"])
    return out.select("topic", "partition", "offset", "station_id", "sensor_id", "sensor_name", "unit", "value", "ts")


def _asof_condition(big, small):
    arrived_ms = F.floor(F.unix_micros(big["arrived"]) / 1000)
    return (small["valid_from_ms"] <= arrived_ms) & (
        small["valid_to_ms"].isNull() | (arrived_ms < small["valid_to_ms"])
    )


def station_versions(changes: DataFrame) -> DataFrame:
    v = version_intervals(changes, STATION_TABLES)
    rec = F.col("record")
    versions = v.select(
        "feed",
        F.col("id").alias("station_id"),
        "valid_from_ms",
        "valid_to_ms",
        F.col("deleted").alias("station_deleted"),
        rec.getField("latitude").alias("latitude"),
        rec.getField("longitude").alias("longitude"),
    )
    return add_geohash(versions, "latitude", "longitude")


def sensor_versions(changes: DataFrame) -> DataFrame:
    v = version_intervals(changes, SENSOR_TABLES)
    rec = F.col("record")
    return v.select(
        "feed",
        F.col("id").alias("sensor_id"),
        "valid_from_ms",
        "valid_to_ms",
        F.col("deleted").alias("sensor_deleted"),
        rec.getField("name").alias("sensor_name"),
        rec.getField("unit").alias("unit"),
    )


def join_dimension_asof(obs: DataFrame, changes: DataFrame) -> DataFrame:
    """Each reading joined to the station version current when it arrived.

    The version is the change of the reading's station with the greatest
    (ts_ms, seq) at or before the arrival millisecond; readings whose version
    is missing or a delete are dropped.
    """
    left = obs.withColumn("feed", feed_of_topic())
    out = _join_small(left, station_versions(changes), ["feed", "station_id"], _asof_condition)
    return out.filter(~F.col("station_deleted")).select(
        "topic", "partition", "offset", "station_id", "sensor_id", "value", "ts", "arrived",
        "latitude", "longitude", "geohash",
    )


ENRICHED_COLUMNS = [
    "station_id", "sensor_id", "sensor_name", "value", "unit", "ts",
    "latitude", "longitude", "geohash", "topic", "partition", "offset",
]


def enrich_parsed(obs: DataFrame, changes: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Station and sensor versions current at arrival attached to parsed readings."""
    with_station = join_dimension_asof(obs, changes).withColumn("feed", feed_of_topic())
    out = _join_small(with_station, sensor_versions(changes), ["feed", "sensor_id"], _asof_condition)
    cols = ENRICHED_COLUMNS + (["arrived"] if keep_arrival else [])
    return out.filter(~F.col("sensor_deleted")).select(*cols)


def enrich(raw: DataFrame, changes: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """The whole enrichment: validate, parse, de-duplicate, join dimension versions, add geohash."""
    return enrich_parsed(parse_observations(raw), changes, keep_arrival)
