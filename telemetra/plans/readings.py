"""Jobs over the raw reading log and the dimension change log.

Each function takes a session and the folder holding the landed tables and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import aggregate as A
from telemetra.operators import changes as C
from telemetra.operators import enrich as E
from telemetra.operators import observations as O
from telemetra.sources.tables import spread, table


def raw_log(spark: SparkSession, base: str) -> DataFrame:
    return spread(table(spark, base, "readings_log"))


def change_log(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "dimension_changes")


def enriched(spark: SparkSession, base: str, keep_arrival: bool = False) -> DataFrame:
    """Enriched readings: valid, de-duplicated, joined to the dimension versions current at arrival."""
    return E.enrich(raw_log(spark, base), change_log(spark, base), keep_arrival)


def filter_valid_raw(spark: SparkSession, base: str) -> DataFrame:
    return O.filter_valid_raw(raw_log(spark, base))


def parse_observations(spark: SparkSession, base: str) -> DataFrame:
    return O.parse_observations(raw_log(spark, base))


def split_dead_letters(spark: SparkSession, base: str, tolerance: str = "all") -> DataFrame:
    return O.split_dead_letters(raw_log(spark, base), tolerance)


def relay_observations(spark: SparkSession, base: str) -> DataFrame:
    return O.relay_observations(raw_log(spark, base))


def read_log_batch(spark: SparkSession, base: str, max_records: int | None = None) -> DataFrame:
    return O.read_log_batch(raw_log(spark, base), max_records)


def apply_retention(spark: SparkSession, base: str, now: str | None = None, max_age: str = "3 days") -> DataFrame:
    """Raw records inside the retention period.  Without ``now``, the newest arrival time stands in for it."""
    raw = raw_log(spark, base)
    if now is None:
        now = raw.agg(F.max("timestamp")).first()[0]
    return O.apply_retention(raw, now, max_age)


def route_topic(spark: SparkSession, base: str, regex: str = "(.*)", replacement: str = "observation") -> DataFrame:
    return O.route_topic(raw_log(spark, base), regex, replacement)


def unwrap_changes(spark: SparkSession, base: str) -> DataFrame:
    return C.unwrap_changes(change_log(spark, base))


def key_from_value(spark: SparkSession, base: str) -> DataFrame:
    return C.key_from_value(change_log(spark, base))


def changelog_to_table(spark: SparkSession, base: str) -> DataFrame:
    return C.changelog_to_table(C.unwrap_changes(change_log(spark, base)))


def dimension_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return C.dimension_snapshot(change_log(spark, base))


def envelope_to_changelog(spark: SparkSession, base: str) -> DataFrame:
    return C.envelope_to_changelog(change_log(spark, base))


def geohash_index(spark: SparkSession, base: str) -> DataFrame:
    return E.geohash_index(change_log(spark, base))


def join_stations(spark: SparkSession, base: str) -> DataFrame:
    changes = change_log(spark, base)
    return E.join_stations(O.parse_observations(raw_log(spark, base)), E.station_table(changes))


def join_sensors(spark: SparkSession, base: str) -> DataFrame:
    changes = change_log(spark, base)
    return E.join_sensors(O.parse_observations(raw_log(spark, base)), E.sensor_table(changes))


def join_dimension_asof(spark: SparkSession, base: str) -> DataFrame:
    out = E.join_dimension_asof(O.parse_observations(raw_log(spark, base)), change_log(spark, base))
    return out.drop("arrived")


def enrich_readings(spark: SparkSession, base: str) -> DataFrame:
    return enriched(spark, base)


def hourly_average(spark: SparkSession, base: str, sensor: str = "ILMA") -> DataFrame:
    return A.hourly_average(enriched(spark, base), sensor)


def hourly_sensor_stats(spark: SparkSession, base: str) -> DataFrame:
    return A.hourly_sensor_stats(enriched(spark, base))


def station_message_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.station_message_counts(enriched(spark, base))


def filter_time_range(
    spark: SparkSession, base: str, start: str = "2026-03-09 00:00:00", end: str = "2026-03-10 00:00:00"
) -> DataFrame:
    out = A.filter_time_range(enriched(spark, base), start, end)
    return out.select("topic", "partition", "offset", "station_id", "sensor_id", "value", "ts")


def filter_sensor(spark: SparkSession, base: str, name: str | None = None) -> DataFrame:
    out = A.filter_sensor(enriched(spark, base), name)
    return out.select("topic", "partition", "offset", "sensor_name", "value", "ts")


def rekey(spark: SparkSession, base: str) -> DataFrame:
    return A.rekey(enriched(spark, base))


def convert_epoch(spark: SparkSession, base: str) -> DataFrame:
    return A.convert_epoch(enriched(spark, base))


def flatten_value_union(spark: SparkSession, base: str) -> DataFrame:
    return A.flatten_value_union(enriched(spark, base))


def publish_enriched(spark: SparkSession, base: str, topic: str = "road.weather.enriched") -> DataFrame:
    return A.publish_enriched(enriched(spark, base), topic)


def key_to_field(spark: SparkSession, base: str) -> DataFrame:
    return A.key_to_field(A.publish_enriched(enriched(spark, base)))


def trailing_stats(spark: SparkSession, base: str) -> DataFrame:
    return A.trailing_stats(enriched(spark, base))
