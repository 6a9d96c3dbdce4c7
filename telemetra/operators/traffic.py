"""Stations beside their neighbours: traffic and the nearest weather, thermometers and those around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.operators.changes import STATION_TABLES
from telemetra.operators.nearest import nearest
from telemetra.session import materialize

#: What is taken from the weather, by the name of its sensor.
CONDITIONS = {"temperature": "ILMA", "rain": "SADE_INTENSITEETTI", "friction": "KITKA_1"}


def traffic_with_weather(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean and number of readings per traffic station, sensor and hour, with the mean weather of that hour.

    ``readings`` are enriched ones, ``stations`` the current dimension rows
    (source_table, id, latitude, longitude).  Both sides are summed up by hour
    before they meet.  Weather is null where the nearest weather station has no
    such reading in the hour, and where the traffic station has no known place.
    """
    of_feed = lambda feed: stations.filter(F.col("source_table") == STATION_TABLES[feed])
    pairs = nearest(of_feed("tms"), of_feed("weather")).select(F.col("id").alias("station_id"), F.col("other_id").alias("weather_station_id"), "distance_km")
    hour = F.window("ts", "1 hour").start.alias("window_start")
    traffic = readings.filter(F.col("topic") == "road.traffic.raw").groupBy("station_id", "sensor_id", hour).agg(F.avg("value").alias("avg_value"), F.count("*").alias("n"))
    weather = readings.filter((F.col("topic") == "road.weather.raw") & F.col("sensor_name").isin(*CONDITIONS.values()))
    weather = weather.groupBy(F.col("station_id").alias("weather_station_id"), hour).agg(
        *[F.avg(F.when(F.col("sensor_name") == sensor, F.col("value"))).alias(name) for name, sensor in CONDITIONS.items()]
    )
    return traffic.join(pairs, "station_id", "left").join(weather, ["weather_station_id", "window_start"], "left").select(
        "station_id", "sensor_id", "window_start", "avg_value", "n", "weather_station_id", "distance_km", *CONDITIONS
    )


def compare_neighbours(readings: DataFrame, stations: DataFrame, sensor: str = "ILMA", most: int = 5) -> DataFrame:
    """Hourly means of ``sensor`` at each station beside those at its ``most`` nearest stations with such readings.

    ``stations`` (id, latitude, longitude) are those of one feed.  Distances and
    means are compared over the hours that both stations have; without any, the
    means and their difference are null.
    """
    hour = F.window("ts", "1 hour").start.alias("hour")
    rows = readings.filter((F.col("topic") == "road.weather.raw") & (F.col("sensor_name") == sensor))
    hourly = materialize(rows.groupBy("station_id", hour).agg(F.avg("value").alias("mean")))
    active = stations.join(hourly.select(F.col("station_id").alias("id")).distinct(), "id", "left_semi")
    pairs = nearest(active, active, most, apart=True).select(F.col("id").alias("station_id"), F.col("other_id").alias("neighbour_id"), "rank", "distance_km")
    there = hourly.select(F.col("station_id").alias("neighbour_id"), "hour", F.col("mean").alias("there"))
    both = pairs.select("station_id", "neighbour_id").join(hourly, "station_id").join(there, ["neighbour_id", "hour"])
    gap = F.col("mean") - F.col("there")
    compared = both.groupBy("station_id", "neighbour_id").agg(
        F.count("*").alias("n"), F.avg("mean").alias("mean_here"), F.avg("there").alias("mean_there"), F.sqrt(F.avg(gap * gap)).alias("rms_difference")
    )
    return pairs.join(compared, ["station_id", "neighbour_id"], "left").select(
        "station_id", "neighbour_id", "rank", "distance_km", F.coalesce("n", F.lit(0)).cast("long").alias("hours"), "mean_here", "mean_there", "rms_difference"
    )
