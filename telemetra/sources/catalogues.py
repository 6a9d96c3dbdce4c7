"""Downloaded station and sensor catalogues flattened into dimension tables.

Each download is a set of pages (``catalogue_pages``) with one JSON body per
page.  Only the latest download of each feed counts.  The latest fetch time
per feed is a tiny aggregate joined back by broadcast, so pages never need
to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATION_BODY = (
    "struct<features: array<struct<id: string, "
    "geometry: struct<coordinates: array<double>>, properties: struct<id: int, name: string>>>>"
)
SENSOR_BODY = "struct<sensors: array<struct<id: int, name: string, unit: string, accuracy: int>>>"


def latest_download(pages: DataFrame, kind: str) -> DataFrame:
    """Pages of ``kind`` from each feed's most recent fetch."""
    p = pages.filter(F.col("kind") == kind)
    latest = p.groupBy("feed").agg(F.max("fetched_at").alias("fetched_at"))
    return p.join(F.broadcast(latest), ["feed", "fetched_at"], "left_semi")


def _entries(pages: DataFrame, schema: str, field: str) -> DataFrame:
    body = F.from_json("body", schema)
    return pages.select("feed", "page_id", F.posexplode(body.getField(field)).alias("pos", "e"))


def station_entries(pages: DataFrame) -> DataFrame:
    """Every feature of the latest station download, with its page and position."""
    e = _entries(latest_download(pages, "stations"), STATION_BODY, "features")
    coords = F.col("e.geometry.coordinates")
    return e.select(
        "feed",
        "page_id",
        "pos",
        F.col("e.properties.id").alias("station_id"),
        F.col("e.properties.name").alias("name"),
        F.try_element_at(coords, F.lit(2)).alias("latitude"),
        F.try_element_at(coords, F.lit(1)).alias("longitude"),
    )


def load_station_catalogue(pages: DataFrame) -> DataFrame:
    """One row per (feed, station id): a repeated id keeps the last feature of the greatest page."""
    e = station_entries(pages).filter(F.col("station_id").isNotNull())
    last = e.groupBy("feed", "station_id").agg(
        F.max_by(F.struct("name", "latitude", "longitude"), F.struct("page_id", "pos")).alias("s")
    )
    return last.select("feed", "station_id", "s.name", "s.latitude", "s.longitude")


def sensor_entries(pages: DataFrame) -> DataFrame:
    e = _entries(latest_download(pages, "sensors"), SENSOR_BODY, "sensors")
    return e.select(
        "feed",
        "page_id",
        "pos",
        F.col("e.id").alias("sensor_id"),
        F.col("e.name").alias("name"),
        F.col("e.unit").alias("unit"),
        F.when(F.col("feed") == "weather", F.col("e.accuracy")).cast("smallint").alias("accuracy"),
    )


def load_sensor_catalogue(pages: DataFrame) -> DataFrame:
    """One row per (feed, sensor id); accuracy only for weather sensors."""
    e = sensor_entries(pages).filter(F.col("sensor_id").isNotNull())
    last = e.groupBy("feed", "sensor_id").agg(
        F.max_by(F.struct("name", "unit", "accuracy"), F.struct("page_id", "pos")).alias("s")
    )
    return last.select("feed", "sensor_id", "s.name", "s.unit", "s.accuracy")


def catalogue_state(pages: DataFrame) -> DataFrame:
    """What the latest downloads say about every station and sensor, by the captured table (``source_table``) that holds it."""
    stations = load_station_catalogue(pages).withColumn("source_table", F.concat("feed", F.lit("_stations"))).withColumnRenamed("station_id", "id")
    sensors = load_sensor_catalogue(pages).withColumn("source_table", F.concat("feed", F.lit("_sensors"))).withColumnRenamed("sensor_id", "id")
    return stations.unionByName(sensors, allowMissingColumns=True).select("source_table", "id", "name", "latitude", "longitude", "unit", "accuracy")


def catalogue_issues(entries: DataFrame, id_col: str, max_name: int = 100) -> DataFrame:
    """Load report: ids listed more than once, null ids and over-long names, one row per finding."""
    dup = (
        entries.filter(F.col(id_col).isNotNull())
        .groupBy("feed", id_col)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("feed", F.col(id_col).alias("id"), F.lit("duplicate_id").alias("issue"))
    )
    null_id = entries.filter(F.col(id_col).isNull()).select("feed", F.lit(None).cast("int").alias("id"), F.lit("null_id").alias("issue"))
    long_name = entries.filter(F.length("name") > max_name).select(
        "feed", F.col(id_col).alias("id"), F.lit("long_name").alias("issue")
    )
    return dup.unionByName(null_id).unionByName(long_name)
