"""Nearest neighbours on the globe, by an equi-join on grid cells.

Points are placed in space, on the unit sphere, so neither the date line nor a
pole is a border.  A cube of a given side has all points within that distance
in itself and the 26 cubes around it.  The search starts with small cubes; only
points that haven't enough neighbours that close go on to larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.session import materialize

EARTH_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two places in degrees, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(side: float) -> list[Column]:
    """The cube that holds a place, by its three numbers."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(c / side).alias(name) for c, name in zip(place, "xyz")]


def nearest(points: DataFrame, others: DataFrame, most: int = 1, apart: bool = False, first_km: float = 5.0, growth: float = 4.0) -> DataFrame:
    """(id, other_id, distance_km, rank): for each of ``points`` (id, latitude, longitude) the ``most`` nearest of ``others``.

    Equal distances, to the micrometre, go to the smaller id.  With ``apart`` an
    id isn't its own neighbour.  Rows without a coordinate take no part; a point
    has fewer rows, or none, when there are no more others.
    """
    placed = lambda df: df.select("id", "latitude", "longitude").filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    left, others = placed(points), materialize(placed(others))
    found, km = [], first_km
    while True:
        # A cube's side is a chord; one across the whole sphere leaves nothing out.
        last = km >= 2 * EARTH_KM
        side = km / EARTH_KM
        around = F.explode(F.sequence(F.lit(-1), F.lit(1)))
        wanted = left.select("*", *_cell(side))
        for axis in "xyz":
            wanted = wanted.withColumn("step", around).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
        there = others.select(F.col("id").alias("other_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), *_cell(side))
        distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
        pairs = wanted.join(there, ["x", "y", "z"]).withColumn("distance_km", distance)
        if apart:
            pairs = pairs.filter("id != other_id")
        if not last:  # an arc is longer than its chord, so what lies within the side by arc is in these cubes
            pairs = pairs.filter(F.col("distance_km") <= km)
        order = Window.partitionBy("id").orderBy(F.round("distance_km", 9), "other_id")
        best = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).select("id", "other_id", "distance_km", "rank")
        if not last:
            best = best.join(best.filter(F.col("rank") == most).select("id"), "id", "left_semi")
        best = materialize(best)
        found.append(best)
        left = materialize(left.join(best.select("id"), "id", "left_anti"))
        if last or left.isEmpty():
            break
        km *= growth
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
