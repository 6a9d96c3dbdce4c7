"""Hexagonal grid cells (H3) for coordinates.

No H3 implementation ships with Spark.  Cells are resolved once per
distinct coordinate pair, either from a supplied ``(longitude, latitude,
cell)`` table or, when the optional ``h3`` package is installed on the
executors, by a vectorised pandas UDF.  Without either, the cell stays null:
a made-up cell id is never written.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.session import broadcast_if_small, ship_package


def h3_available() -> bool:
    try:
        import importlib

        importlib.import_module("h3")
    except ImportError:
        return False
    return True


def hex_cell_index(df: DataFrame, resolution: int = 10, cells: DataFrame | None = None,
                   lon: str = "longitude", lat: str = "latitude", out: str = "h3_10") -> DataFrame:
    """Adds ``out``: the cell of (longitude, latitude) at ``resolution``, computed once per distinct pair."""
    pairs = df.select(lon, lat).distinct().filter(F.col(lon).isNotNull() & F.col(lat).isNotNull())
    if cells is not None:
        resolved = cells.select(F.col("longitude").alias(lon), F.col("latitude").alias(lat), F.col("cell").cast("long").alias(out))
    elif h3_available():
        ship_package(df.sparkSession)

        @F.pandas_udf("long")
        def cell_of(lo: pd.Series, la: pd.Series) -> pd.Series:
            import h3

            return pd.Series([int(h3.latlng_to_cell(b, a, resolution), 16) for a, b in zip(lo, la)])

        resolved = pairs.select(lon, lat, cell_of(F.col(lon), F.col(lat)).alias(out))
    else:
        return df.withColumn(out, F.lit(None).cast("long"))
    return df.join(broadcast_if_small(resolved), [lon, lat], "left")
