"""Spatial indexing as native column expressions.

The geohash is computed without a per-row library: each coordinate is
quantised to its bisection cell (a floor estimate corrected by exact
comparisons against the cell edges), the cell bits are interleaved with
longitude first, and every 5 bits select one character.  The work is split
into staged projections so that each stage refers to a column rather than
repeating the previous stage's expression, which keeps generated code small.
Apply it to the small station table before joining, never to every reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The standard geohash base-32 alphabet (no a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _estimate(x: Column, lo: float, hi: float, bits: int) -> Column:
    width = (hi - lo) / (1 << bits)
    return F.floor((x - F.lit(lo)) / F.lit(width))


def _correct(x: Column, k: Column, lo: float, hi: float, bits: int) -> Column:
    """Exact cell index: a value on an edge goes to the upper cell; the top edge stays in the last cell.

    The edges lo + k * width are exact doubles, so comparing against them
    reproduces repeated halving exactly.
    """
    n = 1 << bits
    width = (hi - lo) / n
    k = F.when(x < F.lit(lo) + k * F.lit(width), k - 1).when(x >= F.lit(lo) + (k + 1) * F.lit(width), k + 1).otherwise(k)
    return F.least(F.greatest(k, F.lit(0)), F.lit(n - 1)).cast("long")


def add_geohash(df: DataFrame, latitude: str, longitude: str, out: str = "geohash", precision: int = 6) -> DataFrame:
    """Adds column ``out``: the geohash of (latitude, longitude), null when either is null."""
    total = 5 * precision
    lon_bits = (total + 1) // 2
    lat_bits = total // 2
    lat, lon = F.col(latitude), F.col(longitude)
    staged = df.withColumns(
        {"_gh_lon": _estimate(lon, -180.0, 180.0, lon_bits), "_gh_lat": _estimate(lat, -90.0, 90.0, lat_bits)}
    ).withColumns(
        {
            "_gh_lon": _correct(lon, F.col("_gh_lon"), -180.0, 180.0, lon_bits),
            "_gh_lat": _correct(lat, F.col("_gh_lat"), -90.0, 90.0, lat_bits),
        }
    )
    code = F.lit(0).cast("long")
    for i in range(total):
        j = i // 2
        if i % 2 == 0:
            bit = F.shiftright(F.col("_gh_lon"), lon_bits - 1 - j).bitwiseAND(1)
        else:
            bit = F.shiftright(F.col("_gh_lat"), lat_bits - 1 - j).bitwiseAND(1)
        code = code.bitwiseOR(F.shiftleft(bit, total - 1 - i))
    staged = staged.withColumn("_gh_code", code)
    chars = [
        F.substring(
            F.lit(GEOHASH_ALPHABET),
            (F.shiftright(F.col("_gh_code"), total - 5 * (c + 1)).bitwiseAND(31) + 1).cast("int"),
            F.lit(1),
        )
        for c in range(precision)
    ]
    return staged.withColumn(out, F.when(lat.isNotNull() & lon.isNotNull(), F.concat(*chars))).drop(
        "_gh_lon", "_gh_lat", "_gh_code"
    )
