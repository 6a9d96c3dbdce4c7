"""Model features: wind vectors, cyclic time signals, chronological splits and scaling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_S = 86400.0
# Mean Gregorian year in days.
YEAR_DAYS = 365.2425
YEAR_S = YEAR_DAYS * DAY_S

# The eleven model features, in model order.
MODEL_FEATURES = [
    "pressure", "humidity", "temperature", "wx", "wy", "max_wx", "max_wy",
    "day_sin", "day_cos", "year_sin", "year_cos",
]


def wind_vectors(df: DataFrame, *, speed: str = "speed", gust: str = "gust", direction: str = "direction") -> DataFrame:
    """East and north components of wind speed and gust; the three inputs are dropped.

    Arguments are keyword-only so speed and direction cannot be swapped by position.
    """
    theta = F.radians(F.col(direction))
    out = df.withColumns(
        {
            "wx": F.col(speed) * F.cos(theta),
            "wy": F.col(speed) * F.sin(theta),
            "max_wx": F.col(gust) * F.cos(theta),
            "max_wy": F.col(gust) * F.sin(theta),
        }
    )
    return out.drop(speed, gust, direction)


def cyclic_time_features(df: DataFrame, time_col: str = "ts") -> DataFrame:
    """Sine and cosine of epoch seconds over a day and over a year of 365.2425 days."""
    s = F.unix_micros(time_col) / 1_000_000.0
    day = s * (2 * math.pi / DAY_S)
    year = s * (2 * math.pi / YEAR_S)
    return df.withColumns(
        {"day_sin": F.sin(day), "day_cos": F.cos(day), "year_sin": F.sin(year), "year_cos": F.cos(year)}
    )


def chronological_split(df: DataFrame, keys: list[str], cuts=(0.7, 0.9), order: str = "ts") -> DataFrame:
    """Adds ``split``: train, val or test by position within each series.

    Row r (from 0) of a series of n rows is train if r < floor(n * cut0), val
    if r < floor(n * cut1), else test; the products are taken in double.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    r = F.row_number().over(w) - 1
    staged = df.withColumns({"_r": r, "_n": n})
    a = F.floor(F.col("_n").cast("double") * F.lit(float(cuts[0])))
    b = F.floor(F.col("_n").cast("double") * F.lit(float(cuts[1])))
    split = F.when(F.col("_r") < a, "train").when(F.col("_r") < b, "val").otherwise("test")
    return staged.withColumn("split", split).drop("_r", "_n")


def fit_scaling(df: DataFrame, cols: list[str], split_col: str | None = "split", split: str = "train") -> DataFrame:
    """Statistics table (feature, position, mean, deviation) over the training rows."""
    rows = df.filter(F.col(split_col) == split) if split_col else df
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    one = rows.agg(*aggs)
    entries = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"), F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("deviation")) for i, c in enumerate(cols)]
    )
    return one.select(F.inline(entries))


def _stats_of(stats: DataFrame) -> list[tuple[str, float | None, float | None]]:
    """The statistics rows, one per feature (bounded by the number of features), in column order."""
    return [(r["feature"], r["mean"], r["deviation"]) for r in stats.orderBy("position").collect()]


def standardize(df: DataFrame, stats: DataFrame) -> DataFrame:
    """(x - mean) / deviation per feature; null when the deviation is 0 or null."""
    out = df
    for feature, mean, dev in _stats_of(stats):
        if mean is None or dev is None or dev == 0:
            out = out.withColumn(feature, F.lit(None).cast("double"))
        else:
            out = out.withColumn(feature, (F.col(feature) - F.lit(mean)) / F.lit(dev))
    return out


def unstandardize(df: DataFrame, stats: DataFrame, prefix: str = "") -> DataFrame:
    """Inverse of ``standardize``: x * deviation + mean."""
    out = df
    for feature, mean, dev in _stats_of(stats):
        c = prefix + feature
        if c in df.columns and mean is not None and dev is not None:
            out = out.withColumn(c, F.col(c) * F.lit(dev) + F.lit(mean))
    return out
