"""Regular time series: widening, resampling, interpolation and profiling.

After resampling, a station's series has at most one row per grid step, so
its size is bounded by the time span covered, not by how many readings the
station sent.  Windows partitioned by station are therefore safe here even
when one station sends a large share of all readings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sensor names of the six model inputs, as they appear in the readings.
FEATURE_SENSORS = ["ILMA", "ILMANPAINE", "ILMAN_KOSTEUS", "KESKITUULI", "MAKSIMITUULI", "TUULENSUUNTA"]

# Sensor name to training feature name.
FEATURE_NAMES = {
    "ILMANPAINE": "pressure",
    "ILMAN_KOSTEUS": "humidity",
    "ILMA": "temperature",
    "TUULENSUUNTA": "direction",
    "KESKITUULI": "speed",
    "MAKSIMITUULI": "gust",
}
TRAINING_INPUTS = ["pressure", "humidity", "temperature", "direction", "speed", "gust"]


def widen_measurements(df: DataFrame, names: list[str] | None = None, map_col: str = "measurements") -> DataFrame:
    """One column per sensor name from a sensor-to-value map; null where the key is absent.

    Without ``names`` the key set is discovered (a distinct over map keys,
    bounded by the number of sensor names) and sorted.
    """
    if names is None:
        names = sorted(r[0] for r in df.select(F.explode(F.map_keys(map_col))).distinct().collect())
    cols = [F.try_element_at(F.col(map_col), F.lit(n)).cast("double").alias(n) for n in names]
    return df.select("station_id", "ts", *cols, "geohash")


def select_features(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Projects the six model inputs by name and renames them to the training names."""
    mapping = mapping or FEATURE_NAMES
    by_feature = {v: k for k, v in mapping.items()}
    return df.select("station_id", "ts", *[F.col(by_feature[f]).alias(f) for f in TRAINING_INPUTS])


def complete_rows(df: DataFrame, cols: list[str] | None = None, stations: list[int] | None = None) -> DataFrame:
    """Rows with every feature present, optionally only of the chosen stations."""
    cols = cols or TRAINING_INPUTS
    out = df.dropna(subset=cols)
    if stations is not None:
        out = out.filter(F.col("station_id").isin(list(stations)))
    return out


def resample_mean(df: DataFrame, keys: list[str], cols: list[str], every_s: int = 600) -> DataFrame:
    """Mean per series and epoch-aligned left-closed bucket, with empty buckets inside a series as null rows.

    Each bucket is followed by the empty ones before the series' next bucket, so
    the input is read once and nothing is joined to a grid.
    """
    bucket = (F.floor(F.unix_seconds("ts") / every_s) * every_s).cast("long")
    agg = df.filter(F.col("ts").isNotNull()).groupBy(*keys, bucket.alias("_b")).agg(*[F.avg(c).alias(c) for c in cols])
    following = F.lead("_b").over(Window.partitionBy(*keys).orderBy("_b"))
    steps = F.sequence("_b", F.coalesce(F.col("_next") - every_s, F.col("_b")), F.lit(every_s).cast("long"))
    out = agg.withColumn("_next", following).select(*keys, *cols, F.posexplode(steps).alias("_gap", "_at"))
    return out.select(*keys, F.timestamp_seconds("_at").alias("ts"), *[F.when(F.col("_gap") == 0, F.col(c)).alias(c) for c in cols])


def interpolate_linear(df: DataFrame, keys: list[str], cols: list[str], order: str = "ts") -> DataFrame:
    """Linear fill by row position within each series.

    Leading nulls stay null; trailing nulls repeat the last value; a column
    with no value stays null.  Both neighbours come from running frames (one
    ascending, one descending), which cost linear time, unlike a frame that
    ends at the last row.
    """
    up = Window.partitionBy(*keys).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(order).asc()))
    staged = df.withColumn("_pos", pos)
    prev_cols, next_cols = [], []
    for c in cols:
        prev_cols += [F.last(c, True).over(up).alias(f"_pv_{c}"), F.last(F.when(F.col(c).isNotNull(), F.col("_pos")), True).over(up).alias(f"_pp_{c}")]
        next_cols += [F.last(c, True).over(down).alias(f"_nv_{c}"), F.last(F.when(F.col(c).isNotNull(), F.col("_pos")), True).over(down).alias(f"_np_{c}")]
    staged = staged.select("*", *prev_cols).select("*", *next_cols)

    def fill(c: str) -> Column:
        pv, pp, nv, np_ = (F.col(f"_{x}_{c}") for x in ("pv", "pp", "nv", "np"))
        interp = pv + (nv - pv) * (F.col("_pos") - pp) / (np_ - pp)
        return (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(pp.isNull(), F.lit(None))
            .when(np_.isNull(), pv)
            .otherwise(interp)
            .cast("double")
            .alias(c)
        )

    return staged.select(*[F.col(c) if c not in cols else fill(c) for c in df.columns])


def take_steps(df: DataFrame, keys: list[str], n: int = 144, side: str = "first", order: str = "ts") -> DataFrame:
    """The first (or last) ``n`` rows of each series in time order.

    A ``row_number() <= n`` filter lets Spark limit each group before the
    shuffle, so no more than ``n`` rows per series and task are moved.
    """
    o = F.col(order).asc() if side == "first" else F.col(order).desc()
    if side not in ("first", "last"):
        raise ValueError("side must be 'first' or 'last'")
    w = Window.partitionBy(*keys).orderBy(o)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def melt_features(df: DataFrame, ids: list[str], cols: list[str]) -> DataFrame:
    """Wide to long: one row per input row and column, nulls kept."""
    return df.unpivot(ids, cols, "column", "value")


def profile_columns(df: DataFrame, cols: list[str], key: str = "station_id", approx: bool = False,
                    accuracy: int = 10000, rsd: float = 0.02) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles, max per column, and distinct ``key`` values.

    The exact form uses interpolated percentiles, whose buffer holds one entry
    per distinct value of a column (bounded for sensor readings of fixed
    resolution).  ``approx=True`` uses mergeable sketches instead, for tables
    of any size.  Every input row appears once per column group, so the
    distinct count of ``key`` per group is the count over the whole input.
    """
    long = df.select(key, F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols])).alias("_e")).select(
        key, "_e.column", "_e.v"
    )
    if approx:
        q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
        stations = F.approx_count_distinct(key, rsd)
    else:
        q = F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        stations = F.count_distinct(key)
    stats = long.groupBy("column").agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        q.alias("_q"),
        F.max("v").alias("max"),
        stations.alias("stations"),
    )
    return stats.select(
        "column", "n", "mean", "stddev", "min",
        F.col("_q")[0].cast("double").alias("q25"), F.col("_q")[1].cast("double").alias("q50"), F.col("_q")[2].cast("double").alias("q75"),
        "max", F.col("stations").cast("long").alias("stations"),
    )


def histogram_2d(df: DataFrame, x: str, y: str, bins: tuple[int, int] = (50, 50)) -> DataFrame:
    """Counts on an equal-width grid spanning each axis' [min, max]; bins numbered from 1.

    The four bounds are one aggregate row, read back as literals; the
    maximum goes into the last bin, and a constant axis puts everything in bin 1.
    """
    pts = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    b = pts.agg(F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1")).first()
    if b is None or b["x0"] is None:
        return pts.sparkSession.createDataFrame([], "x_bin int, y_bin int, x_low double, y_low double, n bigint")

    def axis(c: str, lo: float, hi: float, n: int):
        if hi == lo:
            return F.lit(1), F.lit(float(lo))
        width = (hi - lo) / n
        k = F.least(F.floor((F.col(c).cast("double") - F.lit(lo)) / F.lit(width)) + 1, F.lit(n)).cast("int")
        return k, F.lit(float(lo)) + (k - 1) * F.lit(width)

    xb, xl = axis(x, b["x0"], b["x1"], bins[0])
    yb, yl = axis(y, b["y0"], b["y1"], bins[1])
    return (
        pts.select(xb.alias("x_bin"), yb.alias("y_bin"), xl.alias("x_low"), yl.alias("y_low"))
        .groupBy("x_bin", "y_bin", "x_low", "y_low")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("x_bin").cast("int"), F.col("y_bin").cast("int"), "x_low", "y_low", "n")
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
