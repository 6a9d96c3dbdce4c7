"""Session folding of each station's bursts of readings into multivariate rows.

A session is a maximal run of a station's readings, in time order, in which
each reading is at most ``gap`` after the previous one.  Finding the runs
needs the readings in order, and a window over a whole station would put a
station holding a large share of all readings into one task.  Instead each
station's timeline is cut into fixed time blocks:

1. inside each (station, block) a window finds the gaps between neighbours;
2. a per-block summary (first time, last time, gaps inside) is tiny, and a
   running sum over it gives each block the number of sessions that began
   before it, plus whether its first reading continues the previous block's
   last session;
3. a reading's session id is that offset plus the gaps before it in its block.

The fold itself is two algebraic aggregations: the last-arriving value per
(station, session, sensor name), then one map per session.  State is bounded
by the number of sensor names, however long a session runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators.aggregate import arrival_key
from telemetra.session import materialize


def _seconds(text: str) -> int:
    n, unit = text.split()
    unit = unit.rstrip("s")
    return int(n) * {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]


def session_ids(df: DataFrame, key: str = "station_id", gap: str = "1 minute", block: str = "1 hour") -> DataFrame:
    """Adds ``sid``, a per-``key`` session number, to rows with a ``ts`` column."""
    gap_us = _seconds(gap) * 1_000_000
    block_us = _seconds(block) * 1_000_000
    t = F.unix_micros("ts")
    rows = df.withColumn("_t", t).withColumn("_b", F.floor(F.col("_t") / block_us).cast("long"))
    w = Window.partitionBy(key, "_b").orderBy("_t", "offset", "partition", "topic")
    rows = rows.withColumn("_prev", F.lag("_t").over(w))
    rows = rows.withColumn("_new", ((F.col("_t") - F.col("_prev")) > gap_us).cast("int"))
    rows = rows.withColumn(
        "_inner",
        F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    rows = materialize(rows)
    blocks = rows.groupBy(key, "_b").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.sum(F.coalesce("_new", F.lit(0))).alias("_gaps")
    )
    bw = Window.partitionBy(key).orderBy("_b")
    blocks = blocks.withColumn(
        "_opens", F.coalesce(((F.col("_first") - F.lag("_last").over(bw)) > gap_us).cast("int"), F.lit(1))
    ).withColumn(
        "_before",
        F.coalesce(
            F.sum(F.col("_opens") + F.col("_gaps")).over(bw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    base = blocks.select(key, "_b", (F.col("_before") + F.col("_opens")).alias("_base"))
    # The rows are computed once and stay hash-partitioned by (key, block), so
    # only the small block table moves; adaptive execution may broadcast it.
    out = rows.join(base, [key, "_b"], "inner")
    return out.withColumn("sid", (F.col("_base") + F.col("_inner")).cast("long")).drop(
        "_t", "_b", "_prev", "_new", "_inner", "_base"
    )


def session_multivariate(df: DataFrame, gap: str = "1 minute", block: str = "1 hour") -> DataFrame:
    """One row per station session: start time (to the second), last geohash and a sensor-to-value map.

    Within a session each sensor name keeps the value of its last-arriving
    reading; the geohash is that of the last-arriving reading.
    """
    named = df.filter(F.col("sensor_name").isNotNull()).select(
        "station_id", "ts", "sensor_name", "value", "geohash", "topic", "partition", "offset"
    )
    s = session_ids(named, "station_id", gap, block)
    arrival = arrival_key()
    per_name = s.groupBy("station_id", "sid", "sensor_name").agg(
        F.max_by("value", arrival).alias("value"),
        F.min("ts").alias("first_ts"),
        F.max_by("geohash", arrival).alias("geohash"),
        F.max(arrival).alias("last_arrival"),
    )
    sessions = per_name.groupBy("station_id", "sid").agg(
        F.min("first_ts").alias("first_ts"),
        F.max_by("geohash", "last_arrival").alias("geohash"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("sensor_name", "value")))).alias("measurements"),
    )
    return sessions.select(
        "station_id", F.date_trunc("second", "first_ts").alias("ts"), "geohash", "measurements"
    )
