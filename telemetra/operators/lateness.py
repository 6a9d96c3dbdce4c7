"""What a window's grace period costs: readings that come too late, and how far they would have moved the mean.

A stream's clock is the greatest reading time that has arrived so far.  It is a
running maximum over each log partition in order of arrival.  A partition may
hold any number of readings, so it is cut into blocks of arrival time: each
block is scanned on its own, and the maxima of all earlier blocks, one row
each, are carried over its edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]


def with_stream_time(readings: DataFrame, block: str = "1 hour") -> DataFrame:
    """Adds ``stream_time`` to readings (topic, partition, offset, arrived, ts): the greatest ``ts`` that arrived before.

    Readings arrive in order of ``arrived``, then ``offset``, within a topic's
    partition.  The first reading of a partition has none.
    """
    blocked = readings.withColumn("_block", F.window("arrived", block).start)
    earlier = Window.partitionBy(*PARTITION).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    edges = blocked.groupBy(*PARTITION, "_block").agg(F.max("ts").alias("_max")).select(*PARTITION, "_block", F.max("_max").over(earlier).alias("_carried"))
    within = Window.partitionBy(*PARTITION, "_block").orderBy("arrived", "offset").rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocked.withColumn("_own", F.max("ts").over(within)).join(edges, [*PARTITION, "_block"])
        .withColumn("stream_time", F.greatest("_own", "_carried")).drop("_block", "_own", "_carried")
    )


def audit_late_readings(readings: DataFrame, sensor: str = "ILMA", size: str = "1 hour", grace: str = "10 minutes") -> DataFrame:
    """Per station, sensor id and window of one sensor name: readings, late ones, and the mean with and without them.

    A reading is late when the stream's clock had reached the window's end plus
    ``grace`` before it arrived; every sensor's readings move that clock.
    ``avg_kept`` is null when all readings are late.
    """
    end = F.window("ts", size).end
    late = F.coalesce(F.col("stream_time") >= F.col("window_end") + F.expr(f"INTERVAL {grace}"), F.lit(False))
    rows = with_stream_time(readings).filter(F.col("sensor_name") == sensor).withColumn("window_end", end).withColumn("_late", late)
    return rows.groupBy("station_id", "sensor_id", "window_end").agg(
        F.count("*").alias("readings"), F.count_if("_late").alias("late"), F.avg("value").alias("avg_all"), F.avg(F.when(~F.col("_late"), F.col("value"))).alias("avg_kept")
    )
