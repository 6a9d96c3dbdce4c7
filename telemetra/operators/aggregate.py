"""Windowed and keyed aggregates over enriched readings.

All windows are epoch-aligned and half-open.  Every aggregate here is
algebraic (sum, count, min, max, max_by), so Spark combines it map-side
before the shuffle and a station holding a large share of the readings
costs one partial row per task, not one row per reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_ORDER = ["offset", "partition", "topic"]


def arrival_key():
    """Sort key for "last to arrive": the log offset, ties broken by partition and topic."""
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def filter_sensor(df: DataFrame, name: str | None = None) -> DataFrame:
    """Readings with a known sensor name and, when ``name`` is given, exactly that name."""
    cond = F.col("sensor_name").isNotNull()
    if name is not None:
        cond = cond & (F.col("sensor_name") == F.lit(name))
    return df.filter(cond)


def filter_time_range(df: DataFrame, start, end, time_col: str = "ts", month_col: str | None = None) -> DataFrame:
    """Rows with ``start <= time < end``.

    When the data is stored in monthly partitions, ``month_col`` names the
    partition column and a matching predicate on it lets the scan skip whole
    months; the predicate on the stored time column reaches the Parquet
    reader as a pushed filter.
    """
    s = F.lit(start).cast("timestamp")
    e = F.lit(end).cast("timestamp")
    cond = (F.col(time_col) >= s) & (F.col(time_col) < e)
    if month_col is not None:
        cond = cond & (F.col(month_col) >= F.date_format(s, "yyyyMM")) & (
            F.col(month_col) <= F.date_format(e - F.expr("INTERVAL 1 MICROSECOND"), "yyyyMM")
        )
    return df.filter(cond)


def hourly_average(df: DataFrame, sensor: str = "ILMA", size: str = "1 hour") -> DataFrame:
    """Mean value per station, sensor id and window of one sensor name, stamped with the window end."""
    w = F.window("ts", size)
    return (
        filter_sensor(df, sensor)
        .groupBy("station_id", "sensor_id", w.alias("w"))
        .agg(F.avg("value").alias("avg_value"))
        .select(
            "station_id",
            "sensor_id",
            F.lit(sensor).alias("sensor_name"),
            "avg_value",
            F.col("w.end").alias("window_end"),
        )
    )


def hourly_sensor_stats(df: DataFrame, size: str = "1 hour", with_arrival: bool = False, **more: Column) -> DataFrame:
    """Avg, min, max, count and latest reading time per station, sensor, name, unit and window.

    ``last_ts`` is the greatest reading time of the group, not the window end.
    A null name or unit forms its own group.  ``with_arrival`` adds
    ``last_arrival``, the log position of the group's last-arriving reading,
    which decides between groups that share an upsert key.  ``more`` names
    further aggregates of the same groups.
    """
    aggs = [
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("n"),
        F.max("ts").alias("last_ts"),
    ]
    if with_arrival:
        aggs.append(F.max(arrival_key()).alias("last_arrival"))
    aggs += [c.alias(name) for name, c in more.items()]
    return (
        df.groupBy("station_id", "sensor_id", "sensor_name", "unit", F.window("ts", size).alias("w"))
        .agg(*aggs)
        .select(
            "station_id", "sensor_id", "sensor_name", "unit", F.col("w.start").alias("window_start"),
            "avg_value", "min_value", "max_value", "n", "last_ts", *(["last_arrival"] if with_arrival else []), *more,
        )
    )


def station_message_counts(df: DataFrame) -> DataFrame:
    """All-time number of readings per station."""
    return df.groupBy("station_id").agg(F.count(F.lit(1)).alias("message_count"))


def hourly_station_counts(df: DataFrame, start, end, size: str = "1 hour") -> DataFrame:
    """Readings per station and window inside ``[start, end)``, stamped with the window start, sorted."""
    return (
        filter_time_range(df, start, end)
        .groupBy("station_id", F.window("ts", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("station_id", F.col("w.start").alias("window_start"), "n")
        .orderBy("station_id", "window_start")
    )


def rekey(df: DataFrame, sep: str = "-") -> DataFrame:
    """Grouping key ``station<sep>sensor`` and output key ``station`` as text."""
    return df.select(
        "topic",
        "partition",
        "offset",
        F.concat_ws(sep, F.col("station_id").cast("string"), F.col("sensor_id").cast("string")).alias("group_key"),
        F.col("station_id").cast("string").alias("out_key"),
    )


def convert_epoch(df: DataFrame, time_col: str = "ts") -> DataFrame:
    """Whole epoch seconds and milliseconds of a timestamp, the timestamp back, and its ``yyyyMM``."""
    micros = F.unix_micros(time_col)
    epoch_ms = F.floor(micros / 1000).cast("long")
    return df.select(
        "topic",
        "partition",
        "offset",
        F.floor(micros / 1000000).cast("long").alias("epoch_s"),
        epoch_ms.alias("epoch_ms"),
        F.timestamp_millis(epoch_ms).alias("ts_back"),
        F.date_format(time_col, "yyyyMM").alias("month"),
    )


def flatten_value_union(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Splits a value union into nullable string, double, boolean and int columns.

    A struct union (members ``member0``..``member3`` as read from Avro) is
    projected member by member; a plain double column fills only
    ``value_double``.
    """
    dtype = df.schema[value_col].dataType.simpleString()
    if dtype.startswith("struct"):
        u = F.col(value_col)
        cols = [
            u.getField("member0").cast("string").alias("value_string"),
            u.getField("member1").cast("double").alias("value_double"),
            u.getField("member2").cast("boolean").alias("value_bool"),
            u.getField("member3").cast("int").alias("value_int"),
        ]
    else:
        cols = [
            F.lit(None).cast("string").alias("value_string"),
            F.col(value_col).cast("double").alias("value_double"),
            F.lit(None).cast("boolean").alias("value_bool"),
            F.lit(None).cast("int").alias("value_int"),
        ]
    return df.select("topic", "partition", "offset", *cols)


def enriched_record(df: DataFrame):
    """The enriched reading as its wire record."""
    return F.struct(
        F.col("station_id").alias("roadStationId"),
        F.col("sensor_id").alias("sensorId"),
        F.col("sensor_name").alias("sensorName"),
        F.col("value").alias("sensorValue"),
        F.col("unit").alias("sensorUnit"),
        F.unix_millis("ts").alias("measuredTime"),
        F.col("latitude").alias("latitude"),
        F.col("longitude").alias("longitude"),
        F.col("geohash").alias("geohash"),
    )


def publish_enriched(df: DataFrame, topic: str = "road.weather.enriched") -> DataFrame:
    """Enriched readings as keyed JSON records for a log topic."""
    return df.select(
        F.col("station_id").cast("string").alias("key"),
        F.to_json(enriched_record(df), {"ignoreNullFields": "false"}).alias("value"),
        F.lit(topic).alias("topic"),
    )


def key_to_field(records: DataFrame, name: str = "rsid") -> DataFrame:
    """Copies each record's key into its JSON value as field ``name``, replacing an existing one.

    Values that are not JSON objects become null.
    """
    fields = F.try_variant_get(F.try_parse_json("value"), "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, v: k != F.lit(name))
    added = F.map_concat(kept, F.create_map(F.lit(name), F.col("key").cast("variant")))
    return records.select("key", F.to_json(added).alias("value"))


def trailing_stats(df: DataFrame, span_ms: int = 3_600_000, block: str = "1 day") -> DataFrame:
    """Avg, min, max and count over the trailing ``span_ms`` (both ends included) at every reading.

    The frame is a range over epoch milliseconds per station and sensor.  To
    keep one busy series from landing in a single task, each series is cut
    into time blocks; a block also receives the readings of the preceding
    span as context rows, which feed the frames but are not emitted.
    """
    block_ms = _interval_ms(block)
    if span_ms > block_ms:
        raise ValueError("block must be at least as long as the span")
    t_ms = F.floor(F.unix_micros("ts") / 1000).cast("long")
    base = df.select("topic", "partition", "offset", "station_id", "sensor_id", "ts", "value", t_ms.alias("t_ms"))
    own = F.floor(F.col("t_ms") / block_ms).cast("long")
    # A reading within span_ms of the next block's start is context for that block too.
    next_block = F.floor((F.col("t_ms") + span_ms) / block_ms).cast("long")
    tagged = base.withColumn(
        "_blocks",
        F.when(next_block > own, F.array(F.struct(own.alias("b"), F.lit(True).alias("own")),
                                         F.struct(next_block.alias("b"), F.lit(False).alias("own"))))
        .otherwise(F.array(F.struct(own.alias("b"), F.lit(True).alias("own")))),
    ).select("*", F.inline("_blocks")).drop("_blocks")
    w = Window.partitionBy("station_id", "sensor_id", "b").orderBy("t_ms").rangeBetween(-span_ms, 0)
    return (
        tagged.select(
            "*",
            F.avg("value").over(w).alias("avg_value"),
            F.min("value").over(w).alias("min_value"),
            F.max("value").over(w).alias("max_value"),
            F.count(F.lit(1)).over(w).alias("n"),
        )
        .filter("own")
        .select("topic", "partition", "offset", "station_id", "sensor_id", "ts", "avg_value", "min_value", "max_value", "n")
    )


def _interval_ms(text: str) -> int:
    n, unit = text.split()
    unit = unit.rstrip("s")
    factor = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}[unit]
    return int(n) * factor
