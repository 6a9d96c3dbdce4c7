"""Validation and parsing of raw reading-log records.

A raw record is ``(key, value, topic, partition, offset, timestamp)``: the
key is the station id as text and the value a JSON object
``{"value": number, "time": epoch seconds, "sensorId": int}``.  Invalid
records are never given invented values: they are diverted, with the first
failing check as the reason, to a dead-letter output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions import json as J

LOG_COORDINATES = ["topic", "partition", "offset"]

# Reasons, in the order the checks are applied.
REJECT_REASONS = ["bad_key", "bad_json", "no_time", "bad_time", "no_value", "bad_value", "no_sensor", "bad_sensor"]

# Epoch seconds outside this range cannot be a timestamp (years 1..9999).
_MIN_EPOCH_S = -62135596800
_MAX_EPOCH_S = 253402300799


def filter_valid_raw(raw: DataFrame) -> DataFrame:
    """Records with a non-blank key whose value is a JSON object with a ``time`` field.

    Rows are returned unchanged, copies included.
    """
    doc = F.col("_doc")
    keep = (
        F.col("key").isNotNull()
        & F.col("key").rlike(r"\S")
        & J.is_object(doc)
        & J.field(doc, "time").isNotNull()
    )
    return J.with_parsed(raw, "value").filter(keep).select(*raw.columns)


def _station_from_key(key: Column) -> Column:
    """The whole number that the key is, white space around it aside, which a cast ignores too."""
    return F.when(key.rlike(r"^\s*-?[0-9]+\s*$"), key.try_cast("int"))


def classify_raw(raw: DataFrame) -> DataFrame:
    """Adds the parsed reading columns and ``error`` (null for a valid record).

    The payload is parsed once, and each field, its type and its text are
    taken from it once, so the checks compare plain columns and a pushed-down
    filter never repeats variant work.
    """
    doc, time, value, sensor = (F.col(c) for c in ("_doc", "_t", "_v", "_s"))
    fields = J.once(J.with_parsed(raw, "value"), _t=J.field(doc, "time"), _v=J.field(doc, "value"), _s=J.field(doc, "sensorId"))
    staged = J.once(
        fields,
        # Only an object has fields; its type, which names them all, is looked up if there is none.
        _is_obj=time.isNotNull() | value.isNotNull() | sensor.isNotNull() | J.is_object(doc),
        _tk=J.kind(time), _tt=J.as_string(time), _vk=J.kind(value), _vn=F.try_variant_get(value, "$", "double"), _sk=J.kind(sensor), _st=J.as_string(sensor),
    )
    secs = J.whole_number(F.col("_tk"), F.col("_tt"))
    parsed = staged.select(
        *raw.columns,
        _station_from_key(F.col("key")).alias("station_id"),
        "_is_obj",
        time.isNotNull().alias("_has_time"),
        F.when(secs.between(_MIN_EPOCH_S, _MAX_EPOCH_S), secs).alias("_secs"),
        value.isNotNull().alias("_has_value"),
        F.when(J.names_number(F.col("_vk")), F.col("_vn")).alias("_num"),
        sensor.isNotNull().alias("_has_sensor"),
        J.whole_number(F.col("_sk"), F.col("_st"), "int").alias("sensor_id"),
    )
    error = (
        F.when(F.col("station_id").isNull(), "bad_key")
        .when(~F.col("_is_obj"), "bad_json")
        .when(~F.col("_has_time"), "no_time")
        .when(F.col("_secs").isNull(), "bad_time")
        .when(~F.col("_has_value"), "no_value")
        .when(F.col("_num").isNull(), "bad_value")
        .when(~F.col("_has_sensor"), "no_sensor")
        .when(F.col("sensor_id").isNull(), "bad_sensor")
    )
    return parsed.select(
        *raw.columns,
        "station_id",
        "sensor_id",
        F.col("_num").alias("reading_value"),
        F.timestamp_seconds(F.col("_secs")).alias("ts"),
        error.alias("error"),
    )


def parse_observations(raw: DataFrame) -> DataFrame:
    """Typed readings, one per distinct valid (topic, partition, offset).

    Parsing happens before the de-duplication shuffle so that only compact
    typed rows, not JSON text, cross the network.
    """
    c = classify_raw(raw)
    return (
        c.filter(F.col("error").isNull())
        .select(
            "topic",
            "partition",
            "offset",
            "station_id",
            "sensor_id",
            F.col("reading_value").alias("value"),
            "ts",
            F.col("timestamp").alias("arrived"),
        )
        .dropDuplicates(LOG_COORDINATES)
    )


def split_dead_letters(raw: DataFrame, tolerance: str = "all") -> DataFrame:
    """Rejected records with the first failing check as ``error``.

    ``tolerance="all"`` returns them for a dead-letter table; ``"none"``
    makes the job fail as soon as any record is rejected.
    """
    bad = (
        classify_raw(raw)
        .filter(F.col("error").isNotNull())
        .select("topic", "partition", "offset", "key", "value", "error")
        .dropDuplicates(LOG_COORDINATES)
    )
    if tolerance == "none":
        failure = F.raise_error(F.concat(F.lit("rejected record: "), F.col("error")))
        return bad.withColumn("error", F.coalesce(failure.cast("string"), F.col("error")))
    if tolerance != "all":
        raise ValueError("tolerance must be 'all' or 'none'")
    return bad


def _int_field(doc: Column, name: str) -> Column:
    return J.integer_or_digits(J.field(doc, name), "bigint")


def relay_observations(raw: DataFrame) -> DataFrame:
    """Copies each raw record through a typed ``{sensorId, time, value}`` record.

    Unknown fields are dropped; a field that is missing or of the wrong kind
    is written as null.  Records whose value is not a JSON object yield nothing.
    """
    doc = F.col("_doc")
    v = J.field(doc, "value")
    record = F.struct(
        _int_field(doc, "sensorId").alias("sensorId"),
        _int_field(doc, "time").alias("time"),
        F.when(J.is_number(v), F.try_variant_get(v, "$", "double")).alias("value"),
    )
    return J.with_parsed(raw, "value").filter(J.is_object(doc)).select(
        "key",
        F.to_json(record, {"ignoreNullFields": "false"}).alias("out_value"),
        "topic",
        "partition",
        "offset",
    )


def read_log_batch(raw: DataFrame, max_records: int | None = None) -> DataFrame:
    """Every stored record; with ``max_records`` only the records at the smallest log coordinates.

    The bound is taken over distinct (topic, partition, offset) triples, so
    redelivered copies of a kept record are kept too.
    """
    if max_records is None:
        return raw
    first = raw.select(*LOG_COORDINATES).distinct().orderBy(*LOG_COORDINATES).limit(max_records)
    return raw.join(first, LOG_COORDINATES, "left_semi")


def apply_retention(df: DataFrame, now, max_age: str = "3 days", time_col: str = "timestamp") -> DataFrame:
    """Rows no older than ``max_age`` before ``now``; rows with a null time are kept."""
    limit = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {max_age}")
    return df.filter(F.col(time_col).isNull() | (F.col(time_col) >= limit))


def route_topic(df: DataFrame, regex: str = "(.*)", replacement: str = "observation", col: str = "topic") -> DataFrame:
    """Destination per distinct topic: the replacement when the whole name matches, else the name."""
    anchored = f"^(?:{regex})$"
    topics = df.select(col).distinct()
    return topics.select(
        F.col(col).alias("topic"),
        F.when(F.col(col).rlike(anchored), F.regexp_replace(F.col(col), anchored, replacement))
        .otherwise(F.col(col))
        .alias("destination"),
    )
