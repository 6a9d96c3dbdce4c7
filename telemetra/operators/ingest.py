"""Turning landed device-feed messages into keyed raw readings.

A message has a topic ``<feed>/<station>/<sensor>`` and a JSON payload with
``time``.  Usable messages become ``(key, feed, payload)`` rows for the raw
reading log: the key is the station segment, the payload gains the sensor id
and an integer time.  Unusable messages are counted, never repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions import json as J

# Topic prefix of each device feed.
FEED_PREFIXES = {"weather": "weather-v2", "tms": "tms-v2"}
USED = "used"


def _time_seconds(t: Column) -> Column:
    """Integer time: a JSON number truncated toward zero, or an integer in text (white space allowed)."""
    text = F.regexp_extract(J.as_string(t), r"^\s*([+-]?[0-9]+)\s*$", 1)
    return (
        F.when(J.is_integer(t), F.try_variant_get(t, "$", "bigint"))
        .when(J.is_number(t), F.try_variant_get(t, "$", "double").try_cast("bigint"))
        .when(J.is_string(t) & (text != ""), text.try_cast("bigint"))
    )


def _with_fields(doc: Column, updates: dict[str, Column]) -> Column:
    """JSON text of object ``doc`` with the given fields set (replacing existing ones)."""
    fields = F.try_variant_get(doc, "$", "map<string,variant>")
    names = list(updates)
    kept = F.map_filter(fields, lambda k, v: ~k.isin(names))
    added = F.create_map(*[x for n in names for x in (F.lit(n), updates[n].cast("variant"))])
    return F.to_json(F.map_concat(kept, added))


def classify_messages(df: DataFrame, feeds: dict[str, str] | None = None) -> DataFrame:
    """Adds ``feed``, ``key``, ``sensor``, ``secs`` and ``usable`` to landed messages."""
    feeds = feeds or FEED_PREFIXES
    parts = F.split(F.col("topic"), "/", -1)
    feed_of = F.create_map(*[x for feed, prefix in feeds.items() for x in (F.lit(prefix), F.lit(feed))])
    staged = J.with_parsed(df, "payload").select(
        "*",
        F.when(F.size(parts) == 3, feed_of[parts[0]]).alias("feed"),
        F.when(F.size(parts) == 3, parts[1]).alias("key"),
        F.when((F.size(parts) == 3) & parts[2].rlike(r"^-?[0-9]+$"), parts[2].try_cast("int")).alias("sensor"),
        _time_seconds(J.field(F.col("_doc"), "time")).alias("secs"),
    )
    usable = (
        F.col("feed").isNotNull() & F.col("sensor").isNotNull() & J.is_object(F.col("_doc")) & F.col("secs").isNotNull()
    )
    return staged.withColumn("usable", F.coalesce(usable, F.lit(False)))


def ingest_messages(df: DataFrame, feeds: dict[str, str] | None = None) -> DataFrame:
    """Keyed raw readings from usable messages; one output row per usable input row."""
    return describe_messages(df, feeds).filter(F.col("outcome") == USED).select("key", "feed", "payload", "received_at")


def describe_messages(df: DataFrame, feeds: dict[str, str] | None = None) -> DataFrame:
    """Every message with its ``origin`` and ``outcome``: ``used``, ``bad_topic`` or ``bad_payload``.

    A used message has the key and payload of a raw reading, any other keeps the
    payload it came with.  The origin is the topic up to its first slash.
    """
    c = classify_messages(df, feeds)
    reading = _with_fields(F.col("_doc"), {"time": F.col("secs"), "sensorId": F.col("sensor")})
    outcome = F.when(F.col("usable"), USED).when(F.col("feed").isNull() | F.col("sensor").isNull(), "bad_topic").otherwise("bad_payload")
    return c.select(
        "key", "feed", F.when(F.col("usable"), reading).otherwise(F.col("payload")).alias("payload"), "received_at",
        F.substring_index("topic", "/", 1).alias("origin"), outcome.alias("outcome"),
    )


def replicate_messages(df: DataFrame, n: int = 1) -> DataFrame:
    """``n`` copies of every reading; copy ``i`` has its time moved ``i(i-1)/2`` seconds later."""
    if n < 0:
        raise ValueError("n must be at least 0")
    if n == 0:
        return df.select("key", "feed", "payload", "received_at", F.lit(0).alias("copy")).limit(0)
    staged = J.with_parsed(df, "payload").select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("copy"))
    shift = (F.col("copy") * (F.col("copy") - 1) / 2).cast("bigint")
    secs = F.try_variant_get(J.field(F.col("_doc"), "time"), "$", "bigint") + shift
    return staged.select(
        "key", "feed", _with_fields(F.col("_doc"), {"time": secs}).alias("payload"), "received_at",
        F.col("copy").cast("int").alias("copy"),
    )
