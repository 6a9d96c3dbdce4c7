"""Change-data capture of the station and sensor tables.

A change row carries ``seq`` (arrival order), ``source_table``, ``op``
(``r`` snapshot, ``c``, ``u``, ``d`` or null for a tombstone), ``ts_ms``, a JSON
``key`` and ``before``/``after`` images.  The operators here unwrap the
envelopes, reduce the log to current tables and turn it into validity
intervals for as-of joins.  The change log is small next to the readings,
but nothing here assumes it fits on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATION_TABLES = {"weather": "weather_stations", "tms": "tms_stations"}
SENSOR_TABLES = {"weather": "weather_sensors", "tms": "tms_sensors"}

# Row image of a station or sensor change.
IMAGE_TYPE = "struct<roadstationid:int,sensorid:int,name:string,latitude:double,longitude:double,unit:string,accuracy:smallint>"

# Raw reading topics and the feed whose dimension tables describe them.
TOPIC_FEEDS = {"road.weather.raw": "weather", "road.traffic.raw": "tms"}


def _is_station_table(source_table: Column) -> Column:
    return source_table.endswith("_stations")


def _id_field(img: Column, source_table: Column) -> Column:
    return F.when(_is_station_table(source_table), img.getField("roadstationid")).otherwise(img.getField("sensorid"))


def key_id_column(df: DataFrame) -> Column:
    """Id of a change as decimal text: from after, else before, else the JSON key."""
    st = F.col("source_table")
    from_key = F.when(
        _is_station_table(st), F.get_json_object("key", "$.roadstationid")
    ).otherwise(F.get_json_object("key", "$.sensorid"))
    from_key = F.trim(from_key).try_cast("bigint").cast("string")
    return F.coalesce(
        _id_field(F.col("after"), st).cast("string"),
        _id_field(F.col("before"), st).cast("string"),
        from_key,
    )


def key_from_value(changes: DataFrame) -> DataFrame:
    """Promotes the id field of every change to a plain text key, so deletes keep their key."""
    return changes.select("seq", "source_table", key_id_column(changes).alias("key_id"))


def unwrap_changes(changes: DataFrame) -> DataFrame:
    """Replaces each envelope by its after image; deletes and tombstones become ``deleted`` rows."""
    op = F.col("op")
    deleted = op.isNull() | (op == "d")
    return changes.select(
        "seq",
        "source_table",
        "ts_ms",
        key_id_column(changes).alias("key_id"),
        deleted.alias("deleted"),
        F.when(~deleted, F.col("after")).alias("record"),
    )


def changelog_to_table(unwrapped: DataFrame, keys=("source_table", "key_id"), order: str = "seq") -> DataFrame:
    """Latest value per key; a key whose latest change is a delete is absent.

    ``max_by`` is combined map-side, so the log is reduced before it shuffles;
    deletes are dropped only after the latest change is known.
    """
    keys = list(keys)
    latest = (
        unwrapped.filter(F.col("key_id").isNotNull())
        .groupBy(*keys)
        .agg(F.max_by(F.struct(order, "deleted", "record"), F.col(order)).alias("_last"))
    )
    return latest.filter(~F.col("_last.deleted")).select(*keys, F.col(f"_last.{order}").alias(order), "_last.record")


def dimension_snapshot(changes: DataFrame) -> DataFrame:
    """The current four station and sensor tables as one table with ``source_table``."""
    table = changelog_to_table(unwrap_changes(changes))
    st = F.col("source_table")
    rec = F.col("record")
    station = _is_station_table(st)
    return table.select(
        "source_table",
        F.col("key_id").try_cast("int").alias("id"),
        rec.getField("name").alias("name"),
        F.when(station, rec.getField("latitude")).alias("latitude"),
        F.when(station, rec.getField("longitude")).alias("longitude"),
        F.when(~station, rec.getField("unit")).alias("unit"),
        F.when(~station, rec.getField("accuracy")).alias("accuracy"),
    )


def envelope_to_changelog(changes: DataFrame, tables=("weather_sensors", "tms_sensors")) -> DataFrame:
    """Sensor envelopes as a table change stream of id, name and unit.

    ``r``/``c`` give ``+I`` of after; ``u`` gives ``-U`` of before then ``+U`` of
    after; ``d`` gives ``-D`` of before; tombstones give nothing.
    """
    op = F.col("op")

    def img(c: Column) -> Column:
        return F.struct(
            c.getField("sensorid").alias("sensor_id"), c.getField("name").alias("name"), c.getField("unit").alias("unit")
        )

    entries = (
        F.when(op.isin("r", "c"), F.array(F.struct(F.lit(0).alias("pos"), F.lit("+I").alias("kind"), img(F.col("after")).alias("img"))))
        .when(
            op == "u",
            F.array(
                F.struct(F.lit(0).alias("pos"), F.lit("-U").alias("kind"), img(F.col("before")).alias("img")),
                F.struct(F.lit(1).alias("pos"), F.lit("+U").alias("kind"), img(F.col("after")).alias("img")),
            ),
        )
        .when(op == "d", F.array(F.struct(F.lit(0).alias("pos"), F.lit("-D").alias("kind"), img(F.col("before")).alias("img"))))
    )
    return (
        changes.filter(F.col("source_table").isin(list(tables)))
        .select("seq", F.explode(entries).alias("e"))
        .select(
            "seq",
            F.col("e.pos").cast("int").alias("pos"),
            F.col("e.kind").alias("kind"),
            F.col("e.img.sensor_id").alias("sensor_id"),
            F.col("e.img.name").alias("name"),
            F.col("e.img.unit").alias("unit"),
        )
    )


def version_intervals(changes: DataFrame, tables: dict[str, str]) -> DataFrame:
    """Validity intervals ``[valid_from_ms, valid_to_ms)`` of every version of every id.

    Versions of an id are ordered by (ts_ms, seq); each is valid until the
    next one starts, so among changes at or before a time the one with the
    greatest (ts_ms, seq) is found by a single range test.  A version at the
    same millisecond as a later one gets an empty interval.  The window is
    partitioned by id over the change log only, never over the readings.
    """
    feed_of = F.create_map(*[x for feed, t in tables.items() for x in (F.lit(t), F.lit(feed))])
    u = unwrap_changes(changes.filter(F.col("source_table").isin(list(tables.values()))))
    w = Window.partitionBy("source_table", "key_id").orderBy("ts_ms", "seq")
    return u.filter(F.col("key_id").isNotNull()).select(
        feed_of[F.col("source_table")].alias("feed"),
        F.col("key_id").try_cast("int").alias("id"),
        F.col("ts_ms").alias("valid_from_ms"),
        F.lead("ts_ms").over(w).alias("valid_to_ms"),
        "deleted",
        "record",
    )


def dimension_history(changes: DataFrame) -> DataFrame:
    """Every period in which a station or sensor kept its values: valid_from (included) to valid_to (excluded, null while it lasts).

    Of changes in the same millisecond only the last counts.  Repeated snapshots
    of an unchanged row, and updates that change nothing, start no new period; a
    delete ends one.  Windows run over the changes of one id.
    """
    rec, station = F.col("record"), _is_station_table(F.col("source_table"))
    values = F.struct(
        rec["name"].alias("name"), F.when(station, rec["latitude"]).alias("latitude"), F.when(station, rec["longitude"]).alias("longitude"),
        F.when(~station, rec["unit"]).alias("unit"), F.when(~station, rec["accuracy"]).alias("accuracy"),
    )
    rows = unwrap_changes(changes).filter(F.col("key_id").isNotNull())
    of_id = Window.partitionBy("source_table", "key_id")
    state = F.struct("deleted", values.alias("values"))
    last = F.coalesce(F.lead("ts_ms").over(of_id.orderBy("ts_ms", "seq")) != F.col("ts_ms"), F.lit(True))
    rows = rows.select("source_table", "key_id", "ts_ms", "seq", "deleted", state.alias("state"), last.alias("_last")).filter("_last")
    new = ~F.lag("state").over(of_id.orderBy("ts_ms")).eqNullSafe(F.col("state"))
    rows = rows.withColumn("_new", new).filter("_new").withColumn("valid_to", F.timestamp_millis(F.lead("ts_ms").over(of_id.orderBy("ts_ms"))))
    return rows.filter(~F.col("deleted")).select(
        "source_table", F.col("key_id").try_cast("int").alias("id"), F.timestamp_millis("ts_ms").alias("valid_from"), "valid_to", "state.values.*"
    )


def snapshot_changes(tables: DataFrame, started_ms: int, first_seq: int) -> DataFrame:
    """Every row of the captured tables as an ``r`` (snapshot) change event, as emitted when capture starts.

    ``tables`` has ``source_table`` plus the image columns; each row becomes
    an envelope with no before image.  Sequence numbers follow ``first_seq``;
    they are unique and increasing but not consecutive across partitions.
    """
    image = F.struct(
        F.when(_is_station_table(F.col("source_table")), F.col("id")).alias("roadstationid"),
        F.when(~_is_station_table(F.col("source_table")), F.col("id")).alias("sensorid"),
        "name", "latitude", "longitude", "unit", "accuracy",
    )
    key_field = F.when(_is_station_table(F.col("source_table")), F.lit("roadstationid")).otherwise(F.lit("sensorid"))
    return tables.select(
        (F.lit(first_seq) + F.monotonically_increasing_id()).alias("seq"),
        "source_table",
        F.lit("r").alias("op"),
        F.lit(started_ms).cast("long").alias("ts_ms"),
        F.to_json(F.create_map(key_field, F.col("id"))).alias("key"),
        F.lit(None).cast(IMAGE_TYPE).alias("before"),
        image.alias("after"),
    )
