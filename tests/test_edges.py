"""Hand-built edge cases for single operators."""

import datetime as dt
import json
import os
import random
import re
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetra.functions.geo import add_geohash
from telemetra.operators import aggregate as A
from telemetra.operators import changes as C
from telemetra.operators import enrich as E
from telemetra.operators import features as X
from telemetra.operators import ingest as I
from telemetra.operators import observations as O
from telemetra.operators import sessions as S
from telemetra.operators import sinks as K
from telemetra.operators import storage as ST
from telemetra.operators import timeseries as T

UTC = dt.timezone.utc
IMAGE = C.IMAGE_TYPE


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def changes_df(spark, rows):
    schema = f"seq bigint, source_table string, op string, ts_ms bigint, key string, before {IMAGE}, after {IMAGE}"
    return spark.createDataFrame(rows, schema)


def station(i, lat, lon, name="s"):
    return (i, None, name, lat, lon, None, None)


def sensor(i, name, unit):
    return (None, i, name, None, None, unit, None)


def test_geohash_of_the_enrichment_example(spark):
    df = spark.createDataFrame([(64.006442, 25.755648), (90.0, 180.0), (-90.0, -180.0), (None, 1.0)], "lat double, lon double")
    got = [r["geohash"] for r in add_geohash(df, "lat", "lon").collect()]
    assert got == ["ue6k4h", "zzzzzz", "000000", None]


def test_enrichment_example_record(spark):
    ch = changes_df(spark, [
        (1, "weather_stations", "r", 0, '{"roadstationid": 12016}', None, station(12016, 64.006442, 25.755648, "somename")),
        (2, "weather_sensors", "r", 0, '{"sensorid": 132}', None, sensor(132, "KUITUVASTE_SUURI_1", "###")),
    ])
    raw = spark.createDataFrame(
        [("12016", '{"value": 0.0, "time": 1606941720, "sensorId": 132}', "road.weather.raw", 0, 0, ts("2020-12-02 20:42:01"))],
        "key string, value string, topic string, partition int, offset bigint, timestamp timestamp",
    )
    r = E.enrich(raw, ch).collect()[0]
    assert (r["station_id"], r["sensor_id"], r["sensor_name"], r["value"], r["unit"], r["geohash"]) == (
        12016, 132, "KUITUVASTE_SUURI_1", 0.0, "###", "ue6k4h")
    assert int(r["ts"].timestamp() * 1000) == 1606941720000


def test_asof_join_follows_inserts_moves_and_deletes(spark):
    ch = changes_df(spark, [
        (1, "weather_stations", "c", 1000, '{"roadstationid": 7}', None, station(7, 60.0, 25.0)),
        (2, "weather_stations", "u", 5000, '{"roadstationid": 7}', station(7, 60.0, 25.0), station(7, 61.0, 26.0)),
        (3, "weather_stations", "d", 9000, '{"roadstationid": 7}', station(7, 61.0, 26.0), None),
        (4, "weather_stations", None, 9000, '{"roadstationid": 7}', None, None),
    ])
    obs = spark.createDataFrame(
        [("road.weather.raw", 0, i, 7, 1, 1.0, ts("2026-03-01 00:00:00"), dt.datetime.fromtimestamp(ms / 1000, UTC))
         for i, ms in enumerate([0, 3000, 5000, 10000])],
        "topic string, partition int, offset bigint, station_id int, sensor_id int, value double, ts timestamp, arrived timestamp",
    )
    got = {r["offset"]: r["latitude"] for r in E.join_dimension_asof(obs, ch).collect()}
    assert got == {1: 60.0, 2: 61.0}


def test_reinserted_key_is_present_and_deleted_key_absent(spark):
    ch = changes_df(spark, [
        (1, "weather_sensors", "c", 1, '{"sensorid": 1}', None, sensor(1, "ILMA", "C")),
        (2, "weather_sensors", "u", 2, '{"sensorid": 1}', sensor(1, "ILMA", "C"), sensor(1, "ILMA", "K")),
        (3, "weather_sensors", "d", 3, '{"sensorid": 1}', sensor(1, "ILMA", "K"), None),
        (4, "weather_sensors", "c", 1, '{"sensorid": 2}', None, sensor(2, "X", "m")),
        (5, "weather_sensors", "d", 2, '{"sensorid": 2}', sensor(2, "X", "m"), None),
        (6, "weather_sensors", None, 2, '{"sensorid": 2}', None, None),
    ])
    assert [r["id"] for r in C.dimension_snapshot(ch).collect()] == []
    again = ch.unionByName(changes_df(spark, [(7, "weather_sensors", "c", 4, '{"sensorid": 1}', None, sensor(1, "ILMA", "C"))]))
    assert [(r["id"], r["unit"]) for r in C.dimension_snapshot(again).collect()] == [(1, "C")]
    kinds = [r["kind"] for r in C.envelope_to_changelog(ch).orderBy("seq", "pos").collect()]
    assert kinds == ["+I", "-U", "+U", "-D", "+I", "-D"]


def test_replicated_copies_are_spread_triangularly(spark):
    msgs = spark.createDataFrame([("1", "weather", '{"time": 100, "value": 1.5}', ts("2026-03-01 00:00:00"))],
                                 "key string, feed string, payload string, received_at timestamp")
    times = sorted(json.loads(r["payload"])["time"] for r in I.replicate_messages(msgs, 5).collect())
    assert times == [100, 100, 101, 103, 106]
    assert I.replicate_messages(msgs, 0).count() == 0


def test_ingest_keeps_only_usable_messages(spark):
    # Made-up device messages covering each way a message can be unusable.
    rows = [
        ("weather-v2/12/1", '{"value": 1.0, "time": 123.9}'),
        ("weather-v2/12/1", '{"value": 1.0, "time": " 77 "}'),
        ("weather-v2/12/x", '{"value": 1.0, "time": 1}'),
        ("other/12/1", '{"value": 1.0, "time": 1}'),
        ("weather-v2/12/1/2", '{"value": 1.0, "time": 1}'),
        ("weather-v2/12/1", '{"value": 1.0, "time": "soon"}'),
        ("weather-v2/12/1", '{"value": 1.0}'),
        ("tms-v2/9/5", '{"value": 1.0, "time": 5'),
    ]
    df = spark.createDataFrame([(t, p, ts("2026-03-01 00:00:00")) for t, p in rows], "topic string, payload string, received_at timestamp")
    out = [(r["key"], r["feed"], json.loads(r["payload"])) for r in I.ingest_messages(df).collect()]
    assert sorted(o[2]["time"] for o in out) == [77, 123]
    assert all(o[2]["sensorId"] == 1 and o[0] == "12" and o[1] == "weather" for o in out)
    assert I.describe_messages(df).filter("outcome != 'used'").count() == 6


def test_sessions_split_on_gaps_over_a_minute_even_across_blocks(spark):
    base = 1_772_409_600  # a whole hour, so the 3590 s reading sits just before a block edge
    secs = [0, 60, 121, 3590, 3640, 3700, 3761]
    rows = [(1, dt.datetime.fromtimestamp(base + s, UTC), "ILMA", float(i), "g", "t", 0, i) for i, s in enumerate(secs)]
    df = spark.createDataFrame(rows, "station_id int, ts timestamp, sensor_name string, value double, geohash string, topic string, partition int, offset bigint")
    got = sorted((int(r["ts"].timestamp()) - base, r["measurements"]["ILMA"]) for r in S.session_multivariate(df).collect())
    assert got == [(0, 1.0), (121, 2.0), (3590, 5.0), (3761, 6.0)]


def test_session_keeps_the_last_arrival_not_the_latest_time(spark):
    base = 1_772_409_600
    rows = [
        (1, dt.datetime.fromtimestamp(base + 30, UTC), "ILMA", 1.0, "g", "t", 0, 1),
        (1, dt.datetime.fromtimestamp(base + 10, UTC), "ILMA", 2.0, "g", "t", 0, 2),
    ]
    df = spark.createDataFrame(rows, "station_id int, ts timestamp, sensor_name string, value double, geohash string, topic string, partition int, offset bigint")
    r = S.session_multivariate(df).collect()[0]
    assert int(r["ts"].timestamp()) == base + 10 and r["measurements"] == {"ILMA": 2.0}


def test_trailing_frames_cross_block_edges(spark):
    base = 1_772_409_600
    secs = [0, 1800, 3599, 3600, 5400, 7300, 86399, 86400, 86401, 90000]
    rows = [("t", 0, i, 1, 1, dt.datetime.fromtimestamp(base + s, UTC), float(i)) for i, s in enumerate(secs)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, station_id int, sensor_id int, ts timestamp, value double")
    one_block = {r["offset"]: (r["n"], r["avg_value"]) for r in A.trailing_stats(df, block="10 day").collect()}
    hourly = {r["offset"]: (r["n"], r["avg_value"]) for r in A.trailing_stats(df, block="1 hour").collect()}
    assert one_block == hourly
    assert one_block[3] == (4, 1.5)


def test_interpolation_fills_inside_and_repeats_at_the_end(spark):
    rows = [(1, ts(f"2026-03-01 00:0{i}:00"), v) for i, v in enumerate([None, 1.0, None, 3.0, None])]
    rows += [(2, ts("2026-03-01 00:00:00"), None), (2, ts("2026-03-01 00:01:00"), None)]
    df = spark.createDataFrame(rows, "station_id int, ts timestamp, x double")
    out = T.interpolate_linear(df, ["station_id"], ["x"]).orderBy("station_id", "ts").collect()
    assert [r["x"] for r in out] == [None, 1.0, 2.0, 3.0, 3.0, None, None]


def test_split_of_ninety_rows(spark):
    df = spark.range(90).select(F.lit("f").alias("file_name"), F.timestamp_seconds(F.col("id") * 600).alias("ts"))
    counts = {r["split"]: r["count"] for r in X.chronological_split(df, ["file_name"]).groupBy("split").count().collect()}
    assert counts == {"train": 62, "val": 19, "test": 9}


def test_wind_vectors_and_constant_scaling(spark):
    df = spark.createDataFrame([(2.0, 4.0, 90.0, 1.0, "train"), (2.0, 4.0, 90.0, 1.0, "train")],
                               "speed double, gust double, direction double, c double, split string")
    r = X.wind_vectors(df, speed="speed", gust="gust", direction="direction").first()
    assert abs(r["wx"]) < 1e-9 and abs(r["wy"] - 2) < 1e-9 and abs(r["max_wy"] - 4) < 1e-9
    scaled = X.standardize(df, X.fit_scaling(df, ["c"])).first()
    assert scaled["c"] is None


def test_readable_sizes(spark):
    df = spark.createDataFrame([(1023,), (1024,), (1572864,), (None,)], "b long")
    assert [r[0] for r in df.select(ST.readable_size(F.col("b"))).collect()] == ["1023.00 B", "1.00 KiB", "1.50 MiB", None]


def test_upsert_replay_is_a_no_op(spark):
    path = os.path.join(spark.sparkContext.getCheckpointDir().replace("file:", ""), f"upsert-{uuid.uuid4().hex}")
    a = spark.createDataFrame([(1, "x", 1), (2, "y", 1)], "k int, v string, o int")
    b = spark.createDataFrame([(1, "z", 5), (1, "w", 7)], "k int, v string, o int")
    K.upsert(a, path, "o", 0)
    K.upsert(b, path, "o", 1)
    K.upsert(a, path, "o", 0)
    assert sorted((r["k"], r["v"]) for r in K.read_upserted(spark, path, ["k"]).collect()) == [(1, "w"), (2, "y")]


def test_upsert_that_dies_leaves_the_table_whole(spark):
    path = os.path.join(spark.sparkContext.getCheckpointDir().replace("file:", ""), f"upsert-{uuid.uuid4().hex}")
    kind = "k int, day string, v string, o int"
    first = spark.createDataFrame([(1, "a", "x", 1), (2, "b", "y", 1), (3, None, "n", 1)], kind)
    second = spark.createDataFrame([(1, "a", "z", 2), (4, None, "m", 2)], kind)

    def table():
        return sorted((r["k"], r["day"], r["v"]) for r in K.read_upserted(spark, path, ["k"]).collect())

    def files():
        return {r[0] for r in spark.read.parquet(path).select(F.input_file_name()).collect()}

    K.upsert(first, path, "o", 0, "day")
    before, untouched = table(), files()
    dies = second.withColumn("v", F.when(F.col("k") == 4, F.raise_error(F.lit("stopped for the test")).cast("string")).otherwise(F.col("v")))
    for batch_id in (0, 1):
        with pytest.raises(Exception, match="stopped for the test"):
            K.upsert(dies, path, "o", batch_id, "day")
        assert table() == before and files() == untouched
    K.upsert(second, path, "o", 1, "day")
    assert table() == [(1, "a", "z"), (2, "b", "y"), (3, None, "n"), (4, None, "m")]
    assert untouched < files()


def test_a_month_is_written_by_several_tasks(spark):
    path = os.path.join(spark.sparkContext.getCheckpointDir().replace("file:", ""), f"obs-{uuid.uuid4().hex}")
    rows = spark.range(4000).select(
        F.lit(1).alias("station_id"), F.lit(1).alias("sensor_id"), F.lit("ILMA").alias("sensor_name"), F.lit(1.0).alias("value"),
        F.lit("C").alias("unit"), F.timestamp_seconds(F.lit(1772323200) + F.col("id")).alias("ts"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
    )
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would share one task
    try:
        K.materialize_observations(rows, path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert len(spark.read.parquet(path).filter("month = '202603'").inputFiles()) > 1


def test_evolving_table_accepts_new_nullable_fields_and_rejects_type_changes(spark):
    path = os.path.join(spark.sparkContext.getCheckpointDir().replace("file:", ""), f"evolve-{uuid.uuid4().hex}")
    base = spark.createDataFrame([(1, ts("2026-03-02 00:00:00"), "t", 0, 1)], "station_id int, ts timestamp, topic string, partition int, offset long")
    K.append_evolving(spark, base, path)
    wider = base.withColumn("note", F.lit("n"))
    out = K.append_evolving(spark, wider, path)
    assert out.count() == 2 and out.filter(F.col("note").isNull()).count() == 1
    with pytest.raises(ValueError):
        K.append_evolving(spark, base.withColumn("station_id", F.col("station_id").cast("string")), path)


def test_month_rewrite_is_idempotent(spark):
    path = os.path.join(spark.sparkContext.getCheckpointDir().replace("file:", ""), f"obs-{uuid.uuid4().hex}")
    rows = [(1, 1, "ILMA", float(v), "C", ts(t), 0.0, 0.0, "g", "t", 0, o)
            for v, t, o in [(1, "2026-03-01 00:00:00", 1), (2, "2026-03-01 00:00:00", 2), (3, "2026-04-01 00:00:00", 3)]]
    df = spark.createDataFrame(rows, "station_id int, sensor_id int, sensor_name string, value double, unit string, ts timestamp, latitude double, longitude double, geohash string, topic string, partition int, offset bigint")
    K.materialize_observations(df, path)
    K.dedupe_month(spark, path, "202603")
    K.dedupe_month(spark, path, "202603")
    got = sorted((str(r["month"]), r["value_double"]) for r in spark.read.parquet(path).collect())
    assert got == [("202603", 2.0), ("202604", 3.0)]
