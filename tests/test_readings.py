"""Reading-log jobs against their reference SQL, plus hand-built edge cases."""

import pytest
from pyspark.sql import functions as F
from telemetra.operators import aggregate as A
from telemetra.operators import observations as O


def _raw(spark, rows):
    return spark.createDataFrame(
        [(k, v, "road.weather.raw", 0, i, None) for i, (k, v) in enumerate(rows)],
        "key string, value string, topic string, partition int, offset bigint, timestamp timestamp",
    )


def test_rejects_carry_the_first_failing_check(spark):
    raw = _raw(
        spark,
        [
            ("", '{"value": 1.0, "time": 1, "sensorId": 1}'),
            ("abc", '{"value": 1.0, "time": 1, "sensorId": 1}'),
            ("12", '{"value": 1.0, "time": 1'),
            ("12", '{"value": 1.0, "sensorId": 1}'),
            ("12", '{"value": 1.0, "time": 1.5, "sensorId": 1}'),
            ("12", '{"time": 1, "sensorId": 1}'),
            ("12", '{"value": "x", "time": 1, "sensorId": 1}'),
            ("12", '{"value": 1.0, "time": 1}'),
            ("12", '{"value": 1.0, "time": 1, "sensorId": "s1"}'),
            ("12", '{"value": 1.0, "time": "1606941720", "sensorId": "132"}'),
        ],
    )
    errors = {r["offset"]: r["error"] for r in O.split_dead_letters(raw).collect()}
    assert errors == {
        0: "bad_key", 1: "bad_key", 2: "bad_json", 3: "no_time", 4: "bad_time",
        5: "no_value", 6: "bad_value", 7: "no_sensor", 8: "bad_sensor",
    }
    good = O.parse_observations(raw).collect()
    assert len(good) == 1 and good[0]["sensor_id"] == 132 and good[0]["ts"].timestamp() == 1606941720


def test_dead_letters_fail_the_job_without_tolerance(spark):
    raw = _raw(spark, [("", '{"value": 1.0, "time": 1, "sensorId": 1}')])
    with pytest.raises(Exception):
        O.split_dead_letters(raw, tolerance="none").collect()


def test_hourly_mean_is_stamped_with_the_window_end(spark):
    # The hourly-mean case: 0.0 at 20:00 and 1.0 at 20:59 average to 0.5 at 21:00.
    rows = [(12016, 1, "ILMA", v, "C", t) for v, t in [(0.0, "2020-12-02 20:00:00"), (1.0, "2020-12-02 20:59:00"), (2.0, "2020-12-02 21:11:00")]]
    df = spark.createDataFrame(rows, "station_id int, sensor_id int, sensor_name string, value double, unit string, ts string").withColumn(
        "ts", F.to_timestamp("ts")
    )
    out = {r["window_end"].strftime("%H:%M"): r["avg_value"] for r in A.hourly_average(df).collect()}
    assert out == {"21:00": 0.5, "22:00": 2.0}
    stats = A.hourly_sensor_stats(df.limit(2)).collect()[0]
    assert (stats["avg_value"], stats["min_value"], stats["max_value"], stats["n"]) == (0.5, 0.0, 1.0, 2)
    assert stats["last_ts"].strftime("%H:%M") == "20:59"


def test_route_topic_replaces_a_whole_match_once(spark):
    df = spark.createDataFrame([("road.weather.raw",)], "topic string")
    assert O.route_topic(df, ".*", "observation").collect()[0]["destination"] == "observation"
    assert O.route_topic(df, "road\\.(.*)\\.raw", "$1-topic").collect()[0]["destination"] == "weather-topic"
