"""Odd record values, and records that arrive hours late."""

import datetime as dt

from telemetra.operators import observations

RAW = "key string, value string, topic string, partition int, offset long, timestamp timestamp"
READING = '{"value": 1.5, "time": 1772500000, "sensorId": 3}'


def raw(spark, values, when=dt.datetime(2026, 3, 3)):
    return spark.createDataFrame([("7", v, "road.weather.raw", 0, i, when) for i, v in enumerate(values)], RAW)


def test_only_a_whole_json_object_is_a_reading(spark):
    values = [READING, f"\n\t {READING}\n", f"{READING} x", f"{READING} {READING}", f"{READING},{READING}", f"[{READING}]", READING[:-1], "7", None]
    rows = raw(spark, values)
    assert {r.offset for r in observations.filter_valid_raw(rows).collect()} == {0, 1}
    errors = {r.offset: r.error for r in observations.classify_raw(rows).collect()}
    assert errors == {0: None, 1: None} | dict.fromkeys(range(2, 9), "bad_json")


def test_an_object_may_repeat_a_field(spark):
    rows = raw(spark, [READING[:-1] + ', "value": 2.5}', '{"time": 1, "time": "x", "value": 1, "sensorId": 3}'])
    assert observations.filter_valid_raw(rows).count() == 2
    assert [(r.reading_value, r.error) for r in observations.classify_raw(rows).orderBy("offset").collect()] == [(2.5, None), (1.0, "bad_time")]


def test_texts_are_parsed_by_compiled_code(spark):
    """Spark interprets a step that holds a lambda function, which takes several times as long for each record."""
    values = [READING, READING[:-1] + ', "more": {"a": "}"}}', f"{READING} ", READING + "}", f"{READING}]", "5 }"]  # made up
    found = observations.classify_raw(raw(spark, values))
    assert "lambda" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r.error for r in found.orderBy("offset").collect()] == [None] * 3 + ["bad_json"] * 3


def test_a_field_is_taken_apart_once(spark):
    """Looking up a field's type or text takes longer than all checks on them."""
    plan = observations.classify_raw(raw(spark, [READING]))._jdf.queryExecution().executedPlan().toString()
    for field in ("_t", "_v", "_s"):
        assert plan.count(f"schemaOfVariant({field}#") == 1
        assert plan.count(f"try_variant_get({field}#") == 1


def test_a_key_may_have_white_space_around_its_number(spark):
    keys = ["7", " -7\n", "+7", "7 8", "7.0", "", "99999999999", None]
    rows = raw(spark, [READING] * len(keys)).drop("key").join(spark.createDataFrame([*enumerate(keys)], "offset long, key string"), "offset")
    found = observations.classify_raw(rows.select("key", "value", "topic", "partition", "offset", "timestamp")).orderBy("offset").collect()
    assert [r.station_id for r in found] == [7, -7] + [None] * 6
