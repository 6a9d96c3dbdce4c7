"""Jobs that account for, expire and combine readings, against plain loops over rows that the tests make up."""

import datetime as dt
import glob
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from telemetra.operators import accounting, dimensions, lateness, nearest, retention, traffic
from telemetra.operators import changes as C
from telemetra.operators.changes import IMAGE_TYPE
from telemetra.plans import audits, readings
from telemetra.session import scratch_path

START = dt.datetime(2026, 3, 2)
CHANGE = f"seq long, source_table string, op string, ts_ms long, key string, before {IMAGE_TYPE}, after {IMAGE_TYPE}"


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def station(seq, table, i, op="c", ms=0, name="x", place=(60.0, 20.0)):
    row = (i, None, name, *place, None, None) if table.endswith("stations") else (None, i, name, None, None, "u", None)
    key = '{"roadstationid": %d}' if table.endswith("stations") else '{"sensorid": %d}'
    gone = op in (None, "d")
    return (seq, table, op, ms, key % i, row if op == "d" else None, None if gone else row)


def test_late_readings_equal_a_plain_loop(spark):
    rng, rows = random.Random(4), []
    for i in range(600):
        arrived = rng.randrange(0, 600)
        rows.append(("t", i % 2, i, at(arrived), at(arrived - rng.choice([0, 1, 5, 40, 75, 200])), rng.randint(1, 3), 1, rng.choice(["ILMA", "ILMA", "TIE"]), float(i)))
    # The clock reads 10:10 when a reading of the window to 10:00 arrives, and 10:09 for another partition's.
    rows += [("u", 0, 1, at(700), at(610), 9, 1, "TIE", 1.0), ("u", 0, 2, at(701), at(599), 9, 1, "ILMA", 2.0), ("u", 1, 1, at(700), at(609), 8, 1, "TIE", 1.0), ("u", 1, 2, at(701), at(599), 8, 1, "ILMA", 2.0)]
    groups, clock = defaultdict(list), {}
    for topic, partition, offset, arrived, ts, s, sensor, name, value in sorted(rows, key=lambda r: (r[0], r[1], r[3], r[2])):
        end = ts.replace(minute=0) + dt.timedelta(hours=1)
        before = clock.get((topic, partition))
        if name == "ILMA":
            groups[s, sensor, end].append((value, before is not None and before >= end + dt.timedelta(minutes=10)))
        clock[topic, partition] = max(ts, before or ts)
    mean = lambda xs: pytest.approx(sum(xs) / len(xs)) if xs else None
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "topic string, partition int, offset long, arrived timestamp, ts timestamp, station_id int, sensor_id int, sensor_name string, value double")
    got = {(r.station_id, r.sensor_id, r.window_end): tuple(r)[3:] for r in lateness.audit_late_readings(table).collect()}
    assert got == {k: (len(v), sum(late for _, late in v), mean([x for x, _ in v]), mean([x for x, late in v if not late])) for k, v in groups.items()}
    assert got[9, 1, at(600)][1] == 1 and got[8, 1, at(600)][1] == 0
    assert lateness.audit_late_readings(table.limit(0)).count() == 0


def test_late_audit_agrees_with_hourly_means(spark, tiny):
    audit = audits.audit_late_readings(spark, tiny).collect()
    means = {(r.station_id, r.sensor_id, r.window_end): r.avg_value for r in readings.hourly_average(spark, tiny).collect()}
    assert {tuple(r)[:3]: pytest.approx(r.avg_all) for r in audit} == means
    assert all(r.avg_kept == pytest.approx(r.avg_all) for r in audit if not r.late)


def test_nearest_equals_brute_force(spark):
    rng = random.Random(6)
    place = lambda: rng.choice([(rng.uniform(59, 70), rng.uniform(20, 31)), (rng.uniform(-90, 90), rng.uniform(-180, 180)), (65.0, rng.choice([-179.99, 179.99]))])
    points = [(i, *place()) for i in range(80)] + [(90, None, 25.0), (91, 60.0, None), (92, 90.0, 0.0), (93, 0.0, 0.0)]
    others = [(i, *place()) for i in range(60)] + [(i + 100, *p) for i, p in enumerate([(61.0, 25.0)] * 3 + [(None, None)])] + [(300, 1.0, 0.0), (200, -1.0, 0.0)]

    def km(a, b):
        (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    want = {i: min((round(km(p, o), 9), j) for j, *o in others if None not in o) for i, *p in points if None not in p}
    kind = "id int, latitude double, longitude double"
    found = nearest.nearest(spark.createDataFrame(points, kind), spark.createDataFrame(others, kind))
    assert {r.id: (pytest.approx(r.distance_km, abs=1e-6), r.other_id) for r in found.collect()} == want and want[93][1] == 200
    assert nearest.nearest(spark.createDataFrame(points, kind), spark.createDataFrame([], kind)).count() == 0


def test_traffic_keeps_all_its_hours(spark, tiny):
    got = audits.traffic_with_weather(spark, tiny).collect()
    rows = readings.enriched(spark, tiny).collect()
    traffic, weather = defaultdict(list), defaultdict(list)
    for r in rows:
        hour = r.ts.replace(minute=0, second=0, microsecond=0)
        if r.topic == "road.traffic.raw":
            traffic[r.station_id, r.sensor_id, hour].append(r.value)
        elif r.sensor_name == "ILMA":
            weather[r.station_id, hour].append(r.value)
    assert {tuple(r)[:3]: (pytest.approx(r.avg_value), r.n) for r in got} == {k: (sum(v) / len(v), len(v)) for k, v in traffic.items()}
    for r in got:
        there = weather.get((r.weather_station_id, r.window_start))
        assert r.temperature == (pytest.approx(sum(there) / len(there)) if there else None)


def test_every_record_has_one_outcome(spark):
    changes = spark.createDataFrame([
        station(1, "weather_stations", 1), station(2, "weather_stations", 2), station(3, "weather_stations", 2, "d", 2**41), station(4, "weather_stations", 2, None, 2**41),
        station(5, "weather_stations", 3, ms=2**42), station(6, "weather_sensors", 7), station(7, "weather_sensors", 8), station(8, "weather_sensors", 8, "d"),
    ], CHANGE)
    later = dt.datetime(2045, 1, 1)  # after 2**41 ms
    good = '{"value": 1.5, "time": 1772409600, "sensorId": %d}'
    wanted = [
        ("1", good % 7, START, "enriched"), ("2", good % 7, START, "enriched"), ("2", good % 7, later, "deleted_station"), ("3", good % 7, START, "unknown_station"),
        ("1", good % 9, START, "unknown_sensor"), ("1", good % 8, START, "deleted_sensor"), ("3", good % 9, START, "unknown_station"), (None, good % 7, START, "bad_key"),
        ("1", "{torn", START, "bad_json"), ("1", '{"value": 1, "sensorId": 7}', START, "no_time"),
    ]
    rows = [(k, v, "road.weather.raw", 0, i, t) for i, (k, v, t, _) in enumerate(wanted)] + [("1", good % 7, "other", 0, 0, START)]
    raw = spark.createDataFrame(rows + rows[:3] + rows[:1] + rows[8:9], "key string, value string, topic string, partition int, offset long, timestamp timestamp")
    traced = accounting.trace_readings(raw, changes)
    got = {(r.topic, r.offset): r for r in traced.collect()}
    assert len(got) == len(rows) and got["other", 0].outcome == "unknown_station"
    assert [got["road.weather.raw", i].outcome for i in range(len(wanted))] == [w[3] for w in wanted]
    assert [got["road.weather.raw", i].copies for i in range(10)] == [2, 1, 1, 0, 0, 0, 0, 0, 1, 0]
    assert got["road.weather.raw", 8].payload == "{torn" and got["road.weather.raw", 0].payload is None


def test_outcomes_add_up_to_the_log(spark, tiny):
    out = scratch_path(spark, "outcomes")
    report = audits.account_for_readings(spark, tiny, out).collect()
    raw = spark.read.parquet(os.path.join(tiny, "readings_log.parquet"))
    assert sum(r.records + r.copies for r in report) == raw.count()
    count = lambda rows: rows.groupBy("topic", "partition", "offset").count().collect()
    stored = spark.read.parquet(out)
    assert sorted(count(stored.filter("outcome = 'enriched'"))) == sorted(count(readings.enriched(spark, tiny)))
    rejected = stored.filter("payload is not null or key is not null or station_id is null").select("topic", "partition", "offset", "key", F.col("payload").alias("value"), F.col("outcome").alias("error"))
    assert sorted(map(str, rejected.collect())) == sorted(map(str, readings.split_dead_letters(spark, tiny).select(*rejected.columns).collect()))


def test_only_the_divided_day_is_rewritten(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    now = dt.datetime(2026, 3, 8, 12)
    times = [now - dt.timedelta(days=3, hours=h) for h in range(-40, 40, 4)] + [now - dt.timedelta(days=3, microseconds=1)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)] * 2, "id int, at timestamp")
    store = retention.TopicStore(spark)
    store.add("short-lived", rows, "at", dt.timedelta(days=3))
    store.add("long", rows, "at", dt.timedelta(days=30))
    folder = spark.sql(f"DESCRIBE DATABASE {store.name}").filter("info_name = 'Location'").first()[1].removeprefix("file:")
    files = lambda: {f: os.path.getmtime(f) for f in glob.glob(f"{folder}/*/day=*/*.parquet")}
    before, report = files(), {(r.topic, r.day): r for r in store.expire(now).collect()}
    after, limit = files(), now - dt.timedelta(days=3)
    days = {t.date() for t in times}
    assert set(report) == {(topic, d) for topic in ("short-lived", "long") for d in days}
    for (topic, day), r in report.items():
        kept = [t for t in times if t.date() == day and (topic == "long" or t >= limit)]
        whole = sum(t.date() == day for t in times)
        assert (r.rows_before, r.rows_after) == (2 * whole, 2 * len(kept))
        assert r.action == ("kept" if len(kept) == whole else "trimmed" if kept else "deleted")
    touched = {f for f in before.keys() ^ after.keys()} | {f for f in before.keys() & after.keys() if before[f] != after[f]}
    assert touched and all("short_lived" in f and os.path.basename(os.path.dirname(f)) <= f"day={limit.date()}" for f in touched)
    assert sorted(r.id for r in store.read("short-lived").collect()) == sorted([i for i, t in enumerate(times) if t >= limit] * 2)
    assert all(r.action == "kept" for r in store.expire(now).collect()) and files() == after


def test_stored_topics_expire_by_their_own_times(spark, tiny):
    report = audits.expire_stored_topics(spark, tiny).collect()
    assert {r.topic for r in report} == {"road.weather.raw", "road.traffic.raw", "enriched", "hourly", "multivariate"}
    assert sum(r.rows_before for r in report if r.topic.startswith("road.")) == spark.read.parquet(os.path.join(tiny, "readings_log.parquet")).count()
    assert all(r.action == "kept" for r in report if r.topic in ("enriched", "hourly"))
    assert {r.action for r in report if r.topic == "road.weather.raw"} == {"deleted", "trimmed", "kept"}


def test_dimension_tables_hold_the_snapshot(spark, tiny):
    out = scratch_path(spark, "tables")
    first, again = (sorted(audits.write_dimension_tables(spark, tiny, out).collect()) for _ in range(2))
    state = readings.dimension_snapshot(spark, tiny)
    assert first == again and sum(r.row_count for r in first) == state.count() and all(r.row_count == r.key_count for r in first)
    stored = spark.read.parquet(f"{out}/traffic_stations").select("roadstationid", "name", "latitude", "longitude")
    assert sorted(map(str, map(tuple, stored.collect()))) == sorted(str(tuple(r)) for r in state.filter("source_table = 'tms_stations'").select("id", "name", "latitude", "longitude").collect())


def test_a_failed_key_check_changes_nothing(spark):
    out = scratch_path(spark, "table")
    rows = lambda *ids: spark.createDataFrame([(i, "x") for i in ids], "id int, name string")
    assert dimensions.replace_table(rows(1, 2, 3), "id", out) == (3, 3)
    for bad in (rows(4, 4), rows(4, None)):
        with pytest.raises(dimensions.KeyViolation):
            dimensions.replace_table(bad, "id", out)
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == [1, 2, 3]
    assert dimensions.replace_table(rows(), "id", out) == (0, 0)


def test_deleted_ids_are_reported(spark):
    changes = spark.createDataFrame([station(1, "weather_stations", 1), station(2, "weather_stations", 2), station(3, "weather_stations", 2, "d"), station(4, "tms_sensors", 5, "d")], CHANGE)
    report = {r.table_name: tuple(r)[1:] for r in dimensions.write_dimension_tables(spark, changes, scratch_path(spark, "tables")).collect()}
    assert report == {"weather_stations": (1, 1, 1), "traffic_stations": (0, 0, 0), "weather_sensors": (0, 0, 0), "traffic_sensors": (0, 0, 1)}


def test_history_has_one_period_per_state(spark):
    same, table = (61.0, 25.0), "weather_stations"
    changes = [
        station(1, table, 1, "r", 1000), station(2, table, 1, "r", 2000), station(3, table, 1, "u", 3000, place=same), station(4, table, 1, "u", 3000, name=None, place=same),
        station(5, table, 1, "d", 5000), station(6, table, 1, None, 5000), station(7, table, 1, None, 6000), station(8, table, 1, "c", 7000), station(9, table, 2, "d", 10),
        station(10, "tms_sensors", 1, "c", 4000), station(11, "tms_sensors", 1, "u", 3500, name="earlier"),
    ]
    rows = spark.createDataFrame(random.Random(1).sample(changes, len(changes)), CHANGE)
    ms = lambda t: None if t is None else round(t.timestamp() * 1000)
    got = {(r.source_table, r.id, ms(r.valid_from)): (ms(r.valid_to), r.name, r.latitude, r.unit) for r in C.dimension_history(rows).collect()}
    assert got == {
        (table, 1, 1000): (3000, "x", 60.0, None), (table, 1, 3000): (5000, None, 61.0, None), (table, 1, 7000): (None, "x", 60.0, None),
        ("tms_sensors", 1, 3500): (4000, "earlier", None, "u"), ("tms_sensors", 1, 4000): (None, "x", None, "u"),
    }


def test_periods_explain_enriched_readings(spark, tiny):
    history = audits.dimension_history(spark, tiny).filter("source_table = 'weather_stations'")
    rows = readings.enriched(spark, tiny, keep_arrival=True).filter("topic = 'road.weather.raw'")
    held = (rows.station_id == history.id) & (history.valid_from <= rows.arrived) & (history.valid_to.isNull() | (rows.arrived < history.valid_to))
    found = rows.join(history, held).filter(rows.latitude.eqNullSafe(history.latitude) & rows.longitude.eqNullSafe(history.longitude))
    assert found.count() == rows.count() > 0


def test_neighbours_equal_brute_force(spark):
    rng = random.Random(2)
    places = {i: (rng.uniform(60, 68), rng.uniform(21, 30)) for i in range(1, 12)}
    stations = spark.createDataFrame([(i, *p) for i, p in places.items()] + [(20, None, 1.0), (21, 60.0, 21.0)], "id int, latitude double, longitude double")
    rows = [("road.weather.raw", i, rng.choice(["ILMA", "ILMA", "TIE"]), float(rng.randint(-9, 9)), at(rng.randrange(900))) for i in places for _ in range(25)]
    got = traffic.compare_neighbours(spark.createDataFrame(rows, "topic string, station_id int, sensor_name string, value double, ts timestamp"), stations).collect()
    hourly = defaultdict(lambda: defaultdict(list))
    for _, i, name, value, ts in rows:
        if name == "ILMA":
            hourly[i][ts.replace(minute=0)].append(value)
    mean = lambda xs: sum(xs) / len(xs)
    assert len(got) == 5 * len(places) and {r.station_id for r in got} == set(places)
    for r in got:
        pairs = [(mean(v), mean(hourly[r.neighbour_id][h])) for h, v in hourly[r.station_id].items() if h in hourly[r.neighbour_id]]
        assert r.hours == len(pairs)
        if pairs:
            assert (r.mean_here, r.mean_there) == pytest.approx((mean([a for a, _ in pairs]), mean([b for _, b in pairs])))
            assert r.rms_difference == pytest.approx(math.sqrt(mean([(a - b) ** 2 for a, b in pairs])))
    for i in places:
        ranked = sorted((r.rank, r.distance_km) for r in got if r.station_id == i)
        assert [k for k, _ in ranked] == [1, 2, 3, 4, 5] and [d for _, d in ranked] == sorted(d for _, d in ranked)
