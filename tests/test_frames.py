"""Registry-framed values with Avro bodies."""

import json
import struct

from pyspark.sql import functions as F

from telemetra.operators.framing import decode_framed
from telemetra.plans import ingest
from telemetra.sources.tables import table


def test_avro_bodies_decode_and_damaged_frames_become_dead_letters(spark):
    fields = [("id", "int"), ("name", ["null", "string"]), ("value", ["string", "double", "boolean", "int"])]
    schema = json.dumps({"type": "record", "name": "R", "fields": [{"name": n, "type": t} for n, t in fields]})
    head, named = b"\0\0\0\0\x07", b"\x03\x02\x04ab"  # id -2, name "ab"
    # All values are made up for the test, the damaged ones too.
    values = [
        head + named + b"\x02" + struct.pack("<d", 1.5), head + b"\x80\x01\x00\x00\x02x", head + named + b"\x04\x01", head + named + b"\x06\x05",
        head + named + b"\x02\0\0", head + b"\x03\x02\x40ab", head, b"\0\0\0\x07", b"\0", b"\x01" + head[1:] + named, b"\0\0\0\0\x08" + named, None,
    ]
    rows = spark.createDataFrame([("t", 0, i, None if v is None else bytearray(v)) for i, v in enumerate(values)], "topic string, partition int, offset long, value binary")
    decoded, dead = decode_framed(rows, {7: schema}, "avro")
    assert {r.offset: (r.id, r.name, *r.value) for r in decoded.collect()} == {
        0: (-2, "ab", None, 1.5, None, None), 1: (64, None, "x", None, None, None), 2: (-2, "ab", None, None, True, None), 3: (-2, "ab", None, None, None, -3),
    }
    assert {r.offset: r.error for r in dead.collect()} == {
        4: "bad_body", 5: "bad_body", 6: "bad_body", 7: "short_header", 8: "short_header", 9: "bad_magic", 10: "unknown_schema", 11: "bad_magic",
    }


def test_every_landed_frame_is_decoded_or_a_dead_letter(spark, sf):
    decoded, dead = ingest.read_frames(spark, sf)
    landed = table(spark, sf, "framed_readings")
    assert decoded.count() + dead.count() == landed.count()
    assert decoded.select("schema_id").distinct().count() == 2
    late = decoded.join(landed.select("topic", "partition", "offset", "key", "timestamp").distinct(), ["topic", "partition", "offset"])
    wrong = (F.col("key") != F.col("roadStationId").cast("string")) | (F.abs(F.unix_millis("timestamp") - F.col("measuredTime")) > 86_400_000)
    assert late.filter(wrong).count() == 0
    assert {r.error for r in dead.select("error").distinct().collect()} >= {"bad_magic", "unknown_schema", "bad_body"}
