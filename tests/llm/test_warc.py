import hashlib
import re
from collections import defaultdict

import pytest
from telemetra.llm import warc
from telemetra.llm.workspace import new_folder

LONG = "<p>payload</p>" * 100
ROWS = [
    (1, "http://a/1", LONG), (2, "http://a/2", LONG), (3, None, LONG), (4, "http://a/4", "short"), (5, "http://a/5", "short"),
    (6, "http://a/6", None), (7, "http://a/7\r\nX-Odd: 1", LONG + "\r\n\r\nü"), (8, "http://a/8", LONG * 2), (8, "http://a/8", LONG * 2), (None, "http://a/9", "x"),
]


@pytest.fixture(scope="module")
def archive(spark):
    folder = new_folder(spark, "test")
    warc.write_archive(spark.createDataFrame(ROWS, "id long, uri string, payload string"), folder, date="2026-01-01T00:00:00Z")
    return folder


def test_records_keep_payloads_and_refer_to_the_response(spark, archive):
    rows = warc.read_archive(spark, archive).collect()
    assert len(rows) == len(ROWS)
    by_id = defaultdict(list)
    for r in rows:
        by_id[r.id].append(r)
    for i, _, payload in ROWS:
        data = (payload or "").encode()
        for r in by_id[None if i is None else str(i)]:
            assert (bytes(r.payload), r.payload_bytes, r.payload_digest) == (data, len(data), hashlib.sha1(data).hexdigest())
    assert [(by_id[i][0].record_type, by_id[i][0].refers_to) for i in "12345"] == [
        ("revisit", "3"), ("revisit", "3"), ("response", None), ("response", None), ("response", None)
    ]
    assert sorted(r.record_type for r in by_id["8"]) == ["response", "revisit"]


def test_payloads_are_stored_once(spark, archive):
    stored = spark.read.parquet(f"{archive}/payloads")
    assert stored.count() == len({p or "" for _, _, p in ROWS})


def test_records_are_well_formed(spark, archive):
    for r in warc.read_archive(spark, archive).collect():
        header, body = bytes(r.record).split(b"\r\n\r\n", 1)
        lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        assert lines[0] == "WARC/1.1" and int(fields["Content-Length"]) == len(body)
        assert re.fullmatch(r"<urn:record:\d*:[0-9a-f-]{36}>", fields["WARC-Record-ID"]) and "X-Odd" not in fields


def test_exported_files_hold_the_records(spark, archive):
    target = new_folder(spark, "export")
    warc.export_files(spark, archive, target)
    data = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(target).collect())
    import gzip

    text = gzip.decompress(data)
    for r in warc.read_archive(spark, archive).collect():
        assert bytes(r.record) + b"\r\n\r\n" in text


def test_a_damaged_payload_is_an_error(spark):
    folder = new_folder(spark, "damaged")
    warc.write_archive(spark.createDataFrame([(1, "u", "text")], "id long, uri string, payload string"), folder)
    spark.read.parquet(f"{folder}/payloads").selectExpr("key", "cast('other' as binary) payload").write.parquet(f"{folder}-2/payloads")
    spark.read.parquet(f"{folder}/records").write.parquet(f"{folder}-2/records")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, f"{folder}-2").collect()


def test_an_empty_table_gives_an_empty_archive(spark):
    folder = new_folder(spark, "empty")
    warc.write_archive(spark.createDataFrame([], "id long, uri string, payload string"), folder)
    assert warc.read_archive(spark, folder).count() == 0
