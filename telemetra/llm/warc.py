"""Content-addressed web archive.

An archive folder holds two tables.  ``payloads`` stores the bytes of every
distinct payload once, under their SHA-256.  ``records`` keeps the exact WARC/1.1
header of every record and the digest of its payload.  Reading joins the two,
checks every payload against its digest and gives the original records back.

Records with the same payload form a group: the one with the largest id is the
response, the others are written as revisits that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.workspace import stored

#: A revisit record only pays for payloads of at least this many bytes.
REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _one_line(value: Column) -> Column:
    return F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")


def write_archive(records: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES, date: str | None = None) -> None:
    """Writes ``records`` (id, uri, payload) to a new archive in ``folder``.

    A null payload is an empty one; a null id or uri leaves its part of the
    header out.  Every row gets its own record, repeated rows too: among equal
    ids one is the response.  ``date`` is the capture time in ISO 8601, by
    default the time of the call.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    records = records.select("id", "uri", payload.alias("payload")).withColumn("key", F.sha2("payload", 256))
    records.select("key", "payload").dropDuplicates(["key"]).write.option("compression", "zstd").parquet(f"{folder}/payloads")

    facts = stored(
        records.select("id", "uri", "key", F.length("payload").alias("bytes"), F.sha1("payload").alias("sha1"), F.expr("uuid()").alias("uuid")),
        "captures",
    )
    name = F.concat(F.lit("<urn:record:"), F.coalesce(_one_line(F.col("id")), F.lit("")), F.lit(":"), "uuid", F.lit(">"))
    facts = facts.withColumn("name", name)
    response = (
        facts.filter(F.col("bytes") >= revisit_bytes).groupBy("key")
        .agg(F.max(F.struct("id", "name")).getField("name").alias("response"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    again = F.col("response").isNotNull() & (F.col("response") != F.col("name"))
    when = F.lit(date) if date else F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), "name"),
        F.concat(F.lit("WARC-Date: "), when),
        F.concat(F.lit("WARC-Target-URI: "), _one_line(F.col("uri"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), "response")),
        F.when(again, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(again, 0).otherwise(F.col("bytes")).cast("string")),
        F.lit("\r\n"),
    )
    facts.join(response, "key", "left").select(F.encode(header, "UTF-8").alias("header"), "key").write.parquet(f"{folder}/records")


def _field(header: Column, name: str) -> Column:
    value = F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def _id(name: Column) -> Column:
    value = F.regexp_extract(name, r"^<urn:record:(.*):[0-9a-f-]{36}>$", 1)
    return F.when(value != "", value)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archive, joined to its payload.

    id and refers_to are text; payload, payload_bytes and payload_digest
    (SHA-1) are those of the full payload, for revisits too; ``record`` is the
    record as it stands in a WARC file, without the blank lines that end it.
    Reading fails if a payload is missing or doesn't match its digest.
    """
    sound = F.when(F.sha2("payload", 256) == F.col("key"), F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "key")).cast("binary"))
    payloads = spark.read.parquet(f"{folder}/payloads").select("key", sound.alias("payload")).select(
        "key", "payload", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )
    header = F.decode("header", "UTF-8")
    records = spark.read.parquet(f"{folder}/records").select(
        "key", "header", _id(_field(header, "WARC-Record-ID")).alias("id"), _field(header, "WARC-Target-URI").alias("uri"),
        _field(header, "WARC-Type").alias("record_type"), _id(_field(header, "WARC-Refers-To")).alias("refers_to"),
    )
    missing = F.raise_error(F.concat(F.lit("no payload "), "key"))
    return records.join(payloads, "key", "left").select(
        "id", "uri", "record_type", "refers_to",
        F.coalesce("payload_bytes", missing.cast("long")).alias("payload_bytes"),
        F.coalesce("payload_digest", missing.cast("string")).alias("payload_digest"),
        "header", "payload",
        F.concat("header", F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))).alias("record"),
    )


def export_files(spark: SparkSession, folder: str, target: str) -> None:
    """Writes the archive's records as gzipped WARC files to the new folder ``target``."""
    records = read_archive(spark, folder).select(F.col("record").cast("string"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(target)
