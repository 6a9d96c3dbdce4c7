"""Registry-framed record values: a magic byte 0, a 4-byte big-endian schema id, then the body.

Values are split into schema id and body with binary expressions; each
registered schema version decodes its own rows, the versions are unioned by
name (fields a version lacks are null), and values with a bad magic byte, a
short header, an unregistered id or an unreadable body go to a dead-letter
output with the reason.  Avro records of plain fields are decoded everywhere,
nested ones with ``from_avro``, which needs the Spark Avro module; ``from_json``
serves registries that hold JSON schemas.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.avro_records import is_plain, record_reader
from telemetra.session import ship_package


def split_frames(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``magic``, ``schema_id`` and ``body`` (binary) from a framed binary value."""
    v = F.col(value_col)
    return df.withColumns(
        {
            "magic": F.conv(F.hex(F.substring(v, 1, 1)), 16, 10).cast("int"),
            "schema_id": F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("long"),
            "body": F.expr(f"substring({value_col}, 6)"),
        }
    )


def _decode(body, schema: str, kind: str):
    if kind == "avro" and is_plain(schema):
        return record_reader(schema)(body)
    if kind == "avro":
        from pyspark.sql.avro.functions import from_avro

        return from_avro(body, schema)
    return F.from_json(body.cast("string"), schema)


def decode_framed(df: DataFrame, schemas: dict[int, str], kind: str = "json", value_col: str = "value",
                  keep: tuple[str, ...] = ("topic", "partition", "offset")) -> tuple[DataFrame, DataFrame]:
    """(decoded rows across schema versions, dead letters with ``error``)."""
    if kind == "avro":
        ship_package(df.sparkSession)
    error = (
        F.when(F.col("magic").isNull() | (F.col("magic") != 0), "bad_magic").when(F.octet_length(value_col) < 5, "short_header")
        .when(~F.col("schema_id").isin(list(schemas)), "unknown_schema")
    )
    framed = split_frames(df, value_col).withColumn("error", error)
    good = framed.filter(F.col("error").isNull())
    parts = [
        good.filter(F.col("schema_id") == sid).select(*keep, "schema_id", F.col(value_col).alias("_value"), _decode(F.col("body"), schema, kind).alias("r"))
        for sid, schema in schemas.items()
    ]
    decoded = [part.filter(F.col("r").isNotNull()).select(*keep, "schema_id", "r.*") for part in parts]
    unread = [part.filter(F.col("r").isNull()).select(*keep, "schema_id", F.col("_value").alias(value_col), F.lit("bad_body").alias("error")) for part in parts]
    dead = framed.filter(F.col("error").isNotNull()).select(*keep, "schema_id", value_col, "error")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), decoded), reduce(DataFrame.unionByName, unread, dead)
