"""Jobs over landed device messages and downloaded catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import framing
from telemetra.operators import ingest as I
from telemetra.sources import catalogues as K
from telemetra.sources.tables import spread, table


def ingest_device_messages(spark: SparkSession, base: str) -> DataFrame:
    return I.ingest_messages(spread(table(spark, base, "device_messages")))


def replicate_messages(spark: SparkSession, base: str, n: int = 1) -> DataFrame:
    return I.replicate_messages(ingest_device_messages(spark, base), n)


def load_station_catalogue(spark: SparkSession, base: str) -> DataFrame:
    return K.load_station_catalogue(table(spark, base, "catalogue_pages"))


def load_sensor_catalogue(spark: SparkSession, base: str) -> DataFrame:
    return K.load_sensor_catalogue(table(spark, base, "catalogue_pages"))


def read_frames(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(decoded readings, dead letters) of the landed framed values, by the landed schemas."""
    schemas = {r.schema_id: r.schema for r in table(spark, base, "value_schemas").select("schema_id", "schema").collect()}
    return framing.decode_framed(table(spark, base, "framed_readings"), schemas, "avro")


def decode_framed(spark: SparkSession, base: str) -> DataFrame:
    return read_frames(spark, base)[0]
