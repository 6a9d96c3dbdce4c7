"""Avro archives of readings in object storage.

The Avro data source ships with Spark as a separate module whose short
name is not always registered; the file format class is addressed directly,
which works whenever the module is on the class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro_archive(df: DataFrame, path: str, time_col: str = "measuredTime") -> None:
    """Appends records as Avro files partitioned by day of their epoch-millisecond time."""
    day = F.to_date(F.timestamp_millis(F.col(time_col)))
    df.withColumn("day", day).write.mode("append").format(AVRO_CLASS).partitionBy("day").save(path)


def read_avro_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of an Avro archive (schema taken from the files)."""
    return spark.read.format(AVRO_CLASS).load(path)
