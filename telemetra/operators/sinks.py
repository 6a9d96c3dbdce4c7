"""Table sinks on plain Parquet: long and wide observation tables, keyed upserts,
archives, an evolving warehouse table and CSV reports.

No table format is assumed.  Keyed tables keep each batch in a partition of its
own and find the current rows on reading, so replaying a batch id is a no-op;
month rewrites stage their result in a new folder first, so a job never
overwrites what it is reading.
Monthly tables are cut by month, station and time, so a month is written by many tasks.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemetra.operators.aggregate import arrival_key
from telemetra.session import scratch_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def write_csv_report(df: DataFrame, path: str) -> None:
    """One sorted, headerless CSV part file (the report is small: one row per station and hour)."""
    df.coalesce(1).write.mode("overwrite").option("header", "false").csv(path)


# ---------------------------------------------------------------- long table

OBSERVATION_COLUMNS = [
    "station_id", "sensor_id", "sensor_name", "value_string", "value_double", "value_bool", "value_int", "unit", "ts", "month",
]


def observation_rows(enriched: DataFrame) -> DataFrame:
    """Enriched readings as long-table rows: float value, month partition, log coordinates for insertion order."""
    return enriched.select(
        "station_id", "sensor_id", "sensor_name",
        F.lit(None).cast("string").alias("value_string"),
        F.col("value").cast("float").alias("value_double"),
        F.lit(None).cast("boolean").alias("value_bool"),
        F.lit(None).cast("int").alias("value_int"),
        "unit", "ts", F.date_format("ts", "yyyyMM").alias("month"),
        "topic", "partition", "offset",
    )


def materialize_observations(enriched: DataFrame, path: str) -> None:
    """Appends readings to the long table: monthly partitions, files sorted by station, sensor, time, zstd."""
    rows = observation_rows(enriched).repartitionByRange("month", "station_id", "ts").sortWithinPartitions("station_id", "sensor_id", "ts")
    rows.write.mode("append").option("compression", "zstd").partitionBy("month").parquet(path)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """The long table at ``path``, de-duplicated on read."""
    return latest_observations(spark.read.parquet(path))


def latest_observations(raw: DataFrame) -> DataFrame:
    """The last inserted row per (station, sensor, time)."""
    last = raw.groupBy("station_id", "sensor_id", "ts").agg(
        F.max_by(F.struct(*[c for c in OBSERVATION_COLUMNS if c not in ("station_id", "sensor_id", "ts")]), arrival_key()).alias("r")
    )
    return last.select("station_id", "sensor_id", "r.sensor_name", "r.value_string", "r.value_double", "r.value_bool",
                       "r.value_int", "r.unit", "ts", F.col("r.month").cast("string").alias("month"))


def dedupe_month(spark: SparkSession, path: str, month: str) -> None:
    """Rewrites one month of the long table so only the last inserted row per key remains.

    The month is read (partition-pruned), reduced, staged in a new folder,
    and then swapped in with a dynamic partition overwrite that touches only
    that month.  Running it again leaves the table unchanged.
    """
    part = spark.read.parquet(path).filter(F.col("month") == month)
    keep = [c for c in part.columns if c not in ("station_id", "sensor_id", "ts")]
    reduced = part.groupBy("station_id", "sensor_id", "ts").agg(F.max_by(F.struct(*keep), arrival_key()).alias("r")).select(
        "station_id", "sensor_id", "ts", "r.*"
    )
    stage = scratch_path(spark, "dedupe-month")
    reduced.write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage).select(*part.columns)
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        staged.repartitionByRange("month", "station_id", "ts").sortWithinPartitions("station_id", "sensor_id", "ts").write.mode("overwrite").option(
            "compression", "zstd"
        ).partitionBy("month").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


# ---------------------------------------------------------------- wide table

def materialize_multivariate(sessions: DataFrame, path: str, batch_id: int = 0) -> None:
    """Appends multivariate rows with float map values, monthly partitions sorted by station and time."""
    rows = sessions.select(
        "station_id", "ts", "geohash",
        F.transform_values("measurements", lambda k, v: v.cast("float")).alias("measurements"),
        F.date_format("ts", "yyyyMM").alias("month"),
        F.lit(batch_id).cast("long").alias("_batch"),
    )
    rows.repartitionByRange("month", "station_id", "ts").sortWithinPartitions("station_id", "ts").write.mode("append").option(
        "compression", "zstd"
    ).partitionBy("month").parquet(path)


def read_multivariate(spark: SparkSession, path: str) -> DataFrame:
    """The wide table de-duplicated on read: the last written row per (station, time) survives."""
    raw = spark.read.parquet(path)
    last = raw.groupBy("station_id", "ts").agg(
        F.max_by(F.struct("geohash", "measurements", "month"), F.col("_batch")).alias("r")
    )
    return last.select("station_id", "ts", "r.geohash", "r.measurements", F.col("r.month").cast("string").alias("month"))


# ---------------------------------------------------------------- keyed upserts

def upsert(batch: DataFrame, path: str, order: str, batch_id: int, partition_col: str | None = None) -> None:
    """Adds a batch of keyed rows to the table at ``path``, in a partition of its own.

    Merging a batch id again replaces just that partition, so a replay changes
    nothing, and Spark puts new files in place only when they are complete.
    ``order`` tells which row of a key is the newest within the batch.
    """
    rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumnRenamed(order, "_order")
    inner = [partition_col] if partition_col else []
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *inner).parquet(path)


def read_upserted(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """One current row per key: that of the latest batch that touched it, and there the greatest in order."""
    rows = spark.read.parquet(path)
    rest = F.struct(*[c for c in rows.columns if c not in (*keys, "batch_id", "_order")])
    return rows.groupBy(*keys).agg(F.max_by(rest, F.struct("batch_id", "_order")).alias("row")).select(*keys, "row.*")


# ---------------------------------------------------------------- archive

def assign_offsets(df: DataFrame, topic: str, partitions: int = 20, key: str = "station_id", order=("ts", "station_id")) -> DataFrame:
    """Log coordinates a keyed writer would assign: partition by key hash, offsets in order within a partition."""
    part = F.pmod(F.hash(F.col(key)), F.lit(partitions)).cast("int")
    w = Window.partitionBy("partition").orderBy(*order)
    return df.withColumn("topic", F.lit(topic)).withColumn("partition", part).withColumn(
        "offset", (F.row_number().over(w) - 1).cast("long")
    )


def archive_parquet(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Archives records as Parquet files per topic and partition, each named by the first offset it holds.

    Writes under ``path/topic=<t>/partition=<p>/``, then renames each new
    file to ``<first offset>.parquet`` and writes a manifest (file, topic,
    partition, first_offset) beside the data.  Any write error raises and
    stops the job.  Returns the manifest.
    """
    stage = os.path.join(path, f"_incoming-{uuid.uuid4().hex[:12]}")
    records.repartition("topic", "partition").sortWithinPartitions("offset").write.mode("error").partitionBy(
        "topic", "partition"
    ).parquet(stage)
    firsts = (
        spark.read.parquet(stage)
        .select("topic", "partition", "offset", F.col("_metadata.file_path").alias("file"))
        .groupBy("file", "topic", "partition")
        .agg(F.min("offset").alias("first_offset"))
        .collect()
    )
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    rows = []
    for r in firsts:
        target_dir = os.path.join(path, f"topic={r['topic']}", f"partition={r['partition']}")
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(target_dir))
        target = os.path.join(target_dir, f"{r['first_offset']:020d}.parquet")
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(r["file"]), jvm.org.apache.hadoop.fs.Path(target)):
            raise OSError(f"could not place archive file {target}")
        rows.append((target, r["topic"], int(r["partition"]), int(r["first_offset"])))
    fs.delete(jvm.org.apache.hadoop.fs.Path(stage), True)
    manifest = spark.createDataFrame(rows, "file string, topic string, partition int, first_offset long")
    manifest.coalesce(1).write.mode("append").parquet(os.path.join(path, "_manifest"))
    return manifest


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(os.path.join(path, "topic=*"))


# ---------------------------------------------------------------- evolving warehouse table

def _compatible(old: StructType, new: StructType) -> str | None:
    """None when ``new`` only adds fields or relaxes required ones; else the reason.

    Parquet stores every field as optional, so added fields read as null in
    older rows whatever the incoming nullability.  A changed type or a field
    that disappears is rejected.
    """
    new_fields = {f.name: f for f in new.fields}
    for o in old.fields:
        f = new_fields.get(o.name)
        if f is None:
            return f"field {o.name} is missing"
        if o.dataType.simpleString() != f.dataType.simpleString():
            return f"field {o.name} changes type"
    return None


def append_evolving(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Appends records to a day-partitioned table with log metadata; creates it when absent.

    Before writing, the record schema is checked against the stored one:
    new nullable fields and required-to-nullable changes are accepted; any
    other change raises without writing.  Reads merge the file schemas.
    """
    meta = F.struct(
        F.col("topic").alias("topic"), F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"), F.current_timestamp().alias("insert_time"),
    )
    rows = records.withColumn("kafka_metadata", meta).drop("topic", "partition", "offset").withColumn("day", F.to_date("ts"))
    if path_exists(spark, path):
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
        reason = _compatible(stored, rows.schema)
        if reason is not None:
            raise ValueError(f"incompatible schema change: {reason}")
    rows.write.mode("append").partitionBy("day").parquet(path)
    schema_log = os.path.join(path, "_schemas")
    spark.createDataFrame([(json.dumps(rows.schema.jsonValue()),)], "schema string").coalesce(1).write.mode("append").text(schema_log)
    return read_evolving(spark, path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(path)
