"""Jobs that account for, expire and combine what the raw log has become.

They start from one stored table of all records with their outcome, so the raw
log is parsed and joined to its dimensions once, however often it is read after.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import accounting, dimensions, ingest, lateness, logs, retention, traffic
from telemetra.operators import aggregate as A
from telemetra.operators import changes as C
from telemetra.operators import sessions as SS
from telemetra.operators.enrich import ENRICHED_COLUMNS
from telemetra.plans.readings import change_log, dimension_snapshot, raw_log
from telemetra.session import scratch_path
from telemetra.sources.catalogues import catalogue_state
from telemetra.sources.tables import spread, table

#: How long topics keep their rows.
SHORT, LONG = dt.timedelta(days=3), dt.timedelta(days=21)


def store_outcomes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes every distinct raw record with its outcome, one partition per outcome, and reads the table back.

    Enriched readings, invalid records and unmatched readings each have
    partitions of their own, so a reader of one opens no file of the others.
    """
    out = out or scratch_path(spark, "outcomes")
    traced = accounting.trace_readings(raw_log(spark, base), change_log(spark, base))
    traced.write.mode("append").partitionBy("outcome").parquet(out)
    return spark.read.schema(traced.schema).parquet(out)


def stored_readings(spark: SparkSession, base: str) -> DataFrame:
    """The enriched readings of store_outcomes(), with their time of arrival."""
    return store_outcomes(spark, base).filter(F.col("outcome") == accounting.ENRICHED).select(*ENRICHED_COLUMNS, "arrived")


def account_for_readings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """What became of all raw records, per topic, day of arrival and outcome; the records themselves are stored at ``out``."""
    return accounting.count_outcomes(store_outcomes(spark, base, out))


def audit_late_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings that each hourly mean temperature loses to a grace period of ten minutes, and the mean with and without them."""
    return lateness.audit_late_readings(stored_readings(spark, base))


def traffic_with_weather(spark: SparkSession, base: str) -> DataFrame:
    """Hourly traffic speeds and volumes beside the weather at the nearest weather station."""
    return traffic.traffic_with_weather(stored_readings(spark, base), dimension_snapshot(spark, base))


def compare_neighbour_stations(spark: SparkSession, base: str) -> DataFrame:
    """Each weather station's thermometer beside those of its five nearest stations."""
    stations = dimension_snapshot(spark, base).filter(F.col("source_table") == "weather_stations")
    return traffic.compare_neighbours(stored_readings(spark, base), stations)


def store_topics(spark: SparkSession, base: str) -> retention.TopicStore:
    """Stores the raw topics, enriched readings, hourly means and multivariate sessions by day, each with its retention."""
    raw, rows, store = raw_log(spark, base), stored_readings(spark, base), retention.TopicStore(spark)
    for (topic,) in raw.select("topic").distinct().orderBy("topic").collect():  # a feed has one topic
        store.add(topic, raw.filter(F.col("topic") == topic), "timestamp", SHORT)
    store.add("enriched", rows, "ts", LONG)
    store.add("hourly", A.hourly_average(rows), "window_end", LONG)
    store.add("multivariate", SS.session_multivariate(rows), "ts", SHORT)
    return store


def expire_stored_topics(spark: SparkSession, base: str, now: dt.datetime = dt.datetime(2026, 3, 16, 12)) -> DataFrame:
    """Expires all stored topics at ``now`` (UTC) and reports what each of their days lost."""
    return store_topics(spark, base).expire(now)


def write_dimension_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stores the current stations and sensors as four tables with checked keys, and reports what was written."""
    return dimensions.write_dimension_tables(spark, change_log(spark, base), out or scratch_path(spark, "dimensions"))


def sync_catalogue_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stores the change log's stations and sensors as four tables, brings them up to the latest catalogues, and reports each change."""
    out = out or scratch_path(spark, "dimensions")
    dimensions.write_dimension_tables(spark, change_log(spark, base), out)
    return dimensions.sync_tables(spark, catalogue_state(table(spark, base, "catalogue_pages")), out)


def dimension_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stores every version of each station and sensor with its period, and reads the table back."""
    out, rows = out or scratch_path(spark, "dimension-history"), C.dimension_history(change_log(spark, base))
    rows.write.mode("overwrite").parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def report_skipped_input(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Takes in device messages and container logs; reports how many rows of each feed and file were used or skipped, and why.

    Both inputs are parsed once, into tables partitioned by outcome below
    ``out``: ``raw_log`` holds the used messages as raw readings and ``lines`` the
    parsed log lines, from which ``messages`` is rejoined.  The report counts the
    stored rows.
    """
    out = out or scratch_path(spark, "intake")
    report = None
    for name, rows in (
        ("raw_log", ingest.describe_messages(spread(table(spark, base, "device_messages"))).withColumn("source", F.lit("device_messages"))),
        ("lines", logs.parse_runtime_lines(spread(table(spark, base, "container_logs"))).withColumn("source", F.lit("container_logs")).withColumn("origin", F.col("file_name"))),
    ):
        rows.write.mode("append").partitionBy("outcome").parquet(f"{out}/{name}")
        stored = spark.read.schema(rows.schema).parquet(f"{out}/{name}")
        if name == "lines":
            logs.rejoin_messages(stored.drop("source", "origin")).write.mode("append").parquet(f"{out}/messages")
        part = stored.groupBy("source", "origin", "outcome").agg(F.count("*").alias("row_count"))
        report = part if report is None else report.unionByName(part)
    return report
