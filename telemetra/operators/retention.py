"""Stored topics with a retention period: one table per topic, one partition per UTC day.

Expired days are dropped whole, from the catalogue's partition list, without
reading them.  Only the day that the limit divides is rewritten; all other days
keep their files.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import materialize, scratch_path

REPORT = "topic string, day date, rows_before bigint, rows_after bigint, action string"


class TopicStore:
    """Topics stored in a database of their own below the session's shared folder.

    Expiry only ever touches tables that this object has created.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.name = spark, f"topics_{uuid.uuid4().hex[:12]}"
        self.tables: dict[str, tuple[str, str, dt.timedelta]] = {}
        spark.sql(f"CREATE DATABASE {self.name} LOCATION '{scratch_path(spark, self.name)}'")

    def add(self, topic: str, rows: DataFrame, time: str, keep: dt.timedelta) -> None:
        """Stores ``rows`` as ``topic``, by the day of column ``time``; rows older than ``keep`` will expire."""
        table = f"{self.name}.t{len(self.tables)}_{re.sub('[^a-z0-9]', '_', topic.lower())}"
        by_day = rows.withColumn("day", F.to_date(time))
        # Rebalancing gives a day as many files as its size asks for, and no task a file for every day.
        by_day.hint("rebalance", "day").write.partitionBy("day").saveAsTable(table, format="parquet")
        self.tables[topic] = table, time, keep

    def read(self, topic: str) -> DataFrame:
        return self.spark.table(self.tables[topic][0])

    def expire(self, now: dt.datetime) -> DataFrame:
        """Removes rows older than their topic's retention at ``now`` (UTC); reports (topic, day, rows_before, rows_after, action).

        A row exactly at the limit stays, and so do rows without a time.
        """
        report = []
        for topic, (table, time, keep) in self.tables.items():
            limit = now - keep
            rows = self.spark.table(table)
            # One row per stored day.
            for day, before in sorted(rows.groupBy("day").count().collect(), key=lambda r: str(r.day)):
                after = before
                if day is not None and day < limit.date():
                    self.spark.sql(f"ALTER TABLE {table} DROP PARTITION (day = DATE'{day}')")
                    after = 0
                elif day == limit.date():
                    after = self._trim(table, day, F.col(time) >= F.lit(limit.isoformat(sep=" ")).cast("timestamp"), before)
                report.append((topic, day, before, after, "kept" if after == before else "trimmed" if after else "deleted"))
        return self.spark.createDataFrame(report, REPORT)

    def _trim(self, table: str, day: dt.date, stays, before: int) -> int:
        """Rewrites one day without its expired rows, if it has any; returns the rows that stay."""
        rows = self.spark.table(table).filter(F.col("day") == F.lit(day))
        after = rows.filter(stays).count()
        if after == 0:
            self.spark.sql(f"ALTER TABLE {table} DROP PARTITION (day = DATE'{day}')")
        elif after < before:
            kept = materialize(rows.filter(stays).drop("day"))  # a partition can't be read while it is replaced
            self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (day = DATE'{day}') SELECT * FROM {{kept}}", kept=kept)
        return after
