"""Shared helpers: intermediate tables in the shared folder, and running this package in tasks."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from telemetra.session import checkpoint_root, ship_package

#: Whole documents are wide: Spark's default, 10,000 rows of any size, takes much memory in every worker and in the JVM.
TEXTS_PER_BATCH, BYTES_PER_BATCH = 1000, 2 << 20
#: Bytes of a text that are cut into words at once.
RUN = 1 << 20
SPACE = re.compile(rb"\s")


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` of the landed folder ``base``, by any path that Spark's readers can open."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path below the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to the shared folder and reads it back.

    The plan restarts from files that every executor can read, so a lost
    executor costs only its running tasks, and the planner knows the size.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_package(spark: SparkSession) -> None:
    """Makes this package importable in the Python workers, and sends them texts in batches of up to TEXTS_PER_BATCH rows and about BYTES_PER_BATCH bytes."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH))


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words between ASCII white space, run by run, so that a very long text isn't held as words all at once."""
    at = 0
    while at < len(text):
        border = SPACE.search(text, at + RUN)
        end = border.start() if border else len(text)
        yield text[at:end].split()
        at = end


class Recent(dict):
    """Remembers what ``find`` gives for up to ``most`` keys; of two generations, the one longer unused is forgotten."""

    def __init__(self, find: Callable, most: int):
        super().__init__()
        self.find, self.half, self.older = find, most // 2, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.find(key)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
