"""Access to the landed tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from telemetra.session import use_utc


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``; times are handled in UTC."""
    use_utc(spark)
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Spreads a scan over all cores when it has fewer input splits than the cluster has.

    A small table stored as one row group is read by one task; before CPU-heavy
    per-row work (JSON parsing) it is spread round-robin.  A large table already
    has many splits and is returned unchanged, so no raw data is shuffled at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
