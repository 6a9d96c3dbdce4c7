"""Shards that each carry the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source; the rank
divided by the source's size spreads every source evenly over (0, 1).  Sorting
all rows by that fraction interleaves the sources in proportion, and cutting
the order into equal runs gives shards of equal counts whose mixtures match.

Ranks come from counts per bucket and a running sum over the few buckets, so no
source and no global order passes through one task.  Buckets number about the
square root of the rows: both the buckets and the rows in each stay few.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked(rows: DataFrame, group: str | None, position: F.Column, buckets: int, order: list[str], name: str) -> DataFrame:
    """Adds ``name``: the row's rank from 0 within ``group`` by ``position`` (0 to 1), then ``order``; and ``name``_of: the group's size."""
    rows = rows.withColumn("_bucket", F.least(F.floor(position * buckets), F.lit(buckets - 1)))
    keys = [group] if group else []
    counts = rows.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    counts = counts.withColumn("_before", F.sum("_n").over(whole.orderBy("_bucket")) - F.col("_n")).withColumn(
        f"{name}_of", F.sum("_n").over(whole)
    ).drop("_n")
    if group:
        counts = counts.withColumnRenamed(group, "_group").withColumnRenamed("_bucket", "_other")
        rows = rows.join(counts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_other"))).drop("_group", "_other")
    else:
        rows = rows.join(counts, "_bucket")
    within = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)) - 1
    return rows.withColumn(name, F.col("_before") + within).drop("_bucket", "_before")


def interleave(rows: DataFrame, shards: int, source: str = "source", seed: int = 0) -> DataFrame:
    """Adds ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Shard counts differ by one at most, and each source's share of a shard
    matches its share of all rows.  A null source is a source of its own; equal
    rows are kept and take neighbouring slots; an empty table stays empty.
    Columns of ``rows`` that are already called shard or slot are replaced.
    """
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    slim = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), F.col(source).alias("_source")).withColumn(
        "_hash", F.xxhash64(F.lit(seed), "_row")
    )
    total = rows.count()
    buckets = max(1, math.isqrt(total))
    shuffled = (F.col("_hash") / F.lit(2.0**64)) + 0.5
    ranked = _ranked(slim, "_source", shuffled, buckets, ["_hash", "_row"], "_rank")
    ranked = ranked.withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_rank_of"))
    placed = _ranked(ranked, None, F.col("_fraction"), buckets, ["_fraction", "_hash", "_row"], "_place")
    shard = F.floor(F.col("_place") * shards / F.lit(max(1, total)))
    start = F.ceil(shard * total / F.lit(shards))
    return placed.select("_row.*", shard.cast("int").alias("shard"), (F.col("_place") - start).alias("slot"))
