"""Windows cut from stretches of a series, their errors, and training on them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetra.operators import  timeseries
from telemetra.sources import history


def wave(spark, n):
    """A made-up series of ``n`` steps and two features."""
    at = F.timestamp_seconds(F.col("id") * 600).alias("ts")
    return spark.range(n).select(F.lit("f").alias("file_name"), F.lit("train").alias("split"), at, F.sin(F.col("id") / 5).alias("a"), F.cos(F.col("id") / 5).alias("b"))


def test_a_line_is_split_once(spark):
    made_up = ["year,month,day,clock,...", "2020,1,2,3:04,UTC, 1.5 ,-,,90,2,3", "2020,1,2,3:14,UTC,x,1,1,1,1,1", "2020,1,2", "2020,13,2,3:04,UTC,1,1,1,1,1,1"]
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(made_up, 1)], "file_name string, line_no int, line string")
    rows = history.assemble_timestamp(lines)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    (row,) = rows.collect()
    assert row[2:] == (1.5, None, None, 90.0, 2.0, 3.0)


def test_resampling_reads_its_input_once(spark):
    steps = spark.range(40).filter("id % 20 in (0, 1, 5)").select(F.lit(1).alias("k"), F.timestamp_seconds(F.col("id") * 300).alias("ts"), F.col("id").cast("double").alias("x"))
    grid = timeseries.resample_mean(steps, ["k"], ["x"])
    assert grid._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    wanted = [0.5, None, 5.0, *[None] * 7, 20.5, None, 25.0]
    assert [(r.ts.timestamp(), r.x) for r in grid.orderBy("ts").collect()] == [(600.0 * i, x) for i, x in enumerate(wanted)]
