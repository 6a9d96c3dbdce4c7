"""Consumer-lag signals and scraper de-duplication over labelled metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SERIES = ["service", "name", "topic", "partition", "consumergroup", "replica"]


def trailing_means(samples: DataFrame, span_s: int = 600, step_s: int = 60) -> DataFrame:
    """Mean per series at every epoch-aligned evaluation time t over samples with ts in (t - span, t].

    Each sample is copied to the ``span_s / step_s`` evaluation times whose
    frame contains it (a bounded fan-out), then averaged per (series, t); no
    window needs a whole series.  Evaluation times run from the first to the
    last sample.
    """
    s = samples.filter(F.col("value").isNotNull())
    bounds = s.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return s.select(*SERIES, F.col("ts").alias("t"), F.col("value").alias("mean")).limit(0)
    step_us = step_s * 1_000_000
    us = F.unix_micros("ts")
    first_t = F.ceil(us / step_us) * step_us
    k = span_s // step_s + 1
    times = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: first_t + i * step_us)
    times = F.filter(times, lambda t: (t - span_s * 1_000_000) < us)
    exploded = s.select(*SERIES, "value", F.explode(times).alias("_t"))
    lo = F.lit(bounds["lo"]).cast("timestamp")
    hi = F.lit(bounds["hi"]).cast("timestamp")
    exploded = exploded.withColumn("t", F.timestamp_micros("_t")).filter((F.col("t") >= lo) & (F.col("t") <= hi))
    return exploded.groupBy(*SERIES, "t").agg(F.avg("value").alias("mean"))


def lag_signal(samples: DataFrame, span_s: int = 600, threshold: float = 1000.0) -> DataFrame:
    """Greatest trailing-mean lag per consumer group and time, and whether it exceeds the threshold."""
    m = trailing_means(samples, span_s)
    return (
        m.groupBy("consumergroup", "t")
        .agg(F.max("mean").alias("lag"))
        .withColumn("above", F.col("lag") > F.lit(threshold))
    )


def lag_by_topic(samples: DataFrame, span_s: int = 600, threshold: float = 1000.0) -> DataFrame:
    """Sum of the trailing-mean lags of every series of a topic, per time."""
    m = trailing_means(samples, span_s)
    return m.groupBy("topic", "t").agg(F.sum("mean").alias("lag")).withColumn("above", F.col("lag") > F.lit(threshold))


def dedupe_replicas(samples: DataFrame, lease_s: int = 30) -> DataFrame:
    """Samples of the replica elected in each epoch-aligned lease period.

    The elected replica owns the period's earliest sample over all series;
    ties go to the smaller replica name.  The election table has one row per
    period and is joined back with a semi join; adaptive execution broadcasts
    it when its measured size is small.
    """
    period = F.floor(F.unix_micros("ts") / (lease_s * 1_000_000)).cast("long")
    tagged = samples.withColumn("_p", period)
    elected = tagged.groupBy("_p").agg(F.min_by("replica", F.struct("ts", "replica")).alias("replica"))
    kept = tagged.join(elected, ["_p", "replica"], "left_semi")
    return kept.select(*samples.columns)
