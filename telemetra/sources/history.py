"""Weather-history CSV files landed as text lines (``file_name, line_no, line``).

Line 1 of each file is the header: year, month, day, clock (H:mm), zone,
air temperature, humidity, pressure, wind direction, wind speed, gust.
Files are parsed line by line in parallel; no file is read whole by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.json import once

# Value fields after the zone column, in file order, under our names.
HISTORY_VALUES = ["temperature", "humidity", "pressure", "direction", "speed", "gust"]
HISTORY_FIELDS = 11


def _missing(text: Column) -> Column:
    return (text == "") | (text == "-")


def assemble_timestamp(lines: DataFrame) -> DataFrame:
    """One row per (file_name, ts) of parsed data lines; a repeated time keeps the greatest line_no.

    The time is built from year, month, day and clock and read as UTC; the
    zone column is not used.  Lines that do not parse are left out.  A line is
    split once, and each of its fields read once.
    """
    fields = once(lines.filter(F.col("line_no") > 1), _f=F.split(F.col("line"), ",", -1)).filter(F.size("_f") == HISTORY_FIELDS)
    text = [F.trim(F.col("_f")[i]) for i in range(HISTORY_FIELDS)]
    stamp = F.concat_ws(" ", F.concat_ws("-", *text[:3]), text[3])
    # An empty value or '-' is null; anything else must be a number.
    values = dict(zip(HISTORY_VALUES, text[5:]))
    parsed = once(fields, ts=F.try_to_timestamp(stamp, F.lit("y-M-d H:mm")), **{c: F.when(~_missing(t), t.try_cast("double")) for c, t in values.items()})
    kept = parsed.filter(F.col("ts").isNotNull())
    for c, t in values.items():
        kept = kept.filter(F.col(c).isNotNull() | _missing(t))
    latest = kept.groupBy("file_name", "ts").agg(
        F.max_by(F.struct(*HISTORY_VALUES), F.col("line_no")).alias("r")
    )
    return latest.select("file_name", "ts", *[F.col(f"r.{c}").alias(c) for c in HISTORY_VALUES])
