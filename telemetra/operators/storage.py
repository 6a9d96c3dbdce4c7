"""Storage reports over part catalogues: sizes, compression ratios and tier distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.session import ship_package

UNITS = ["B", "KiB", "MiB", "GiB", "TiB", "PiB", "EiB"]


def readable_size(b: Column) -> Column:
    """Byte count as text in binary units with two decimals (half to even), e.g. ``1.50 MiB``."""
    bd = b.cast("double")
    expr = None
    for i, unit in enumerate(UNITS):
        scaled = bd / F.lit(float(1024 ** i))
        text = F.format_string("%.2f " + unit, F.bround(scaled, 2))
        cond = bd < F.lit(float(1024 ** (i + 1))) if i < len(UNITS) - 1 else F.lit(True)
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return F.when(b.isNotNull(), expr)


def readable_sizes(parts: DataFrame) -> DataFrame:
    return parts.select(
        "database", "table", "name",
        readable_size(F.col("bytes")).alias("bytes_text"),
        readable_size(F.col("data_compressed_bytes")).alias("compressed_text"),
        readable_size(F.col("data_uncompressed_bytes")).alias("uncompressed_text"),
    )


def partition_sizes(parts: DataFrame, table: str = "observations_ob") -> DataFrame:
    """Total bytes per partition of one table over all its parts, active or not."""
    return (
        parts.filter(F.col("table") == table)
        .groupBy("partition")
        .agg(F.sum("bytes").alias("bytes"))
        .select("partition", "bytes", readable_size(F.col("bytes")).alias("size"))
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, F.bround(num.cast("double") / den.cast("double"), 2))


def table_compression(parts: DataFrame, database: str = "weather", like: str = "observations%") -> DataFrame:
    """Compressed and uncompressed size, ratio, rows and part count per table over active parts, largest first."""
    rows = parts.filter((F.col("active") == 1) & (F.col("database") == database) & F.col("table").like(like))
    agg = rows.groupBy("database", "table").agg(
        F.sum("data_compressed_bytes").alias("compressed_bytes"),
        F.sum("data_uncompressed_bytes").alias("uncompressed_bytes"),
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("part_count"),
    )
    return agg.select(
        "database", "table", "compressed_bytes", "uncompressed_bytes",
        readable_size(F.col("compressed_bytes")).alias("compressed"),
        readable_size(F.col("uncompressed_bytes")).alias("uncompressed"),
        _ratio(F.col("uncompressed_bytes"), F.col("compressed_bytes")).alias("compr_rate"),
        "rows", "part_count",
    ).orderBy(F.col("compressed_bytes").desc())


def column_compression(part_columns: DataFrame, database: str = "weather", like: str = "observations%") -> DataFrame:
    """Per-column sizes, ratio, rows and uncompressed bytes per row over active parts, largest first."""
    rows = part_columns.filter((F.col("active") == 1) & (F.col("database") == database) & F.col("table").like(like))
    agg = rows.groupBy("database", "table", "column").agg(
        F.sum("column_data_compressed_bytes").alias("compressed_bytes"),
        F.sum("column_data_uncompressed_bytes").alias("uncompressed_bytes"),
        F.sum("rows").alias("rows_cnt"),
    )
    return agg.select(
        "database", "table", "column", "compressed_bytes", "uncompressed_bytes",
        readable_size(F.col("compressed_bytes")).alias("compressed"),
        readable_size(F.col("uncompressed_bytes")).alias("uncompressed"),
        _ratio(F.col("uncompressed_bytes"), F.col("compressed_bytes")).alias("compr_ratio"),
        "rows_cnt",
        _ratio(F.col("uncompressed_bytes"), F.col("rows_cnt")).alias("avg_row_size"),
    ).orderBy(F.col("compressed_bytes").desc())


def tier_distribution(parts: DataFrame) -> DataFrame:
    """Total, count, min, exact median and max part size per database, table and disk."""
    size = F.col("data_compressed_bytes")
    agg = parts.groupBy("database", "table", "disk_name").agg(
        F.sum(size).alias("_total"), F.count(F.lit(1)).alias("parts_count"),
        F.min(size).alias("_min"), F.median(size).alias("_median"), F.max(size).alias("_max"),
    )
    return agg.select(
        "database", "table", "disk_name",
        readable_size(F.col("_total")).alias("total_size"), "parts_count",
        readable_size(F.col("_min")).alias("min_part_size"),
        readable_size(F.col("_median")).alias("median_part_size"),
        readable_size(F.col("_max")).alias("max_part_size"),
    ).orderBy("database", "table", "disk_name")


def describe_parquet_files(spark, path: str, database: str = "telemetra") -> tuple[DataFrame, DataFrame]:
    """Part rows and per-column rows for the Parquet files below ``path``.

    Files are listed without reading their content; each file's footer is
    read on an executor, so only sizes, never data, are moved.  Returns
    (parts, part_columns) shaped like the storage catalogue the reports read.
    """
    import pyarrow.parquet as pq

    ship_package(spark)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(path)
        .select("path", "length", "modificationTime")
    )

    def footers(batches):
        import pandas as pd

        for b in batches:
            rows = []
            for p, length, mtime in zip(b["path"], b["length"], b["modificationTime"]):
                local = p[len("file:"):] if p.startswith("file:") else p
                md = pq.ParquetFile(local).metadata
                parts = local.rstrip("/").split("/")
                table = next((x[: -len(".parquet")] for x in reversed(parts) if x.endswith(".parquet")), parts[-1])
                for c in range(md.num_columns):
                    comp = sum(md.row_group(g).column(c).total_compressed_size for g in range(md.num_row_groups))
                    unc = sum(md.row_group(g).column(c).total_uncompressed_size for g in range(md.num_row_groups))
                    rows.append((table, parts[-1], md.schema.column(c).path, int(md.num_rows), int(comp), int(unc), int(length), mtime))
            yield pd.DataFrame(rows, columns=["table", "name", "column", "rows", "cc", "cu", "bytes", "modification_time"])

    cols = listing.mapInPandas(
        footers,
        "table string, name string, column string, rows bigint, cc bigint, cu bigint, bytes bigint, modification_time timestamp",
    )
    part_columns = cols.select(
        F.lit(database).alias("database"), "table", F.lit("all").alias("partition"), F.col("name").alias("part_name"),
        F.lit(1).alias("active"), "rows", "column",
        F.col("cc").alias("column_data_compressed_bytes"), F.col("cu").alias("column_data_uncompressed_bytes"),
    )
    parts = cols.groupBy("table", "name").agg(
        F.first("rows").alias("rows"), F.first("bytes").alias("bytes"),
        F.sum("cc").alias("data_compressed_bytes"), F.sum("cu").alias("data_uncompressed_bytes"),
        F.first("modification_time").alias("modification_time"),
    ).select(
        F.lit(database).alias("database"), "table", F.lit("all").alias("partition"), "name", F.lit("default").alias("disk_name"),
        F.lit(1).alias("active"), "rows", "bytes", "data_compressed_bytes", "data_uncompressed_bytes", "modification_time",
    )
    return parts, part_columns
