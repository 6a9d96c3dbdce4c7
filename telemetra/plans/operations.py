"""Jobs over the pipeline's own logs, metrics and storage catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import logs as L
from telemetra.operators import metrics as M
from telemetra.operators import storage as S
from telemetra.operators import web_requests as W
from telemetra.session import scratch_path
from telemetra.sources.tables import spread, table


def read_container_logs(spark: SparkSession, base: str) -> DataFrame:
    return L.read_container_logs(spread(table(spark, base, "container_logs")))


def enrich_logs(spark: SparkSession, base: str) -> DataFrame:
    return L.enrich_logs(read_container_logs(spark, base), table(spark, base, "pods"))


def mask_sensitive(spark: SparkSession, base: str) -> DataFrame:
    return L.mask_sensitive(read_container_logs(spark, base)).select("file_name", "line_no", "log")


def structure_access_logs(spark: SparkSession, base: str) -> DataFrame:
    return L.structure_access_logs(enrich_logs(spark, base))


def structure_logs(spark: SparkSession, base: str) -> DataFrame:
    return L.structure_logs(enrich_logs(spark, base))


def export_log_documents(spark: SparkSession, base: str) -> DataFrame:
    """Search-index documents of all messages, masked in their text and in the fields found in it."""
    return L.export_log_documents(L.mask_enriched(enrich_logs(spark, base)))


def ship_container_logs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The whole log job: the documents are stored below ``out``, also as bulk text for the search index."""
    return L.store_documents(export_log_documents(spark, base), out or scratch_path(spark, "log-documents"))


def report_web_requests(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stores the requests to the edge web servers as a table at ``out``; reports requests, clients and bytes per service, hour and status."""
    messages = L.enrich_logs(L.read_container_logs(spread(table(spark, base, "edge_logs"))), table(spark, base, "edge_pods"))
    return W.report_requests(W.store_requests(W.web_requests(messages), out or scratch_path(spark, "web-requests")))


def lag_signal(spark: SparkSession, base: str) -> DataFrame:
    return M.lag_signal(table(spark, base, "lag_samples"))


def lag_by_topic(spark: SparkSession, base: str) -> DataFrame:
    return M.lag_by_topic(table(spark, base, "lag_samples"))


def dedupe_replicas(spark: SparkSession, base: str) -> DataFrame:
    return M.dedupe_replicas(table(spark, base, "lag_samples"))


def readable_sizes(spark: SparkSession, base: str) -> DataFrame:
    return S.readable_sizes(table(spark, base, "table_parts"))


def partition_sizes(spark: SparkSession, base: str, table_name: str = "observations_ob") -> DataFrame:
    return S.partition_sizes(table(spark, base, "table_parts"), table_name)


def table_compression(spark: SparkSession, base: str) -> DataFrame:
    return S.table_compression(table(spark, base, "table_parts"))


def column_compression(spark: SparkSession, base: str) -> DataFrame:
    return S.column_compression(table(spark, base, "part_columns"))


def tier_distribution(spark: SparkSession, base: str) -> DataFrame:
    return S.tier_distribution(table(spark, base, "table_parts"))


def describe_parquet_files(spark: SparkSession, base: str) -> DataFrame:
    """Part rows describing the Parquet files of the data folder itself."""
    parts, _ = S.describe_parquet_files(spark, base)
    return parts
