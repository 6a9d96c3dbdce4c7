"""Sensor-telemetry processing on Spark.

Composable DataFrame operators for road-weather and traffic readings:
validation of raw log records, change-captured dimension tables, as-of
enrichment, windowed and session aggregates, latest-value and upsert tables,
time-series regularisation and forecasting, and reports over the pipeline's
own logs, metrics and storage.  Batch and Structured Streaming share the
same transforms.
"""

__version__ = "0.1.0"
