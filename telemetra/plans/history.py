"""Training jobs over the weather history: features, splits, scaling, windows and forecasters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import features as X
from telemetra.operators import forecast as M
from telemetra.operators import timeseries as T
from telemetra.sources import history as H
from telemetra.session import materialize, ship_package
from telemetra.sources.tables import spread, table

SERIES = ["file_name"]
GRID_S = 600


def assemble_timestamp(spark: SparkSession, base: str) -> DataFrame:
    return H.assemble_timestamp(spread(table(spark, base, "history_lines")))


def wind_vectors(spark: SparkSession, base: str) -> DataFrame:
    rows = assemble_timestamp(spark, base)
    return X.wind_vectors(rows, speed="speed", gust="gust", direction="direction").select(
        "file_name", "ts", "wx", "wy", "max_wx", "max_wy"
    )


def cyclic_time_features(spark: SparkSession, base: str) -> DataFrame:
    rows = assemble_timestamp(spark, base)
    return X.cyclic_time_features(rows).select("file_name", "ts", "day_sin", "day_cos", "year_sin", "year_cos")


def features_of(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Regularise parsed rows to the 10-minute grid, fill gaps, and derive the eleven model features."""
    grid = T.resample_mean(rows, keys, H.HISTORY_VALUES, GRID_S)
    filled = T.interpolate_linear(grid, keys, H.HISTORY_VALUES)
    feats = X.cyclic_time_features(X.wind_vectors(filled, speed="speed", gust="gust", direction="direction"))
    return feats.select(*keys, "ts", *X.MODEL_FEATURES)


def history_features(spark: SparkSession, base: str) -> DataFrame:
    return features_of(assemble_timestamp(spark, base), SERIES)


def chronological_split(spark: SparkSession, base: str) -> DataFrame:
    return X.chronological_split(history_features(spark, base), SERIES)


def scaling_statistics(spark: SparkSession, base: str) -> DataFrame:
    return X.fit_scaling(chronological_split(spark, base), X.MODEL_FEATURES)


def standardize(spark: SparkSession, base: str) -> DataFrame:
    split = materialize(chronological_split(spark, base))  # read for the statistics, then scaled by them
    return X.standardize(split, X.fit_scaling(split, X.MODEL_FEATURES))


def seasonality_spectrum(spark: SparkSession, base: str, col: str = "temperature") -> DataFrame:
    """Magnitude of the discrete Fourier transform of one feature per series, against cycles per year.

    Each series (bounded by its time span on the 10-minute grid) is
    transformed in one pandas call with an FFT, O(N log N), instead of
    pairing every sample with every frequency.
    """
    ship_package(spark)
    rows = history_features(spark, base).select("file_name", "ts", col)
    years_per_step = GRID_S / (X.YEAR_DAYS * 86400.0)

    def spectrum(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        x = pdf[col].to_numpy(dtype=float)
        n = len(x)
        mag = np.abs(np.fft.rfft(x))
        k = np.arange(len(mag))
        return pd.DataFrame(
            {"file_name": pdf["file_name"].iloc[0], "k": k.astype("int32"), "cycles_per_year": k / (n * years_per_step), "magnitude": mag}
        )

    return rows.groupBy("file_name").applyInPandas(
        spectrum, "file_name string, k int, cycles_per_year double, magnitude double"
    )


def windows_of(spark: SparkSession, base: str, input_width: int = 144, label_width: int = 144, shift: int = 144) -> DataFrame:
    return M.training_windows(standardize(spark, base), SERIES + ["split"], X.MODEL_FEATURES, input_width, label_width, shift)


def training_windows(spark: SparkSession, base: str) -> DataFrame:
    return windows_of(spark, base).select("file_name", "split", "start", "inputs", "labels")


def forecast_last(spark: SparkSession, base: str) -> DataFrame:
    return M.forecast_last(windows_of(spark, base), SERIES + ["split"])


def forecast_repeat(spark: SparkSession, base: str) -> DataFrame:
    return M.forecast_repeat(windows_of(spark, base), SERIES + ["split"])


def fit_linear_forecaster(spark: SparkSession, base: str) -> DataFrame:
    w = windows_of(spark, base)
    return M.fit_linear_forecaster(w.filter(F.col("split") == "train"))


def evaluate_forecasts(spark: SparkSession, base: str) -> DataFrame:
    w = windows_of(spark, base)
    keys = SERIES + ["split", "labels"]
    return M.evaluate_forecasts(M.forecast_last(w, keys).unionByName(M.forecast_repeat(w, keys)))
