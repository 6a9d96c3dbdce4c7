"""Training and scoring jobs: five forecasters compared on the history, forecasts for live stations.

Artifacts (scaling statistics and model weights) are Parquet tables in a
model folder; scoring loads them and broadcasts only the weights.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import features as X
from telemetra.operators import forecast as M
from telemetra.operators import recurrent as RNN
from telemetra.operators import sinks as K
from telemetra.operators import timeseries as T
from telemetra.plans import history as H
from telemetra.plans.multivariate import live_features
from telemetra.session import materialize, scratch_path

SERIES = ["file_name", "split"]
WIDTH = 144


def prepared_series(spark: SparkSession, base: str, folder: str, width: int = WIDTH) -> DataFrame:
    """The standardised history in stretches that hold all training windows, written once so every epoch reads the same table."""
    split = materialize(H.chronological_split(spark, base))  # read for the statistics, then scaled by them
    stats = X.fit_scaling(split, X.MODEL_FEATURES)
    stats.write.mode("overwrite").parquet(os.path.join(folder, "statistics"))
    stats = spark.read.parquet(os.path.join(folder, "statistics"))
    pieces = M.stretches(X.standardize(split, stats), SERIES, X.MODEL_FEATURES, 2 * width)
    pieces.write.mode("overwrite").parquet(os.path.join(folder, "series"))
    # Cutting windows takes far longer than reading, so the stretches are dealt to all cores.
    return spark.read.schema(pieces.schema).parquet(os.path.join(folder, "series")).repartition(4 * spark.sparkContext.defaultParallelism)


def _fit_recurrent(spark, pieces, kind, units, folder, name, max_epochs=20):
    train = pieces.filter(F.col("split") == "train")
    val = pieces.filter(F.col("split") == "val")
    p, history = RNN.fit(train, val, kind, units, WIDTH, len(X.MODEL_FEATURES), 2 * WIDTH, max_epochs=max_epochs)
    RNN.weights_frame(spark, p, name).write.mode("overwrite").parquet(os.path.join(folder, name))
    return p, history


def fit_lstm_forecaster(spark: SparkSession, base: str) -> DataFrame:
    """Trains the single-shot recurrent model (8 units) and returns its stored weights."""
    folder = scratch_path(spark, "models")
    pieces = prepared_series(spark, base, folder)
    _fit_recurrent(spark, pieces, "single_shot", 8, folder, "lstm")
    return spark.read.parquet(os.path.join(folder, "lstm"))


def fit_feedback_forecaster(spark: SparkSession, base: str) -> DataFrame:
    """Trains the autoregressive recurrent model (32 units) and returns its stored weights."""
    folder = scratch_path(spark, "models")
    pieces = prepared_series(spark, base, folder)
    _fit_recurrent(spark, pieces, "feedback", 32, folder, "feedback")
    return spark.read.parquet(os.path.join(folder, "feedback"))


def train_forecasters(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Features, split, scaling, windows; fits five forecasters and compares them on val and test."""
    folder = folder or scratch_path(spark, "models")
    pieces = prepared_series(spark, base, folder)
    keys = [*SERIES, "labels"]
    train, judged = (M.windows_in(pieces.filter(F.col("split").isin(*x)), SERIES) for x in (["train"], ["val", "test"]))
    preds = [M.forecast_last(judged, keys, WIDTH), M.forecast_repeat(judged, keys)]
    if not train.isEmpty():
        lin = M.fit_linear_forecaster(train)
        lin.write.mode("overwrite").parquet(os.path.join(folder, "linear"))
        preds.append(M.forecast_linear(judged, spark.read.parquet(os.path.join(folder, "linear")), keys))
        p_lstm, _ = _fit_recurrent(spark, pieces, "single_shot", 8, folder, "lstm")
        preds.append(RNN.predict(judged, keys, "single_shot", p_lstm, WIDTH, "lstm"))
        p_fb, _ = _fit_recurrent(spark, pieces, "feedback", 32, folder, "feedback")
        preds.append(RNN.predict(judged, keys, "feedback", p_fb, WIDTH, "feedback"))
    evaluated = M.evaluate_forecasts(T.union_all(preds))
    return evaluated.select("model", "split", "mse", "mae", "windows")


def live_model_features(spark: SparkSession, base: str) -> DataFrame:
    """Complete live rows of every station as the eleven model features."""
    live = live_features(spark, base)
    feats = X.cyclic_time_features(X.wind_vectors(live, speed="speed", gust="gust", direction="direction"))
    return feats.select("station_id", "ts", *X.MODEL_FEATURES)


def forecast_stations(spark: SparkSession, base: str, model: str = "repeat", side: str = "last",
                      folder: str | None = None, feats: DataFrame | None = None) -> DataFrame:
    """Forecasts the next 24 hours for every station with at least 144 complete rows.

    Inputs are each station's latest (or, with ``side="first"``, first) 144
    rows, standardised with the training statistics; predictions are scaled
    back and stamped with the input row's time plus 24 hours.
    """
    folder = folder or scratch_path(spark, "models")
    stats_path = os.path.join(folder, "statistics")
    if not K.path_exists(spark, stats_path):
        split = H.chronological_split(spark, base)
        X.fit_scaling(split, X.MODEL_FEATURES).write.mode("overwrite").parquet(stats_path)
    stats = spark.read.parquet(stats_path)
    feats = feats if feats is not None else live_model_features(spark, base)
    last = T.take_steps(feats, ["station_id"], WIDTH, side)
    scaled = X.standardize(last, stats)
    row = F.array(*[F.col(c) for c in X.MODEL_FEATURES])
    windows = scaled.groupBy("station_id").agg(
        F.array_sort(F.collect_list(F.struct("ts", row.alias("r")))).alias("rows")
    ).filter(F.size("rows") == WIDTH)
    # One row per station: computed once, then read by the model and by the time stamps.
    windows = materialize(windows.select(
        "station_id",
        F.col("rows")[0]["ts"].alias("start"),
        F.transform("rows", lambda e: e["ts"]).alias("times"),
        F.transform("rows", lambda e: e["r"]).alias("inputs"),
    ))
    if model == "last":
        preds = M.forecast_last(windows, ["station_id"], WIDTH)
    elif model == "repeat":
        preds = M.forecast_repeat(windows, ["station_id"])
    elif model == "linear":
        preds = M.forecast_linear(windows, spark.read.parquet(os.path.join(folder, "linear")), ["station_id"])
    else:
        kind = "single_shot" if model == "lstm" else "feedback"
        p = RNN.weights_from(spark.read.parquet(os.path.join(folder, model)))
        preds = RNN.predict(windows, ["station_id"], kind, p, WIDTH, model)
    joined = preds.join(windows.select("station_id", "times"), "station_id")
    steps = joined.select(
        "station_id", F.posexplode(F.arrays_zip(F.col("times").alias("t"), F.col("predictions").alias("p"))).alias("step", "e")
    )
    out = steps.select(
        "station_id", F.col("step").cast("int").alias("step"), (F.col("e.t") + F.expr("INTERVAL 24 HOURS")).alias("ts"),
        *[F.col("e.p")[i].alias(c) for i, c in enumerate(X.MODEL_FEATURES)],
    )
    return X.unstandardize(out, stats)


def align_forecast(spark: SparkSession, base: str, model: str = "repeat", folder: str | None = None) -> DataFrame:
    """Forecasts beside actual live features on (station, time); forecast columns prefixed ``pred_``."""
    actual = materialize(live_model_features(spark, base))
    forecast = forecast_stations(spark, base, model, folder=folder, feats=actual)
    pred = forecast.select("station_id", "ts", *[F.col(c).alias("pred_" + c) for c in X.MODEL_FEATURES])
    j = actual.join(pred, ["station_id", "ts"], "full")
    cols = [x for c in X.MODEL_FEATURES for x in (c, "pred_" + c)]
    return j.select("station_id", "ts", *cols)


def score_live_stations(spark: SparkSession, base: str, model: str = "repeat", out: str | None = None,
                        folder: str | None = None) -> DataFrame:
    """The whole scoring job: live readings to aligned 24-hour forecasts, written to ``out``.

    ``folder`` is where ``train_forecasters`` left its models and scaling
    statistics; the models "linear", "lstm" and "feedback" need it.
    """
    if folder is None and model not in ("last", "repeat"):
        raise ValueError(f"scoring with the trained model {model!r} needs the folder that holds it")
    aligned = align_forecast(spark, base, model, folder)
    out = out or scratch_path(spark, "aligned")
    aligned.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def verify_daily_forecasts(spark: SparkSession, base: str, folder: str | None = None, max_epochs: int = 20) -> DataFrame:
    """How well each model, trained on the history alone, foretells every live station's days.

    Models and scaling statistics are saved in ``folder`` and loaded from there
    for scoring; the forecasts are stored beside them.  Without a training window
    the trained models have no forecasts and null errors.
    """
    folder = folder or scratch_path(spark, "models")
    pieces = prepared_series(spark, base, folder)
    train = M.windows_in(pieces.filter(F.col("split") == "train"), SERIES)
    trained = not train.isEmpty()
    if trained:
        M.fit_linear_forecaster(train).write.mode("overwrite").parquet(os.path.join(folder, "linear"))
        _fit_recurrent(spark, pieces, "single_shot", 8, folder, "lstm", max_epochs)
    stats = spark.read.parquet(os.path.join(folder, "statistics"))
    days = materialize(M.daily_windows(X.standardize(live_model_features(spark, base), stats), "station_id", X.MODEL_FEATURES, WIDTH))
    forecasts = M.forecast_last(days, ["station_id"], WIDTH).unionByName(M.forecast_repeat(days, ["station_id"]))
    if trained:
        weights = RNN.weights_from(spark.read.parquet(os.path.join(folder, "lstm")))
        forecasts = forecasts.unionByName(M.forecast_linear(days, spark.read.parquet(os.path.join(folder, "linear")), ["station_id"]))
        forecasts = forecasts.unionByName(RNN.predict(days, ["station_id"], "single_shot", weights, WIDTH, "lstm"))
    else:
        none = F.lit(None).cast("array<array<double>>").alias("predictions")
        forecasts = forecasts.unionByName(days.select("station_id", "start", F.explode(F.array(F.lit("linear"), F.lit("lstm"))).alias("model"), none))
    forecasts.write.mode("overwrite").parquet(os.path.join(folder, "forecasts"))
    forecasts = spark.read.schema(forecasts.schema).parquet(os.path.join(folder, "forecasts"))
    degrees = stats.filter(F.col("feature") == "temperature").select("deviation")  # one row
    errors = M.score_forecasts(forecasts, days, "station_id", X.MODEL_FEATURES.index("temperature")).join(F.broadcast(degrees))
    return errors.select("model", "station_id", "days", "mse", "mae", (F.col("column_mae") * F.col("deviation")).alias("temperature_mae"))
