"""Scoring live stations with a stored model."""

import datetime as dt
import os

import numpy as np
import pytest

from telemetra.operators import features
from telemetra.plans import forecasting


def test_a_trained_model_needs_its_folder(spark, sf):
    with pytest.raises(ValueError, match="folder"):
        forecasting.score_live_stations(spark, sf, "linear")


def test_daily_forecasts_equal_a_plain_loop(spark, tiny, tmp_path):
    errors = {(r.model, r.station_id): r for r in forecasting.verify_daily_forecasts(spark, tiny, str(tmp_path), max_epochs=1).collect()}
    stats = {r.feature: (r.mean, r.deviation) for r in spark.read.parquet(str(tmp_path / "statistics")).collect()}
    series = {}
    for r in forecasting.live_model_features(spark, tiny).collect():
        series.setdefault(r.station_id, {})[r.ts] = [(r[c] - stats[c][0]) / stats[c][1] for c in features.MODEL_FEATURES]
    step, wanted = dt.timedelta(minutes=10), {}
    for station, rows in series.items():
        for midnight in (t for t in rows if (t.hour, t.minute) == (0, 0)):
            span = [midnight + i * step for i in range(-144, 144)]
            if all(t in rows for t in span):
                day = np.array([rows[t] for t in span])
                wanted.setdefault(("repeat", station), []).append(day[:144] - day[144:])
                wanted.setdefault(("last", station), []).append(day[143] - day[144:])
    assert wanted and {k for k in errors if k[0] in ("last", "repeat")} == set(wanted)
    temperature = features.MODEL_FEATURES.index("temperature")
    for key, gaps in wanted.items():
        gaps, r = np.array(gaps), errors[key]
        assert r.days == len(gaps)
        assert np.allclose([r.mse, r.mae, r.temperature_mae], [(gaps**2).mean(), abs(gaps).mean(), abs(gaps[..., temperature]).mean() * stats["temperature"][1]])
    # The smallest history may hold no training window; the trained models then have no errors to show.
    trained = (tmp_path / "lstm").exists()
    assert {k[0] for k in errors} == {"last", "repeat", "linear", "lstm"}
    assert all(np.isfinite(r.mse) if trained or k[0] in ("last", "repeat") else r.mse is None for k, r in errors.items())
