"""Holt-Winters recovers a noiseless trend-plus-season series and falls back on short input."""

import datetime as dt

import numpy as np
import pytest

from liqscope.functions import smoothing
from liqscope.operators.smoothing import smoothing_forecast


def plain_errors(y, alpha, beta, gamma, state, m):
    """One-step errors by the recursion itself, value by value, and the state after the last."""
    level, trend, season = state[0], state[1], list(state[2:])
    errors = []
    for v in y:
        e = v - level - trend - (season[-1] if m else 0)
        level, trend = level + trend + alpha * e, trend + alpha * beta * e
        if m:
            season = [season[-1] + gamma * e, *season[:-1]]
        errors.append(e)
    return np.array(errors), np.array([level, trend, *season])


@pytest.mark.parametrize("m", [0, 7])
def test_error_matrix_equals_the_recursion_from_its_best_start(m):
    rng = np.random.default_rng(m)
    y, params = rng.normal(size=40).cumsum(), (0.4, 0.2, 0.3 if m else 0.0)
    errors, states = smoothing._maps([params], 40, m)
    size = 2 + m
    zero = plain_errors(y, *params, np.zeros(size), m)[0]
    design = np.stack([zero - plain_errors(y, *params, np.eye(size)[i], m)[0] for i in range(size)], axis=1)
    start = np.linalg.lstsq(design, zero, rcond=None)[0]
    want, last = plain_errors(y, *params, start, m)
    assert errors[0] @ y == pytest.approx(want, abs=1e-8)
    # A constant can move between level and season, so states are compared by what they predict.
    ahead = lambda state: smoothing.Fits(m, None, None, state[None]).forecast(14)[0]
    assert ahead(states[0] @ y) == pytest.approx(ahead(last), abs=1e-7)


def test_noiseless_series_are_recovered_together():
    i = np.arange(84)
    rows = np.stack([50 + 1.5 * i + 8 * np.sin(2 * np.pi * i / 7), 9 - 0.5 * i + (i % 7 == 3), np.full(84, np.nan)])
    fits = smoothing.fit(rows, 7)
    future = np.arange(84, 98)
    want = np.stack([50 + 1.5 * future + 8 * np.sin(2 * np.pi * future / 7), 9 - 0.5 * future + (future % 7 == 3)])
    assert fits.residual_std[:2].max() < 1e-8 and np.isnan(fits.residual_std[2])
    assert np.abs(fits.forecast(14)[:2] - want).max() < 1e-6


def test_short_series_falls_back_to_line():
    path, _, used, _ = smoothing.best_forecasts(np.array([[1.0, 2.0, 3.0]]), 3, (7, 0), True)
    assert used.tolist() == [-1] and path[0].tolist() == pytest.approx([4.0, 5.0, 6.0])


def test_per_key_forecast_in_spark(spark):
    d0 = dt.date(2026, 3, 2)
    rows = [(k, d0 + dt.timedelta(days=int(t)), float(10 * (k == "b") + t + 3 * np.sin(2 * np.pi * t / 7)))
            for k in ("a", "b") for t in range(42)]
    rows += [("short", d0 + dt.timedelta(days=t), 1.0) for t in range(13)]
    series = spark.createDataFrame(rows, "key string, date date, y double")
    out = smoothing_forecast(series, ["key"], "y", "seasonal")
    counts = {r.key: r["count"] for r in out.groupBy("key").count().collect()}
    assert counts == {"a": 30, "b": 30}
    lo_hi = out.where("balance_lower > balance_pred or balance_upper < balance_pred").count()
    assert lo_hi == 0
