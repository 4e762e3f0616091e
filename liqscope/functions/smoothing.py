"""Additive Holt-Winters and Holt (trend-only) exponential smoothing in NumPy, for many series at once.

Error-correction form (Hyndman and Athanasopoulos, Forecasting: Principles
and Practice), season length m:

    fitted_t = l_{t-1} + b_{t-1} + s_{t-m},   e_t = y_t - fitted_t
    l_t = l_{t-1} + b_{t-1} + alpha e_t
    b_t = b_{t-1} + alpha beta e_t
    s_t = s_{t-m} + gamma e_t

For fixed (alpha, beta, gamma) the errors are linear in the series and in the
initial state, and so is the best initial state. The errors of every series
are therefore one matrix times the series, and the matrix depends only on the
parameters and the length. The parameters minimise the squared one-step error
over a coarse grid (beta <= alpha, gamma <= 1 - alpha), then a finer grid
around the best.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

Params = tuple[float, float, float]


def _transition(alpha: float, beta: float, gamma: float, m: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """State x = (l, b, s_{t-1}, ..., s_{t-m}); returns (D, g, w) with fitted = w.x and x' = D x + g y."""
    k = 2 + m
    f = np.zeros((k, k))
    f[0, 0] = f[0, 1] = f[1, 1] = 1.0
    w = np.zeros(k)
    w[0] = w[1] = 1.0
    g = np.zeros(k)
    g[0] = alpha
    g[1] = alpha * beta
    if m:
        w[-1] = 1.0
        f[2, -1] = 1.0              # new s_t comes from s_{t-m} ...
        g[2] = gamma                # ... plus gamma e_t
        f[range(3, k), range(2, k - 1)] = 1.0  # the rest shift back one step
    return f - np.outer(g, w), g, w


def _maps(params: list[Params], n: int, m: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set of parameters, the matrices that turn a series of n values into its errors and its final state."""
    d, g, w = (np.array(a) for a in zip(*(_transition(*p, m) for p in params)))
    seen, driven = [w], [g]         # w' D^t and D^t g: what the initial state and an old value still count
    for _ in range(n - 1):
        seen.append(np.einsum("pi,pij->pj", seen[-1], d))
        driven.append(np.einsum("pij,pj->pi", d, driven[-1]))
    design = np.stack(seen, axis=1)
    echo = np.einsum("ptk,pk->pt", design, g)
    back = np.arange(n)[:, None] - 1 - np.arange(n)
    free = np.eye(n) - np.where(back >= 0, echo[:, np.maximum(back, 0)], 0.0)  # the errors from an empty start
    start = np.linalg.pinv(design, rcond=n * np.finfo(float).eps) @ free
    last = np.stack(driven[::-1], axis=2)
    power = np.linalg.matrix_power(d, n)
    return free - design @ start, power @ start + last


def _grid(points: list[float], m: int) -> list[Params]:
    return [(a, b, c) for a, b in itertools.product(points, points) if b <= a
            for c in (points if m else [0.0]) if not m or c <= 1 - a]


@lru_cache(maxsize=8)
def _coarse(n: int, m: int, steps: int) -> tuple[list[Params], np.ndarray]:
    params = _grid([i / (steps + 1) for i in range(1, steps + 1)], m)
    return params, _maps(params, n, m)[0]


def _squares(series: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Squared error of each series under each error matrix."""
    return np.stack([np.square(series @ e.T).sum(axis=1) for e in errors], axis=1)


@dataclass
class Fits:
    """Fitted parameters, error and final state of each series; all NaN where no model fits."""

    m: int
    params: np.ndarray  # alpha, beta, gamma
    residual_std: np.ndarray
    state: np.ndarray

    def forecast(self, horizon: int) -> np.ndarray:
        """Point forecasts of every series for 1..horizon steps past its end."""
        h = np.arange(1, horizon + 1)
        out = self.state[:, :1] + h * self.state[:, 1:2]
        if self.m:
            out = out + self.state[:, 2:][:, (-h) % self.m]  # s_{n}, s_{n-1}, ..., s_{n-m+1}
        return out


def fit(series: np.ndarray, m: int = 7, coarse: int = 9) -> Fits:
    """Fit the model (m = 0 for trend only) to every row of `series`.

    Rows with values that are not finite, and all rows if they are too short, get no model.
    """
    series = np.atleast_2d(np.asarray(series, dtype=float))
    count, n = series.shape
    found = Fits(m, np.full((count, 3), np.nan), np.full(count, np.nan), np.full((count, 2 + m), np.nan))
    rows = np.flatnonzero(np.isfinite(series).all(axis=1))
    if n < max(2 * m, 4) or not len(rows):
        return found
    params, errors = _coarse(n, m, coarse)
    best = _squares(series[rows], errors).argmin(axis=1)
    step = 1 / (coarse + 1) / 3
    for i in np.unique(best):
        own = rows[best == i]
        near = [sorted({min(0.99, max(0.01, v + k * step)) for k in (-1, 0, 1)}) for v in params[i]]
        finer = [(a, b, c) for a in near[0] for b in near[1] for c in (near[2] if m else [0.0])
                 if b <= a and (not m or c <= 1 - a)] or [params[i]]
        errors_, states = _maps(finer, n, m)
        chosen = _squares(series[own], errors_).argmin(axis=1)
        for j in np.unique(chosen):
            at = own[chosen == j]
            found.params[at] = finer[j]
            found.residual_std[at] = np.sqrt(np.mean(np.square(series[at] @ errors_[j].T), axis=1))
            found.state[at] = series[at] @ states[j].T
    return found


def linear(series: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Straight-line forecasts of every row and the standard deviation of their residuals."""
    n = series.shape[1]
    i = np.arange(n) - (n - 1) / 2
    middle = series.mean(axis=1, keepdims=True)
    slope = series @ i[:, None] / max(1.0, i @ i)
    spread = np.sqrt(np.mean(np.square(series - middle - slope * i), axis=1))
    return middle + slope * (np.arange(1, horizon + 1) + (n - 1) / 2), spread


def best_forecasts(series: np.ndarray, horizon: int, seasons: tuple[int, ...], line: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Forecast every row with the first model that fits it: smoothing with each season length in turn, then a line.

    Returns the forecasts, the residual deviations, the season length used (-1: the line, -2: none) and the
    smoothing parameters.
    """
    count = len(series)
    out, spread = np.full((count, horizon), np.nan), np.full(count, np.nan)
    used, params = np.full(count, -2), np.full((count, 3), np.nan)
    for m in seasons:
        left = np.flatnonzero(used == -2)
        if len(left):
            fits = fit(series[left], m)
            path = fits.forecast(horizon)
            good = np.isfinite(path).all(axis=1) & np.isfinite(fits.residual_std)
            at = left[good]
            out[at], spread[at], params[at], used[at] = path[good], fits.residual_std[good], fits.params[good], m
    if line:
        left = np.flatnonzero((used == -2) & np.isfinite(series).all(axis=1))
        out[left], spread[left] = linear(series[left], horizon)
        used[left] = -1
    return out, spread, used, params
