"""Shapiro-Wilk W statistic and p-value (Royston 1995, algorithm AS R94).

Runs on one group's sorted sample inside a grouped pandas UDF.
"""

from __future__ import annotations

import math

import numpy as np

from liqscope.functions.distributions import normal_ppf, normal_upper

# Royston (1995) polynomial coefficients, in ascending powers of u = 1/sqrt(n).
_LAST = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_NEXT = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
# Normalising transform of W: small samples (4..11) in n, larger samples in log(n).
_SMALL_GAMMA = (-2.273, 0.459)
_SMALL_MEAN = (0.5440, -0.39978, 0.025054, -6.714e-4)
_SMALL_SD = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_SD = (-0.4803, -0.082676, 0.0030302)


def _poly(coef, x: float) -> float:
    return sum(c * x ** i for i, c in enumerate(coef))


def weights(n: int) -> np.ndarray:
    """The Shapiro-Wilk coefficients a_1..a_n."""
    if n == 3:
        return np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    m = np.array([normal_ppf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    mm = float(np.dot(m, m))
    u = 1.0 / math.sqrt(n)
    a = m / math.sqrt(mm)
    an = a[-1] + _poly(_LAST, u)
    if n > 5:
        an1 = a[-2] + _poly(_NEXT, u)
        phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
        a = m / math.sqrt(phi)
        a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
    else:
        phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
        a = m / math.sqrt(phi)
        a[-1], a[0] = an, -an
    return a


def shapiro_wilk(values) -> tuple[float, float]:
    """(W, p) for a sample of 3 to 5000 values; (nan, nan) if too short or constant."""
    x = np.sort(np.asarray(values, dtype=float))
    n = x.size
    if n < 3:
        return math.nan, math.nan
    ss = float(np.sum((x - x.mean()) ** 2))
    if ss <= 0:
        return math.nan, math.nan
    w = min(1.0, float(np.dot(weights(n), x)) ** 2 / ss)
    if n == 3:
        p = 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        return w, max(0.0, p)
    if n <= 11:
        gamma = _poly(_SMALL_GAMMA, n)
        y = -math.log(gamma - math.log1p(-w)) if w < 1 else -math.inf
        z = (y - _poly(_SMALL_MEAN, n)) / math.exp(_poly(_SMALL_SD, n))
    else:
        ln = math.log(n)
        y = math.log1p(-w) if w < 1 else -math.inf
        z = (y - _poly(_LARGE_MEAN, ln)) / math.exp(_poly(_LARGE_SD, ln))
    return w, normal_upper(z)
