"""Domain parameters shared by the operators.

Every threshold lives here with its business meaning, so a caller can run
the same jobs over another history window or with other cut-offs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class RiskParams:
    # First and last history day (inclusive) of the daily panel.
    span_start: dt.date = dt.date(2026, 3, 2)
    span_end: dt.date = dt.date(2026, 5, 30)

    # Exposure score (0-100, higher is healthier): component weights and scales.
    weight_buffer: float = 0.40
    weight_runway: float = 0.25
    weight_velocity: float = 0.20
    weight_income: float = 0.15
    buffer_full: float = 10000.0       # balance at which the buffer term is full
    runway_full_days: float = 60.0     # runway at which the runway term is full
    runway_cap_days: float = 365.0     # runway ceiling
    velocity_window: int = 7           # days in the recent-spend mean

    # Risk tiers on the average score: High below 35, Medium below 60, else Low.
    tier_high_below: float = 35.0
    tier_medium_below: float = 60.0
    green_from: float = 60.0           # a day at or above this score is healthy
    danger_below: float = 35.0         # a day below this score is in the danger zone

    # Anomaly rules.
    band_z: float = 1.28               # half-width of the 80% band in std units
    critical_z: float = 2.0
    high_variance_z: float = 1.5

    # Forecasting.
    horizon: int = 30
    min_points: int = 14               # shortest series a forecast is fitted on
    season: int = 7
    naive_window: int = 7
    stress_shock: float = 0.10
    spike_ratio: float = 1.2
    velocity_watch: float = 1.3

    # Days of the projected score reported per customer.
    score_days: tuple = field(default=(14, 30))

    @property
    def span_days(self) -> int:
        return (self.span_end - self.span_start).days + 1


DEFAULT = RiskParams()
