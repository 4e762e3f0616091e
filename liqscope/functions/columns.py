"""Reusable column expressions: tiers, bands, clipping, display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from liqscope.params import DEFAULT, RiskParams


def clip01(x: Column) -> Column:
    """Limit to [0, 1]; a null input stays null."""
    return F.when(x.isNull(), None).otherwise(F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)))


def clip(x: Column, lo: float, hi: float) -> Column:
    return F.when(x.isNull(), None).otherwise(F.least(F.greatest(x, F.lit(float(lo))), F.lit(float(hi))))


def normalize_segment(x: Column) -> Column:
    """Segment codes arrive with stray case and blanks; null stays null."""
    return F.lower(F.trim(x))


def risk_tier(score: Column, high_below: float = DEFAULT.tier_high_below,
              medium_below: float = DEFAULT.tier_medium_below) -> Column:
    """High below the first cut, Medium below the second, else Low; null is Medium."""
    return (F.when(score.isNull(), "Medium")
            .when(score < high_below, "High")
            .when(score < medium_below, "Medium")
            .otherwise("Low"))


def risk_tier_closed(score: Column, high_upto: float = 30.0, medium_upto: float = 70.0) -> Column:
    """Right-closed tier cuts used to rebuild a missing modelling target."""
    return (F.when(score.isNull(), None)
            .when(score <= high_upto, "High")
            .when(score <= medium_upto, "Medium")
            .otherwise("Low"))


def exposure_band(score: Column, p: RiskParams = DEFAULT) -> Column:
    """RED below the danger cut, AMBER below the medium cut, else GREEN."""
    return (F.when(score < p.tier_high_below, "RED")
            .when(score < p.tier_medium_below, "AMBER")
            .when(score.isNotNull(), "GREEN"))


def forecast_week(h: Column) -> Column:
    """Week number of 0-based forecast day h: days 0-6 are week 1, capped at 6."""
    return F.least(F.floor(h / 7) + 1, F.lit(6)).cast("long")


def day_month_year(d: Column) -> Column:
    """'05 Mar 2026'."""
    return F.date_format(d, "dd MMM yyyy")


def day_month(d: Column) -> Column:
    """'27 Apr'."""
    return F.date_format(d, "dd MMM")


def round_half_even(x: Column, scale: int = 0) -> Column:
    return F.bround(x, scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or null when den is 0 or null."""
    return F.try_divide(num, den)
