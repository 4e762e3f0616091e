"""Segment-level views of the forecast horizon: exposure by week, heatmap, divergence
from the naive baseline, the deep-dive profile and the chart timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liqscope.params import DEFAULT, RiskParams


def segment_exposure_by_week(exposure: DataFrame) -> DataFrame:
    return exposure.groupBy("segment", "forecast_week").agg(
        F.avg("liquidity_exposure_pct").alias("avg_exposure"),
        F.avg("stress_exposure_pct").alias("avg_stress_exposure"),
        F.avg("median_fhs").alias("avg_des"))


def exposure_heatmap(by_week: DataFrame, dim: DataFrame, empty_exposure: float = 0.0,
                     empty_des: float = 50.0) -> DataFrame:
    """Every dimension segment x every forecast week present, with defaults for empty cells."""
    weeks = by_week.select("forecast_week").distinct()
    grid = dim.select("segment", "position").crossJoin(weeks)
    df = grid.join(by_week, ["segment", "forecast_week"], "left")
    return df.select("segment", "position", "forecast_week",
                     F.coalesce(F.col("avg_exposure"), F.lit(empty_exposure)).alias("exposure"),
                     F.coalesce(F.col("avg_des"), F.lit(empty_des)).alias("des"))


def segment_deep_dive(fmeta: DataFrame, exposure: DataFrame) -> DataFrame:
    meta = fmeta.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("forecast_fhs_day14").alias("mean_fhs_day14"),
        F.avg("forecast_fhs_day30").alias("mean_fhs_day30"),
        F.avg("fhs_trend").alias("mean_fhs_trend"),
        F.avg("overdraft_days").alias("mean_overdraft_days"))
    exp = exposure.groupBy("segment").agg(
        F.avg("liquidity_exposure_pct").alias("mean_exposure"),
        F.avg("stress_exposure_pct").alias("mean_stress_exposure"),
        F.avg("median_fhs").alias("mean_median_fhs"))
    return meta.join(exp, "segment", "left").select(
        "segment", "customer_count", "mean_fhs_day14", "mean_fhs_day30", "mean_fhs_trend", "mean_overdraft_days",
        "mean_exposure", "mean_stress_exposure", "mean_median_fhs")


def _gap_to_naive(seg_forecast: DataFrame, naive: DataFrame) -> DataFrame:
    return seg_forecast.select("segment", "date", "balance_pred").join(naive, ["segment", "date"]) \
        .withColumn("_div", F.col("balance_pred") - F.col("naive_balance"))


def market_divergence(seg_forecast: DataFrame, naive: DataFrame, alert: float = 50.0,
                      annotate: float = 100.0, min_days: int = 14) -> DataFrame:
    """Mean forecast-minus-baseline per segment, with direction, alert and annotation flags.

    The annotation is anchored on the (min_days + 1)-th forecast date.
    """
    df = _gap_to_naive(seg_forecast, naive)
    w = Window.partitionBy("segment").orderBy("date")
    df = df.withColumn("_rn", F.row_number().over(w))
    agg = df.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("_div").alias("mean_divergence"),
        F.max(F.when(F.col("_rn") == min_days + 1, F.col("date"))).alias("_anchor"))
    m = F.col("mean_divergence")
    flag = (F.abs(m) > annotate) & (F.col("n_days") > min_days)
    return agg.select(
        "segment", "n_days", "mean_divergence",
        F.when(m > 0, "above").when(m < 0, "below").otherwise("flat").alias("direction"),
        (F.abs(m) > alert).alias("alert"), flag.alias("annotate"),
        F.when(flag, F.col("_anchor")).alias("anchor_date"))


def forecast_vs_naive_rmse(seg_forecast: DataFrame, naive: DataFrame) -> DataFrame:
    df = _gap_to_naive(seg_forecast, naive)
    return df.groupBy("segment").agg(F.count(F.lit(1)).alias("n_days"),
                                     F.sqrt(F.avg(F.pow(F.col("_div"), 2))).alias("rmse"))


def segment_timeline(summary: DataFrame, seg_forecast: DataFrame, naive: DataFrame,
                     p: RiskParams = DEFAULT) -> DataFrame:
    """History of median balance followed by the forecast with band, baseline and stressed line."""
    hist = summary.where(F.col("segment").isNotNull()).select(
        "segment", "date", F.lit("history").alias("kind"), F.col("median_balance").alias("value"))
    fut = seg_forecast.join(naive, ["segment", "date"], "left").select(
        "segment", "date", F.lit("forecast").alias("kind"), F.col("balance_pred").alias("value"),
        F.col("balance_lower").alias("lower"), F.col("balance_upper").alias("upper"),
        F.col("naive_balance").alias("naive"), ((1.0 - p.stress_shock) * F.col("balance_pred")).alias("stressed"))
    both = hist.unionByName(fut, allowMissingColumns=True)
    start = seg_forecast.groupBy("segment").agg(F.min("date").alias("forecast_start"))
    return both.join(start, "segment", "left").select(
        "segment", "date", "kind", "value", "lower", "upper", "naive", "stressed", "forecast_start")


def customer_timeline(pop: DataFrame, forecast: DataFrame, anoms: DataFrame) -> DataFrame:
    """Actual balances marked with anomaly severity, followed by the forecast path."""
    actual = pop.select("customer_id", "date", F.lit("actual").alias("kind"), F.col("balance").alias("value")) \
        .join(anoms.select("customer_id", "date", "anomaly_severity"), ["customer_id", "date"], "left")
    fut = forecast.select("customer_id", "date", F.lit("forecast").alias("kind"),
                          F.col("balance_pred").alias("value"), F.col("balance_lower").alias("lower"),
                          F.col("balance_upper").alias("upper"))
    return actual.unionByName(fut, allowMissingColumns=True).select(
        "customer_id", "date", "kind", "value", "lower", "upper", "anomaly_severity")
