"""Closed-form forecasts: straight-line trends, naive baselines, top-down customer paths.

A least-squares line per key is two aggregates over data clustered by key:
slope = regr_slope(y, i) and intercept = mean(y) - slope * mean(i); the
population std of its residuals needs one more pass over the same rows.
Forecast rows are generated with `sequence` + `posexplode` next to the
fitted parameters, so no per-key Python runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liqscope.functions.columns import clip, forecast_week
from liqscope.operators.quantiles import exact_percentiles
from liqscope.params import DEFAULT, RiskParams

LINEAR = "linear_trend"


def fit_lines(series: DataFrame, keys: Sequence[str], y: str, order: str = "date") -> DataFrame:
    """Per key: n, slope b, intercept a (on index 0..n-1 in `order` order), residual population std r,
    the last `order` value and the last y."""
    keys = list(keys)
    w_idx = Window.partitionBy(*keys).orderBy(order)
    whole = Window.partitionBy(*keys)
    df = series.where(F.col(y).isNotNull()).withColumn("_i", F.row_number().over(w_idx) - 1)
    b = F.coalesce(F.regr_slope(F.col(y), F.col("_i")).over(whole), F.lit(0.0))
    df = df.withColumn("_b", b).withColumn("_a", F.avg(y).over(whole) - F.col("_b") * F.avg("_i").over(whole))
    resid2 = F.pow(F.col(y) - (F.col("_a") + F.col("_b") * F.col("_i")), 2)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("_b").alias("b"),
        F.first("_a").alias("a"),
        F.sqrt(F.avg(resid2)).alias("r"),
        F.max(order).alias("last_date"),
        F.max_by(F.col(y), F.col(order)).alias("last_value"))


def linear_trend_forecast(series: DataFrame, keys: Sequence[str], y: str, p: RiskParams = DEFAULT,
                          order: str = "date") -> DataFrame:
    """Straight-line forecast `p.horizon` days past each key's last date with an 80% band.

    Keys with fewer than `p.min_points` points give no rows.
    """
    keys = list(keys)
    fits = fit_lines(series, keys, y, order).where(F.col("n") >= p.min_points)
    rows = fits.select(*keys, "n", "a", "b", "r", "last_date",
                       F.posexplode(F.sequence(F.lit(1), F.lit(p.horizon))).alias("h", "_d"))
    pred = F.col("a") + F.col("b") * (F.col("n") + F.col("h"))
    return rows.select(
        *keys,
        F.date_add(F.col("last_date"), F.col("_d")).alias("date"),
        F.col("h").cast("int").alias("forecast_index"),
        forecast_week(F.col("h")).alias("forecast_week"),
        pred.alias("balance_pred"),
        (pred - p.band_z * F.col("r")).alias("balance_lower"),
        (pred + p.band_z * F.col("r")).alias("balance_upper"),
        F.col("r").alias("residual_std"),
        F.lit(LINEAR).alias("method"))


def segment_linear_forecast(summary: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """Line forecast of each segment's median balance (segment_daily_summary)."""
    return linear_trend_forecast(summary.where(F.col("segment").isNotNull()), ["segment"], "median_balance", p)


def segment_naive_baseline(summary: DataFrame, seg_forecast: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """Mean of each segment's last `p.naive_window` median balances, carried over its forecast dates."""
    last_first = Window.partitionBy("segment").orderBy(F.col("date").desc())
    naive = (summary.where(F.col("segment").isNotNull())
             .withColumn("_rn", F.row_number().over(last_first))
             .where(F.col("_rn") <= p.naive_window)
             .groupBy("segment").agg(F.avg("median_balance").alias("naive_balance")))
    return seg_forecast.select("segment", "date").join(naive, "segment").select("segment", "date", "naive_balance")


def customer_anchors(pop: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """Per customer: segment, last date, last balance and mean of the last `p.naive_window` balances."""
    last_first = Window.partitionBy("customer_id").orderBy(F.col("date").desc())
    return (pop.withColumn("_rn", F.row_number().over(last_first))
            .groupBy("customer_id").agg(
                F.max("segment").alias("segment"),
                F.max("date").alias("last_date"),
                F.max_by("balance", "date").alias("last_balance"),
                F.avg(F.when(F.col("_rn") <= p.naive_window, F.col("balance"))).alias("naive_balance")))


def customer_forecast(pop: DataFrame, seg_forecast: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """Top-down customer forecast from a segment forecast.

    offset = customer's last balance - exact median of all the segment's
    population balances; the customer's path is the segment path + offset,
    with the same band. Flags: overdraft if the lower bound is below 0,
    spike if the prediction exceeds `p.spike_ratio` x the last balance.
    """
    medians = exact_percentiles(pop.where(F.col("segment").isNotNull()), ["segment"], "balance",
                                {"_seg_median": 0.5}).drop("n")
    anchors = customer_anchors(pop, p).where(F.col("segment").isNotNull()).join(medians, "segment")
    anchors = anchors.withColumn("_off", F.col("last_balance") - F.col("_seg_median"))
    seg = seg_forecast.select("segment", "date", F.col("balance_pred").alias("_sp"),
                              F.col("balance_lower").alias("_sl"), F.col("balance_upper").alias("_su"))
    df = anchors.join(seg, "segment")
    pred = F.col("_sp") + F.col("_off")
    return df.select(
        "customer_id", "date", "segment",
        pred.alias("balance_pred"),
        (F.col("_su") + F.col("_off")).alias("balance_upper"),
        (F.col("_sl") + F.col("_off")).alias("balance_lower"),
        "naive_balance",
        ((1.0 - p.stress_shock) * pred).alias("balance_stressed"),
        ((F.col("_sl") + F.col("_off")) < 0).alias("ews_overdraft_flag"),
        (pred > p.spike_ratio * F.col("last_balance")).alias("ews_seasonal_spike"))


def drift_forecast(pop: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """Per customer: last balance extended along its own fitted slope, with an 80% band."""
    fits = fit_lines(pop, ["customer_id"], "balance")
    rows = fits.select("customer_id", "b", "r", "last_date", "last_value",
                       F.posexplode(F.sequence(F.lit(1), F.lit(p.horizon))).alias("i", "_d"))
    pred = F.col("last_value") + F.col("b") * F.col("i")
    return rows.select("customer_id", F.date_add(F.col("last_date"), F.col("_d")).alias("date"),
                       pred.alias("balance_pred"),
                       (pred - p.band_z * F.col("r")).alias("balance_lower"),
                       (pred + p.band_z * F.col("r")).alias("balance_upper"))


def score_lines(pop: DataFrame) -> DataFrame:
    """Per customer: the least-squares line of fhs on day index (n, a, b), segment and last fhs."""
    fits = fit_lines(pop, ["customer_id"], "fhs")
    seg = pop.groupBy("customer_id").agg(F.max("segment").alias("segment"))
    return fits.join(seg, "customer_id").select("customer_id", "segment", "n", "a", "b",
                                                F.col("last_value").alias("fhs_last"), "last_date")


def projected_score(a, b, n, k) -> "F.Column":
    """The fhs line evaluated k days after the last history day, clipped to 0-100."""
    return clip(a + b * (n - 1 + k), 0.0, 100.0)


def forecast_meta(pop: DataFrame, forecast: DataFrame, anoms: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """Per customer: projected score at days 14 and 30, its trend, overdraft days,
    lowest predicted balance and anomaly count."""
    d14, d30 = p.score_days
    lines = score_lines(pop)
    s14 = projected_score(F.col("a"), F.col("b"), F.col("n"), F.lit(d14))
    s30 = projected_score(F.col("a"), F.col("b"), F.col("n"), F.lit(d30))
    scores = lines.select("customer_id", "segment", s14.alias("forecast_fhs_day14"),
                          s30.alias("forecast_fhs_day30"), (s30 - F.col("fhs_last")).alias("fhs_trend"))
    fc = forecast.groupBy("customer_id").agg(
        F.count_if(F.col("balance_lower") < 0).alias("overdraft_days"),
        F.min("balance_pred").alias("min_forecast_balance"))
    an = anoms.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_anomalies"))
    out = scores.join(fc, "customer_id", "left").join(an, "customer_id", "left")
    return out.select("customer_id", "segment", "forecast_fhs_day14", "forecast_fhs_day30", "fhs_trend",
                      F.coalesce(F.col("overdraft_days"), F.lit(0)).cast("long").alias("overdraft_days"),
                      "min_forecast_balance",
                      F.coalesce(F.col("n_anomalies"), F.lit(0)).cast("long").alias("n_anomalies"))


def segment_exposure(forecast: DataFrame, pop: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """Per segment and forecast date: % of customers projected below zero, the same under
    stress, and the exact median projected score."""
    lines = score_lines(pop).select("customer_id", "n", "a", "b", "last_date")
    df = forecast.join(lines, "customer_id")
    h = F.datediff(F.col("date"), F.col("last_date")) - 1
    df = df.withColumn("_h", h).withColumn(
        "_score", projected_score(F.col("a"), F.col("b"), F.col("n"), F.col("_h") + 1))
    stressed = F.col("balance_lower") - p.stress_shock * F.abs(F.col("balance_pred"))
    rates = df.groupBy("segment", "date").agg(
        F.min("_h").alias("_h"),
        (100.0 * F.count_if(F.col("balance_lower") < 0) / F.count(F.lit(1))).alias("liquidity_exposure_pct"),
        (100.0 * F.count_if(stressed < 0) / F.count(F.lit(1))).alias("stress_exposure_pct"))
    med = exact_percentiles(df, ["segment", "date"], "_score", {"median_fhs": 0.5}).drop("n")
    out = rates.join(med, ["segment", "date"], "left")
    return out.select("segment", "date", forecast_week(F.col("_h")).alias("forecast_week"),
                      "liquidity_exposure_pct", "stress_exposure_pct", "median_fhs")


def segment_forecast_rollup(forecast: DataFrame) -> DataFrame:
    """Bottom-up: exact quartiles of customer predictions per segment and date, vs the naive median."""
    q = exact_percentiles(forecast, ["segment", "date"], "balance_pred",
                          {"p25_pred": 0.25, "median_pred": 0.5, "p75_pred": 0.75})
    naive = exact_percentiles(forecast, ["segment", "date"], "naive_balance", {"median_naive": 0.5}).drop("n")
    out = q.join(naive, ["segment", "date"], "left")
    return out.select("segment", "date", F.col("n").alias("n_customers"), "median_pred", "p25_pred", "p75_pred",
                      "median_naive", (F.col("median_pred") - F.col("median_naive")).alias("divergence"))
