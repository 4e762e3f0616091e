"""Per-customer and per-segment summaries of the population.

The population is clustered by customer_id, so every per-customer
aggregate and window here runs without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liqscope.functions.columns import risk_tier
from liqscope.operators.quantiles import exact_percentiles
from liqscope.params import DEFAULT, RiskParams


def customer_profiles(pop: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """customer_id, segment, risk_tier, avg_fhs, green_days, n_days."""
    agg = pop.groupBy("customer_id").agg(
        F.max("segment").alias("segment"),
        F.avg("fhs").alias("avg_fhs"),
        F.count_if(F.col("fhs") >= p.green_from).alias("green_days"),
        F.count(F.lit(1)).alias("n_days"))
    return agg.select("customer_id", "segment",
                      risk_tier(F.col("avg_fhs"), p.tier_high_below, p.tier_medium_below).alias("risk_tier"),
                      "avg_fhs", "green_days", "n_days")


def segment_daily_summary(pop: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """Per non-null segment and date: exact median balance, mean score, percent in danger."""
    rows = pop.where(F.col("segment").isNotNull())
    means = rows.groupBy("segment", "date").agg(
        F.avg("fhs").alias("mean_fhs"),
        (100.0 * F.count_if(F.col("fhs") < p.danger_below) / F.count(F.lit(1))).alias("pct_fhs_danger"))
    medians = exact_percentiles(rows, ["segment", "date"], "balance", {"median_balance": 0.5})
    return means.join(medians.drop("n"), ["segment", "date"], "left").select(
        "date", "segment", "median_balance", "mean_fhs", "pct_fhs_danger")


def latest_snapshot(pop: DataFrame) -> DataFrame:
    """Each customer's row on its latest date."""
    cols = [c for c in pop.columns if c != "customer_id"]
    return (pop.groupBy("customer_id")
            .agg(F.max_by(F.struct(*cols), F.col("date")).alias("_r"))
            .select("customer_id", "_r.*"))


def with_row_index(df: DataFrame, key: str, order: str = "date", name: str = "_i") -> DataFrame:
    """0-based position of each row in its key's `order` order."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(order)) - 1)


def _slope(y: str, x: str = "_i"):
    """Least-squares slope of y on x; 0 when x does not vary (one row)."""
    return F.coalesce(F.regr_slope(F.col(y), F.col(x)), F.lit(0.0))


def _sample_std(c: str):
    """Sample standard deviation; 0 for a single row."""
    return F.coalesce(F.stddev_samp(c), F.lit(0.0))


def customer_features(pop: DataFrame) -> DataFrame:
    """The fourteen per-customer model features, plus segment and bal_cv."""
    indexed = with_row_index(pop, "customer_id")
    agg = indexed.groupBy("customer_id").agg(
        F.avg("balance").alias("bal_mean"),
        _sample_std("balance").alias("bal_std"),
        F.min("balance").alias("bal_min"),
        F.max("balance").alias("bal_max"),
        F.max_by("balance", "date").alias("bal_last"),
        _slope("balance").alias("bal_trend"),
        F.avg("fhs").alias("fhs_mean"),
        _sample_std("fhs").alias("fhs_std"),
        F.max_by("fhs", "date").alias("fhs_last"),
        F.avg("liquidity_runway").alias("runway_mean"),
        F.max_by("liquidity_runway", "date").alias("runway_last"),
        F.avg("spend_velocity_ratio").alias("vel_mean"),
        F.max("spend_velocity_ratio").alias("vel_max"),
        F.max("segment").alias("segment"))
    cv = F.when(F.col("bal_mean") == 0, F.lit(0.0)).otherwise(F.col("bal_std") / F.abs(F.col("bal_mean")))
    return agg.withColumn("bal_cv", cv)
