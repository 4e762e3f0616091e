"""What-if spend scenarios and stress tests on the customer forecast.

Scenario grids are small by nature (a handful of spend amounts), while the
forecast grows with the customer base. Each customer's forecast is reduced
to the values a scenario needs before it is paired with the scenarios, so
the pairing emits customers x scenarios rows, never days x scenarios,
except in `spend_scenario`, whose output is by definition every path under
every scenario.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PATH_COLUMNS = ("balance_pred", "balance_upper", "balance_lower", "naive_balance", "balance_stressed")


def spend_scenario(forecast: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every forecast row under every scenario: each path shifted down by the immediate spend."""
    sc = scenarios.select("scenario_id", "spend_amount")
    df = forecast.crossJoin(sc)
    return df.select("customer_id", "date", "scenario_id",
                     *[(F.col(c) - F.col("spend_amount")).alias(c) for c in PATH_COLUMNS])


def stress_breach(forecast: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per customer and scenario: lowest stressed balance after the spend, and whether it is below 0."""
    low = forecast.groupBy("customer_id").agg(F.min("balance_stressed").alias("_min_stressed"))
    df = low.crossJoin(scenarios.select("scenario_id", "spend_amount"))
    after = F.col("_min_stressed") - F.col("spend_amount")
    return df.select("customer_id", "scenario_id", "spend_amount", after.alias("min_stressed_after"),
                     (after < 0).alias("breach"))


def scenario_breach_rates(breach: DataFrame, customers: DataFrame) -> DataFrame:
    """Per segment and scenario: customers, how many breach, and the percentage.

    `customers` maps customer_id to segment; null segments are left out.
    """
    seg = customers.select("customer_id", "segment").where(F.col("segment").isNotNull())
    df = breach.join(seg, "customer_id")
    out = df.groupBy("segment", "scenario_id").agg(
        F.first("spend_amount").alias("spend_amount"),
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("breach")).alias("breaching"))
    return out.withColumn("breach_pct", 100.0 * F.col("breaching") / F.col("customers"))


def overdraft_zone(forecast: DataFrame, amount: float = 0.0) -> DataFrame:
    """Forecast days whose lower band minus `amount` is below zero, with the depth."""
    depth = F.col("balance_lower") - F.lit(float(amount))
    return forecast.where(depth < 0).select("customer_id", "date", "balance_lower", depth.alias("depth"))


def forecast_at_day(customers: DataFrame, forecast: DataFrame, n: int = 14) -> DataFrame:
    """balance_pred on each customer's n-th forecast date (1-based); 0 if there is none."""
    w = Window.partitionBy("customer_id").orderBy("date")
    nth = (forecast.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == n)
           .select("customer_id", F.col("balance_pred").alias("_v")))
    ids = customers.select("customer_id").distinct()
    return ids.join(nth, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("_v"), F.lit(0.0)).alias("balance_day_n"))


def flag_counts(forecast: DataFrame) -> DataFrame:
    """Per customer: overdraft and spike day counts."""
    return forecast.groupBy("customer_id").agg(
        F.max("segment").alias("segment"),
        F.count_if(F.col("ews_overdraft_flag")).alias("overdraft_days"),
        F.count_if(F.col("ews_seasonal_spike")).alias("spike_days"))
