"""The customer-day population: balance plus runway, spend velocity and exposure score.

All measures are running values over the account's own days up to and
including the current one, computed in one window pass over the panel,
which is already clustered by customer_id (no shuffle).

Definitions (amounts in currency units):
- mo: running mean daily outflow, zero days included.
- liquidity_runway: 0 if balance <= 0; 365 if nothing was spent yet;
  else min(365, balance / mo).
- spend_velocity_ratio: mean outflow of the last 7 days (fewer at the span
  start) over mo; 1 if nothing was spent yet.
- income gap: running inflow / running outflow; 1 if nothing was spent yet.
- fhs (exposure score, 0-100, higher is healthier):
  100 * (0.40 c(balance/10000) + 0.25 c(runway/60) + 0.20 c((2 - velocity)/2) + 0.15 c(gap)),
  with c clipping to [0, 1].
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liqscope.functions.columns import clip01
from liqscope.operators.panel import panel_cents
from liqscope.params import DEFAULT, RiskParams

POPULATION_COLUMNS = ("customer_id", "date", "segment", "balance", "fhs",
                      "liquidity_runway", "spend_velocity_ratio")


def score_panel(cents: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """Add runway, velocity and exposure score to a cents panel (see module doc)."""
    by_day = Window.partitionBy("customer_id").orderBy("date")
    running = by_day.rowsBetween(Window.unboundedPreceding, 0)
    recent = by_day.rowsBetween(-(p.velocity_window - 1), 0)
    df = (cents
          .withColumn("_cum_out", F.sum("out_c").over(running))
          .withColumn("_cum_in", F.sum("in_c").over(running))
          .withColumn("_k", F.count(F.lit(1)).over(running))
          .withColumn("_recent_out", F.avg(F.col("out_c") / 100.0).over(recent)))
    balance = F.col("bal_c") / 100.0
    mo = (F.col("_cum_out") / 100.0) / F.col("_k")
    no_spend = F.col("_cum_out") == 0
    runway = (F.when(balance <= 0, F.lit(0.0))
              .when(no_spend, F.lit(p.runway_cap_days))
              .otherwise(F.least(F.lit(p.runway_cap_days), balance / mo)))
    velocity = F.when(no_spend, F.lit(1.0)).otherwise(F.col("_recent_out") / mo)
    gap = F.when(no_spend, F.lit(1.0)).otherwise(F.col("_cum_in") / F.col("_cum_out"))
    df = df.select("customer_id", "date", "segment", balance.alias("balance"),
                   runway.alias("liquidity_runway"), velocity.alias("spend_velocity_ratio"),
                   gap.alias("_gap"))
    fhs = 100.0 * (p.weight_buffer * clip01(F.col("balance") / p.buffer_full)
                   + p.weight_runway * clip01(F.col("liquidity_runway") / p.runway_full_days)
                   + p.weight_velocity * clip01((2.0 - F.col("spend_velocity_ratio")) / 2.0)
                   + p.weight_income * clip01(F.col("_gap")))
    return df.withColumn("fhs", fhs).select(*POPULATION_COLUMNS)


def population(txns: DataFrame, accounts: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """customer_id, date, segment, balance, fhs, liquidity_runway, spend_velocity_ratio."""
    return score_panel(panel_cents(txns, accounts, p), p)
