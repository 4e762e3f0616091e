"""How well forecasts and warnings of the past came true.

All cut-offs are handled together. The history of a cut-off is a prefix of the same daily rows, so segment
lines and medians are grouped by cut-off, and each account's state at a cut-off is a running value of its own
days. An account's forecasts and the balances that followed meet inside its own rows: beyond gathering those
once, nothing but the small segment paths is joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liqscope.operators.forecast import linear_trend_forecast
from liqscope.operators.quantiles import exact_percentiles
from liqscope.params import DEFAULT, RiskParams


def forecast_outcomes(pop: DataFrame, summary: DataFrame, cutoffs: Sequence[dt.date], p: RiskParams = DEFAULT) -> DataFrame:
    """Every customer forecast made at each cut-off, next to the balance of that day.

    The forecasts are those of `customer_forecast` over the days up to the cut-off. Columns: cutoff, customer_id,
    segment, date, balance, last_balance (at the cut-off), naive_balance, balance_pred, balance_lower, balance_upper.
    """
    held = F.explode(F.filter(F.array(*[F.lit(c) for c in cutoffs]), lambda c: c >= F.col("date")))
    upto = lambda rows, *cols: rows.where(F.col("segment").isNotNull()).select(held.alias("cutoff"), "segment", *cols)
    path = linear_trend_forecast(upto(summary, "date", "median_balance"), ["cutoff", "segment"], "median_balance", p)
    medians = exact_percentiles(upto(pop, "balance"), ["cutoff", "segment"], "balance", {"middle": 0.5}).drop("n")
    path = path.join(medians, ["cutoff", "segment"]).select(
        "cutoff", "segment", "date", *[(F.col(c) - F.col("middle")).alias(c) for c in ("balance_pred", "balance_lower", "balance_upper")])

    own = Window.partitionBy("customer_id")
    recent = own.orderBy("date").rowsBetween(-(p.naive_window - 1), 0)
    state = F.when(F.col("date").isin(list(cutoffs)), F.struct(
        F.col("date").alias("cutoff"), F.col("balance").alias("last_balance"), F.avg("balance").over(recent).alias("naive_balance")))
    rows = (pop.where(F.col("segment").isNotNull()).select("customer_id", "segment", "date", "balance", state.alias("state"))
            .withColumn("states", F.collect_list("state").over(own)))  # one entry a cut-off
    ahead = F.filter("states", lambda s: (s["cutoff"] < F.col("date")) & (F.date_add(s["cutoff"], p.horizon) >= F.col("date")))
    rows = rows.select("customer_id", "segment", "date", "balance", F.explode(ahead).alias("s")).select("*", "s.*").drop("s")
    return rows.join(path, ["cutoff", "segment", "date"]).select(
        "cutoff", "customer_id", "segment", "date", "balance", "last_balance", "naive_balance",
        *[(F.col(c) + F.col("last_balance")).alias(c) for c in ("balance_pred", "balance_lower", "balance_upper")])


def forecast_accuracy(outcomes: DataFrame) -> DataFrame:
    """Per cut-off and segment: error of the forecast and of the naive baseline, and how often the band held."""
    rmse = lambda c: F.sqrt(F.avg(F.pow(F.col("balance") - F.col(c), 2)))
    inside = F.col("balance").between(F.col("balance_lower"), F.col("balance_upper"))
    found = outcomes.groupBy("cutoff", "segment").agg(
        F.count("*").alias("n"), rmse("balance_pred").alias("rmse"), rmse("naive_balance").alias("naive_rmse"),
        (100.0 * F.count_if(inside) / F.count("*")).alias("coverage_pct"))
    return found.withColumn("beats_naive", F.col("rmse") < F.col("naive_rmse"))


def warning_accuracy(outcomes: DataFrame) -> DataFrame:
    """Per segment, and in row '*' over all: how many customers were warned of an overdraft and how many had one.

    Customers already below zero at the cut-off do not count. The lead is the time from the cut-off to the
    first day below zero.
    """
    lead = F.min(F.when(F.col("balance") < 0, F.datediff("date", "cutoff")))
    customers = outcomes.where(F.col("last_balance") >= 0).groupBy("cutoff", "customer_id", "segment").agg(
        F.bool_or(F.col("balance_lower") < 0).alias("warned"), lead.alias("lead"))
    hit = F.col("warned") & F.col("lead").isNotNull()
    found = customers.rollup("segment").agg(
        F.count("*").alias("n_customers"), F.count_if("warned").alias("n_warned"), F.count("lead").alias("n_overdrawn"),
        F.count_if(hit).alias("n_hits"), F.avg(F.when(hit, F.col("lead"))).alias("mean_lead_days"))
    return found.select(
        F.coalesce("segment", F.lit("*")).alias("segment"), "n_customers", "n_warned", "n_overdrawn", "n_hits",
        F.try_divide("n_hits", "n_warned").alias("precision"), F.try_divide("n_hits", "n_overdrawn").alias("recall"), "mean_lead_days")
