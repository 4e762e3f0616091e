"""What happens between paydays, in overdrafts and under income shocks.

The daily panel arrives clustered by account. Transactions are reduced to a few facts per account (its
paydays, the largest payment of each day) before they meet it, so the panel itself is not shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liqscope.operators.panel import valid_records
from liqscope.params import DEFAULT, RiskParams

PAYROLL = r"(?i)^\s*payroll\s*$"
#: Amounts this close to zero count as zero.
ZERO = 0.0001


def _pay_records(txns: DataFrame, p: RiskParams) -> DataFrame:
    return valid_records(txns, p, "channel").where((F.col("amount_cents") > 0) & F.col("channel").rlike(PAYROLL))


def paydays(txns: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """(customer_id, paydays): the dates on which an account received pay."""
    return _pay_records(txns, p).groupBy("customer_id").agg(F.collect_set("date").alias("paydays"))  # at most one a day of the span


def payday_gaps(panel: DataFrame, txns: DataFrame, p: RiskParams = DEFAULT, buffer: float = 200.0) -> DataFrame:
    """How low an account fell from each payday to the day before the next, and whether `buffer` would have held it up."""
    running = Window.partitionBy("customer_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    paid = F.when(F.array_contains("paydays", F.col("date")), F.col("date"))
    days = panel.join(paydays(txns, p).where(F.size("paydays") > 1), "customer_id").select(
        "customer_id", "segment", "date", "balance", F.last(paid, ignorenulls=True).over(running).alias("previous_payday"))
    gaps = days.where("previous_payday is not null").groupBy("customer_id", "previous_payday").agg(
        F.date_add(F.max("date"), 1).alias("payday"), F.first("segment").alias("segment"), F.min("balance").alias("lowest_balance"),
        F.min_by("date", F.struct("balance", "date")).alias("lowest_date"), F.count_if(F.col("balance") < 0).alias("days_below_zero"))
    low = F.col("lowest_balance")
    return gaps.where(F.col("payday") <= F.lit(p.span_end)).select(  # nothing is known of what follows the last payday
        "customer_id", "payday", "segment", "previous_payday", "lowest_balance", "lowest_date", "days_below_zero",
        ((low < 0) & (low >= -buffer)).alias("offer_buffer"))


def overdraft_episodes(panel: DataFrame, txns: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """Every unbroken run of days below zero with its depth and the largest payment of its first day."""
    running = Window.partitionBy("customer_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    runs = (panel.withColumn("above", F.count_if(F.col("balance") >= 0).over(running)).where(F.col("balance") < 0)
            .groupBy("customer_id", "above").agg(
                F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.first("segment").alias("segment"),
                F.count("*").alias("days"), F.min("balance").alias("lowest_balance")))
    spent = valid_records(txns, p, "channel").where(F.col("amount_cents") < 0)
    largest = F.max(F.struct((-F.col("amount_cents")).alias("cents"), (-F.col("txn_id")).alias("id"), "channel"))
    causes = spent.groupBy("customer_id", F.col("date").alias("start_date")).agg(largest.alias("cause"))
    return runs.join(causes, ["customer_id", "start_date"], "left").select(
        "customer_id", "start_date", "end_date", "segment", "days", "lowest_balance", (F.col("end_date") == F.lit(p.span_end)).alias("ongoing"),
        (-F.col("cause.id")).alias("cause_txn_id"), (F.col("cause.cents") / 100.0).alias("cause_amount"),
        F.lower(F.trim("cause.channel")).alias("cause_channel"))


def income_shock_stress(panel: DataFrame, shocks: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """Per shock, how many of the segment's customers would overdraw if the last `p.horizon` days recurred under it.

    A shock takes `income_cut` of all money in and adds `spend_rise` to all money out. An account's recent days
    travel as one short array, so that each shock is a pass over it.
    """
    recent = panel.where(F.col("date") > F.date_sub(F.lit(p.span_end), p.horizon)).groupBy("customer_id").agg(
        F.first("segment").alias("segment"), F.max_by("balance", "date").alias("balance"),
        F.sort_array(F.collect_list(F.struct("date", "inflow", "outflow"))).alias("flows"))

    def lowest(kept, spent):
        start = F.struct(F.col("balance").alias("now"), F.lit(float("inf")).alias("low"))
        step = lambda s, f: s["now"] + f["inflow"] * kept - f["outflow"] * spent
        return F.aggregate("flows", start, lambda s, f: F.struct(step(s, f).alias("now"), F.least(s["low"], step(s, f)).alias("low")))["low"]

    tried = recent.join(shocks, "segment").select(
        "shock_id", lowest(1 - F.col("income_cut"), 1 + F.col("spend_rise")).alias("low"), lowest(F.lit(1.0), F.lit(1.0)).alias("plain"))
    below = F.col("low") < -ZERO
    counts = tried.groupBy("shock_id").agg(
        F.count("*").alias("n_customers"), F.count_if(below).alias("n_overdrawn"),
        F.count_if(below & (F.col("plain") >= -ZERO)).alias("n_new"), F.sum(F.when(below, -F.col("low"))).alias("shortfall"))
    return shocks.join(counts, "shock_id", "left").select(
        "shock_id", "scenario", "segment", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_customers", "n_overdrawn", "n_new")],
        F.coalesce("shortfall", F.lit(0.0)).alias("shortfall"))


def payday_forecast(panel: DataFrame, txns: DataFrame, origins: Sequence[dt.date], p: RiskParams = DEFAULT,
                    slack: int = 3) -> DataFrame:
    """Every account's balance over the `p.horizon` days after each origin, from its own paydays and spending.

    Pay recurs on the same day of each month, with the mean of the months in which it came. All other flows go on
    at their daily mean, drawn towards zero as far as chance could explain it. The 80% band widens with the spread
    of those flows and lets pay come `slack` days early or late.

    An account's paydays, balances and means at the origins meet in one row of its own, so all origins cost one
    pass over the panel. Columns besides the forecast: `balance`, what followed (null after the panel's end);
    `naive_balance`, the mean of the last `p.naive_window` balances at the origin; `paid`, whether pay had come by then.
    """
    daily = _pay_records(txns, p).groupBy("customer_id", "date").agg((F.sum("amount_cents") / 100.0).alias("amount"))
    pay = daily.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("date", "amount"))).alias("pay"))
    days = panel.join(pay, "customer_id", "left").withColumn(
        "other", F.col("inflow") - F.col("outflow") - F.coalesce(F.try_element_at("pay", F.col("date")), F.lit(0.0)))

    def state(origin: dt.date) -> Column:
        upto = F.col("date") <= F.lit(origin)
        recent = upto & (F.col("date") > F.date_sub(F.lit(origin), p.naive_window))
        return F.struct(
            F.lit(origin).alias("origin"), F.count_if(upto).alias("n"), F.avg(F.when(upto, F.col("other"))).alias("mean"),
            F.var_pop(F.when(upto, F.col("other"))).alias("var"), F.max(F.when(F.col("date") == F.lit(origin), F.col("balance"))).alias("start"),
            F.avg(F.when(recent, F.col("balance"))).alias("naive_balance"))

    accounts = days.groupBy("customer_id").agg(
        F.map_entries(F.first("pay")).alias("pay"), F.array(*[state(o) for o in origins]).alias("states"),
        F.map_from_entries(F.collect_list(F.struct("date", "balance"))).alias("balances"))  # one entry a day of the span
    rows = accounts.select("customer_id", "pay", "balances", F.explode("states").alias("s")).select("customer_id", "balances", "s.*", F.filter(
        F.coalesce("pay", F.array().cast("array<struct<key:date,value:double>>")), lambda r: r["key"] <= F.col("s.origin")).alias("pay"))
    months = F.size(F.array_distinct(F.transform("pay", lambda r: F.trunc(r["key"], "month"))))
    certain = F.pow("mean", 2) / (F.pow("mean", 2) + F.col("var") / F.col("n"))
    rows = rows.withColumns({"months": months, "certain": F.when(F.col("mean") != 0, certain).otherwise(0.0)})
    rows = rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(p.horizon))).alias("ahead"))

    def due(shift: int) -> Column:
        """Pay expected from the origin to the forecast day moved by `shift`: one mean pay for each whole month since a payday."""
        until = F.greatest(F.date_add("origin", F.col("ahead") + shift), F.col("origin"))
        passed = lambda r: F.floor(F.months_between(until, r["key"])) - F.floor(F.months_between(F.col("origin"), r["key"]))
        return F.aggregate("pay", F.lit(0.0), lambda total, r: total + r["value"] * passed(r) / F.col("months"))

    drift = F.col("start") + F.col("mean") * F.col("certain") * F.col("ahead")
    spread = p.band_z * F.sqrt(F.col("var") * (F.col("ahead") + F.col("certain") * F.pow("ahead", 2) / F.col("n")))
    day = F.date_add("origin", F.col("ahead"))
    return rows.select(
        "customer_id", "origin", day.alias("date"), (drift + due(0)).alias("balance_pred"), (drift + due(-slack) - spread).alias("balance_lower"),
        (drift + due(slack) + spread).alias("balance_upper"), F.try_element_at("balances", day).alias("balance"), "naive_balance",
        (F.col("months") > 0).alias("paid"))


def payday_forecast_accuracy(forecast: DataFrame) -> DataFrame:
    """Per origin whose outcome is known: the forecast's mean absolute error over customers with pay as a share of the
    naive mean's, and the percentage of all balances inside the band."""
    error = lambda c: F.avg(F.when(F.col("paid"), F.abs(F.col("balance") - F.col(c))))
    inside = F.col("balance").between(F.col("balance_lower"), F.col("balance_upper"))
    return forecast.where("balance is not null").groupBy("origin").agg(
        F.count("*").alias("n"), F.try_divide(error("balance_pred"), error("naive_balance")).alias("error_ratio"),
        (100.0 * F.count_if(inside) / F.count("*")).alias("coverage_pct"))
