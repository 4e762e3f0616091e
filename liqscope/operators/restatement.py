"""Which accounts' past changes when further bookings arrive.

Two states of the feed are compared by their daily flows, at most one row per account and day. Only accounts
with a difference are spread over the history to follow their balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liqscope.operators.panel import valid_daily_flows
from liqscope.params import DEFAULT, RiskParams


def restated_accounts(before: DataFrame, after: DataFrame, accounts: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """(customer_id, first_changed, changed_days, balance_before, balance_after) of every restated account.

    `before` and `after` are the records of both states. A day is changed if its inflow, outflow or balance
    differs; the balances are those of the last day.
    """
    now, then = valid_daily_flows(after, p), valid_daily_flows(before, p)
    states = now.withColumn("sign", F.lit(1)).union(then.withColumn("sign", F.lit(-1)))
    change = lambda c: F.sum(F.col(c) * F.col("sign"))
    only_now = F.when(F.col("sign") == 1, F.col("in_c") - F.col("out_c")).otherwise(0)
    daily = states.groupBy("customer_id", "date").agg(
        change("in_c").alias("in_c"), change("out_c").alias("out_c"), F.sum(only_now).alias("net"))
    differs = (F.col("in_c") != 0) | (F.col("out_c") != 0)
    entry = F.struct("date", F.struct(F.col("in_c"), F.col("out_c")).alias("flow"))
    changed = (daily.groupBy("customer_id").agg(F.sum("net").alias("net"), F.collect_list(F.when(differs, entry)).alias("changes"))
               .where(F.size("changes") > 0).join(accounts.select("customer_id", "opening_cents"), "customer_id"))
    flow = F.try_element_at(F.map_from_entries("changes"), F.col("date"))
    days = changed.select("customer_id", "opening_cents", "net", "changes",
                          F.explode(F.sequence(F.lit(p.span_start), F.lit(p.span_end))).alias("date"))
    days = days.select("customer_id", "date", (F.col("opening_cents") + F.col("net")).alias("end"), flow.isNotNull().alias("moved"),
                       F.coalesce(flow["in_c"] - flow["out_c"], F.lit(0)).alias("shift"))
    running = Window.partitionBy("customer_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("off", F.sum("shift").over(running))
    off = F.col("moved") | (F.col("off") != 0)
    return days.groupBy("customer_id").agg(
        F.min(F.when(off, F.col("date"))).alias("first_changed"), F.count_if(off).alias("changed_days"),
        ((F.max("end") - F.sum("shift")) / 100.0).alias("balance_before"), (F.max("end") / 100.0).alias("balance_after"))
