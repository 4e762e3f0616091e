"""Small daily summaries from which balances and activity of any period can be told.

Each segment and day keeps a quantile sketch of its balances and a sketch of the customers who were active.
Sketches merge, so a period is answered from the rows of its days, and a new day adds rows without touching
those of others. Ranks are off by about 0.4% of the period's rows and distinct customers by about 1%.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liqscope.operators.panel import account_master, valid_daily_flows
from liqscope.params import DEFAULT, RiskParams

#: Size of the quantile sketches, and the logarithm of that of the customer sketches.
BALANCE_SIZE = 800
CUSTOMER_SIZE = 14

Period = tuple[dt.date, dt.date]


def daily_sketches(pop: DataFrame, txns: DataFrame, accounts: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """(segment, date, n, balances, customers) of every non-null segment and day of the population."""
    balances = pop.where("segment is not null").groupBy("segment", "date").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("balance", BALANCE_SIZE).alias("balances"))
    active = valid_daily_flows(txns, p).join(account_master(accounts), "customer_id").groupBy("segment", "date").agg(
        F.hll_sketch_agg("customer_id", CUSTOMER_SIZE).alias("customers"))
    return balances.join(active, ["segment", "date"], "left")


def history_periods(p: RiskParams = DEFAULT) -> list[Period]:
    """The calendar months of the history, cut to it, and the whole history."""
    days = [p.span_start + dt.timedelta(days=i) for i in range(p.span_days)]
    months = sorted({(d.year, d.month) for d in days})
    own = lambda month: [d for d in days if (d.year, d.month) == month]
    return [(own(m)[0], own(m)[-1]) for m in months] + [(p.span_start, p.span_end)]


def period_summary(sketches: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Balance quartiles and active customers of each segment and period, from daily sketches alone."""
    listed = F.array(*[F.struct(F.lit(a).alias("period_start"), F.lit(b).alias("period_end")) for a, b in periods])
    inside = F.filter(listed, lambda r: F.col("date").between(r["period_start"], r["period_end"]))
    days = sketches.withColumn("period", F.explode(inside)).select("*", "period.*")
    merged = days.groupBy("segment", "period_start", "period_end").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("balances").alias("balances"), F.hll_union_agg("customers").alias("customers"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("balances", F.lit(q))
    return merged.select("segment", "period_start", "period_end", "n", quantile(0.25).alias("p25"), quantile(0.5).alias("p50"),
                         quantile(0.75).alias("p75"), F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).alias("active_customers"))
