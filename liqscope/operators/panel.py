"""From the raw transaction feed to one validated row per account and day.

Plan, and why it holds at scale:

1. Redelivered records collapse to one row per txn_id (the last booked).
   That is a shuffle on txn_id, which spreads evenly however skewed the
   accounts are, and `max_by` combines map-side first.
2. Valid records are summed per (customer_id, day) with partial
   aggregation, so even an account owning a third of the feed reaches the
   shuffle as at most one row per day and map task.
3. Each account's daily flows are gathered into a map of at most
   `span_days` entries (a fixed bound), joined to the account master on
   customer_id, and expanded over the span. The dense panel, the largest
   derived table, is therefore produced already clustered by customer and
   is never shuffled; the running-balance window reuses that clustering.

Unknown accounts fall out at the join in step 3, so no per-transaction join
against the account master is needed to build the panel. Only the quarantine
list, which must name each rejected record, has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liqscope.functions.columns import normalize_segment
from liqscope.params import DEFAULT, RiskParams

RECORD_COLUMNS = ("txn_id", "customer_id", "ts", "booked_at", "amount_cents")


def latest_records(txns: DataFrame, *extra: str) -> DataFrame:
    """One row per txn_id: the record with the latest booked_at.

    A window keeps this to one shuffle on txn_id and a sort on the reduce
    side; records with equal txn_id and booked_at are copies, so ties are
    harmless.
    """
    last_first = Window.partitionBy("txn_id").orderBy(F.col("booked_at").desc())
    return (txns.where(F.col("txn_id").isNotNull())
            .select(*RECORD_COLUMNS, *extra)
            .withColumn("_rn", F.row_number().over(last_first))
            .where(F.col("_rn") == 1)
            .drop("_rn"))


def _value_date(ts: Column) -> Column:
    return F.to_date(ts)


def _complete_in_span(p: RiskParams) -> Column:
    d = _value_date(F.col("ts"))
    return (F.col("customer_id").isNotNull() & F.col("ts").isNotNull() & F.col("amount_cents").isNotNull()
            & (d >= F.lit(p.span_start)) & (d <= F.lit(p.span_end)))


def account_master(accounts: DataFrame) -> DataFrame:
    """customer_id, cleaned segment and opening balance in cents."""
    return accounts.select("customer_id", normalize_segment(F.col("segment")).alias("segment"),
                           "opening_cents")


def quarantine(txns: DataFrame, accounts: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """Every kept record the panel rejects, with the first reason that applies.

    Repeats are removed once. Spark's adaptive execution splits the records of a very busy account at the join.
    """
    recs = latest_records(txns)
    known = accounts.select("customer_id").where(F.col("customer_id").isNotNull()) \
        .dropDuplicates(["customer_id"]).withColumn("_known", F.lit(True))
    tagged = recs.join(known, "customer_id", "left")
    d = _value_date(F.col("ts"))
    reason = (F.when(F.col("customer_id").isNull(), "missing_customer")
              .when(F.col("ts").isNull(), "missing_ts")
              .when(F.col("amount_cents").isNull(), "missing_amount")
              .when(F.col("_known").isNull(), "unknown_customer")
              .when(d < F.lit(p.span_start), "before_span")
              .when(d > F.lit(p.span_end), "after_span"))
    return (tagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*RECORD_COLUMNS, "reason"))


def valid_records(txns: DataFrame, p: RiskParams = DEFAULT, *extra: str) -> DataFrame:
    """Complete records in the span with their value `date`. Unknown accounts are still present."""
    return latest_records(txns, *extra).where(_complete_in_span(p)).withColumn("date", _value_date(F.col("ts")))


def valid_daily_flows(txns: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """Per (customer_id, date) in the span: inflow and outflow in cents and distinct records.

    Unknown accounts are still present; they drop out when joined to the master.
    """
    amt = F.col("amount_cents")
    days = txns.withColumn("ts", _value_date(F.col("ts")))  # the time of day would only make the shuffle larger
    return (valid_records(days, p).groupBy("customer_id", "date")
            .agg(F.sum(F.when(amt > 0, amt).otherwise(0)).alias("in_c"),
                 F.sum(F.when(amt < 0, -amt).otherwise(0)).alias("out_c"),
                 F.count(F.lit(1)).alias("n_txns")))


def panel_cents(txns: DataFrame, accounts: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """Dense panel in cents: customer_id, date, segment, in_c, out_c, bal_c, day_no.

    The output is clustered by customer_id and sorted by date within it.
    """
    flows = valid_daily_flows(txns, p)
    per_account = flows.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("date", F.struct("in_c", "out_c")))).alias("_flows"))
    master = account_master(accounts)
    days = (master.join(per_account, "customer_id", "left")
            .select("customer_id", "segment", "opening_cents", "_flows",
                    F.posexplode(F.sequence(F.lit(p.span_start), F.lit(p.span_end))).alias("day_no", "date")))
    f = F.try_element_at(F.col("_flows"), F.col("date"))
    days = days.select("customer_id", "date", "segment", "opening_cents", "day_no",
                       F.coalesce(f["in_c"], F.lit(0)).alias("in_c"),
                       F.coalesce(f["out_c"], F.lit(0)).alias("out_c"))
    running = Window.partitionBy("customer_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("bal_c", F.col("opening_cents") + F.sum(F.col("in_c") - F.col("out_c")).over(running)) \
        .drop("opening_cents")


def daily_panel(txns: DataFrame, accounts: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """One row per account and span day with inflow, outflow and end-of-day balance (currency units)."""
    cents = panel_cents(txns, accounts, p)
    return cents.select("customer_id", "date", "segment",
                        (F.col("in_c") / 100.0).alias("inflow"),
                        (F.col("out_c") / 100.0).alias("outflow"),
                        (F.col("bal_c") / 100.0).alias("balance"))


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Rejected records per reason and value day; records without a value time are a group of their own."""
    return rejected.groupBy("reason", _value_date(F.col("ts")).alias("value_date")).agg(F.count("*").alias("n_txns"))
