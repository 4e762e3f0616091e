"""Early-warning anomalies and the views built on them.

`zscore_anomalies` compares every customer-day with the customer's whole
history; `trailing_anomalies` compares each day of a hold-out month with
the last week before it; `band_anomalies` backtests the forecast band.
All per-customer statistics are windows or aggregates over data already
clustered by customer_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liqscope.functions.columns import day_month, day_month_year
from liqscope.params import DEFAULT, RiskParams

ANOMALY_COLUMNS = ("customer_id", "date", "segment", "actual_balance", "yhat", "yhat_lower",
                   "anomaly_severity")
CRITICAL = "CRITICAL_EWS"
HIGH_VARIANCE = "HIGH_VARIANCE"
NORMAL = "NORMAL"


def zscore_anomalies(pop: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """Customer-days far from the customer's own mean balance.

    CRITICAL_EWS if below mean - 1.28 std or |z| > 2; HIGH_VARIANCE if
    |z| > 1.5; customers with one row or a constant balance give nothing.
    """
    whole = Window.partitionBy("customer_id")
    df = (pop.withColumn("_m", F.avg("balance").over(whole))
          .withColumn("_s", F.stddev_samp("balance").over(whole))
          .where(F.col("_s").isNotNull() & (F.col("_s") > 0)))
    z = F.abs((F.col("balance") - F.col("_m")) / F.col("_s"))
    lower = F.col("_m") - p.band_z * F.col("_s")
    severity = (F.when((F.col("balance") < lower) | (z > p.critical_z), CRITICAL)
                .when(z > p.high_variance_z, HIGH_VARIANCE))
    out = df.select("customer_id", "date", "segment", F.col("balance").alias("actual_balance"),
                    F.col("_m").alias("yhat"), lower.alias("yhat_lower"),
                    severity.alias("anomaly_severity"))
    return out.where(F.col("anomaly_severity").isNotNull())


def with_segment_labels(df: DataFrame, dim: DataFrame, default_action: str = "Monitor") -> DataFrame:
    """Add label (the code itself if unknown), opportunity and action (a default if unknown)."""
    d = dim.select("segment", F.col("label").alias("_label"), F.col("opportunity").alias("_opp"),
                   F.col("action").alias("_action"))
    joined = df.join(d, "segment", "left")
    return (joined.withColumn("label", F.coalesce(F.col("_label"), F.col("segment")))
            .withColumn("opportunity", F.col("_opp"))
            .withColumn("action", F.coalesce(F.col("_action"), F.lit(default_action)))
            .drop("_label", "_opp", "_action"))


def ews_console(anoms: DataFrame, dim: DataFrame, limit: int = 10) -> DataFrame:
    """The `limit` largest critical breaches with segment label and action.

    breach = yhat_lower - actual, rounded half-even to a whole unit and
    floored at 0; ties are broken by customer_id, then date.
    """
    crit = anoms.where(F.col("anomaly_severity") == CRITICAL)
    breach = F.greatest(F.bround(F.col("yhat_lower") - F.col("actual_balance"), 0), F.lit(0.0))
    rows = with_segment_labels(crit.withColumn("breach", breach), dim)
    top = rows.orderBy(F.col("breach").desc(), "customer_id", "date").limit(limit)
    return top.select(F.lit("P1").alias("priority"), "customer_id", "date",
                      F.col("label").alias("segment_label"),
                      day_month_year(F.col("date")).alias("display_date"), "breach", "action")


def critical_anomalies(anoms: DataFrame, profiles: DataFrame, limit: int = 20) -> DataFrame:
    """The `limit` critical anomalies furthest below their lower bound, with risk tier."""
    crit = anoms.where(F.col("anomaly_severity") == CRITICAL)
    joined = crit.join(profiles.select("customer_id", "risk_tier"), "customer_id", "left")
    joined = joined.withColumn("breach", F.col("yhat_lower") - F.col("actual_balance"))
    return (joined.orderBy(F.col("breach").desc(), "customer_id", "date").limit(limit)
            .select("customer_id", "date", "segment", "actual_balance", "yhat_lower", "breach", "risk_tier"))


def anomaly_counts(anoms: DataFrame) -> DataFrame:
    """Counts per severity and segment, plus one 'ALL' total per severity (one rollup pass)."""
    r = anoms.rollup("anomaly_severity", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g"))
    r = r.where(F.col("_g") < 3)
    return r.select("anomaly_severity",
                    F.when(F.col("_g") == 1, "ALL").otherwise("SEGMENT").alias("segment_scope"),
                    F.when(F.col("_g") == 1, F.lit(None).cast("string")).otherwise(F.col("segment"))
                    .alias("segment"),
                    "n")


def breach_stats(anoms: DataFrame) -> DataFrame:
    """Per segment: how far anomalous balances fall below the lower bound, and value ranges."""
    breach = F.col("yhat_lower") - F.col("actual_balance")
    return anoms.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(breach).alias("mean_breach"),
        F.max(breach).alias("max_breach"),
        F.min("actual_balance").alias("min_actual"),
        F.max("actual_balance").alias("max_actual"),
        F.min("yhat").alias("min_expected"),
        F.max("yhat").alias("max_expected"))


def recent_anomalies(anoms: DataFrame, k: int = 5) -> DataFrame:
    """Each customer's k latest anomalies, balances rounded half-even to whole units."""
    latest = Window.partitionBy("customer_id").orderBy(F.col("date").desc())
    top = anoms.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") <= k)
    return top.select("customer_id", "date", day_month(F.col("date")).alias("display_date"),
                      F.bround("actual_balance", 0).alias("actual_rounded"),
                      F.bround("yhat", 0).alias("expected_rounded"), "anomaly_severity")


def anomaly_markers(anoms: DataFrame, customer_id: str) -> DataFrame:
    """One customer's anomalies for the balance chart, balance in whole units."""
    return anoms.where(F.col("customer_id") == customer_id).select(
        "customer_id", "date", "anomaly_severity", F.bround("actual_balance", 0).alias("balance_rounded"))


def trailing_anomalies(pop: DataFrame, history_end: dt.date, horizon: int = DEFAULT.horizon,
                       lookback: int = 7, p: RiskParams = DEFAULT) -> DataFrame:
    """Classify each day after `history_end` against the last `lookback` history days.

    Needs at least 2 history days per customer. NORMAL rows are kept.
    """
    hist = pop.where(F.col("date") <= F.lit(history_end))
    last_first = Window.partitionBy("customer_id").orderBy(F.col("date").desc())
    tail = hist.withColumn("_rn", F.row_number().over(last_first)).where(F.col("_rn") <= lookback)
    stats = tail.groupBy("customer_id").agg(
        F.avg("balance").alias("_m"), F.stddev_samp("balance").alias("_s"), F.count(F.lit(1)).alias("_k"))
    stats = stats.where(F.col("_k") >= 2)
    end = F.date_add(F.lit(history_end), horizon)
    ahead = pop.where((F.col("date") > F.lit(history_end)) & (F.col("date") <= end))
    df = ahead.join(stats, "customer_id")
    lower = F.col("_m") - p.band_z * F.col("_s")
    severity = (F.when(F.col("balance") < lower, CRITICAL)
                .when(F.abs(F.col("balance") - F.col("_m")) > 2 * F.col("_s"), HIGH_VARIANCE)
                .otherwise(NORMAL))
    return df.select("customer_id", "date", "segment", F.col("balance").alias("actual_balance"),
                     F.col("_m").alias("yhat"), lower.alias("yhat_lower"), severity.alias("anomaly_severity"))


def band_anomalies(forecast: DataFrame, pop: DataFrame) -> DataFrame:
    """Forecast rows whose real balance fell outside [balance_lower, balance_upper]."""
    actual = pop.select("customer_id", "date", F.col("balance").alias("actual_balance"))
    df = forecast.join(actual, ["customer_id", "date"])
    outside = (F.col("actual_balance") < F.col("balance_lower")) | (F.col("actual_balance") > F.col("balance_upper"))
    severity = F.when(F.col("actual_balance") < F.col("balance_lower"), CRITICAL).otherwise(HIGH_VARIANCE)
    return df.where(outside).select(
        "customer_id", "date", "segment", "actual_balance", F.col("balance_pred").alias("yhat"),
        F.col("balance_lower").alias("yhat_lower"), severity.alias("anomaly_severity"))
