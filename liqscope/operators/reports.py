"""Dashboard panels and portfolio reports over the derived tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liqscope.functions.columns import exposure_band, risk_tier, risk_tier_closed
from liqscope.operators.anomalies import CRITICAL, with_segment_labels
from liqscope.operators.stress import flag_counts
from liqscope.params import DEFAULT, RiskParams

TIERS = ("High", "Medium", "Low")


def filter_segments(df: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Rows whose segment is in `segments`; an empty list keeps every row."""
    segments = list(segments)
    if not segments:
        return df
    return df.where(F.col("segment").isin(segments))


def segment_customers(accounts: DataFrame, segment: str) -> DataFrame:
    return accounts.where(F.col("segment") == segment).select("customer_id")


def customer_balance_trend(pop: DataFrame, customer_id: str) -> DataFrame:
    """One customer's daily history, in date order."""
    return (pop.where(F.col("customer_id") == customer_id)
            .select("date", "balance", "fhs", "liquidity_runway", "spend_velocity_ratio")
            .orderBy("date"))


def exposure_band_daily(pop: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    return pop.select("customer_id", "date", "fhs", exposure_band(F.col("fhs"), p).alias("band"))


def segment_enrichment(profiles: DataFrame, dim: DataFrame) -> DataFrame:
    df = with_segment_labels(profiles.select("customer_id", "segment", "risk_tier"), dim)
    return df.select("customer_id", "segment", "risk_tier", "label", "opportunity", "action")


def features_with_profile(features: DataFrame, profiles: DataFrame) -> DataFrame:
    """Features with segment and modelling target.

    The target is the profile's risk tier; if any customer lacks one, the
    target is rebuilt for every customer from fhs_mean with right-closed cuts.
    """
    df = features.select("customer_id", "segment", "fhs_mean", "bal_mean").join(
        profiles.select("customer_id", "risk_tier"), "customer_id", "left")
    any_missing = df.agg(F.bool_or(F.col("risk_tier").isNull())).scalar()
    target = F.when(F.coalesce(any_missing, F.lit(False)), risk_tier_closed(F.col("fhs_mean"))) \
        .otherwise(F.col("risk_tier"))
    return df.withColumn("target", target).select("customer_id", "segment", "fhs_mean", "bal_mean",
                                                  "risk_tier", "target")


def customers_at_risk(fmeta: DataFrame) -> DataFrame:
    return (fmeta.where(F.col("overdraft_days") > 0)
            .select("customer_id", "segment", "overdraft_days", "min_forecast_balance")
            .orderBy(F.col("overdraft_days").desc(), "customer_id"))


def high_velocity_customers(pop: DataFrame, threshold: float = 1.3, limit: int = 50) -> DataFrame:
    return (pop.where(F.col("spend_velocity_ratio") > threshold)
            .orderBy(F.col("spend_velocity_ratio").desc(), "customer_id", "date").limit(limit)
            .select("customer_id", "date", "segment", "spend_velocity_ratio", "balance", "fhs"))


def top_overdraft_flags(forecast: DataFrame, dim: DataFrame, limit: int = 8) -> DataFrame:
    counts = flag_counts(forecast).where(F.col("overdraft_days") > 0)
    top = counts.orderBy(F.col("overdraft_days").desc(), "customer_id").limit(limit)
    df = with_segment_labels(top, dim)
    return df.select("customer_id", "segment", F.col("overdraft_days").alias("flagged_days"), "label", "action") \
        .orderBy(F.col("flagged_days").desc(), "customer_id")


def top_spike_flags(forecast: DataFrame, dim: DataFrame, limit: int = 8) -> DataFrame:
    counts = flag_counts(forecast).where(F.col("spike_days") > 0)
    top = counts.orderBy(F.col("spike_days").desc(), "customer_id").limit(limit)
    df = with_segment_labels(top, dim)
    return df.select("customer_id", "segment", "spike_days", "label") \
        .orderBy(F.col("spike_days").desc(), "customer_id")


def active_alerts(forecast: DataFrame, dim: DataFrame) -> DataFrame:
    df = with_segment_labels(flag_counts(forecast), dim, default_action="Contact customer")
    return df.select("customer_id", "segment", (F.col("overdraft_days") > 0).alias("any_overdraft"),
                     (F.col("spike_days") > 0).alias("any_spike"), "overdraft_days", "spike_days", "action")


def segment_risk_summary(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("avg_fhs").alias("avg_des"),
        F.count_if(F.col("risk_tier") == "High").alias("high_risk_count"),
        F.count_if(F.col("risk_tier") == "Low").alias("low_risk_count"))


def portfolio_kpis(fmeta: DataFrame, anoms: DataFrame, profiles: DataFrame) -> DataFrame:
    """One headline row; each figure is a scalar subquery over its own table."""
    at_risk = fmeta.agg(F.count_if(F.col("overdraft_days") > 0)).scalar()
    critical = anoms.agg(F.count_if(F.col("anomaly_severity") == CRITICAL)).scalar()
    upsell = profiles.agg(F.count_if(F.col("risk_tier") == "Low")).scalar()
    means = fmeta.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.avg("overdraft_days").alias("_m"))
    riskiest = means.agg(F.min(F.struct((-F.col("_m")).alias("_neg"), F.col("segment")))["segment"]).scalar()
    one = fmeta.sparkSession.range(1)
    return one.select(F.coalesce(at_risk, F.lit(0)).cast("long").alias("customers_at_risk"),
                      F.coalesce(critical, F.lit(0)).cast("long").alias("critical_signals"),
                      riskiest.alias("riskiest_segment"),
                      F.coalesce(upsell, F.lit(0)).cast("long").alias("upsell_ready"))


def revenue_opportunities(profiles: DataFrame, dim: DataFrame) -> DataFrame:
    df = profiles.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg(100.0 * F.col("green_days") / F.col("n_days")).alias("green_pct"))
    df = df.join(dim.select("segment", "opportunity"), "segment", "left")
    return df.select("segment", "customer_count", "green_pct", "opportunity")


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0.0)).alias(c)


def customer_detail(pop: DataFrame, snapshot: DataFrame, profiles: DataFrame, fmeta: DataFrame,
                    dim: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """One advisor-facing row per customer."""
    base = snapshot.select("customer_id", "segment", "balance", "fhs", "liquidity_runway", "spend_velocity_ratio")
    df = (base.join(profiles.select("customer_id", "risk_tier"), "customer_id", "left")
          .join(fmeta.select("customer_id", "overdraft_days", "min_forecast_balance", "forecast_fhs_day14"),
                "customer_id", "left")
          .join(dim.select("segment", "opportunity"), "segment", "left"))
    vel = F.coalesce(F.col("spend_velocity_ratio"), F.lit(1.0))
    fhs = F.coalesce(F.col("fhs"), F.lit(0.0))
    return df.select("customer_id", "segment", "risk_tier", "opportunity",
                     _zero_if_null("balance"), fhs.alias("fhs"), _zero_if_null("liquidity_runway"), vel.alias("spend_velocity_ratio"),
                     exposure_band(fhs, p).alias("band"),
                     F.coalesce(F.col("overdraft_days"), F.lit(0)).cast("long").alias("overdraft_days"),
                     _zero_if_null("min_forecast_balance"), _zero_if_null("forecast_fhs_day14"),
                     (vel > p.velocity_watch).alias("watch"))


def tier_pairs(profiles: DataFrame, fmeta: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """Per customer: current tier (actual) and the tier of its projected day-30 score (predicted)."""
    pred = fmeta.select("customer_id", risk_tier(F.col("forecast_fhs_day30"), p.tier_high_below,
                                                 p.tier_medium_below).alias("predicted"))
    return profiles.select("customer_id", F.col("risk_tier").alias("actual")).join(pred, "customer_id")


def tier_grid(spark) -> DataFrame:
    tiers = F.array(*[F.lit(t) for t in TIERS])
    return spark.range(1).select(F.explode(tiers).alias("actual")).select(
        "actual", F.explode(tiers).alias("predicted"))


def tier_migration_matrix(pairs: DataFrame) -> DataFrame:
    """3 x 3 counts of actual against predicted tier, zeros included."""
    counts = pairs.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    grid = tier_grid(pairs.sparkSession)
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def classification_report(pairs: DataFrame, label: str = "actual", prediction: str = "predicted",
                          classes: Sequence[str] = TIERS) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted rows (0/0 is 0)."""
    spark = pairs.sparkSession
    cls = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in classes])).alias("class"))
    stats = pairs.select(
        F.explode(F.array(
            F.struct(F.col(label).alias("class"), F.lit(1).alias("_actual"), F.lit(0).alias("_pred"),
                     (F.col(label) == F.col(prediction)).cast("int").alias("_hit")),
            F.struct(F.col(prediction).alias("class"), F.lit(0).alias("_actual"), F.lit(1).alias("_pred"),
                     F.lit(0).alias("_hit")))).alias("_s")).select("_s.*")
    per = stats.groupBy("class").agg(F.sum("_actual").alias("support"), F.sum("_pred").alias("_npred"),
                                     F.sum("_hit").alias("_tp"))
    per = cls.join(per, "class", "left").na.fill(0, ["support", "_npred", "_tp"])
    prec = F.coalesce(F.try_divide(F.col("_tp"), F.col("_npred")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("_tp"), F.col("support")), F.lit(0.0))
    per = per.select("class", prec.alias("precision"), rec.alias("recall"), F.col("support").cast("long"))
    per = per.withColumn("f1", F.coalesce(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)))
    total = pairs.agg(F.count(F.lit(1)).alias("_n"),
                      F.count_if(F.col(label) == F.col(prediction)).alias("_ok"))
    acc = total.select(F.lit("accuracy").alias("class"),
                       *[F.coalesce(F.try_divide(F.col("_ok"), F.col("_n")), F.lit(0.0)).alias(c)
                         for c in ("precision", "recall", "f1")],
                       F.col("_n").cast("long").alias("support"))
    macro = per.agg(F.lit("macro avg").alias("class"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                    F.sum("support").cast("long").alias("support"))
    wsum = F.sum("support")
    weighted = per.agg(F.lit("weighted avg").alias("class"),
                       *[F.coalesce(F.try_divide(F.sum(F.col(c) * F.col("support")), wsum), F.lit(0.0)).alias(c)
                         for c in ("precision", "recall", "f1")],
                       wsum.cast("long").alias("support"))
    cols = ["class", "precision", "recall", "f1", "support"]
    return per.select(*cols).unionByName(acc.select(*cols)).unionByName(macro.select(*cols)) \
        .unionByName(weighted.select(*cols))


def savings_offers(pop: DataFrame, forecast: DataFrame, segment_dim: DataFrame, p: RiskParams = DEFAULT) -> DataFrame:
    """Customers forecast to rise above `p.spike_ratio` times their median balance, with what they could put aside.

    The spare amount is the lowest point of the forecast band, so that saving it leads to no forecast overdraft.
    """
    usual = pop.groupBy("customer_id").agg(F.median("balance").alias("usual_balance"))  # one value a day of the span
    spike = F.col("balance_pred") > p.spike_ratio * F.col("usual_balance")
    offers = forecast.join(usual.where("usual_balance > 0"), "customer_id").groupBy("customer_id", "segment", "usual_balance").agg(
        F.count_if(spike).alias("spike_days"), F.min(F.when(spike, F.col("date"))).alias("first_spike"),
        F.min("balance_lower").alias("spare_amount"))
    return offers.where("spike_days > 0 and spare_amount > 0").join(
        segment_dim.select("segment", "opportunity"), "segment", "left").select(
        "customer_id", "segment", "usual_balance", "spike_days", "first_spike", "spare_amount", "opportunity")


def watch_state(profiles: DataFrame, forecast: DataFrame) -> DataFrame:
    """(customer_id, segment, tier, warned) of one risk run; customers without a forecast are not warned."""
    warned = forecast.groupBy("customer_id").agg(F.bool_or("ews_overdraft_flag").alias("warned"))
    return profiles.join(warned, "customer_id", "left").select(
        "customer_id", "segment", F.col("risk_tier").alias("tier"), F.coalesce("warned", F.lit(False)).alias("warned"))


def risk_watch_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers whose tier or overdraft warning differs between two `watch_state`s, and whether for the worse."""
    rank = lambda c: F.array_position(F.array(*map(F.lit, ("Low", "Medium", "High"))), F.col(c))
    then = before.select("customer_id", F.col("tier").alias("tier_before"), F.col("warned").alias("warned_before"))
    both = after.withColumnsRenamed({"tier": "tier_after", "warned": "warned_after"}).join(then, "customer_id")
    moved = F.col("tier_before") != F.col("tier_after")
    worse = F.when(moved, rank("tier_after") > rank("tier_before")).otherwise(F.col("warned_after"))
    return both.where(moved | (F.col("warned_before") != F.col("warned_after"))).select(
        "customer_id", "segment", "tier_before", "tier_after", "warned_before", "warned_after",
        F.when(worse, "worse").otherwise("better").alias("change"))
