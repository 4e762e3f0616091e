"""Analyst and advisor text briefs: a prompt for a language model and a ready fallback sentence.

Built as columns with `format_string`, so a brief exists for every segment
and every customer without leaving the JVM; sending the prompt to a model
is left to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _num(c: str, default: float):
    return F.coalesce(F.col(c).cast("double"), F.lit(float(default)))


def segment_briefs(deep_dive: DataFrame, dim: DataFrame) -> DataFrame:
    """Per segment: prompt and fallback from label, customers, exposure, stress, score, overdraft days, product.

    A missing score counts as 50, other missing figures as 0.
    """
    df = deep_dive.join(dim.select("segment", "label", "opportunity"), "segment", "left")
    label = F.coalesce(F.col("label"), F.col("segment"))
    product = F.coalesce(F.col("opportunity"), F.lit("no specific product"))
    n = F.coalesce(F.col("customer_count"), F.lit(0))
    exp, stress = _num("mean_exposure", 0), _num("mean_stress_exposure", 0)
    des, od = _num("mean_median_fhs", 50), _num("mean_overdraft_days", 0)
    prompt = F.format_string(
        "You are a retail-banking liquidity analyst. Segment '%s' has %d customers. Over the next 30 days "
        "%.1f%% are projected below zero, %.1f%% under a 10%% stress; the median projected exposure score "
        "is %.1f and customers average %.1f overdraft days. The product to offer is %s. In three sentences, "
        "summarise the risk and recommend an action.", label, n, exp, stress, des, od, product)
    fallback = F.format_string(
        "%s: %.1f%% of %d customers at risk of overdraft (%.1f%% under stress), median score %.1f; offer %s.",
        label, exp, n, stress, des, product)
    return df.select("segment", label.alias("label"), prompt.alias("prompt"), fallback.alias("fallback"))


def customer_briefs(detail: DataFrame, day14: DataFrame, cut_spend_below: float = 50.0) -> DataFrame:
    """Per customer: advisor prompt and fallback from score, runway, velocity, overdraft days, day-14 balance."""
    df = detail.join(day14, "customer_id", "left")
    fhs, runway, vel = _num("fhs", 0), _num("liquidity_runway", 0), _num("spend_velocity_ratio", 1)
    od, bal14 = F.coalesce(F.col("overdraft_days"), F.lit(0)), _num("balance_day_n", 0)
    prompt = F.format_string(
        "You are a bank advisor. Customer %s (segment %s) has an exposure score of %.1f, a liquidity runway "
        "of %.0f days and spends at %.2f times their usual rate. %d forecast days fall below zero and the "
        "balance in 14 days is projected at %s. Write two sentences of practical advice.",
        F.col("customer_id"), F.coalesce(F.col("segment"), F.lit("unknown")), fhs, runway, vel, od,
        F.format_number(bal14, 2))
    advice = F.when(fhs < cut_spend_below, F.lit("Cut discretionary spending and build a buffer before the next payday."))\
        .otherwise(F.lit("Finances look steady; consider moving surplus cash to savings."))
    fallback = F.format_string("Score %.1f, runway %.0f days, %d overdraft days ahead. %s", fhs, runway, od, advice)
    return df.select("customer_id", "segment", prompt.alias("prompt"), fallback.alias("fallback"))
