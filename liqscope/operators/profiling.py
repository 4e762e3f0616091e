"""Descriptive profiles of the population and of the raw feed.

Quartiles are exact and come from `liqscope.operators.quantiles`, which
never gathers a whole group into one task. Kernel densities are summed from
per-value contributions with partial aggregation, so their cost is linear
in the number of distinct values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liqscope.operators.quantiles import exact_percentiles

MEASURES = ("balance", "fhs", "liquidity_runway", "spend_velocity_ratio")
ALL_SEGMENTS = "*"
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def long_measures(pop: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """(segment, measure, value) with each row also counted under segment '*'."""
    groups = F.explode(F.array_compact(F.array(F.col("segment"), F.lit(ALL_SEGMENTS)))).alias("segment")
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                                 for m in measures])).alias("_m")
    return pop.select(groups, values).select("segment", "_m.measure", "_m.value")


def describe_by_segment(pop: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per segment (and '*') and measure."""
    rows = long_measures(pop, measures)
    basic = rows.groupBy("segment", "measure").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_percentiles(rows, ["segment", "measure"], "value", QUARTILES).drop("n")
    out = basic.join(q, ["segment", "measure"], "left")
    return out.select("segment", "measure", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def box_stats(pop: DataFrame, value: str = "balance") -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count, per segment."""
    rows = pop.where(F.col("segment").isNotNull() & F.col(value).isNotNull())
    q = exact_percentiles(rows, ["segment"], value, {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    agg = rows.join(q, "segment").groupBy("segment").agg(
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.count_if((v < lo) | (v > hi)).alias("n_outliers"))
    return q.join(agg, "segment").select("segment", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
                                         "n_outliers")


def histogram(df: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max (last bin closed), empty bins included."""
    v = F.col(value)
    vals = df.where(v.isNotNull())
    lo = vals.agg(F.min(v)).scalar()
    hi = vals.agg(F.max(v)).scalar()
    width = (hi - lo) / bins
    k = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.floor((v - lo) / width) + 1, F.lit(bins))).cast("int")
    counts = vals.groupBy(k.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = grid.where(lo.isNotNull())
    out = grid.join(counts, "bin", "left").select(
        "bin", (lo + (F.col("bin") - 1) * width).alias("bin_low"), (lo + F.col("bin") * width).alias("bin_high"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    return out


def fhs_histogram(pop: DataFrame, bins: int = 50) -> DataFrame:
    h = histogram(pop, "fhs", bins)
    zone = (F.when(F.col("bin_high") <= 30, "danger").when(F.col("bin_low") >= 70, "healthy").otherwise("watch"))
    return h.withColumn("zone", zone)


def density(df: DataFrame, value: str, by: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on a shared grid; Scott bandwidth s * n^(-1/5).

    Groups with one value or zero spread give no rows.
    """
    v = F.col(value)
    vals = df.where(v.isNotNull())
    lo = vals.agg(F.min(v)).scalar()
    hi = vals.agg(F.max(v)).scalar()
    groups = vals.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp(v).alias("_s"))
    groups = groups.where(F.col("_s") > 0).withColumn("_h", F.col("_s") * F.pow(F.col("_n"), -0.2))
    counts = vals.where(F.col(by).isNotNull()).groupBy(by, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    step = (hi - lo) / (points - 1)
    pts = counts.join(groups, by).select(
        by, "_v", "_c", "_n", "_h", F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j", "_j"))
    x = lo + F.col("j") * step
    kern = F.col("_c") * F.exp(-F.pow(x - F.col("_v"), 2) / (2 * F.pow(F.col("_h"), 2))) \
        / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))
    out = pts.groupBy(by, "j").agg(F.sum(kern).alias("density"))
    return out.select(by, F.col("j").cast("int").alias("j"), (lo + F.col("j") * step).alias("x"), "density")


def fhs_density(pop: DataFrame, points: int = 100) -> DataFrame:
    return density(pop, "fhs", "segment", points)


def calendar_profile(pop: DataFrame, value: str = "balance") -> DataFrame:
    """Mean value per segment by day of month (1-31) and by weekday (Monday = 0)."""
    rows = pop.where(F.col("segment").isNotNull())
    periods = F.explode(F.array(
        F.struct(F.lit("day_of_month").alias("unit"), F.dayofmonth("date").alias("period")),
        F.struct(F.lit("weekday").alias("unit"), F.weekday("date").alias("period")))).alias("_p")
    return (rows.select("segment", F.col(value).alias("_v"), periods)
            .groupBy("segment", F.col("_p.unit").alias("unit"), F.col("_p.period").cast("int").alias("period"))
            .agg(F.avg("_v").alias("mean_balance"), F.count(F.lit(1)).alias("n")))


def risk_tier_mix(profiles: DataFrame, high_pct: float = 30.0, tiers: Sequence[str] = ("High", "Medium", "Low")) -> DataFrame:
    """Segment x tier counts as row percentages; flags segments with more than `high_pct` % High."""
    rows = profiles.where(F.col("segment").isNotNull())
    counts = rows.groupBy("segment", "risk_tier").agg(F.count(F.lit(1)).alias("_n"))
    totals = rows.groupBy("segment").agg(F.count(F.lit(1)).alias("_total"))
    grid = totals.select("segment", "_total", F.explode(F.array(*[F.lit(t) for t in tiers])).alias("risk_tier"))
    df = grid.join(counts, ["segment", "risk_tier"], "left").withColumn(
        "n", F.coalesce(F.col("_n"), F.lit(0)).cast("long"))
    df = df.withColumn("pct", 100.0 * F.col("n") / F.col("_total"))
    high = df.where(F.col("risk_tier") == "High").select("segment", (F.col("pct") > high_pct).alias("high_heavy"))
    return df.join(high, "segment", "left").select(
        "segment", "risk_tier", "n", "pct", F.coalesce(F.col("high_heavy"), F.lit(False)).alias("high_heavy"))


def dataset_overview(pop: DataFrame) -> DataFrame:
    return pop.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_distinct("customer_id").alias("n_customers"),
                   F.count_distinct("segment").alias("n_segments"),
                   F.count_distinct("date").alias("n_days"))


def _type_name(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dtype.simpleString()


def table_profile(df: DataFrame) -> DataFrame:
    """Row count and, per column in order, its type and non-null count (one pass)."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    entries = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(_type_name(f.dataType)).alias("data_type"), F.col(f"_c{i}").alias("non_null"))
        for i, f in enumerate(fields)])).alias("_e")
    return counts.select(entries, F.col("_rows").alias("row_count")).select(
        "_e.column_name", F.col("_e.position").cast("int").alias("position"), "_e.data_type",
        F.col("_e.non_null").cast("long").alias("non_null"), F.col("row_count").cast("long"))


def feed_distinct_counts_approx(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of customers, transactions and value days."""
    return txns.agg(F.approx_count_distinct("customer_id", rsd).alias("customers"),
                    F.approx_count_distinct("txn_id", rsd).alias("transactions"),
                    F.approx_count_distinct(F.to_date("ts"), rsd).alias("value_days"))


def segment_balance_quantiles_approx(pop: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of balance per segment and day (rank error at most n/accuracy)."""
    rows = pop.where(F.col("segment").isNotNull())
    q = F.percentile_approx("balance", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("segment", "date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "segment", "date", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def sample_rows(df: DataFrame, keys: Sequence[str], n: int = 5000, seed: int = 42) -> DataFrame:
    """The n rows with the smallest md5('seed:key1:key2...'): repeatable and order-independent."""
    parts = [F.lit(str(seed))] + [F.date_format(F.col(k), "yyyy-MM-dd") if dict(df.dtypes)[k] == "date"
                                  else F.col(k).cast("string") for k in keys]
    h = F.md5(F.concat_ws(":", *parts))
    return df.withColumn("_h", h).orderBy("_h", *keys).limit(n).drop("_h")
