"""Exact ranks and percentiles that scale past one task per group.

Spark's exact `percentile` keeps every value of a group in one task, and a window ordered over a whole group
does the same. Both break when a group (a segment, a class) holds billions of rows. Here every value has a
grade, a coarse whole number that never falls as the value rises. Counting rows by grade is cheap, gives the
number of rows below each grade, and names the few grades that hold the wanted percentiles. Only rows of those
are looked at again. All sorting happens inside single grades, and rows meet their counts by group and grade,
so no task holds a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liqscope.operators.keys import join_null_safe

#: Grades to each doubling of a value; more make smaller pieces to sort and longer lists of counts.
STEPS = 256
#: Values below its inverse all but share a grade.
FINEST = 1 << 20


def _grade(value: Column, steps: int) -> Column:
    size = F.floor(steps * F.log2(1 + F.least(F.abs(value), F.lit(1e300)) * FINEST)).cast("int")
    return F.when(value < 0, -size).otherwise(size)


def _graded(df: DataFrame, keys: Sequence[str], value: str, steps: int, *extra: Column) -> tuple[DataFrame, list[str]]:
    """Non-null values as `_v` with their grade `_b`, and the group keys (a constant one without any)."""
    groups = [F.col(k) for k in keys] or [F.lit(0).alias("_all")]
    rows = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"), *extra)
    return rows.withColumn("_b", _grade(F.col("_v"), steps)), list(keys) or ["_all"]


def _offsets(sizes: DataFrame, gk: list[str], *sums: str) -> DataFrame:
    """Add `_n`, the rows of the group, and for each column of `sums` its total over lower grades."""
    group = Window.partitionBy(*gk)
    lower = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("*", F.sum("_c").over(group).alias("_n"), *[
        F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"_under{c}") for c in sums])


def ranked_values(df: DataFrame, keys: Sequence[str], value: str, steps: int = STEPS, weight: str | None = None) -> DataFrame:
    """Distinct non-null values per group with their exact position in the group's order.

    Returns keys..., `_v` (the value as double), `_c` (rows with that value), `_below` (rows of the group with
    a smaller value) and `_n` (non-null rows of the group). With a `weight` column, `_w` and `_below_w` carry
    its sums alongside the counts. With no keys the whole frame is one group.
    """
    w = F.col(weight).cast("double") if weight else F.lit(0.0)
    rows, gk = _graded(df, keys, value, steps, w.alias("_w"))
    counts = rows.groupBy(*gk, "_b", "_v").agg(F.count("*").alias("_c"), F.sum("_w").alias("_w"))
    sizes = _offsets(counts.groupBy(*gk, "_b").agg(F.sum("_c").alias("_c"), F.sum("_w").alias("_w")), gk, "_c", "_w")
    lower = Window.partitionBy(*gk, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    below = lambda c: F.col(f"_under{c}") + F.coalesce(F.sum(c).over(lower), F.lit(0))
    return join_null_safe(counts, sizes.drop("_c", "_w"), [*gk, "_b"]).select(
        *keys, "_v", "_c", "_w", below("_c").alias("_below"), below("_w").alias("_below_w"), "_n")


def average_ranks(df: DataFrame, keys: Sequence[str], value: str, steps: int = STEPS) -> DataFrame:
    """Per group and distinct value: its 1-based rank, ties taking the average rank.

    Returns keys..., `value`, `_c` (rows with the value), `_n` and `rank`.
    """
    return ranked_values(df, keys, value, steps).select(
        *keys, F.col("_v").alias(value), "_c", "_n", (F.col("_below") + (F.col("_c") + 1) / 2.0).alias("rank"))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float], steps: int = STEPS) -> DataFrame:
    """Exact percentiles per group, interpolating linearly at position p*(n-1).

    `probs` maps output column names to probabilities. Returns keys..., `n` (non-null values) and one column
    per entry of `probs`. Groups whose values are all null are not returned. The input is read twice.
    """
    rows, gk = _graded(df, keys, value, steps)
    position = {name: F.lit(float(p)) * (F.col("_n") - 1) for name, p in probs.items()}

    def holds(name: str, side: int, start: str) -> Column:
        """Whether the `_c` rows after the first `start` ones include the lower or upper neighbour of a position."""
        rank = F.least(F.floor(position[name]) + side, F.col("_n") - 1)
        return (F.col(start) <= rank) & (rank < F.col(start) + F.col("_c"))

    sizes = _offsets(rows.groupBy(*gk, "_b").agg(F.count("*").alias("_c")), gk, "_c")
    wanted = sizes.where(reduce(Column.__or__, [holds(name, side, "_under_c") for name in probs for side in (0, 1)]))
    runs = join_null_safe(rows, wanted.drop("_c"), [*gk, "_b"]).groupBy(*gk, "_b", "_n", "_under_c", "_v").agg(F.count("*").alias("_c"))
    lower = Window.partitionBy(*gk, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_below", F.col("_under_c") + F.coalesce(F.sum("_c").over(lower), F.lit(0)))
    neighbour = lambda name, side: F.max(F.when(holds(name, side, "_below"), F.col("_v"))).alias(f"_{side}_{name}")
    found = runs.groupBy(*gk).agg(F.first("_n").alias("_n"), *[neighbour(name, side) for name in probs for side in (0, 1)])
    between = lambda name: F.col(f"_0_{name}") + (position[name] - F.floor(position[name])) * (F.col(f"_1_{name}") - F.col(f"_0_{name}"))
    return found.select(*keys, F.col("_n").alias("n"), *[between(name).alias(name) for name in probs])
