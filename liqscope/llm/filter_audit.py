"""What each filter of a cleaning chain removes, in every order in which the filters could run.

Each document is reduced to the set of filters that it fails. Counting documents by that set gives the
removals of every coalition of filters: those that fail any filter of it. A filter's removals at a step are
the difference of two coalitions, and the Shapley values, its fair share over all orders, solve a least
squares problem over the coalitions exactly, in fractions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NAMES = "ABCDE"
WORD = r"[^\x20\x09-\x0D]+"


def text_filters(text: Column) -> list[Column]:
    """Conditions under which a text fails: few words, few different words, many capitals, code or table signs."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    count = F.size(words).cast("long")
    repeated = 100 * F.size(F.array_distinct(words)).cast("long") < 50 * count
    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 2 * F.char_length(text).cast("long")
    return [count < 200, repeated, capitals, text.rlike(r"[#$%&*|]")]


def shapley_values(removed: Sequence[int], filters: int) -> list[Fraction]:
    """Shapley value of each filter from the removals of all coalitions, indexed by bit sets.

    Minimises the kernel-weighted squares of removed(S) - sum of the values in S over all proper coalitions,
    while the values add up to what all filters remove. The normal equations are solved in fractions.
    """
    if filters == 1:
        return [Fraction(removed[1])]
    size = filters + 1  # the last unknown is the multiplier of the constraint
    rows = [[Fraction(0)] * (size + 1) for _ in range(size)]
    for subset in range(1, (1 << filters) - 1):
        inside = [i for i in range(filters) if subset >> i & 1]
        weight = Fraction(filters - 1, comb(filters, len(inside)) * len(inside) * (filters - len(inside)))
        for i in inside:
            for j in inside:
                rows[i][j] += weight
            rows[i][size] += weight * removed[subset]
    for i in range(filters):
        rows[i][filters] = rows[filters][i] = Fraction(1)
    rows[filters][size] = Fraction(removed[-1])
    for i in range(size):
        pivot = next(r for r in range(i, size) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(size):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [rows[i][size] for i in range(filters)]


def removals(failing: Sequence[int]) -> list[int]:
    """Documents removed by each coalition, from the number of documents that fail exactly each set of filters."""
    total = sum(failing)
    return [total - sum(n for fails, n in enumerate(failing) if not fails & subset) for subset in range(len(failing))]


def audit(failing: Sequence[int], good: Sequence[int], toxic: Sequence[int], names: str = NAMES) -> Iterator[tuple]:
    """(filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) of every order's steps.

    The arguments count all, good and toxic documents by the set of filters that they fail.
    """
    every, well, bad = removals(failing), removals(good), removals(toxic)
    total, whole = sum(failing), len(failing) - 1
    shares = [int(factorial(len(names)) * v) for v in shapley_values(every, len(names))]
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = every[after] - every[before]
            yield ("".join(names[j] for j in order), step, total - every[after], removed, every[1 << i] - removed,
                   every[whole] - every[whole ^ 1 << i], well[after] - well[before], bad[after] - bad[before], shares[i])
            before = after


def failing_sets(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 part_col: str = "source") -> DataFrame:
    """(part, fails, n, good, toxic): documents of each part by the set of filters they fail, as bits.

    The last filter fails a text that a row with a smaller id has as well, anywhere in the table. Texts meet
    as SHA-256 digests, after counting: a text that fills a third of the table is one row for each part and
    label. Rows that share the smallest id all keep their text, and a row without an id neither fails for
    another's text nor makes another fail.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bits = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(text_filters(F.col("text")))), F.lit(0))
    rows = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), text.alias("text"))
            .select("id", "part", bits.alias("fails"), F.sha2("text", 256).alias("digest")))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    kind = ["digest", "part", "fails", "good", "toxic"]
    named = rows.join(known, "id", "left").na.fill(False, ["good", "toxic"])
    counted = named.groupBy("id", *kind).agg(F.count("*").alias("n"))
    first = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n")))
    alike = counted.groupBy(*kind).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("nameless"),
                                       first.alias("first"))
    least = alike.groupBy("digest").agg(F.min("first.id").alias("least"))
    kept = F.col("nameless") + F.when(F.col("first.id") == F.col("least"), F.col("first.n")).otherwise(0)
    split = alike.join(least, "digest").select("part", "fails", "good", "toxic", F.explode(F.array(
        F.struct(F.lit(0).alias("again"), kept.alias("n")), F.struct(F.lit(16).alias("again"), (F.col("n") - kept).alias("n")))).alias("r"))
    some = lambda c: F.sum(F.when(F.col(c), F.col("r.n")).otherwise(0)).alias(c)
    return split.groupBy("part", (F.col("fails") + F.col("r.again")).alias("fails")).agg(F.sum("r.n").alias("n"), some("good"), some("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """The audit of all filters for each part of the documents; see `audit` for the columns.

    A null text counts as empty, and a null part as the one with an empty name. An empty table has no parts.
    """
    sets = failing_sets(docs, labels, id_col, text_col, part_col)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        by = rows.set_index("fails").reindex(range(1 << len(NAMES)), fill_value=0)
        found = [(rows.part.iloc[0], *r) for r in audit(*(list(map(int, by[c])) for c in ("n", "good", "toxic")))]
        return pd.DataFrame(found, columns=COLUMNS)

    return sets.groupBy("part").applyInPandas(run, ", ".join(f"{c} {t}" for c, t in COLUMNS.items()))


COLUMNS = {"part": "string", "filter_order": "string", "step": "int"} | dict.fromkeys(
    ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"), "long")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Step counts and Shapley values of the five filters in every order, for each source."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return audit_filters(docs, labels)
