"""Mixing sources to target weights by systematic sampling.

Every document expects a number of copies; these are summed along its source, one random offset is
added, and the document is emitted once for each whole number that the sum crosses. Sources are laid
out by document size, so that the copies taken hold close to the expected number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liqscope.llm.storage import stash

#: Expected copies are summed as whole multiples of this fraction, so that every order of summing agrees.
UNIT_BITS = 20
UNIT = 1 << UNIT_BITS
WORD = r"[^\x20\x09-\x0D]+"


def target_sizes(sizes: dict, weights: dict, total: float, most: float = 2.0) -> dict:
    """Share `total` by weight; no source gets over `most` times its size, and the rest share the excess."""
    targets, open_, left = {}, {s for s in sizes if sizes[s] > 0}, float(total)
    targets.update({s: 0.0 for s in sizes if sizes[s] <= 0})
    while open_:
        weight = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / weight > most * sizes[s]}
        if not full:
            targets.update({s: left * weights[s] / weight for s in open_})
            break
        targets.update({s: most * sizes[s] for s in full})
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def systematic_copies(rows: DataFrame, seed: int = 0) -> DataFrame:
    """Add `copies` to (id, source, size, expected); null sources are one source of their own.

    The order inside a source is: size to within a tenth, a hash of the id, the id. The running sum is
    taken inside small cells of that order and then over the cells, so a source that holds most of the
    rows is still spread over all tasks. The result depends only on the rows and `seed`.
    """
    keys = ["source", "grade", "part"]
    share = F.round(F.col("expected") * UNIT).cast("long")
    laid = rows.select("*", share.alias("share"), F.floor(8 * F.log2(F.col("size") + F.lit(1.0))).alias("grade"),
                       F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(256)).alias("part"))
    order = Window.partitionBy("source").orderBy("grade", "part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64("source", F.lit(seed), F.lit("offset")), F.lit(UNIT))
    cell = (laid.groupBy(*keys).agg(F.sum("share").alias("held"))
            .select(*(F.col(k).alias(f"c_{k}") for k in keys),
                    (F.coalesce(F.sum("held").over(order), F.lit(0)) + offset).alias("start")))
    inside = Window.partitionBy(*keys).orderBy("id", *(c for c in rows.columns if c != "id")).rowsBetween(
        Window.unboundedPreceding, 0)
    summed = laid.withColumn("upto", F.sum("share").over(inside))
    met = summed.join(cell, [F.col(k).eqNullSafe(F.col(f"c_{k}")) for k in keys])
    upto = F.col("start") + F.col("upto")
    crossed = F.shiftright(upto, UNIT_BITS) - F.shiftright(upto - F.col("share"), UNIT_BITS)
    return met.select(*rows.columns, crossed.cast("int").alias("copies"))


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """(id, source, size, source_size, target, expected, copies) of every document.

    Sizes are words. Sources in order of code points (null last) weigh `weights`, repeating; together
    they are to give `share` times all words, and none more than `most` times its own.
    """
    sized = stash(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    held = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(held, key=lambda s: (s is None, s or ""))
    targets = target_sizes(held, {s: weights[i % len(weights)] for i, s in enumerate(names)},
                           share * sum(held.values()), most)
    plan = sized.sparkSession.createDataFrame(
        [(s, held[s], targets[s], targets[s] / held[s] if held[s] else 0.0) for s in names],
        "p_source string, source_size long, target double, expected double")
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("p_source"))).drop("p_source")
    return systematic_copies(rows, seed)


def repeat_rows(docs: DataFrame, copies: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Emit each document as many times as `copies` (id, copies) says.

    Rows that repeat an id are all emitted as often as the id's largest count.
    """
    some = copies.where("copies > 0").groupBy("id").agg(F.max("copies").alias("copies"))
    row, copy = F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.explode(F.sequence(F.lit(1), some["copies"]))
    return docs.join(some, docs[id_col].eqNullSafe(some["id"])).select(row, copy).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    taken = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source", "copies")
