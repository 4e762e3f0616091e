"""Connected components of a large graph by alternating large-star and small-star steps.

Each step joins edges to the smallest neighbour of a node, so no task and no driver ever holds a
whole component. Nodes are long ids; a component's id is its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liqscope.llm.storage import stash


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (columns a, b: long); loops and repeats are fine.

    Nodes without an edge to another node do not appear. An empty graph gives an empty table.
    """
    state = _downward(edges)
    seen = None
    while True:
        state = stash(_small_star(_large_star(state)))
        now = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node a to its smaller node b."""
    return (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
