"""Near-duplicate vectors from randomly rotated binary codes.

A random rotation turns every unit vector into signs, stored with the factor that makes the inner
product of signs and another vector an unbiased estimate of the cosine. The estimate's confidence bound
decides which pairs are computed exactly; all other pairs are ruled out by their codes.

Pairs meet in tables keyed by some sign bits of further rotations. The number of tables grows with that of the
vectors, so that a pair just at the threshold is missed with a probability of `MISS` divided by their number,
and closer pairs far more rarely: even if every vector had dozens of such partners, no lost link is expected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liqscope.llm.buckets import by_cell, cells, merge_labels
from liqscope.llm.components import connected_components
from liqscope.llm.storage import stash

MISS = 0.01
#: Vectors that a bucket holds on average when they are unrelated.
BUCKET = 256
CHUNK = 1024
#: Standard deviations of the estimate that a pair is given before its code rules it out.
CONFIDENCE = 5.0


@lru_cache(maxsize=32)
def rotation(size: int, number: int) -> np.ndarray:
    """A random rotation of `size` dimensions, the same in every task."""
    rng = np.random.default_rng([size, number])
    q, r = np.linalg.qr(rng.standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and the inner product of each with its signs."""
    turned = unit @ rotation(unit.shape[1], 0)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / math.sqrt(unit.shape[1])


def estimate(codes: np.ndarray, factors: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosine of every coded vector with every vector of `unit`, and each code's error bound."""
    size = unit.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(math.sqrt(size))
    found = signs @ (unit @ rotation(size, 0)).astype(np.float32).T / factors[:, None].astype(np.float32)
    spread = np.sqrt(np.maximum(0, 1 - factors ** 2)) / factors / math.sqrt(max(1, size - 1))
    return found, CONFIDENCE * spread


def table_keys(unit: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The sign bits that each vector shows to each table, as whole numbers."""
    size = unit.shape[1]
    turns = math.ceil(bits * tables / size)
    signs = np.concatenate([unit @ rotation(size, 1 + i) > 0 for i in range(turns)], axis=1)[:, :bits * tables]
    return signs.reshape(-1, tables, bits) @ (1 << np.arange(bits))


def plan_tables(count: int, threshold: float) -> tuple[int, int]:
    """Bits per key and number of tables for `count` vectors."""
    bits = max(1, math.ceil(math.log2(max(2, count / BUCKET))))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS / max(1, count)) / math.log1p(-same))


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # very small or large numbers keep their digits
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    threshold: float = 0.9) -> DataFrame:
    """(id, n_links, component_id) of every vector; links are pairs with a cosine of `threshold` or more.

    Vectors that are null, empty, zero or hold null or non-finite numbers link with nothing, and vectors
    of different lengths do not link. Equal vectors are compared once and count with their number.
    """
    value = F.col("vector")
    kind = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"  # half the bytes to move
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector"))
    sound = F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists(value, lambda x: x != 0), F.lit(False))
    distinct = stash(rows.where(sound).groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    bits, tables = plan_tables(distinct.count(), threshold)

    def to_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                for at in range(0, part.num_rows, 512):
                    piece = part.slice(at, 512)
                    unit = _unit(_matrix(piece.column("vector"), size))
                    codes, factors = encode(unit)
                    # Number of the table above the bits of the key, and the length of the vectors below.
                    keys = ((np.arange(tables) << bits) + table_keys(unit, bits, tables)) * 65536 + size % 65536
                    again = pa.array(np.repeat(np.arange(piece.num_rows), tables))
                    columns = [piece.column("node"), piece.column("copies"), piece.column("vector"),
                               pa.array(list(map(bytes, codes)), pa.binary()), pa.array(factors)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.ravel()), *(c.take(again) for c in columns)],
                        ["bucket", "node", "copies", "vector", "code", "factor"])

    def link(table: pa.Table) -> Iterator[pa.RecordBatch]:
        cell = table.column("cell").to_numpy()
        edges = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1), len(cell)]
        for start, stop in zip(edges, edges[1:]):
            if stop - start > 1:
                yield from link_cell(table.slice(start, stop - start))

    def link_cell(table: pa.Table) -> Iterator[pa.RecordBatch]:
        node, copies, chunk, bucket, factor = (
            table.column(c).to_numpy() for c in ("node", "copies", "chunk", "bucket", "factor"))
        unit = _unit(_matrix(table.column("vector"), len(table.column("vector")[0])))
        codes = np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint8).reshape(len(node), -1)
        found, bound = estimate(codes, factor, unit)
        home = table.column("home").to_numpy(zero_copy_only=False)
        keys, number = table_keys(unit, bits, tables), int(bucket[0] // 65536) >> bits
        links, labels = np.zeros(len(node), np.int64), np.arange(len(node))
        a, b = np.nonzero(np.triu(found + bound[:, None] >= threshold, 1))
        for at in range(0, len(a), 65536):
            i, j = a[at:at + 65536], b[at:at + 65536]
            meet = (chunk[i] != chunk[j]) | (home[i] & home[j])
            i, j = i[meet], j[meet]
            near = np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold
            i, j = i[near], j[near]
            if number:  # a pair counts only in the first table where it meets
                new = ~(keys[i, :number] == keys[j, :number]).any(axis=1)
                i, j = i[new], j[new]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            labels = merge_labels(labels, i, j)
        some = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays(
            [pa.array(node[some]), pa.array(node[labels[some]]), pa.array(links[some])], ["a", "b", "links"])

    keyed = distinct.mapInArrow(to_tables, f"bucket long, node long, copies long, vector {kind}, code binary, factor double")
    linked = stash(by_cell(cells(keyed, "bucket", "node", CHUNK), link, "a long, b long, links long", "node"))
    groups = connected_components(linked)
    counts = linked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = (distinct.join(counts, "node", "left").join(groups, "node", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (rows.withColumn("vector", F.when(sound, value)).join(named, "vector", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.9; the smallest id of a group is kept."""
    found = near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
