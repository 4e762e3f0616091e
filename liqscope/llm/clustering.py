"""K-means of integer vectors by the Shallot search, exact in every assignment.

Each vector remembers its nearest and second-nearest centroid, an upper bound on the distance to the first
and a lower bound on that to all others. Centroids that moved little cannot change the assignment of a
vector whose bounds are still apart. The others start from the closer of the two remembered centroids and
scan its neighbours in order of distance; the search ball shrinks as closer centroids turn up. Distances
that decide are compared as whole numbers, so equal ones are seen as equal.

Vectors stay where they are read. Only sums per cluster are shuffled, and only centroids reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liqscope.llm.storage import stash

CLUSTERS = 16
ROUNDS = 3
SIZE = 64
SCALE = 64
#: Scaled components beyond this are cut to it; up to here a squared distance fits a 64-bit number with room to spare.
LARGEST = 1 << 24
#: Bounds are kept in floating point and given this relative slack; whatever comes closer is computed exactly.
SLACK = 1e-9


@dataclass
class Bounds:
    """What each vector remembers between rounds."""

    nearest: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, count: int, clusters: int) -> Bounds:
        return cls(np.zeros(count, np.int32), np.full(count, min(1, clusters - 1), np.int32),
                   np.full(count, np.inf), np.zeros(count))


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of rows that belong together, as whole numbers."""
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


class Search:
    """The centroids of one round with their distances from each other."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray | None = None) -> None:
        """`before`: the centroids of the previous round, from which the vectors' bounds date."""
        self.centroids = centroids
        gaps = centroids[:, None, :] - centroids[None, :, :]
        self.apart = np.sqrt(np.einsum("ijk,ijk->ij", gaps, gaps).astype(float))
        self.near = np.argsort(self.apart, axis=1, kind="stable")
        self.half = np.where(np.eye(len(centroids), dtype=bool), np.inf, self.apart).min(axis=1) / 2
        self.moved = np.zeros(len(centroids)) if before is None else np.sqrt(squared(centroids, before).astype(float))
        # The farthest that any centroid but one's own has moved.
        self.others = np.array([np.delete(self.moved, i).max(initial=0.0) for i in range(len(centroids))])

    def _doubtful(self, at: np.ndarray, held: Bounds) -> np.ndarray:
        """Those of the vectors `at` whose bounds leave open which centroid is nearest."""
        safe = np.maximum(held.lower[at] * (1 - SLACK), self.half[held.nearest[at]])
        return at[~(held.upper[at] * (1 + SLACK) < safe)]

    def assign(self, vectors: np.ndarray, held: Bounds) -> Bounds:
        """The nearest centroid of each vector (the first of equals) with new bounds."""
        new = Bounds(held.nearest.copy(), held.second.copy(), held.upper + self.moved[held.nearest],
                     np.maximum(0, held.lower - self.others[held.nearest]))
        at = self._doubtful(np.arange(len(vectors)), new)
        new.upper[at] = np.sqrt(squared(vectors[at], self.centroids[new.nearest[at]]).astype(float))
        at = self._doubtful(at, new)
        if len(at):
            new.nearest[at], new.second[at], first, second = self._search(vectors[at], new.nearest[at], new.second[at])
            new.upper[at], new.lower[at] = np.sqrt(first.astype(float)), np.sqrt(second.astype(float))
        return new

    def _search(self, vectors: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The two nearest centroids and their squared distances, starting from two different ones."""
        da, db = squared(vectors, self.centroids[a]), squared(vectors, self.centroids[b])
        swap = (db < da) | ((db == da) & (b < a))
        a, b, da, db = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, db, da), np.where(swap, da, db)
        start, known, radius = a.copy(), b.copy(), np.sqrt(da.astype(float))
        for centre in np.unique(start):
            inside = np.flatnonzero(start == centre)
            for other in self.near[centre]:
                # Nothing outside this ball can be nearer than the second-nearest so far.
                reach = (radius[inside] + np.sqrt(db[inside].astype(float))) * (1 + SLACK)
                inside = inside[self.apart[centre, other] <= reach]
                if not len(inside):
                    break
                if other == centre:
                    continue
                new = inside[known[inside] != other]
                d = squared(vectors[new], self.centroids[other])
                closer = (d < da[new]) | ((d == da[new]) & (other < a[new]))
                first, later = new[closer], ~closer & ((d < db[new]) | ((d == db[new]) & (other < b[new])))
                b[first], db[first] = a[first], da[first]
                a[first], da[first] = other, d[closer]
                b[new[later]], db[new[later]] = other, d[later]
        return a, b, da, db


STATE = "id long, vector array<int>, cluster int, second int, upper double, lower double"


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _assigned(rows: DataFrame, search: Search, size: int) -> DataFrame:
    """Assign all vectors; rows without bounds get their first ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = Bounds.unknown(batch.num_rows, len(search.centroids))
            if "cluster" in batch.schema.names:
                held = Bounds(*(batch.column(c).to_numpy() for c in ("cluster", "second", "upper", "lower")))
            new = search.assign(_matrix(batch.column("vector"), size), held)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(new.nearest, pa.int32()), pa.array(new.second, pa.int32()),
                 pa.array(new.upper), pa.array(new.lower)], ["id", "vector", "cluster", "second", "upper", "lower"])

    return rows.mapInArrow(run, STATE)


def _with_distance(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(id, cluster, distance): the squared distance of each assigned vector from its centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = centroids[batch.column("cluster").to_numpy()]
            distance = squared(_matrix(batch.column("vector"), centroids.shape[1]), own)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("cluster"), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    return rows.mapInArrow(run, "id long, cluster int, distance long")


def _means(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean, component by component; an empty cluster keeps its centroid."""
    found = centroids.copy()
    sums = [F.sum(F.get("vector", F.lit(i)).cast("long")).alias(f"s{i}") for i in range(centroids.shape[1])]
    for row in rows.groupBy("cluster").agg(F.count("*").alias("members"), *sums).collect():
        found[row.cluster] = [row[f"s{i}"] // row.members for i in range(centroids.shape[1])]
    return found


def cluster(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = SIZE, clusters: int = CLUSTERS,
            rounds: int = ROUNDS, scale: int = SCALE, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of every vector of `size` finite components, and the final centroids.

    Each component x counts as floor(scale * x). The first centroids are the vectors with the smallest
    SHA-256 of "<seed>:<id>"; fewer vectors than `clusters` make as many clusters. Vectors of another length,
    or with null or non-finite components, are left out. Repeated ids and vectors are kept as they are; a row
    without an id becomes a first centroid only if there are too few others.
    """
    whole = F.transform(vector_col, lambda x: F.floor(F.least(F.greatest(x.cast("double") * scale, F.lit(float(-LARGEST))),
                                                              F.lit(float(LARGEST)))).cast("int"))
    sound = (F.size(vector_col) == size) & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(sound).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "id", "vector").limit(clusters).collect()
    if not first:
        return rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, size), np.int64)
    centroids, before = np.array([r.vector for r in first], np.int64), None
    for _ in range(rounds):
        rows = stash(_assigned(rows, Search(centroids, before), size))
        centroids, before = _means(rows, centroids), centroids
    return stash(_with_distance(_assigned(rows, Search(centroids, before), size), centroids)), centroids


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding with its distance, the inertia and a checksum of the final centroid.

    An inertia beyond the range of a long is null.
    """
    found, centroids = cluster(spark.read.parquet(f"{folder}/embeddings.parquet"))
    held = {r.cluster: int(r.inertia) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    fits = lambda n: n if n < 1 << 63 else None
    marks = [(i, fits(n), fits(sum(held.values())), hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest())
             for i, n in held.items()]
    named = spark.createDataFrame(marks, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(named), "cluster").select(  # one row a cluster
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
