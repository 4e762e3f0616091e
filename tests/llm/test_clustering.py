import hashlib
import math

import numpy as np
import pytest

from liqscope.llm import clustering

VECTORS = "vec_id long, embedding array<float>, cluster int, vector int"


def plain_kmeans(points, ids, clusters, rounds):
    """Every distance in every round, in Python's whole numbers."""
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:clusters]
    centroids = [list(points[i]) for i in first]
    distance = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c))
    nearest = lambda p: min(range(len(centroids)), key=lambda j: (distance(p, centroids[j]), j))
    for _ in range(rounds):
        held = [nearest(p) for p in points]
        for j in range(len(centroids)):
            if own := [p for p, h in zip(points, held) if h == j]:
                centroids[j] = [sum(c) // len(own) for c in zip(*own)]
    return {i: (j := nearest(p), distance(p, centroids[j])) for i, p in zip(ids, points)}, centroids


@pytest.mark.parametrize("spread", [0.02, 0.3, 5.0])
def test_equals_plain_search_with_ties(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 6))
    data = np.float32(centres[rng.integers(12, size=900)] + spread * rng.normal(size=(900, 6)))
    data[:60] = np.round(data[:60])  # many equal distances
    data[100:140] = data[100]
    rows = [(int(i), data[i].tolist(), 0, 0) for i in range(900)]
    found, centroids = clustering.cluster(spark.createDataFrame(rows, VECTORS), size=6, clusters=10, rounds=4, scale=8)
    points = [[math.floor(8 * float(x)) for x in v] for v in data]
    want, ends = plain_kmeans(points, range(900), 10, 4)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == want
    assert centroids.tolist() == ends


def test_most_vectors_need_no_search_once_centroids_rest():
    rng = np.random.default_rng(6)
    centroids = rng.integers(-500, 500, (16, 8))
    points = centroids[rng.integers(16, size=3000)] + rng.integers(-40, 40, (3000, 8))
    search = clustering.Search(centroids)
    held = search.assign(points, clustering.Bounds.unknown(len(points), 16))
    again = clustering.Search(centroids + 1, centroids)
    assert len(again._doubtful(np.arange(3000), clustering.Bounds(
        held.nearest, held.second, held.upper + again.moved[held.nearest], held.lower - again.others[held.nearest]))) < 300


def test_odd_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0]), (5, [nan, 1.0]), (6, [inf, 0.0]), (7, [None, 1.0]), (8, [-3e38, 3e38]),
            (1, [1.0, 2.0]), (None, [0.5, 0.5])]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], VECTORS)
    found, centroids = clustering.cluster(table, size=2, clusters=3)
    assert sorted((r.id or 0) for r in found.collect()) == [0, 1, 1, 8] and len(centroids) == 3
    assert clustering.cluster(table.limit(0), size=2)[0].count() == 0


def test_registered_report(spark, tmp_path):
    rng = np.random.default_rng(7)
    rows = [(i, rng.normal(size=64).tolist(), 0, 0) for i in range(40)]
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = clustering.clustered_embeddings(spark, str(tmp_path)).collect()
    assert len(found) == 40 and {r.inertia for r in found} == {sum(r.distance for r in found)}
    for r in found:
        assert r.cluster_inertia == sum(o.distance for o in found if o.cluster == r.cluster)
    points = [[math.floor(64 * float(np.float32(x))) for x in v] for _, v, _, _ in rows]
    _, ends = plain_kmeans(points, range(40), 16, 3)
    assert {r.centroid_sha256 for r in found} <= {hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in ends}
    spark.createDataFrame([], VECTORS).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert clustering.clustered_embeddings(spark, f"{tmp_path}/none").count() == 0
