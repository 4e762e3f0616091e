import numpy as np
from pyspark.sql import functions as F

from liqscope.llm import embedding_dedup
from tests.llm.rows import components

VECTORS = "vec_id long, embedding array<double>, label string"


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(0)
    a = rng.standard_normal((400, 64))
    b = a[:200] + 0.4 * rng.standard_normal((200, 64))
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    found, bound = embedding_dedup.estimate(*embedding_dedup.encode(a), b)
    error = found - a @ b.T
    assert abs(error.mean()) < 0.003
    assert (np.abs(error) <= bound[:, None]).mean() > 0.9999


def test_links_and_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CHUNK", 40)  # so that large buckets are split
    monkeypatch.setattr(embedding_dedup, "BUCKET", 100)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 32))
    vectors = centres[rng.integers(0, 60, 700)] + 0.33 * rng.standard_normal((700, 32))
    vectors[500:600] = vectors[7]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    odd = [None, [], [0.0] * 32, [1.0, None] * 16, [float("nan")] * 32, [float("inf")] * 32, [1.0] * 8, [1e-300] * 8]
    rows = [(i, v, "x") for i, v in enumerate(vectors.tolist() + odd)]
    found = {r.id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, VECTORS)).collect()}
    assert len(found) == len(rows)
    assert [found[i].n_links for i in range(700)] == near.sum(axis=1).tolist()
    groups = components(700, np.argwhere(near).tolist())
    assert [found[i].component_id for i in range(700)] == groups
    assert [(found[i].n_links, found[i].component_id) for i in range(700, 706)] == [(0, i) for i in range(700, 706)]
    assert [(found[i].n_links, found[i].component_id) for i in (706, 707)] == [(1, 706), (1, 706)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], VECTORS).withColumn("node", F.lit(1))
    assert embedding_dedup.near_duplicates(empty).count() == 0
