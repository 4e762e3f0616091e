import random
from collections import Counter

import pytest

from liqscope.llm import mixing
from tests.llm.rows import DOCS, documents, sentence


def test_targets_share_the_excess():
    assert mixing.target_sizes({"a": 10, "b": 100}, {"a": 3, "b": 1}, 165) == {"a": 20, "b": 145}
    assert mixing.target_sizes({"a": 0, "b": 100}, {"a": 3, "b": 1}, 150) == {"a": 0.0, "b": 150.0}
    assert mixing.target_sizes({}, {}, 0) == {}


def test_sources_come_near_their_targets(spark):
    rng = random.Random(5)
    names = ["big"] * 2000 + ["é"] * 300 + ["a"] * 400 + [None] * 300
    texts = [sentence(rng, int(rng.expovariate(1 / 30))) for _ in names]
    texts[:3] = [None, "", "  \n "]
    rows = mixing.mix(documents(spark, texts, names)).collect()
    assert [r.size for r in sorted(rows, key=lambda r: r.id)] == [len((t or "").split()) for t in texts]
    assert all(r.copies <= 2 for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    total = sum(r.size for r in rows)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    for source, words in target.items():
        assert taken[source] == pytest.approx(words, rel=0.02)
    again = mixing.mix(documents(spark, texts, names).repartition(7)).collect()
    assert {(r.id, r.copies) for r in again} == {(r.id, r.copies) for r in rows}


def test_one_copy_for_each_whole_number_crossed(spark):
    rows = spark.createDataFrame([(i, "s", 1, 0.25 * (i % 5)) for i in range(1000)],
                                 "id long, source string, size long, expected double")
    copies = {r.id: r.copies for r in mixing.systematic_copies(rows).collect()}
    assert sum(copies.values()) == 500
    assert all(int(0.25 * (i % 5)) <= n <= -(-(i % 5) // 4) for i, n in copies.items())


def test_emitting_rows(spark):
    docs = documents(spark, ["a", "b", "c"])
    copies = spark.createDataFrame([(0, 2), (1, 0), (2, 1)], "id long, copies int")
    out = mixing.repeat_rows(docs, copies)
    assert sorted(r.doc_id for r in out.collect()) == [0, 0, 2] and out.columns == docs.columns
    assert mixing.mix(spark.createDataFrame([], DOCS)).count() == 0
