import random
import re

import xxhash
from pyspark.sql import functions as F

from liqscope.llm import simhash
from liqscope.llm.components import connected_components
from tests.llm.rows import DOCS, components, documents, sentence


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_plain_counting(spark):
    texts = ["", "ONE", "one two", "Ünï Cödé ÀB", "a b c", "x\ty\nz  w \x0b v", "word " * 500]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    jvm = spark.createDataFrame([("one two three",)], "t string").select(F.xxhash64("t")).first()[0]
    assert jvm % (1 << 64) == xxhash.xxh64(b"one two three", seed=42).intdigest()


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 16)  # so that large buckets are split
    rng = random.Random(3)
    texts = [None, "", " \n", "One", "one"]
    for _ in range(12):
        base = sentence(rng, 400).split()
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            copy[rng.randrange(400)] = sentence(rng, 1)
            texts.append(" ".join(copy))
    texts += [texts[20]] * 60
    found = {r.id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    marks = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(marks)) for j in range(i) if bin(marks[i] ^ marks[j]).count("1") <= 3]
    assert [found[i].fingerprint % (1 << 64) for i in range(len(marks))] == marks
    assert [found[i].component_id for i in range(len(marks))] == components(len(marks), links)
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(components(len(marks), links))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_empty_table_and_repeated_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    twice = documents(spark, ["a b c d", "e f g h"]).union(documents(spark, ["a b c d"]))
    assert simhash.near_duplicates(twice).count() == 3
    odd = twice.withColumn("node", F.lit(1)).withColumn("id", F.lit("x"))
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(odd).collect()) == [0, 1]
    nameless = twice.withColumn("doc_id", F.lit(None).cast("long"))
    assert {r.text for r in simhash.drop_near_duplicates(nameless).collect()} == {"a b c d", "e f g h"}
    assert simhash.near_duplicates(nameless).where("component_id is null").count() == 3


def test_different_texts_under_one_id_both_stay(spark):
    rows = [(1, "a b c d", "en", "web", 7), (1, "e f g h", "en", "web", 7), (2, "a b c d", "en", "web", 7)]
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted((r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()) == [(1, "a b c d"), (1, "e f g h")]
    assert [r.component_id for r in simhash.near_duplicates(docs).collect()] == [1, 1, 1]


def test_registered_report_writes_fingerprints_in_hex(spark, tmp_path):
    texts = ["a b c d", "", "Q r s t u v"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.fingerprint for r in simhash.near_duplicate_documents(spark, str(tmp_path)).collect()}
    assert found == {i: f"{plain_fingerprint(t):016x}" for i, t in enumerate(texts)}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (3, 4), (4, 3)]
    rows = spark.createDataFrame(edges, "a long, b long")
    found = {r.node: r.component for r in connected_components(rows).collect()}
    assert {found.get(i, i) for i in range(100, 161)} == {100}
    assert {found.get(i, i) for i in range(500, 560)} == {500}
    assert found[4] == 3 and 7 not in found
