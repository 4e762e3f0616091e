import random
import zlib
from collections import Counter

from liqscope.llm import sharding
from tests.llm.rows import DOCS, documents, sentence


def test_every_document_gets_a_shard_of_equal_bytes(spark, tmp_path):
    rng = random.Random(1)
    texts = [sentence(rng, rng.randint(0, 60)) for _ in range(3000)] + [None, "", "é" * 5000]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sharding.shard_documents(spark, str(tmp_path), shards=5).collect()
    assert [r.size for r in sorted(rows, key=lambda r: r.doc_id)] == [len((t or "").encode()) + 8 for t in texts]
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    load = Counter()
    for r in rows:
        load[r.shard] += r.size
    assert max(load.values()) - min(load.values()) < 0.01 * sum(load.values())
    for shard in range(5):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_rebalancing_moves_few_slots(spark, tmp_path):
    rng = random.Random(2)
    sizes = {s: rng.randint(50, 150) for s in range(256)}
    table = sharding.SlotMap(spark, str(tmp_path))
    first = {r.slot: r.shard for r in table.publish(sharding.assign_slots(sizes, 4, 256), 1).collect()}
    grown = {r.slot: r.shard for r in table.rebalance(1, sizes, 5, 256).collect()}
    moved = [s for s in first if first[s] != grown[s]]
    assert all(grown[s] == 4 for s in moved) and 0 < len(moved) < 256 / 5 * 1.2
    fifth = sum(sizes.values()) / 5
    assert all(abs(sum(sizes[s] for s in grown if grown[s] == h) - fifth) < 200 for h in range(5))
    shrunk = {r.slot: r.shard for r in table.rebalance(2, sizes, 4, 256).collect()}
    load = Counter()
    for slot, shard in shrunk.items():
        load[shard] += sizes[slot]
    assert set(shrunk.values()) == set(range(4)) and max(load.values()) - min(load.values()) < 200
    assert {r.slot: r.shard for r in table.read(1).collect()} == first  # earlier versions stay


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    assert sharding.shard_documents(spark, str(tmp_path)).count() == 0
