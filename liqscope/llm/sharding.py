"""Dealing records into shards through fixed virtual slots.

A record's id is hashed into one of thousands of slots, the bytes of each slot are summed, and a
versioned table says which shard holds which slot. Rebalancing edits that table: slots move from the
fullest shards to the emptiest until sizes are near equal, and every other record stays where it is.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liqscope.plans.storage import checkpoint_dir

SLOTS = 8192


def slot_of(id_col: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot in use, from (id, size); at most `slots` numbers reach the driver."""
    found = records.groupBy(slot_of(F.col("id"), slots).alias("slot")).agg(
        F.sum("size").cast("long").alias("bytes"), F.count("*").alias("n"))
    return {r.slot: (r.bytes, r.n) for r in found.collect()}


def assign_slots(sizes: dict[int, int], shards: int, slots: int = SLOTS,
                 current: dict[int, int] | None = None) -> dict[int, int]:
    """A shard for every slot.

    Without `current` the largest slots are placed first, each on the emptiest shard. With it, only the
    slots of removed shards and as many others as even out the sizes are moved.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    placed = {s: h for s, h in (current or {}).items() if h < shards}
    load = [0] * shards
    for slot, shard in placed.items():
        load[shard] += sizes.get(slot, 0)
    heap = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(heap)
    for slot in sorted((s for s in range(slots) if s not in placed), key=lambda s: (-sizes.get(s, 0), s)):
        size, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (size + sizes.get(slot, 0), shard))
    return _even_out(placed, sizes, shards) if current else placed


def _even_out(placed: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    held: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in placed.items():
        held[shard].add(slot)
    load = [sum(sizes.get(s, 0) for s in own) for own in held]
    for _ in range(len(placed)):
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        # Moving a slot of half the gap evens the two out; one of the whole gap or more gains nothing.
        fits = [s for s in held[full] if 0 < sizes.get(s, 0) < gap]
        if not fits:
            break
        slot = min(fits, key=lambda s: (abs(2 * sizes[s] - gap), s))
        if abs(2 * sizes[slot] - gap) > 0.98 * gap:
            break
        held[full].remove(slot)
        held[empty].add(slot)
        load[full], load[empty] = load[full] - sizes[slot], load[empty] + sizes[slot]
    return {slot: shard for shard, own in enumerate(held) for slot in own}


class SlotMap:
    """The versions of a slot-to-shard table under one folder; the newest complete one counts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def publish(self, placed: dict[int, int], version: int) -> DataFrame:
        """Write one more version and return it as (slot, shard)."""
        rows = self.spark.createDataFrame(sorted(placed.items()), "slot int, shard int").coalesce(1)
        rows.write.parquet(f"{self.path}/version={version}")
        return self.read(version)

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema("slot int, shard int").parquet(f"{self.path}/version={version}")

    def rebalance(self, version: int, sizes: dict[int, int], shards: int, slots: int = SLOTS) -> DataFrame:
        """Edit `version` for the sizes and number of shards of today and publish it as the next one."""
        current = {r.slot: r.shard for r in self.read(version).collect()}
        return self.publish(assign_slots(sizes, shards, slots, current), version + 1)


def shard(records: DataFrame, slot_map: DataFrame, counts: dict[int, int], slots: int = SLOTS) -> DataFrame:
    """Add `shard` and `position` (gapless from 0 in each shard) to (id, size, ...).

    `counts` holds the rows of each slot: a record's position is the number of rows in the earlier slots
    of its shard plus its rank inside its own slot, so no task ever sorts a whole shard. Rows with equal
    ids are told apart by their other columns.
    """
    spark = records.sparkSession
    rows = spark.createDataFrame([(s, n) for s, n in sorted(counts.items())], "slot int, n long")
    before = (slot_map.join(rows, "slot").withColumn(
        "before", F.sum("n").over(Window.partitionBy("shard").orderBy("slot")) - F.col("n")).drop("n"))
    rank = F.row_number().over(Window.partitionBy("slot").orderBy(*(c for c in records.columns)))
    return (records.withColumn("slot", slot_of(F.col("id"), slots)).withColumn("rank", rank)
            .join(F.broadcast(before), "slot")  # one row for each of the fixed slots
            .withColumn("position", F.col("before") + F.col("rank") - 1).drop("before", "rank"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes.

    A document takes the UTF-8 bytes of its text (null: none) plus eight.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce("text", F.lit("")).cast("binary")
    records = docs.select(F.col("doc_id").alias("id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                          F.crc32(text).alias("text_crc32"))
    found = slot_sizes(records.select("id", "size"))
    table = SlotMap(spark, f"{checkpoint_dir(spark)}/slot-map-{spark.sql('select uuid()').first()[0]}")
    placed = table.publish(assign_slots({s: b for s, (b, _) in found.items()}, shards), 1)
    dealt = shard(records, placed, {s: n for s, (_, n) in found.items()})
    return dealt.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                        F.col("slot").alias("virtual_slot"))
