"""SimHash near-duplicates: fingerprints of word shingles, linked when few bits differ.

Fingerprints are cut into blocks. Two that differ in at most d bits agree in all but d of the blocks,
so every close pair shares some choice of `BLOCKS` - d blocks: these choices are the join keys, and the
Hamming distance decides. With six blocks and d = 3 a key has about 32 bits, so that unrelated
fingerprints rarely meet even among billions of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from liqscope.llm.buckets import by_cell, cells, merge_labels
from liqscope.llm.components import connected_components
from liqscope.llm.storage import stash

BLOCKS = 6
SEED = 42
#: Rows of one bucket that are compared in one task; larger buckets are split.
CHUNK = 2048


def fingerprint(text: str, shingle: int = 3) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingles' hashes.

    A-Z count as a-z. Fewer words than `shingle` make one shingle; no word at all gives zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), "<u8")
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=int)
               for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Tells rows apart that differ in id or text, without carrying the text."""
    return F.xxhash64(docs[id_col], docs[text_col])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, row, fingerprint) of every document, all long; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py() or "", shingle) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(marks.view(np.int64))],
                                             ["id", "row", "fingerprint"])

    return docs.select(docs[id_col].cast("long").alias("id"), _row_key(docs, id_col, text_col).alias("row"), docs[text_col]).mapInArrow(
        run, "id long, row long, fingerprint long")


def block_keys(fingerprint_col: Column, distance: int) -> Column:
    """An array with the hash of each choice of blocks that a close pair could share."""
    if distance >= BLOCKS:
        raise ValueError(f"the distance must be below {BLOCKS}")
    edges = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
    masks = [sum((1 << hi) - (1 << lo) for lo, hi in chosen)
             for chosen in combinations(list(zip(edges, edges[1:])), BLOCKS - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*(F.xxhash64(F.lit(i), fingerprint_col.bitwiseAND(F.lit(m).cast("long")))
                     for i, m in enumerate(signed)))


def linked_fingerprints(marks: DataFrame, distance: int = 3) -> DataFrame:
    """(node, component): every fingerprint that links with a smaller one, and the smallest it can reach.

    Each distinct fingerprint is one node of the graph, so copies cost nothing.
    """
    keyed = marks.select("fingerprint").distinct().withColumn("bucket", F.explode(block_keys(F.col("fingerprint"), distance)))

    def link(table: pa.Table) -> Iterator[pa.RecordBatch]:
        cell, node = (table.column(c).to_numpy() for c in ("cell", "fingerprint"))
        mark, labels = node.view(np.uint64), np.arange(len(cell))
        at, step = np.arange(len(cell)), 1
        while True:
            at = at[at + step < len(cell)]
            at = at[cell[at] == cell[at + step]]
            if not len(at):
                break
            new = at[labels[at] != labels[at + step]]
            new = new[np.bitwise_count(mark[new] ^ mark[new + step]) <= distance]
            labels = merge_labels(labels, new, new + step)
            step += 1
        linked = np.flatnonzero(labels != np.arange(len(cell)))
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[labels[linked]])], ["a", "b"])

    edges = by_cell(cells(keyed, "bucket", "fingerprint", CHUNK).select("cell", "fingerprint"), link, "a long, b long")
    return connected_components(edges)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """(id, fingerprint long, component_id) of every document.

    `component_id` is the smallest id that can be reached over fingerprints differing in at most
    `distance` bits; a document without links is its own component. Repeated ids keep their rows, and
    different texts under one id do not link through it. The component of documents without any id is null.
    """
    marks = stash(fingerprints(docs, id_col, text_col, shingle))
    groups = linked_fingerprints(marks, distance).withColumnRenamed("node", "fingerprint")
    nodes = marks.groupBy("fingerprint").agg(F.min("id").alias("first")).join(groups, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    named = nodes.join(nodes.groupBy("group").agg(F.min("first").alias("component_id")), "group")
    return marks.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                         distance: int = 3) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id, with all its columns.

    Texts meet the list of kept rows in one shuffle at every size: that list grows with the documents, so it
    is never sent to all tasks. Different texts under one id are different documents. Of rows that repeat both
    id and text one stays, the smallest by its columns in order; rows without an id give way to those with one.
    """
    marks = stash(fingerprints(docs, id_col, text_col, shingle))
    groups = linked_fingerprints(marks, distance).withColumnRenamed("node", "fingerprint")
    rows = marks.groupBy("fingerprint", "id", "row").agg(F.count("*").alias("copies")).join(groups, "fingerprint", "left")
    first = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "row", "copies")).alias("first")
    kept = stash(rows.groupBy(F.coalesce("component", "fingerprint")).agg(first).select("first.row", "first.copies"))
    key = _row_key(docs, id_col, text_col)
    chosen = lambda some: docs.join(kept.where(some).hint("shuffle_hash"), key == kept["row"], "left_semi")
    once = chosen("copies = 1")
    if kept.where("copies > 1").isEmpty():
        return once
    again = chosen("copies > 1").groupBy(key).agg(F.min(F.struct(*(docs[c] for c in docs.columns))).alias("_kept"))
    return once.union(again.select("_kept.*"))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """The near-duplicate group of every document: fingerprint in hex and the group's smallest doc_id."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")
