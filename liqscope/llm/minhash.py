"""Document fingerprints by one-permutation MinHash.

Each shingle is hashed once; its high bits name a bin and the smallest value of each bin is kept. Bins
without a shingle copy the value of a full one chosen by a hash of their own number and the attempt, so
that two texts pick alike (optimal densification). Of each value only the lowest bits are stored, and
comparisons take off the matches that chance alone would give.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liqscope.llm import texts

BINS = 256
BITS = 8
SHINGLE = 5
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of a block of texts, and the number of shingles before each text."""
    starts, ends, first = texts.word_spans(data, offsets)
    return texts.run_hashes(texts.span_hashes(data, starts, ends), first, length)


def bin_minima(hashes: np.ndarray, before: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The smallest hash in each bin, one row for each text; bins are named by the highest bits."""
    out = np.full((len(before) - 1) * bins, _EMPTY)
    row = np.repeat(np.arange(len(before) - 1), np.diff(before))
    place = row * bins + (hashes >> np.uint64(64 - (bins - 1).bit_length())).astype(np.int64)
    np.minimum.at(out, place, hashes)
    return out.reshape(-1, bins)


def densify(minima: np.ndarray) -> np.ndarray:
    """Fill each empty bin from a full one. A text without shingles keeps all bins empty."""
    out, bins = minima.copy(), minima.shape[1]
    rows, places = np.nonzero((minima == _EMPTY) & (minima != _EMPTY).any(axis=1, keepdims=True))
    attempt = 0
    while len(rows):
        attempt += 1
        key = places.astype(np.uint64) * np.uint64(0x10001) + np.uint64(attempt << 32)
        found = minima[rows, (texts.mix(key) % np.uint64(bins)).astype(np.int64)]
        full = found != _EMPTY
        out[rows[full], places[full]] = found[full]
        rows, places = rows[~full], places[~full]
    return out


def signatures(hashes: np.ndarray, before: np.ndarray, bins: int = BINS, bits: int = BITS) -> np.ndarray:
    """The packed low bits of every text's densified bins, as rows of bytes."""
    if bits not in (1, 2, 4, 8) or bins & (bins - 1):
        raise ValueError("bits must be 1, 2, 4 or 8, and bins a power of two")
    # The lowest bits of the mixed value, so that neither the bin nor the minimum can sway them.
    low = (texts.mix(densify(bin_minima(hashes, before, bins))) & np.uint64((1 << bits) - 1)).astype(np.uint8)
    parts = 8 // bits
    shifts = np.arange(parts, dtype=np.uint8) * bits
    return np.bitwise_or.reduce(low.reshape(len(low), -1, parts) << shifts, axis=2).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Estimated Jaccard similarity of texts from rows of packed signatures.

    Two unrelated values agree in their low bits by chance, once in 2 ** bits: the estimate takes that
    off and lies between 0 and 1.
    """
    shifts = np.arange(8 // bits, dtype=np.uint8) * bits
    apart = ((a ^ b)[..., None] >> shifts) & np.uint8((1 << bits) - 1)
    agree = 1 - np.count_nonzero(apart, axis=(-1, -2)) / (a.shape[-1] * 8 // bits)
    chance = 2.0 ** -bits
    return np.clip((agree - chance) / (1 - chance), 0, 1)


def fingerprint_texts(items: list[str]) -> np.ndarray:
    """Signatures of a list of texts; equal texts have equal ones."""
    out = [signatures(*shingle_hashes(data, offsets)) for _, _, data, offsets in texts.blocks(pa.array(items, pa.string()))]
    return np.concatenate(out) if out else np.zeros((0, BINS * BITS // 8), np.uint8)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint binary) of every document's whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in texts.blocks(batch.column(1)):
                marks = signatures(*shingle_hashes(data, offsets))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(list(map(bytes, marks)), pa.binary())],
                    ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(run, "id long, fingerprint binary")


def edited_text(text: str, following: str) -> str:
    """The text with its last quarter replaced by the beginning of the following one."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


def compare_with_next(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint each document, its edited text, and compare both with it and with the next document.

    Documents follow each other by doc_id, those without one before all others; the lowest id follows the last. They are cut into ranges at ids
    taken from the data, and the first document of a range also ends the range before it, so that each
    task reads its documents in order and needs no other. Texts are shuffled once.
    """
    spark = docs.sparkSession
    parts = parts or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    quantiles = [i / parts for i in range(parts)]
    cuts = docs.select(F.percentile_approx("doc_id", quantiles, 10 * parts).alias("cuts"), F.min("doc_id").alias("low")).first()
    without_ids = cuts.low is None
    if without_ids:
        cuts = {"low": 0, "cuts": [0]}
    edges = sorted({cuts["low"], *cuts["cuts"]})

    held = F.array(*(F.lit(e) for e in edges))
    part = F.greatest(F.size(F.filter(held, lambda e: e <= F.col("doc_id"))) - 1, F.lit(0))
    last = F.lit(len(edges) - 1)
    before = F.when(F.col("part") == 0, last).otherwise(F.col("part") - 1)
    placed = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("part", part)
              .withColumn("ends", F.explode(F.when(F.array_contains(held, F.col("doc_id")), F.array(F.lit(False), F.lit(True)))
                                            .otherwise(F.array(F.lit(False)))))
              .withColumn("part", F.when(F.col("ends"), before).otherwise(F.col("part"))))
    if without_ids:  # no id ends the only range, so its first text does
        first = docs.agg(F.min(F.coalesce("text", F.lit(""))).alias("text")).where("text is not null")
        placed = placed.unionByName(first.select(
            F.lit(None).cast("long").alias("doc_id"), "text", F.lit(True).alias("ends"), F.lit(0).alias("part")))

    def rows(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        """Compare each of `held` but the last with the row after it."""
        own = [(i, t, n[1]) for (i, t, ends, _), n in zip(held, held[1:]) if not ends]
        if not own:
            return
        edited = [edited_text(t, following) for _, t, following in own]
        marks, changed, after = (fingerprint_texts(x) for x in ([t for _, t, _ in own], edited, [f for *_, f in own]))
        columns = [[i for i, *_ in own], [len(t) for _, t, _ in own],
                   [hashlib.sha256(t.encode()).hexdigest() for t in edited], [bytes(m).hex() for m in marks],
                   [bytes(m).hex() for m in changed], likeness(marks, changed), likeness(marks, after)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for row in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    if held and held[-1][3] != row[3]:
                        yield from rows(held)
                        held = []
                    held.append(row)
                yield from rows(held)
                held = held[-1:]

    return (placed.select("doc_id", "text", "ends", "part").repartitionById(len(edges), F.col("part").cast("int"))
            .sortWithinPartitions("part", "ends", "doc_id", "text").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How well fingerprints recognise every document after an edit, and tell it from the next one."""
    return compare_with_next(spark.read.parquet(f"{folder}/documents.parquet"))
