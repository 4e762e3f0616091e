"""Comparing rows that share a bucket, whatever the size of the bucket.

A bucket above `limit` rows is cut into chunks and every pair of chunks becomes a cell of its own, so
that a task never holds more than two chunks and no pair of rows is ever written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cells(rows: DataFrame, bucket: str, row_id: str, limit: int) -> DataFrame:
    """Add `chunk` and `cell`: rows that share a bucket meet in exactly one cell if their chunks differ.

    Rows of one chunk also meet in the cell in which `home` is true for both.
    """
    large = rows.groupBy(bucket).count().where(F.col("count") > limit)
    parts = F.coalesce(F.ceil(F.col("count") / limit), F.lit(1)).cast("int")
    dealt = (rows.join(large, bucket, "left").withColumn("parts", parts)
             .withColumn("chunk", F.pmod(F.xxhash64(row_id, F.lit(7)), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    cell = F.when(F.col("parts") == 1, F.col(bucket)).otherwise(
        F.xxhash64(bucket, F.least("chunk", "other"), F.greatest("chunk", "other")))
    return (dealt.withColumn("cell", cell).withColumn("home", F.col("chunk") == F.col("other"))
            .drop("parts", "count", "other"))


def by_cell(rows: DataFrame, work: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str,
            *order: str) -> DataFrame:
    """Shuffle `rows` by `cell` and call `work` with tables that hold whole cells, one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column("cell").to_numpy(zero_copy_only=False)
            if not len(keys):
                continue
            # Everything before the last cell of this batch is complete.
            cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
            if held and (cut or held[-1].column("cell")[-1].as_py() != keys[0]):
                yield from work(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield from work(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield from work(pa.Table.from_batches(held))

    return rows.repartition("cell").sortWithinPartitions("cell", *order).mapInArrow(run, schema)


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked rows a and b, and all that share their labels, the smaller label."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(x[apart], y[apart]), np.minimum(x[apart], y[apart]))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        labels = parent[labels]
