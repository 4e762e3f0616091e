"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near-duplicates stays, sources are mixed to their
target weights, and what is left is packed into windows of tokens. Each stage is written as Parquet
before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from liqscope.llm import mixing, packing, simhash, toxicity
from liqscope.llm.storage import stash


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a classifier trained on the folder's labels takes for toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints differ in at most three bits."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target weight."""
    return mixing.repeat_rows(docs, mixing.mix(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in windows of 2048 tokens, with their token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, folder))
    return docs
