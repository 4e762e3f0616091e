"""Read the raw inputs with their declared schemas.

Reading with a declared schema (rather than inferring one) keeps the plan
stable when a file is empty or a column is all null, and lets Parquet prune
columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from liqscope.sources import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table `name` stored as `<root>/<name>.parquet` (file or folder)."""
    schema = schemas.INPUTS[name]
    return spark.read.schema(schema).parquet(os.path.join(root, f"{name}.parquet"))


def read_txns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txns")


def read_accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "accounts")


def read_segment_dim(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "segment_dim")


def read_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scenarios")


def read_income_shocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "income_shocks")
