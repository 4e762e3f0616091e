"""Cutting lineage: reliable checkpoints in the cluster's shared checkpoint folder.

Long derivation chains (panel -> population -> segment medians -> forecasts
-> exposure) are materialised once so that a lost executor recomputes from
the checkpoint rather than from the raw feed, and so that the plans of the
reports built on them stay small.

The folder comes from the session (`spark.checkpoint.dir`, or one already
set on the SparkContext). Only a local-mode session without one gets a
fresh private folder under the system temp directory; on a cluster a
missing setting is an error, because a machine-local folder would not be
visible to the other executors.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="liqscope-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the checkpoint folder and return a DataFrame reading it back."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
