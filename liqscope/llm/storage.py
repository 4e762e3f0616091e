"""Tables written once in the folder that the cluster shares, and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from liqscope.plans.storage import checkpoint_dir


def stash(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet under the session's checkpoint folder and return what was written.

    The plan starts anew from those files, so a lost executor costs only its own tasks.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stash-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
