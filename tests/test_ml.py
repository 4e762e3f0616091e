"""Model helpers: exact stratified quotas, scaling, silhouette and PCA against direct NumPy computations."""

import math
import threading

import numpy as np
import pytest
from liqscope.plans import jobs, queries
from liqscope.sources import store


def test_stopped_step_is_done_again_and_finished_step_is_skipped(spark, tmp_path):
    half = tmp_path / "data" / "numbers" / store.new_stamp()
    half.mkdir(parents=True)
    (half / "part-0.parquet").write_bytes(b"cut off")  # made up: what a stopped write leaves behind
    for status in ("done", "skipped"):
        steps = jobs.Steps(spark, str(tmp_path))
        assert steps("numbers", lambda: spark.range(5)).count() == 5
        assert steps.log[0][1] == status
