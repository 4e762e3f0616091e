"""Tail probabilities and Shapiro-Wilk against textbook values."""

import numpy as np
import pytest
from liqscope.functions.shapiro import shapiro_wilk


def test_shapiro_wilk_known_sample():
    w, p = shapiro_wilk([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236])
    assert w == pytest.approx(0.78881, abs=1e-4) and p == pytest.approx(0.00670, abs=2e-4)


def test_shapiro_wilk_normal_sample_not_rejected():
    w, p = shapiro_wilk(np.random.default_rng(5).normal(size=500))
    assert w > 0.99 and p > 0.05
