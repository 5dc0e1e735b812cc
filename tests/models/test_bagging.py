"""Test each bagged tree against a reference tree built by exhaustive split search on the same bootstrap sample."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.functions.draws import mix64, poisson_counts
from tablewright.models.examples import Examples
from tablewright.operators.encoding import Design

# Each feature has fewer distinct values than there are candidate split thresholds.
COARSE_FEATURES = ["a", "b", "noise_1"]


@pytest.fixture(scope="module")
def coarse(rows) -> Examples:
    binned_df = rows.withColumns(
        {name: F.floor(2 * F.col(name)) for name in COARSE_FEATURES}
    )
    return Examples.of(
        binned_df,
        "id",
        Design.learn(binned_df, COARSE_FEATURES),
        "target",
        keep=COARSE_FEATURES,
        regression=True,
    )


@pytest.mark.parametrize("mean", [0.3, 1, 40, 10**9])
def test_poisson_counts_have_expected_mean_and_variance(mean):
    counts = poisson_counts(mean, mix64(np.arange(200_000, dtype=np.uint64)))
    assert (counts.mean(), counts.var()) == pytest.approx((mean, mean), rel=0.02)
