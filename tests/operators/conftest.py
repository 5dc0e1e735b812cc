from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from tests.support import to_spark


@pytest.fixture(scope="package")
def frame() -> pd.DataFrame:
    """Test data with a hot key, a null group, a single-row group, ties, missing values and a constant column."""
    rng, n_rows = np.random.default_rng(3), 400
    groups = rng.choice(["hot", *"abcdefgh", None], n_rows, p=[0.46, *9 * [0.06]])
    groups[0] = "alone"
    x = rng.lognormal(size=n_rows) - 1
    return pd.DataFrame(
        {
            "id": rng.permutation(n_rows) * 7 - 100,
            "group": groups,
            "x": np.where(rng.random(n_rows) < 0.1, np.nan, x),
            "y": np.where(
                rng.random(n_rows) < 0.1, np.nan, 2 * x + rng.normal(size=n_rows)
            ),
            "tied": rng.integers(0, 5, n_rows),
            "constant": 0.1,
            "label": (rng.random(n_rows) < 0.2 + 0.3 * (x > 0)).astype(int),
        }
    )


@pytest.fixture(scope="package")
def rows(spark, frame) -> DataFrame:
    """The ``frame`` fixture as a Spark DataFrame."""
    return to_spark(spark, frame)
