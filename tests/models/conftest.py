from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from tablewright.models.examples import Examples
from tablewright.operators.encoding import Design
from tests import brute_force
from tests.support import to_spark

NUMERIC_COLUMNS = ["a", "b", "near_a", "year", "noise_1", "noise_2"]


@pytest.fixture(scope="package")
def frame() -> pd.DataFrame:
    """Data where ``target`` and ``label`` depend on ``a``, ``b`` and ``kind``, plus collinear and noise features."""
    rng, n_rows = np.random.default_rng(11), 600
    a, b, noise_1, noise_2 = rng.normal(size=(4, n_rows)).round(1)
    kind = rng.choice(["plain", "it's odd", "Zebra"], n_rows)
    signal = 2 * a - b + 1.5 * (kind == "plain") - 1
    return pd.DataFrame(
        {
            "id": range(n_rows),
            "a": a,
            "b": b,
            "near_a": a + rng.normal(scale=0.2, size=n_rows),
            "year": rng.integers(2017, 2019, n_rows),
            "noise_1": noise_1,
            "noise_2": noise_2 * 1e6,
            "kind": kind,
            "target": signal + rng.normal(size=n_rows),
            "label": (signal + rng.logistic(size=n_rows) > 0).astype(int),
        }
    )


@pytest.fixture(scope="package")
def terms(frame) -> pd.DataFrame:
    """The reference design matrix, built with pandas."""
    return brute_force.design_matrix(frame[[*NUMERIC_COLUMNS, "kind"]])


@pytest.fixture(scope="package")
def rows(spark, frame) -> DataFrame:
    return to_spark(spark, frame)


@pytest.fixture(scope="package")
def design(rows) -> Design:
    return Design.learn(rows, NUMERIC_COLUMNS, ["kind"], constant=True)


@pytest.fixture(scope="package")
def examples(rows, design) -> Examples:
    return Examples.of(rows, "id", design.without("const"), "label")


@pytest.fixture(scope="package")
def regression_examples(rows, design) -> Examples:
    return Examples.of(rows, "id", design.without("const"), "target", regression=True)
