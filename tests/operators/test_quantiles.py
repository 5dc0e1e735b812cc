from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tablewright.operators.order_statistics import (
    MAXIMUM,
    MEDIAN,
    MINIMUM,
    column_statistics,
)
from tablewright.operators.outliers import (
    clip_to_fences,
    outlier_report,
    quartile_fences,
)
from tablewright.operators.quantiles import approximate_percentiles
from tablewright.sources.tables import literal_table
from tests.support import to_indexed_pandas

SUMMARY_COLUMNS = ["n", "mean", "std", "min_value", "q1", "median", "q3", "max_value"]


def test_column_statistics_handle_infinities_and_all_null_columns(spark):
    df = literal_table(
        spark,
        [(-math.inf, None), (2.5, None), (math.inf, None)],
        "x double, nothing int",
    )
    probabilities = [MINIMUM, MEDIAN, MAXIMUM]
    stats = column_statistics(df, ["x", "nothing"], probabilities)
    assert list(map(stats["x"].quantile, probabilities)) == [-math.inf, 2.5, math.inf]
    assert (stats["nothing"].n, stats["nothing"].quantile(MEDIAN)) == (0, None)


def test_clipping_caps_outliers_and_preserves_nulls(rows, frame):
    fences = quartile_fences(rows, ["x"])
    clipped_df = clip_to_fences(rows, fences)
    expected = frame.sort_values("id").x.clip(
        fences["x"].lower_fence, fences["x"].upper_fence
    )
    np.testing.assert_array_equal(to_indexed_pandas(clipped_df, "id").x, expected)
    assert (
        outlier_report(rows, fences).first().n_above
        == (frame.x > fences["x"].upper_fence).sum()
        > 0
    )
    assert outlier_report(clipped_df, fences).first().outlier_share == 0


def test_approximate_percentiles_are_within_rank_error(spark):
    df = spark.range(50_000, numPartitions=5).selectExpr("id * 7919 % 50000 as rank")
    for row in approximate_percentiles(
        df, "rank", [1, 50, 99], rank_error=1e-3
    ).collect():
        assert row.value == pytest.approx(row.n * row.percent / 100, abs=51)
