"""Robust locally weighted regression (LOWESS; Cleveland, 1979) for tables of any size.

Each window covers a fixed fraction of the rows, so the weights vary slowly within it. Spark therefore aggregates
the rows into narrow bins (cells), and the local regressions are fitted to those aggregates. Like the windows, cells
widen with distance from the median, so the number of cells grows only logarithmically with the data range.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols
from tablewright.operators.order_statistics import (
    MEDIAN,
    column_medians,
    column_statistics,
)
from tablewright.sources.tables import literal_table

# Approximate ratio of bandwidth to cell width, for the narrowest window that a cell contributes to.
CELLS_PER_BANDWIDTH = 256


def with_lowess(
    df: DataFrame,
    x: str,
    y: str,
    output_col: str = "smooth",
    span: Fraction = Fraction(2, 3),
    refits: int = 3,
) -> DataFrame:
    """Add ``output_col`` with the LOWESS estimate at each row's ``x``, using the nearest ``span`` fraction of rows.

    Rows are weighted by the tricube of their distance and, in each refit, by the bisquare of their previous
    residual divided by six times the median absolute residual. ``df`` must have no missing values. Materialize
    it first: each fit scans it once, and each median takes several scans.
    """
    starts = [(1 - span) * Fraction(step, 8) for step in range(9)]
    ends = [start + span for start in starts]
    x_stats = column_statistics(df, [x], [MEDIAN, *starts, *ends])[x]
    if not x_stats.n:
        return df.withColumn(output_col, F.lit(None).cast("double"))
    bandwidth = (
        min(
            x_stats.quantile(end) - x_stats.quantile(start)
            for start, end in zip(starts, ends)
        )
        / 2
        or 1.0
    )
    binned = df.withColumn("_x", (col(x) - x_stats.quantile(MEDIAN)) / bandwidth)
    binned = binned.withColumn("_cell", F.floor(CELLS_PER_BANDWIDTH * F.asinh("_x")))

    def fit(input_df: DataFrame, weight: Column) -> DataFrame:
        fits = _fit_local_regressions(
            _cell_sums(input_df, y, weight), math.floor(span * x_stats.n)
        )
        fits_df = literal_table(
            df.sparkSession,
            fits,
            "_cell bigint, _centre double, _level double, _slope double",
        )
        estimate = F.expr("_level + _slope * (_x - _centre)").alias(output_col)
        return binned.join(F.broadcast(fits_df), "_cell").select(
            *cols(binned.columns), estimate
        )

    smoothed = fit(binned, F.lit(1.0))
    for _ in range(refits):
        residuals = smoothed.withColumn("_miss", F.abs(col(y) - col(output_col)))
        if median_residual := column_medians(residuals, ["_miss"])["_miss"]:
            smoothed = fit(
                residuals,
                F.greatest(
                    1 - (F.col("_miss") / (6 * median_residual)) ** 2, F.lit(0.0)
                )
                ** 2,
            )
    return smoothed.drop("_x", "_cell")


def _cell_sums(df: DataFrame, y: str, weight: Column) -> pd.DataFrame:
    x = F.col("_x")
    terms = {"w": F.lit(1), "x": x, "xx": x * x, "y": col(y), "xy": x * col(y)}
    sums = [F.sum(weight * term).alias(name) for name, term in terms.items()]
    cells = df.groupBy("_cell").agg(
        F.count("*").alias("n"), F.avg(x).alias("centre"), *sums
    )
    return cells.toArrow().sort_by("_cell").to_pandas()


def _fit_local_regressions(
    cells: pd.DataFrame, n_neighbours: int
) -> list[tuple[int, float, float, float]]:
    """Fit a local linear regression at each cell's centre and return ``(cell, centre, fitted value, slope)`` tuples."""
    centres = cells.centre.to_numpy()
    counts = cells.n.to_numpy()
    sums = cells[["w", "x", "xx", "y", "xy"]].to_numpy()
    fits = []
    for cell, centre in zip(cells["_cell"], centres):
        distances = np.abs(centres - centre)
        order = np.argsort(distances)
        bandwidth = distances[
            order[np.searchsorted(counts[order].cumsum(), n_neighbours)]
        ]
        weights = (
            np.maximum(1 - (distances / bandwidth) ** 3, 0) ** 3
            if bandwidth
            else distances == 0
        )
        total_weight, *moments = weights @ sums
        x, xx, y, xy = np.divide(moments, total_weight or 1.0)
        slope = (xy - x * y) / (xx - x * x) if xx - x * x > 1e-12 * xx else 0.0
        fits.append((cell, centre, y + slope * (centre - x), slope))
    return fits
