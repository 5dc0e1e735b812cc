"""Outlier detection and clipping with interquartile range (IQR) fences, and box plot statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols, explode_variants, alias_columns
from tablewright.functions.numbers import Number, clip, ratio_or_zero
from tablewright.operators import quantiles
from tablewright.operators.joins import join_groups
from tablewright.operators.order_statistics import Q1, Q3, column_statistics
from tablewright.operators.quantiles import Distribution

IQR_MULTIPLIER = 1.5
# Tolerance for floating-point error, so that a value exactly on a fence is not counted as an outlier.
FENCE_TOLERANCE = 1e-9


class Fences(NamedTuple):
    """A column's exact quartiles and the fences 1.5 IQRs beyond them; all None if it has no non-null values."""

    q1: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None


def _compute_fence_bounds(q1: Number, q3: Number) -> dict[str, Number]:
    margin = IQR_MULTIPLIER * (q3 - q1)
    return {"lower_fence": q1 - margin, "upper_fence": q3 + margin}


def quartile_fences(df: DataFrame, columns: Sequence[str]) -> dict[str, Fences]:
    """Compute the IQR fences for each column."""
    fences = {}
    for name, stats in column_statistics(df, columns, [Q1, Q3]).items():
        q1, q3 = stats.quantile(Q1), stats.quantile(Q3)
        fences[name] = (
            Fences(q1, q3, **_compute_fence_bounds(q1, q3)) if stats.n else Fences()
        )
    return fences


def outlier_report(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Report each column's fences, the outlier counts below and above them, and the outliers' share of all rows."""
    column_metrics = [
        {
            "column_name": F.lit(name),
            **{
                field: F.lit(bound).cast("double")
                for field, bound in bounds._asdict().items()
            },
            "n_below": F.count_if(
                F.lit(bounds.lower_fence) - col(name) > FENCE_TOLERANCE
            ),
            "n_above": F.count_if(
                col(name) - F.lit(bounds.upper_fence) > FENCE_TOLERANCE
            ),
            "n_rows": F.count("*"),
        }
        for name, bounds in fences.items()
    ]
    outlier_share = ratio_or_zero(F.col("n_below") + F.col("n_above"), "n_rows")
    return (
        df.select(explode_variants(column_metrics))
        .withColumn("outlier_share", outlier_share)
        .drop("n_rows")
    )


def clip_to_fences(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Clip values to their column's fences. Nulls are preserved, and the columns are cast to double."""
    return df.withColumns(
        {
            name: clip(col(name).cast("double"), bounds.lower_fence, bounds.upper_fence)
            for name, bounds in fences.items()
        }
    )


def box_statistics(distribution: Distribution) -> DataFrame:
    """Compute each group's count, mean, quartiles, whiskers (min and max within the fences) and outlier count."""
    fences_df = distribution.summarise(**quantiles.quartiles()).withColumns(
        _compute_fence_bounds(F.col("q1"), F.col("q3"))
    )
    value = F.col("value")
    is_inlier = value.between(F.col("lower_fence"), F.col("upper_fence"))
    aggregates = {
        "n": quantiles.count(),
        "mean": quantiles.mean(),
        **{name: F.max(name) for name in ("q1", "median", "q3")},
        "whisker_low": F.min(F.least(F.when(is_inlier, value), F.col("q1"))),
        "whisker_high": F.max(F.greatest(F.when(is_inlier, value), F.col("q3"))),
        "n_outliers": quantiles.count(~is_inlier),
    }
    joined_df = join_groups(distribution.table, fences_df, distribution.by)
    return joined_df.groupBy(cols(distribution.by)).agg(*alias_columns(aggregates))
