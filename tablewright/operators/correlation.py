"""Pearson correlation and simple linear regression. Each column pair uses the rows where both are non-null."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnOrName,
    col,
    cols,
    explode_variants,
    stack_columns,
)
from tablewright.functions.numbers import (
    ROUNDING_TOLERANCE,
    clip,
    is_true,
    ratio,
    has_variance,
)
from tablewright.operators.blocks import TallMatrix
from tablewright.sources.tables import literal_table

# Entry (a, b) of each matrix covers the rows where columns a and b are both non-null. The matrices hold the
# row count, the mean of a, the sum of squared deviations of a, and the sum of products of deviations of a and b.
PairMoments = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

_MATRIX_SCHEMA = "column_a string, column_b string, n bigint, r double, lower_triangle boolean, is_max boolean"


def line_fits(
    df: DataFrame, x: ColumnOrName, y: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Fit y on x by least squares per group, returning ``n``, ``slope``, ``intercept``, ``r`` and the range of x."""
    both_not_null = col(x).isNotNull() & col(y).isNotNull()
    xy_cols = [
        F.when(both_not_null, col(column).cast("double")).alias(name)
        for column, name in ((x, "_x"), (y, "_y"))
    ]
    covariance = F.covar_pop("_x", "_y")
    slope = F.when(
        has_variance("_x"),
        ratio(F.when(has_variance("_y"), covariance).otherwise(0.0), F.var_pop("_x")),
    )
    r = F.when(
        has_variance("_x") & has_variance("_y"),
        ratio(covariance, F.sqrt(F.var_pop("_x") * F.var_pop("_y"))),
    )
    return (
        df.select(*cols(by), *xy_cols)
        .groupBy(cols(by))
        .agg(
            F.count("_x").alias("n"),
            slope.alias("slope"),
            (F.avg("_y") - slope * F.avg("_x")).alias("intercept"),
            clip(r, -1.0, 1.0).alias("r"),
            F.min("_x").alias("x_min"),
            F.max("_x").alias("x_max"),
        )
    )


def target_correlations(
    df: DataFrame, features: Sequence[str], target: str, threshold: float = 0.7
) -> DataFrame:
    """Rank features by signed correlation with ``target``, flagging ``abs(r) >= threshold`` as ``strong``."""
    stacked_df = stack_columns(
        df.withColumn("_target", col(target)), features, keep=["_target"]
    )
    fits_df = line_fits(stacked_df, "value", "_target", by=["column_name"])
    # Safe to collect: at most one row per feature.
    stats_by_feature = {
        name: (n, r) for name, n, r in fits_df.select("column_name", "n", "r").collect()
    }
    records = [(name, *stats_by_feature.get(name, (0, None))) for name in features]
    records.sort(key=lambda record: (record[2] is None, -(record[2] or 0.0), record[0]))
    ranked_records = [(*record, rank) for rank, record in enumerate(records, start=1)]
    ranked_df = literal_table(
        df.sparkSession, ranked_records, "feature string, n bigint, r double, place int"
    )
    return ranked_df.withColumn("strong", is_true(F.abs("r") >= threshold))


def group_correlations(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute ``n`` and ``r`` per group and column pair, where ``column_a`` precedes ``column_b`` in ``columns``."""
    value_exprs = {name: col(name).cast("double") for name in columns}
    pairs = explode_variants(
        {
            "column_a": F.lit(a),
            "column_b": F.lit(b),
            "_a": value_exprs[a],
            "_b": value_exprs[b],
        }
        for a, b in combinations(columns, 2)
    )
    group_keys = [*by, "column_a", "column_b"]
    return line_fits(df.select(*cols(by), pairs), "_a", "_b", group_keys).select(
        *cols(group_keys), "n", "r"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``r`` for all ordered pairs of ``columns``, flagging the lower triangle and the largest r.

    The cost per row is quadratic in the number of columns, so this uses matrix products on row blocks
    instead of one SQL aggregate per pair. ``r`` is null where a column is constant over the pair's rows.
    """
    n, _, sum_squares, cross_products = TallMatrix.of(df, columns).reduce(
        _pair_moments, _merge_pair_moments
    )
    is_defined = (sum_squares > 0) & (sum_squares.T > 0)
    r = np.clip(
        (cross_products + cross_products.T)
        / 2
        / np.sqrt(np.where(is_defined, sum_squares * sum_squares.T, 1.0)),
        -1,
        1,
    )
    is_candidate = is_defined & ~np.eye(len(columns), dtype=bool)
    is_max = is_candidate & (r == r[is_candidate].max(initial=-1.0))
    records = [
        (
            name_a,
            name_b,
            int(n[a, b]),
            r[a, b] if is_defined[a, b] else None,
            a > b,
            bool(is_max[a, b]),
        )
        for a, name_a in enumerate(columns)
        for b, name_b in enumerate(columns)
    ]
    return literal_table(df.sparkSession, records, _MATRIX_SCHEMA)


def _pair_moments(block: np.ndarray) -> PairMoments:
    is_valid = ~np.isnan(block)
    valid_indicator = is_valid.astype(float)
    column_means = np.where(is_valid, block, 0.0).sum(axis=0) / np.maximum(
        valid_indicator.sum(axis=0), 1
    )
    centred = np.where(is_valid, block - column_means, 0.0)
    n = valid_indicator.T @ valid_indicator
    mean_offset = centred.T @ valid_indicator / np.maximum(n, 1)
    raw_sum_squares = (centred * centred).T @ valid_indicator
    sum_squares = raw_sum_squares - n * mean_offset * mean_offset
    sum_squares[sum_squares <= 100 * ROUNDING_TOLERANCE * raw_sum_squares] = 0.0
    return (
        n,
        column_means[:, None] + mean_offset,
        sum_squares,
        centred.T @ centred - n * mean_offset * mean_offset.T,
    )


def _merge_pair_moments(left: PairMoments, right: PairMoments) -> PairMoments:
    """Merge partial moments using the pairwise update of Chan, Golub and LeVeque."""
    n = left[0] + right[0]
    right_fraction = right[0] / np.maximum(n, 1)
    delta = right[1] - left[1]
    delta[np.abs(delta) <= ROUNDING_TOLERANCE * np.abs(left[1])] = 0.0
    weight = left[0] * right_fraction
    sum_squares = left[2] + right[2] + weight * delta * delta
    cross_products = left[3] + right[3] + weight * delta * delta.T
    return n, left[1] + right_fraction * delta, sum_squares, cross_products
