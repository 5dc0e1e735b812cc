"""Skew-safe joins that attach per-group values to rows, for any number of groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols, alias_columns, quoted
from tablewright.runtime import SizedTable, materialize, materialize_with_size

BROADCAST_THRESHOLD_BYTES = 32 * 2**20
MAX_SKEWED_GROUPS = 20_000


def join_groups(
    df: DataFrame,
    group_df: DataFrame | SizedTable,
    by: Sequence[str],
    how: str = "left",
    size: str | None = None,
) -> DataFrame:
    """Join ``df`` to a table with at most one row per group, using null-safe join keys.

    ``group_df`` is materialized once and its size measured. If it fits within ``BROADCAST_THRESHOLD_BYTES``,
    it is broadcast and ``df`` is not shuffled. Otherwise only the entries for the largest groups are
    broadcast, and the remaining rows go through a shuffle join that, by construction, has no hot keys.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``size`` optionally names a column of
    ``group_df`` that holds each group's row count, which avoids recounting. If ``by`` is empty,
    ``group_df`` must have at most one row, and its values are added to every row of ``df``.
    """
    if not by:
        materialized_df = (
            group_df.rows if isinstance(group_df, SizedTable) else materialize(group_df)
        )
        group_values = materialized_df.select(F.struct("*")).scalar()
        return (
            df.withColumn("_group", group_values).select("*", "_group.*").drop("_group")
        )

    group_df, total_bytes, max_row_bytes = materialize_with_size(group_df)
    if total_bytes <= BROADCAST_THRESHOLD_BYTES:
        return null_safe_join(df, F.broadcast(group_df), by, how)

    if size is None:
        sizes_df = df.groupBy(cols(by)).agg(F.count("*").alias("_size"))
    else:
        sizes_df = group_df.withColumn("_size", col(size))
    largest_df = sizes_df.orderBy(F.desc("_size")).limit(
        min(MAX_SKEWED_GROUPS, BROADCAST_THRESHOLD_BYTES // max_row_bytes)
    )
    skewed_keys_df = F.broadcast(materialize(largest_df.select(cols(by))))
    skewed_groups_df = F.broadcast(
        null_safe_join(group_df, skewed_keys_df, by, "left_semi")
    )
    skewed_df = null_safe_join(
        null_safe_join(df, skewed_keys_df, by, "left_semi"), skewed_groups_df, by, how
    )
    non_skewed_df = null_safe_join(
        null_safe_join(df, skewed_keys_df, by, "left_anti"), group_df, by, how
    )
    return skewed_df.unionByName(non_skewed_df)


def with_group_aggregates(
    df: DataFrame | SizedTable, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add each group's aggregates to its rows. Each entry of ``aggregates`` must be a single aggregate function.

    A window moves each group into a single task, so it is used only when the input is known to fit in one.
    """
    if isinstance(df, SizedTable):
        if by and df.fits_one_task:
            window = Window.partitionBy(*cols(by))
            return df.rows.withColumns(
                {name: agg_expr.over(window) for name, agg_expr in aggregates.items()}
            )
        df = df.rows
    return join_groups(df, df.groupBy(cols(by)).agg(*alias_columns(aggregates)), by)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
    condition = " and ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )
