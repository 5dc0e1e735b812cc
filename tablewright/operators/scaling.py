"""Feature scaling for numeric columns using column-level statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols, stack_columns
from tablewright.functions.numbers import ratio, variance
from tablewright.operators.joins import join_groups


def rescale(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Return one row per non-null value with its min-max, L2-normalized, z-score and log transforms.

    Division by zero and the logarithm of a non-positive value both yield null.
    """
    value = F.col("value")
    unpivoted_df = stack_columns(df, columns, keep).where(value.isNotNull())
    column_stats = unpivoted_df.groupBy("column_name").agg(
        F.min(value).alias("_min"),
        (F.max(value) - F.min(value)).alias("_range"),
        F.sqrt(F.sum(value * value)).alias("_length"),
        F.avg(value).alias("_mean"),
        F.sqrt(variance(value)).alias("_sd"),
    )
    # The statistics have one row per column, so they are safe to broadcast.
    return unpivoted_df.join(F.broadcast(column_stats), "column_name").select(
        *cols(keep),
        "column_name",
        value,
        ratio(value - F.col("_min"), "_range").alias("minmax"),
        ratio(value, "_length").alias("l2"),
        ratio(value - F.col("_mean"), "_sd").alias("zscore"),
        F.log(value).alias("log_value"),
    )


def with_z_scores(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``<column>_z`` z-score for each column, using the group's mean and sample standard deviation."""
    stats = [
        F.struct(F.avg(col(name)).alias("mean"), F.sqrt(variance(name)).alias("sd"))
        for name in columns
    ]
    joined_df = join_groups(
        df, df.groupBy(cols(by)).agg(F.array(*stats).alias("_scales")), by
    )
    z_scores = {
        f"{name}_z": ratio(
            col(name) - F.col("_scales")[i]["mean"], F.col("_scales")[i]["sd"]
        )
        for i, name in enumerate(columns)
    }
    return joined_df.withColumns(z_scores).drop("_scales")
