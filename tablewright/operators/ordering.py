"""Row indexes, ranks and running totals that do not require a whole table or group to fit in one task.

Rows are range-partitioned by the sort order, so a group with a third of all rows spans a third of the
partitions. Each partition is processed independently and then offset by the totals of the preceding
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, col, cols, quoted
from tablewright.operators.joins import null_safe_join
from tablewright.runtime import SizedTable, materialize, materialize_with_size
from tablewright.sources.tables import literal_table

_PARTITION_ID = "_slice"
RANGE_CHUNK_SIZE = 65_536


def add_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> tuple[DataFrame, int]:
    """Add a consecutive 0-based index as ``output_col``, and also return the row count at no extra cost.

    ``order_by`` should end in a unique key, both for a deterministic result and to spread ties across partitions.
    """
    sorted_df = df.repartitionByRange(*cols(order_by)).sortWithinPartitions(
        *cols(order_by)
    )
    id_columns = {
        _PARTITION_ID: F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize to ensure every later read sees the same partitions.
    partitioned_df = materialize(sorted_df.withColumns(id_columns))
    # Safe to collect: one row per shuffle partition, regardless of table size.
    partitions = sorted(
        partitioned_df.groupBy(_PARTITION_ID)
        .agg(F.min("_serial"), F.count("*"))
        .collect()
    )
    starts = list(accumulate((row_count for _, _, row_count in partitions), initial=0))
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partitions, starts)
    ]
    offsets_df = literal_table(
        df.sparkSession, offsets, f"{_PARTITION_ID} int, _shift bigint"
    )
    row_index = (F.col("_serial") + F.col("_shift")).alias(output_col)
    return (
        partitioned_df.join(F.broadcast(offsets_df), _PARTITION_ID).select(
            *cols(df.columns), row_index
        ),
        starts[-1],
    )


def with_running_totals(
    df: DataFrame | SizedTable,
    order_by: Sequence[ColumnOrName],
    weights: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<weight>_running``, the inclusive cumulative sum, and ``<weight>_total``, the group total.

    ``order_by`` should be unique within a group, and the weights must not be null. Grouped input that is
    small enough to fit in one task skips range partitioning.
    """
    table = materialize_with_size(df)
    if by and table.fits_one_task:
        return table.rows.withColumns(
            _window_sums(
                weights, Window.partitionBy(*cols(by)).orderBy(*cols(order_by))
            )
        )

    num_partitions = table.task_count
    ranged_df = table.rows.repartitionByRange(
        num_partitions, *cols(by), *cols(order_by)
    ).withColumn(_PARTITION_ID, F.spark_partition_id())
    local_sums = _window_sums(
        weights, Window.partitionBy(_PARTITION_ID, *cols(by)).orderBy(*cols(order_by))
    )
    # Repartition by ID; otherwise the window would hash-partition, giving some tasks several ranges and others none.
    partitioned_df = materialize(
        ranged_df.repartitionById(num_partitions, _PARTITION_ID).withColumns(local_sums)
    )
    subtotals_df = partitioned_df.groupBy(_PARTITION_ID, *cols(by)).agg(
        *[F.sum(col(weight)).alias(weight) for weight in weights]
    )
    offsets_df = (
        _group_partition_offsets(subtotals_df, weights, by)
        if by
        else _global_partition_offsets(subtotals_df, weights)
    )

    adjusted_sums = {}
    for weight in weights:
        running_col = f"{weight}_running"
        total_col = f"{weight}_total"
        adjusted_sums[running_col] = col(running_col) + F.coalesce(
            col(f"_before_{weight}"), F.lit(0)
        )
        adjusted_sums[total_col] = F.coalesce(col(f"_all_{weight}"), col(total_col))
    joined_df = null_safe_join(
        partitioned_df, F.broadcast(offsets_df), [_PARTITION_ID, *by], "left"
    )
    return joined_df.select(
        *cols(table.rows.columns),
        *[adjusted_sums[name].alias(name) for name in local_sums],
    )


def _window_sums(weights: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_sums = {
        f"{weight}_running": F.sum(col(weight)).over(running_window)
        for weight in weights
    }
    return running_sums | {
        f"{weight}_total": F.sum(col(weight)).over(full_window) for weight in weights
    }


def _group_partition_offsets(
    subtotals_df: DataFrame, weights: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Sum the weights over preceding partitions and over all partitions, for each group that spans several.

    Only a partition's first and last groups can extend into another, so there are at most two rows per partition.
    """
    window = Window.partitionBy(*cols(by)).orderBy(_PARTITION_ID)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = [
        F.sum(col(weight)).over(preceding_window).alias(f"_before_{weight}")
        for weight in weights
    ]
    totals = [
        F.sum(col(weight)).over(full_window).alias(f"_all_{weight}")
        for weight in weights
    ]
    offsets_df = subtotals_df.select(
        _PARTITION_ID,
        *cols(by),
        *offsets,
        *totals,
        F.count("*").over(full_window).alias("_slices"),
    )
    return offsets_df.where(F.col("_slices") > 1)


def _global_partition_offsets(
    subtotals_df: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """Compute :func:`_group_partition_offsets` for ungrouped data, summing one row per partition on the driver."""
    subtotals = sorted(subtotals_df.collect())
    dtypes = dict(subtotals_df.dtypes)
    columns = {f"{_PARTITION_ID} int": [row[_PARTITION_ID] for row in subtotals]}
    for weight in weights:
        *offsets, total = accumulate((row[weight] for row in subtotals), initial=0)
        columns[f"{quoted(f'_before_{weight}')} {dtypes[weight]}"] = offsets
        columns[f"{quoted(f'_all_{weight}')} {dtypes[weight]}"] = [total] * len(
            subtotals
        )
    return literal_table(
        subtotals_df.sparkSession, zip(*columns.values()), ", ".join(columns)
    )


def with_rank(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``."""
    ranked_df = with_running_totals(
        df.withColumn("_one", F.lit(1)), order_by, ["_one"], by
    )
    return ranked_df.select(*cols(df.columns), F.col("_one_running").alias(output_col))


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number as ``output_col``.

    For a small ``limit``, Spark prunes each input partition to its top rows before the shuffle, which makes
    a plain window safe for skewed groups. Above that optimization's threshold, :func:`with_rank` is used.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = with_rank(df, order_by, output_col, by)
    else:
        ranked_df = df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(cols(by)).orderBy(cols(order_by))),
        )
    return ranked_df.where(col(output_col) <= limit).withColumn(
        output_col, col(output_col).cast("int")
    )


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive, spreading long ranges across tasks."""
    chunk_starts = F.sequence(
        start.cast("long"), end.cast("long"), F.lit(RANGE_CHUNK_SIZE).cast("long")
    )
    chunks_df = df.where(start <= end).withColumn("_start", F.explode(chunk_starts))
    chunk_values = F.sequence(
        "_start", F.least(F.col("_start") + (RANGE_CHUNK_SIZE - 1), end)
    )
    # Without an explicit partition count, AQE would coalesce these small partitions just before the explode.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        chunks_df.repartition(num_partitions, *cols(chunks_df.columns))
        .withColumn(output_col, F.explode(chunk_values))
        .drop("_start")
    )
