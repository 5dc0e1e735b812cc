"""Select rows by position, key or group size, and columns by name.

DataFrames have no inherent row order, so every positional operator requires an explicit ordering.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnOrName,
    col,
    cols,
    explode_variants,
    numeric_columns,
)
from tablewright.operators.joins import join_groups
from tablewright.operators.ordering import add_row_index


def _project(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    return df if columns is None else df.select(cols(columns))


def first_rows(
    df: DataFrame, order_by: str, count: int, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order_by``. Each task retains only its local top rows."""
    return _project(df.orderBy(col(order_by)).limit(count), columns)


def last_rows(
    df: DataFrame, order_by: str, count: int, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the last ``count`` rows sorted by ``order_by``, in ascending order."""
    return _project(
        df.orderBy(col(order_by).desc()).limit(count).orderBy(col(order_by)), columns
    )


def rows_between(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    start: int,
    stop: int,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return rows from index ``start`` (inclusive) to ``stop`` (exclusive). Negative indices count from the end."""
    indexed_df, row_count = add_row_index(df, order_by, "_position")
    start, stop, _ = slice(start, stop).indices(row_count)
    return _project(
        indexed_df.where(F.col("_position").between(start, stop - 1)).drop("_position"),
        columns,
    )


def filter_by_keys(
    df: DataFrame, key: str, key_values: Sequence, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows whose ``key`` is in ``key_values``."""
    return _project(df.where(col(key).isin(list(key_values))), columns)


class TableSlice(NamedTuple):
    """A selection of rows (a range or list of indices) and columns (a slice or list of names)."""

    rows: range | Sequence[int]
    columns: slice | Sequence[str] = slice(None)


def extract_slice_cells(
    df: DataFrame,
    index_col: str,
    columns: Sequence[str],
    slices: Mapping[str, TableSlice],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per cell of each named slice in a single scan. Slices may overlap.

    ``index_col`` holds the row index. Each cell has its ``column_position`` within ``columns`` and its value in
    ``number_value`` or ``text_value``.
    """
    index = col(index_col)
    numeric_cols = numeric_columns(df)
    cells = []
    in_any_slice = F.lit(False)
    for slice_name, (rows, column_selector) in slices.items():
        in_slice = (
            index.between(rows.start, rows.stop - 1)
            if isinstance(rows, range)
            else index.isin(rows)
        )
        in_any_slice |= in_slice
        cells += [
            {
                "block": F.when(in_slice, slice_name),
                "column_position": F.lit(columns.index(name)),
                "column_name": F.lit(name),
                "number_value": (
                    col(name) if name in numeric_cols else F.lit(None)
                ).cast("double"),
                "text_value": (F.lit(None) if name in numeric_cols else col(name)).cast(
                    "string"
                ),
            }
            for name in (
                columns[column_selector]
                if isinstance(column_selector, slice)
                else column_selector
            )
        ]
    return (
        df.where(in_any_slice)
        .select(*cols([index_col, *keep]), explode_variants(cells))
        .where("block is not null")
    )


def is_distinct_from(column: ColumnOrName, value: object) -> Column:
    """Return a null-safe inequality condition. Unlike ``!=``, it treats null as distinct from any non-null value."""
    return ~col(column).eqNullSafe(value)


def filter_by_group_size(
    df: DataFrame,
    by: Sequence[str],
    min_size: int,
    weight: str | None = None,
    name: str = "group_size",
) -> DataFrame:
    """Return the rows of groups with at least ``min_size`` rows, adding the group size as column ``name``.

    For pre-aggregated input, ``weight`` names the column holding the source row count.
    """
    group_size = F.count("*") if weight is None else F.sum(col(weight))
    frequent_groups = (
        df.groupBy(cols(by)).agg(group_size.alias(name)).where(col(name) >= min_size)
    )
    return join_groups(df, frequent_groups, by, "inner", size=name)


def drop_columns_by_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Drop every column whose name starts with ``prefix``, such as the one-hot columns of a categorical feature."""
    return df.select(cols(name for name in df.columns if not name.startswith(prefix)))
