"""Helpers for aliasing, selecting and reshaping columns. Names are quoted, so they may contain dots and spaces."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Return ``text`` as a SQL string literal with all special characters escaped."""
    return (
        "'"
        + re.sub("[^A-Za-z0-9 ]", lambda match: f"\\U{ord(match[0]):08X}", text)
        + "'"
    )


def col(column: ColumnOrName) -> Column:
    """Return the column with this exact name. Column expressions are returned unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def cols(columns: Iterable[ColumnOrName]) -> list[Column]:
    """Apply :func:`col` to each entry."""
    return [col(column) for column in columns]


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key."""
    return [expression.alias(name) for name, expression in expressions.items()]


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names in schema order, omitting ``excluded``."""
    return [name for name in df.columns if name not in excluded]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return _columns_of_type(df, (NumericType,), exclude)


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the string columns in schema order."""
    return _columns_of_type(df, (StringType,), exclude)


def _columns_of_type(
    df: DataFrame, data_types: tuple[type, ...], exclude: Sequence[str]
) -> list[str]:
    fields = [field for field in df.schema.fields if field.name not in exclude]
    return [field.name for field in fields if isinstance(field.dataType, data_types)]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, so downstream operators only need to handle one kind of missing value."""
    float_cols = _columns_of_type(df, (DoubleType, FloatType), ())
    return df.withColumns(
        {
            name: F.expr(f"if(isnan({quoted(name)}), null, {quoted(name)})")
            for name in float_cols
        }
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all ``columns`` are non-null."""
    return F.expr(
        " and ".join(f"{quoted(name)} is not null" for name in columns) or "true"
    )


def complete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default)."""
    return df.where(all_not_null(df.columns if columns is None else columns))


def stack_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    data_type: str = "double",
) -> DataFrame:
    """Unpivot to ``(*keep, column_name, value)``, so many columns can be processed in one scan and one shuffle."""
    casts = [
        f"cast({quoted(name)} as {data_type}) as {quoted(name)}" for name in columns
    ]
    cast_df = df.selectExpr(*map(quoted, keep), *casts)
    return cast_df.unpivot(cols(keep), cols(columns), "column_name", "value")


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each row into one row per variant, with the variant's entries as new columns."""
    return F.inline(
        F.array(*[F.struct(*alias_columns(variant)) for variant in variants])
    )
