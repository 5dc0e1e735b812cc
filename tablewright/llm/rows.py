"""Pass input columns through an operator without name collisions with its internal columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import alias_columns


def packed(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all input columns into the struct column ``original`` and add ``working_columns`` alongside it."""
    return df.select(F.struct("*").alias("original"), *alias_columns(working_columns))


def optimiser_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator expression so that the optimiser cannot inline it.

    The value is evaluated once per row instead of being inlined into downstream lambdas, filters and Python UDFs.
    Spark cannot run a Python UDF once nested lambdas have been inlined into its arguments.
    """
    return F.explode_outer(F.array(value))


def unpack_columns(
    df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the packed input columns. Each result replaces the column of the same name or is appended."""
    result_columns = {
        name.lower(): value.alias(name) for name, value in (results or {}).items()
    }
    names = df.schema["original"].dataType.names
    restored_columns = [
        result_columns.pop(name.lower(), F.col("original")[name].alias(name))
        for name in names
    ]
    return df.select(*restored_columns, *result_columns.values())
