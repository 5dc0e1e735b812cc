"""Test helpers for comparing tables and running a job's SQL statement in DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tablewright.sources.tables import literal_table


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against views of the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def load(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a Parquet table into a pandas DataFrame, indexed and sorted by its first column."""
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    return pdf.set_index(pdf.columns[0]).sort_index()


def to_spark(
    spark: SparkSession, pdf: pd.DataFrame, num_partitions: int = 3
) -> DataFrame:
    """Convert a pandas DataFrame to a repartitioned Spark DataFrame, mapping NaN to null."""
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).repartition(num_partitions)


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Sequence, data_type: str
) -> list:
    """Evaluate ``expression`` with ``values`` as input column ``x`` and collect the results."""
    df = literal_table(spark, zip(values), f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def records(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def to_indexed_pandas(df: DataFrame, *keys: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, indexed and sorted by ``keys``, which must be unique."""
    return df.toPandas().set_index(list(keys), verify_integrity=True).sort_index()


def get_physical_plan(df: DataFrame) -> str:
    """Return Spark's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, f"[{f.type.value_type}]" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def _sorted_records(table: pa.Table) -> list[dict]:
    """Return the rows sorted by scalar columns, with floats last so rounding errors do not affect the order."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [(field.name, "ascending") for field in scalar_fields]
    ).to_pylist()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing floating-point tolerance."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        _sorted_records(actual), _sorted_records(expected)
    ):
        assert _is_close(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} != {expected_row}"


def assert_model_terms_match(actual: DataFrame, expected: pd.DataFrame) -> None:
    """Assert that the model terms and the columns in ``expected`` match, with a relative tolerance of 1e-6."""
    actual_pdf = to_indexed_pandas(actual, "term")[list(expected)]
    pd.testing.assert_frame_equal(
        actual_pdf, expected.sort_index(), check_names=False, rtol=1e-6, atol=0
    )


def assert_rows_match(
    actual: DataFrame, expected: pd.DataFrame | dict[str, pd.Series]
) -> None:
    """Assert that there is exactly one row per index key of ``expected``, with matching values in its columns."""
    expected = pd.DataFrame(expected).sort_index()
    actual_pdf = to_indexed_pandas(actual, *expected.index.names)
    assert list(actual_pdf.index) == list(expected.index)
    for col_name, values in expected.items():
        for key, actual_value, expected_value in zip(
            actual_pdf.index, actual_pdf[col_name], values
        ):
            assert (
                pd.isna(actual_value)
                if pd.isna(expected_value)
                else _is_close(actual_value, expected_value)
            ), f"{col_name} of {key}: {actual_value} != {expected_value}"
