"""Basic data quality checks to run before any analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.grouping import union_labelled
from tablewright.operators.profiling import sanity_audit
from tablewright.sources.tables import read_table

AUDITED_TABLES = (
    "housing_sales",
    "hotel_bookings",
    "visa_cases",
    "used_devices",
    "credit_applications",
)


def table_sanity_audit(
    spark: SparkSession, data_dir: str, names: Sequence[str] = AUDITED_TABLES
) -> DataFrame:
    """Report the shape, missing values and duplicates of each table, using its first column as the ID.

    Returns one row per table. Duplicates are rows that match on all non-ID columns, using null-safe equality.
    """
    tables = {name: read_table(spark, data_dir, name) for name in names}
    return union_labelled(
        {name: sanity_audit(df, df.columns[0]) for name, df in tables.items()},
        "table_name",
    )
