"""Read Parquet tables from a data directory, and convert small DataFrames to and from local Python data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.functions.columns import nan_to_null


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table exactly as stored, so filters on any column are pushed down to the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and convert NaN to null, as the operators expect."""
    return nan_to_null(read_raw_table(spark, data_dir, name))


def literal_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local records, such as model terms or settings, via Arrow to avoid Python tasks."""
    struct_type = StructType.fromDDL(schema)
    rows = [dict(zip(struct_type.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def collect_small(df: DataFrame, max_rows: int = 100_000) -> pd.DataFrame:
    """Collect a small DataFrame to pandas, e.g. for plotting. Raise rather than truncate if it exceeds ``max_rows``."""
    pdf = df.limit(max_rows + 1).toPandas()
    if len(pdf) > max_rows:
        raise ValueError(
            f"the table has more than {max_rows} rows; aggregate or sample it first"
        )
    return pdf
