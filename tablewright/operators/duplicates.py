"""Detect and remove duplicates: rows that match on every non-key column, using null-safe equality.

Duplicates are reduced map-side before the shuffle, so heavily repeated rows do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols, columns_except
from tablewright.functions.numbers import total
from tablewright.operators.joins import join_groups


def deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Keep the row with the lowest ``key`` in each duplicate group, adding the group size as ``copies``."""
    grouped = df.groupBy(cols(columns_except(df, key)))
    deduplicated_df = grouped.agg(
        F.min(col(key)).alias(key), F.count("*").alias("copies")
    )
    return deduplicated_df.select(*cols(df.columns), "copies")


def duplicate_counts(deduplicated_df: DataFrame) -> DataFrame:
    """Return one row of total, distinct and duplicate row counts from :func:`deduplicate_with_counts` output."""
    return deduplicated_df.agg(
        total("copies").alias("total_rows"),
        F.count("*").alias("distinct_rows"),
        total(F.col("copies") - 1).alias("repeated_rows"),
    )


def repeated_entries(df: DataFrame, deduplicated_df: DataFrame, key: str) -> DataFrame:
    """Return the rows dropped by :func:`deduplicate_with_counts`, with ``first_<key>`` and ``copies``."""
    first_key = f"first_{key}"
    duplicate_groups_df = deduplicated_df.where(F.col("copies") > 1).withColumnRenamed(
        key, first_key
    )
    matched_df = join_groups(
        df, duplicate_groups_df, columns_except(df, key), "inner", size="copies"
    )
    return matched_df.where(col(key) != col(first_key))


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep a stream's first row per ``key``, however late its duplicates arrive. The key must be non-null.

    Spark shuffles a stream before dropping duplicates, so each task first deduplicates within its Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(batch[key].unique(), batch[key]))
            for batch in batches
        )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
