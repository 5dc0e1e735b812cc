"""Operations on tall-and-skinny matrices stored as one array per row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, quoted
from tablewright.operators.blocks import arrow_to_matrix


def mean_vector(df: DataFrame, column: str, length: int) -> Column:
    """Return the element-wise mean of an array column as a scalar subquery."""
    mean_exprs = ", ".join(f"avg({quoted(column)}[{index}])" for index in range(length))
    return df.selectExpr(f"array({mean_exprs})").scalar()


def transposed_product(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Compute the entries of ``A.T @ B``, where ``left_col`` and ``right_col`` hold the rows of A and B.

    Each task computes a partial product from its own batches, so only one small matrix per task is shuffled.
    """

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = sum(
            arrow_to_matrix(batch[left_col]).T @ arrow_to_matrix(batch[right_col])
            for batch in batches
        )
        if isinstance(product, np.ndarray):
            row_indices, col_indices = np.indices(
                product.shape, dtype=np.int32
            ).reshape(2, -1)
            yield pa.record_batch(
                {
                    "row_index": row_indices,
                    "column_index": col_indices,
                    "product": product.ravel(),
                }
            )

    vectors_df = df.select(
        [
            col(name).cast("array<double>").alias(name)
            for name in dict.fromkeys([left_col, right_col])
        ]
    )
    partials_df = vectors_df.mapInArrow(
        compute_partial_product, "row_index int, column_index int, product double"
    )
    return partials_df.groupBy("row_index", "column_index").agg(
        F.sum("product").alias("product")
    )
