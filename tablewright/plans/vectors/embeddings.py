"""Array and matrix arithmetic over a table with one vector per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import arrays
from tablewright.operators.matrices import mean_vector, transposed_product
from tablewright.sources.tables import read_table

TABLE = "embeddings"
MATRIX_SIZE = 8
EMBEDDING_DIM = MATRIX_SIZE * MATRIX_SIZE


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector")
    )
    return vectors.where(arrays.is_finite_vector(F.col("vector"), EMBEDDING_DIM))


def vector_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each vector element-wise with the centroid, and slice, concatenate and overwrite parts of it.

    Returns one row per vector with exactly 64 finite elements.
    """
    vectors = _filter_valid_vectors(read_table(spark, data_dir, TABLE))
    vector = F.col("vector")
    centroid = F.col("centre")
    vector_slice = arrays.positions(vector, 2, 6)
    return vectors.withColumn(
        "centre", mean_vector(vectors, "vector", EMBEDDING_DIM)
    ).select(
        "vec_id",
        arrays.element_mean(vector).alias("row_mean"),
        arrays.multiply(arrays.add(vector, centroid), vector).alias("combined"),
        vector_slice.alias("middle"),
        F.transform(vector_slice, lambda element: F.cos(element)).alias("cosines"),
        F.concat(vector_slice, arrays.positions(centroid, 2, 6)).alias("joined"),
        arrays.set_matrix_row(vector, MATRIX_SIZE, row=2, value=5.0).alias("assigned"),
    )


def matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix ``X^T X``, where each row of ``X`` is a vector.

    Returns one row per cell of the 64x64 result. Vectors with the wrong length, or with a missing or infinite
    element, are excluded.
    """
    return transposed_product(
        _filter_valid_vectors(read_table(spark, data_dir, TABLE)), "vector", "vector"
    )
