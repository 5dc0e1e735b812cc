"""Profiling and cleaning jobs for raw property sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import columns_except
from tablewright.functions.dates import parse_day_first_date
from tablewright.functions.text import UNSIGNED_PATTERN, parse_number
from tablewright.operators import profiling
from tablewright.operators.duplicates import deduplicate_with_counts, duplicate_counts
from tablewright.operators.encoding import with_category_codes
from tablewright.operators.imputation import (
    TREATMENT_SCHEMA,
    apply_treatments,
    plan_treatments,
    with_group_mean,
)
from tablewright.operators.scaling import rescale
from tablewright.sources.outputs import JobOutput
from tablewright.sources.tables import literal_table, read_table

TABLE = "housing_sales"
KEY = "sale_id"
CATEGORICAL_COLUMNS = ["suburb", "property_type", "seller", "postcode", "region_name"]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type, null count, distinct count and most frequent string.

    Returns one row per column of the raw table. Placeholders such as 'missing' are not treated as null.
    """
    return profiling.column_profile(read_table(spark, data_dir, TABLE))


def value_counts_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and frequency rank of every level in each categorical column.

    Levels are matched exactly, so spelling variants are counted separately. Null is included with rank 0.
    """
    return profiling.value_counts(
        read_table(spark, data_dir, TABLE), CATEGORICAL_COLUMNS
    )


def missing_value_patterns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report missing-value patterns by region and write the sales that contain nulls.

    Returns one row per region and set of null columns; co-occurring nulls usually share a root cause. Writes
    ``patterns`` and ``incomplete_sales``.
    """
    sales = read_table(spark, data_dir, TABLE)
    with JobOutput(spark, "missing_value_patterns", out_dir) as out:
        out.report("incomplete_sales", profiling.filter_rows_with_nulls(sales))
        patterns = profiling.missing_patterns(
            sales, KEY, by="region_name", null_group="Unknown"
        )
        return out.store(
            "patterns", patterns.withColumnRenamed("first_key", "first_sale_id")
        )


def housing_clean_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the building area and sale date, deduplicate sales and derive the total room count.

    Unparseable areas and dates become null before deduplication, which keeps the lowest id in each duplicate
    group. Writes ``clean_sales``, ``building_area_kinds``, ``nulls`` and ``repeated_entries``.
    """
    sales = read_table(spark, data_dir, TABLE)
    area = parse_number("building_area", UNSIGNED_PATTERN)
    date = parse_day_first_date("sale_date")
    deduplicated = deduplicate_with_counts(
        sales.withColumns({"building_area": area, "sale_date": date}), KEY
    )
    total_rooms = F.col("rooms").cast("long") + F.col("bedroom") + F.col("bathroom")
    with JobOutput(spark, "housing_clean_table", out_dir) as out:
        out.report(
            "building_area_kinds",
            profiling.numeric_string_counts(sales, "building_area", UNSIGNED_PATTERN),
        )
        cleaned = out.store(
            "clean_sales", deduplicated.withColumn("total_space", total_rooms)
        )
        out.report("repeated_entries", duplicate_counts(cleaned))
        out.report("nulls", profiling.null_counts(cleaned.drop("copies")))
    return cleaned.drop("copies")


def drop_sparse_and_fill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop columns that are over 25% null, impute the rest with the mean or mode, and report each treatment.

    The output is published only after the written table passes a null check.

    Returns one row per column, excluding the id. Writes ``treated_sales`` and ``treatments``.
    """
    sales = read_table(spark, data_dir, TABLE)
    treatments = plan_treatments(
        sales, columns_except(sales, KEY), max_missing_share=0.25
    )
    with JobOutput(spark, "drop_sparse_and_fill", out_dir) as out:
        imputed = out.store("treated_sales", apply_treatments(sales, treatments))
        null_counts = dict(
            profiling.null_counts(imputed).select("column_name", "n_null").collect()
        )
        if any(null_counts.values()):
            raise ValueError(
                f"the treated table still has missing values: {null_counts}"
            )
        records = [
            (*treatment, null_counts.get(treatment.column_name))
            for treatment in treatments
        ]
        return out.store(
            "treatments",
            literal_table(
                spark, records, f"{TREATMENT_SCHEMA}, n_missing_after bigint"
            ),
        )


def fill_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing bedroom counts with the mean for the same region and property type.

    Returns one row per sale, with its group mean and an imputation flag. Sales with a null region or property
    type are not imputed.
    """
    sales = with_group_mean(
        read_table(spark, data_dir, TABLE), "bedroom", ["region_name", "property_type"]
    )
    is_imputed = (F.col("bedroom").isNull() & F.col("group_mean").isNotNull()).alias(
        "filled"
    )
    return sales.select(
        KEY,
        F.coalesce("bedroom", "group_mean").alias("bedroom"),
        "group_mean",
        is_imputed,
    )


def scale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply min-max, unit-norm, z-score and log scaling to the price and distance columns.

    Returns one row per sale and non-null value.
    """
    return rescale(
        read_table(spark, data_dir, TABLE), ["price", "distance"], keep=[KEY]
    ).drop("value")


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each sale's suburb and seller in sorted order, with no limit on cardinality.

    Codes are consecutive and zero-based. Null values get a null code.
    """
    encoded = with_category_codes(
        read_table(spark, data_dir, TABLE), ["suburb", "seller"]
    )
    return encoded.select(KEY, "suburb_code", "seller_code")
