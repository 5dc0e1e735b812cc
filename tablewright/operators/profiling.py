"""Data profiling: table shape, missing values, duplicates and value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from tablewright.functions.columns import (
    all_not_null,
    col,
    cols,
    columns_except,
    numeric_columns,
    quoted,
    stack_columns,
    text_columns,
)
from tablewright.functions.numbers import ratio, total
from tablewright.functions.text import NUMBER_PATTERN, matches
from tablewright.operators.grouping import with_share
from tablewright.operators.order_statistics import describe_numeric_columns
from tablewright.operators.ordering import with_running_totals

# 2**14 hashes per sketch: exact up to that many distinct values, with a standard error of 0.8% above that.
SKETCH_BITS = 14


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, and non-null and null counts."""
    count_exprs = ", ".join(f"count({quoted(name)})" for name in df.columns)
    counts_df = df.selectExpr("count(*) as n_rows", f"array({count_exprs}) as known")
    null_count = F.col("n_rows") - F.col("n_known")
    return counts_df.select(
        "n_rows", F.posexplode("known").alias("index", "n_known")
    ).select(
        F.get(F.lit(df.columns), "index").alias("column_name"),
        (F.col("index") + 1).alias("position"),
        F.get(F.lit([data_type for _, data_type in df.dtypes]), "index").alias(
            "data_type"
        ),
        "n_rows",
        "n_known",
        null_count.alias("n_null"),
        ratio(null_count, "n_rows").alias("null_share"),
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, standard deviation, min and max. Omits quartiles to avoid a sort."""
    agg_template = "count({0}) as n, avg({0}) as mean, std({0}) as std, min({0}) as min_value, max({0}) as max_value"
    return _aggregate_per_column(
        df,
        columns,
        [agg_template.format(f"double({quoted(name)})") for name in columns],
    )


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], agg_exprs: Sequence[str]
) -> DataFrame:
    """Evaluate each column's aliased SQL aggregates in a single pass, returning one row per column."""
    structs = ", ".join(f"struct({agg_expr})" for agg_expr in agg_exprs)
    exploded_df = df.selectExpr(f"array({structs}) as entries").select(
        F.posexplode("entries")
    )
    return exploded_df.select(
        F.get(F.lit(list(columns)), "pos").alias("column_name"), "col.*"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its kind, null count, exact distinct count and, for text, most frequent value.

    Ties for the most frequent value are broken by lowest code point order.
    """
    fields = df.schema.fields
    structs = ", ".join(_typed_cell(index, field) for index, field in enumerate(fields))
    counts_df = (
        df.selectExpr(f"inline(array({structs}))")
        .groupBy("index", "text", "real")
        .count()
    )
    column_indices_df = df.sparkSession.range(len(fields), numPartitions=1).selectExpr(
        "int(id) as index"
    )
    is_not_null = F.col("text").isNotNull() | F.col("real").isNotNull()
    frequency_sort_key = F.struct((-F.col("count")).alias("minus_count"), "text")
    summary_df = (
        counts_df.unionByName(column_indices_df, allowMissingColumns=True)
        .groupBy("index")
        .agg(
            total("count").alias("n_rows"),
            total(F.when(~is_not_null, F.col("count"))).alias("n_null"),
            F.count_if(is_not_null).alias("n_distinct"),
            F.min(F.when(is_not_null, frequency_sort_key)).alias("top"),
        )
    )
    kind = F.get(
        F.lit([_classify_data_type(field.dataType) for field in fields]), "index"
    )
    most_frequent = F.when(kind == "text", F.col("top"))
    return summary_df.select(
        F.get(F.lit(df.columns), "index").alias("column_name"),
        (F.col("index") + 1).alias("position"),
        kind.alias("kind"),
        "n_rows",
        "n_null",
        ratio("n_null", "n_rows").alias("null_share"),
        (F.col("n_null") > 0).alias("has_null"),
        "n_distinct",
        most_frequent["text"].alias("top_value"),
        (-most_frequent["minus_count"]).alias("top_count"),
        ratio(
            -100 * most_frequent["minus_count"], F.col("n_rows") - F.col("n_null")
        ).alias("top_percent"),
    )


def _typed_cell(index: int, field: StructField) -> str:
    """Build a SQL struct to group values by. Floats stay numeric so 0.0 equals -0.0; other types become strings."""
    is_float = isinstance(field.dataType, (DoubleType, FloatType))
    text_expr, float_expr = (
        ("null", quoted(field.name)) if is_float else (quoted(field.name), "null")
    )
    return f"struct({index} as index, string({text_expr}) as text, double({float_expr}) as real)"


def _classify_data_type(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "numeric"
    return "text" if isinstance(data_type, StringType) else "other"


def describe_columns(df: DataFrame) -> DataFrame:
    """Extend :func:`column_profile` with numeric columns' mean, standard deviation, min, max and exact quartiles."""
    numeric_cols = numeric_columns(df)
    if not numeric_cols:
        return column_profile(df)
    # Safe to broadcast: one row per column.
    return column_profile(df).join(
        F.broadcast(describe_numeric_columns(df, numeric_cols).drop("n")),
        "column_name",
        "left",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, shares and frequency rank of every distinct value in each column.

    ``share`` is relative to the column's non-null values and ``share_of_all`` to all rows. Null has rank 0.
    """
    stacked_df = stack_columns(df, columns, data_type="string")
    counts_df = stacked_df.groupBy("column_name", F.col("value").alias("level")).agg(
        F.count("*").alias("n")
    )
    is_not_null = F.col("level").isNotNull()
    weighted_df = counts_df.withColumns(
        {
            "levels": is_not_null.cast("long"),
            "known": is_not_null.cast("long") * F.col("n"),
        }
    )
    ranked_df = with_running_totals(
        weighted_df, [F.desc("n"), "level"], ["levels", "known", "n"], ["column_name"]
    )
    return ranked_df.select(
        "column_name",
        "level",
        "n",
        F.when(is_not_null, ratio("n", "known_total")).alias("share"),
        ratio("n", "n_total").alias("share_of_all"),
        F.when(is_not_null, F.col("levels_running"))
        .otherwise(0)
        .alias("frequency_rank"),
    )


def approximate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count.

    A theta sketch keeps the smallest hashes, so row order, duplicates and partitioning do not affect it.
    """
    sketch_template = (
        f"theta_sketch_agg(if({{0}} is null, null, xxhash64({{0}})), {SKETCH_BITS})"
    )
    agg_template = f"count({{0}}) as n_values, theta_sketch_estimate({sketch_template}) as approx_distinct"
    return _aggregate_per_column(
        df, df.columns, [agg_template.format(quoted(name)) for name in df.columns]
    )


def filter_rows_with_nulls(df: DataFrame) -> DataFrame:
    """Return the rows that contain at least one null."""
    return df.where(~all_not_null(df.columns))


def missing_patterns(df: DataFrame, key: str, by: str, null_group: str) -> DataFrame:
    """Count each combination of null columns per value of ``by``; a null ``by`` is reported as ``null_group``.

    ``pattern`` lists the null columns in schema order, and ``first_key`` is the smallest ``key`` with that pattern.
    """
    null_columns = F.array_compact(
        F.array(*[F.when(col(name).isNull(), name) for name in df.columns])
    )
    group_key = F.coalesce(col(by), F.lit(null_group)).alias(by)
    patterns_df = df.select(
        group_key, null_columns.alias("missing"), col(key).alias("_key")
    )
    counts_df = patterns_df.groupBy(col(by), "missing").agg(
        F.count("*").alias("n"), F.min("_key").alias("first_key")
    )
    pattern = F.array_join("missing", ",").alias("pattern")
    null_count = F.size("missing").alias("n_missing")
    return with_share(counts_df, "n", by=[by]).select(
        col(by), pattern, null_count, "n", "share", "first_key"
    )


def sanity_audit(df: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of the table's shape, missing values and duplicate rows (ignoring ``key``)."""
    non_key_cols = columns_except(df, key)
    distinct_df = df.groupBy(cols(non_key_cols)).agg(
        F.count("*").alias("_copies"), F.count(col(key)).alias("_keyed")
    )
    null_count_exprs = [
        "_copies - _keyed",
        *[f"if({quoted(name)} is null, _copies, 0)" for name in non_key_cols],
    ]
    totals_df = distinct_df.agg(
        total("_copies").alias("n_rows"),
        F.count("*").alias("n_different"),
        total(F.when(all_not_null(non_key_cols), F.col("_keyed"))).alias(
            "complete_rows"
        ),
        F.expr(
            "array("
            + ", ".join(f"coalesce(sum({expr}), 0)" for expr in null_count_exprs)
            + ")"
        ).alias("gaps"),
    )
    return totals_df.select(
        "n_rows",
        F.lit(len(df.columns)).alias("n_columns"),
        F.lit(len(text_columns(df))).alias("text_columns"),
        F.expr("aggregate(gaps, 0L, (so_far, n) -> so_far + n)").alias("missing_cells"),
        F.size(F.array_remove("gaps", 0)).alias("columns_with_missing"),
        "complete_rows",
        (F.col("n_rows") - F.col("n_different")).alias("repeated_rows"),
    )


def numeric_string_counts(
    df: DataFrame, column: str, pattern: str = NUMBER_PATTERN
) -> DataFrame:
    """Count the numeric, non-numeric and null values in a string column."""
    is_number = matches(column, pattern)
    return df.agg(
        F.count_if(is_number).alias("n_numeric"),
        F.count_if(~is_number).alias("n_non_numeric"),
        F.count_if(col(column).isNull()).alias("n_null"),
    )
