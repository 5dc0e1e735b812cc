"""Schema inference and typed loading for CSV feeds."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.csv_files import (
    ARRAY_COLUMN_BY_TYPE,
    infer_layouts,
    parse_inferred,
    read_feed_lines,
)
from tablewright.sources.outputs import JobOutput


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's schema from all its lines and count the non-numeric values in each column.

    Returns one row per feed and field. A single non-numeric, non-null value makes a column a string, so the counts
    show whether the column needs cleaning or a different type.
    """
    return infer_layouts(read_feed_lines(spark, data_dir))


def _typed_columns(fields: Sequence[Row]) -> list[Column]:
    """Extract a feed's columns from the per-type arrays, suffixing empty or duplicate names with the field position."""
    columns = []
    next_index = Counter()
    name_counts = Counter(field.column_name.lower() for field in fields)
    for position, name, data_type in fields:
        unique_name = (
            name if name and name_counts[name.lower()] == 1 else f"{name}_{position}"
        )
        columns.append(
            F.col(ARRAY_COLUMN_BY_TYPE[data_type])[next_index[data_type]].alias(
                unique_name
            )
        )
        next_index[data_type] += 1
    return columns


def csv_inferred_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each feed into a typed table using an inferred schema, reading missing-value markers as nulls.

    Returns one row per non-header line, with its parse status and an array of values per type. Writes each feed's
    table as ``feed_<name>``, the ``rejected`` lines with their location and status, ``columns`` (types and null
    counts) and ``shapes`` (row and column counts).
    """
    lines = read_feed_lines(spark, data_dir)
    with JobOutput(spark, "csv_inferred_load", out_dir) as out:
        layouts = out.store("columns", infer_layouts(lines))
        shape_aggs = F.expr(
            "max(n_null + n_integer + n_decimal + n_text) as n_rows"
        ), F.count("*").alias("n_columns")
        out.report("shapes", layouts.groupBy("feed").agg(*shape_aggs))
        parsed = parse_inferred(lines, layouts).withColumn(
            "line_text", F.expr("if(status = 'ok', null, line_text)")
        )
        records = out.store("records", parsed)
        out.report(
            "rejected",
            records.where("status != 'ok'").drop(*ARRAY_COLUMN_BY_TYPE.values()),
        )
        sorted_fields = F.expr(
            "sort_array(collect_list(struct(position, column_name, inferred_type)))"
        )
        # Only one row per feed is collected to the driver.
        for feed, fields in layouts.groupBy("feed").agg(sorted_fields).collect():
            valid_records = records.where(
                (F.col("feed") == feed) & (F.col("status") == "ok")
            )
            out.report(
                f"feed_{quote(feed, safe='')}",
                valid_records.select(_typed_columns(fields)),
            )
    return records.select("line_id", "feed", "status", *ARRAY_COLUMN_BY_TYPE.values())
