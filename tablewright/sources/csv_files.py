"""Read CSV feeds line by line, parse them with a declared schema, and infer their schemas.

A lines DataFrame has the columns ``line_id``, ``feed``, ``file_name``, ``line_no`` and ``line_text``.
Line 1 of each file is its header. Multiline records are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.columns import alias_columns, nan_to_null, quoted
from tablewright.functions.text import (
    BIGINT_PATTERN,
    FRACTION_PATTERN,
    INT_PATTERN,
    MISSING_MARKERS,
    NUMBER_PATTERN,
    csv_fields,
    is_csv_record,
    markers_to_null,
    matches,
)
from tablewright.operators.joins import join_groups
from tablewright.runtime import SizedTable, materialize, materialize_with_size
from tablewright.sources.files import exists, qualify_path
from tablewright.sources.tables import read_raw_table, table_path

LINES_TABLE = "csv_lines"
CSV_GLOB = "*.{csv,csv.gz,csv.bz2}"
# Quotes inside a quoted field are escaped by doubling them.
CSV_OPTIONS = {"escape": '"'}
NUMBER_PATTERNS = {
    "int": INT_PATTERN,
    "bigint": BIGINT_PATTERN,
    "double": NUMBER_PATTERN,
}
# Name of the array column that holds the values of each inferred type.
ARRAY_COLUMN_BY_TYPE = {"bigint": "integers", "double": "decimals", "string": "texts"}


@dataclass(frozen=True)
class Layout:
    """A feed's positional schema (as a DDL string), missing-value markers and number formats."""

    schema: str
    missing_markers: Sequence[str] = MISSING_MARKERS
    number_patterns: Mapping[str, str] = field(default_factory=NUMBER_PATTERNS.copy)

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each field, in schema order."""
        return {
            entry.name: entry.dataType.simpleString()
            for entry in StructType.fromDDL(self.schema)
        }

    @property
    def patterns(self) -> list[str | None]:
        """A regex per field matching a number of its type or a missing-value marker; None for string fields."""
        markers = [re.escape(marker) for marker in self.missing_markers]
        return [
            (
                None
                if data_type == "string"
                else "|".join([self.number_patterns[data_type], *markers])
            )
            for data_type in self.types.values()
        ]


def _build_string_schema(names: Iterable[str]) -> str:
    return ", ".join(f"{quoted(name)} string" for name in names)


def _infer_schema(df: DataFrame, missing_markers: Sequence[str]) -> str:
    """Infer a DDL schema, using the narrowest of bigint, double and string that fits all values of each column."""
    types = ("bigint", "double", "string")
    max_ranks = []
    for value in (markers_to_null(name, missing_markers) for name in df.columns):
        cast_ranks = [
            F.when(value.try_cast(data_type).isNotNull(), rank)
            for rank, data_type in enumerate(types)
        ]
        max_ranks.append(F.coalesce(F.max(F.coalesce(*cast_ranks)), F.lit(-1)))
    return ", ".join(
        f"{quoted(name)} {types[rank]}"
        for name, rank in zip(df.columns, df.agg(*max_ranks).first())
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    missing_markers: Sequence[str] = (),
) -> DataFrame:
    """Read trusted CSV files with headers using Spark's built-in reader.

    With ``schema``, fields are matched by position and values that fail to cast become null. Without it, types
    are inferred in an extra pass. ``missing_markers`` always become null and are ignored during type inference.
    """
    reader = spark.read.options(header=True, **CSV_OPTIONS)
    if schema is None and not missing_markers:
        return nan_to_null(reader.csv(path, inferSchema=True))
    target_schema = StructType.fromDDL(
        schema or _infer_schema(reader.csv(path), missing_markers)
    )
    raw_df = reader.csv(path, _build_string_schema(target_schema.names))
    typed_cols = {
        f.name: markers_to_null(f.name, missing_markers).try_cast(f.dataType)
        for f in target_schema
    }
    return nan_to_null(raw_df.select(alias_columns(typed_cols)))


def read_feed_lines(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> DataFrame:
    """Read the lines of one or all feeds from the stored lines table, falling back to the CSV files."""
    if not exists(spark, table_path(data_dir, LINES_TABLE)):
        return read_file_lines(spark, data_dir, feed)
    lines = read_raw_table(spark, data_dir, LINES_TABLE)
    return lines if feed is None else lines.where(F.col("feed") == feed)


def read_file_lines(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> DataFrame:
    """Recursively read the CSV files under ``<data_dir>/<feed>`` as lines, with file names relative to ``data_dir``.

    Large files stay split across tasks: lines are numbered per block and offset by the line counts of preceding
    blocks, so the text is never shuffled. ``line_id`` is a hash of the file name and the line number.
    """
    raw_df = spark.read.text(
        f"{data_dir}/{feed or ''}", recursiveFileLookup=True, pathGlobFilter=CSV_GLOB
    )
    root_parts = qualify_path(spark, data_dir).split("/")
    path_parts = F.split(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), "/+"
    )
    relative_parts = F.slice(
        path_parts, 1 + sum(map(bool, root_parts)), F.size(path_parts)
    )
    lines = raw_df.select(
        relative_parts[0].alias("feed"),
        F.array_join(relative_parts, "/").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    lines = materialize(lines)
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_stats = lines.groupBy("file_name", "block").agg(
        F.min("serial").alias("first"), F.count("*").alias("n")
    )
    offset = (
        F.coalesce(F.sum("n").over(preceding_window), F.lit(0)) - F.col("first") + 1
    )
    block_offsets = block_stats.select("file_name", "block", offset.alias("shift"))
    line_no = F.col("serial") + F.col("shift")
    line_id = F.shiftrightunsigned(F.xxhash64("file_name", line_no), 1)
    return join_groups(lines, block_offsets, ["file_name", "block"]).select(
        line_id.alias("line_id"),
        "feed",
        "file_name",
        line_no.alias("line_no"),
        "line_text",
    )


def _optimizer_barrier(expr: Column) -> Column:
    """Wrap an expression in a generator so the optimizer does not inline it into every downstream filter."""
    return F.explode(F.array(expr))


def parse_records(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse every line after the headers, adding ``status`` and one typed column per field of ``layout``.

    ``status`` is ``bad_shape`` for malformed quoting or a wrong field count, ``bad_value`` for an invalid
    numeric field, and ``ok`` otherwise. The fields of rejected lines are null. Fields are matched by
    position, so header names are ignored.
    """
    types = layout.types
    status = (
        F.when(is_csv_record("line_text", layout.patterns), "ok")
        .when(is_csv_record("line_text", [None] * len(types)), "bad_value")
        .otherwise("bad_shape")
    )
    validated_df = lines.where(F.col("line_no") > 1).withColumn(
        "status", _optimizer_barrier(status)
    )
    fields = F.from_csv(
        F.when(F.col("status") == "ok", F.col("line_text")),
        _build_string_schema(types),
        CSV_OPTIONS,
    )
    records = validated_df.withColumn("_texts", _optimizer_barrier(fields))
    typed_cols = {
        name: markers_to_null(F.col("_texts")[name], layout.missing_markers).try_cast(
            data_type
        )
        for name, data_type in types.items()
    }
    return records.select(*lines.columns, "status", *alias_columns(typed_cols))


def _distinct_headers(lines: DataFrame) -> SizedTable:
    """Return each feed's distinct headers, with the first file (by name) that uses each one."""
    header_groups = lines.where(F.col("line_no") == 1).groupBy("feed", "line_text")
    return materialize_with_size(
        header_groups.agg(F.min("file_name").alias("first_file"))
    )


def parse_inferred(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse every line after the headers using its feed's schema from :func:`infer_layouts`, all feeds in one pass.

    Adds ``status`` (``header`` for a repeated header, ``bad_shape`` or ``ok``) and the array columns in
    ``ARRAY_COLUMN_BY_TYPE``, which hold a valid line's values of each type in header order.
    """
    types = F.expr(
        "sort_array(collect_list(struct(position, inferred_type))).inferred_type as types"
    )
    records = join_groups(
        lines.where(F.col("line_no") > 1),
        _distinct_headers(lines),
        ["feed", "line_text"],
    )
    split_df = join_groups(
        records, layouts.groupBy("feed").agg(types), ["feed"]
    ).withColumn(
        "fields",
        _optimizer_barrier(
            F.transform(csv_fields("line_text"), lambda text: markers_to_null(text))
        ),
    )
    is_well_formed = F.array_size("fields") == F.array_size("types")
    status = (
        F.when(F.isnotnull("first_file"), "header")
        .when(is_well_formed, "ok")
        .otherwise("bad_shape")
    )
    array_cols = {
        name: F.expr(
            f"if(status = 'ok', filter(fields, (text, at) -> types[at] = '{dtype}'), null)::array<{dtype}>"
        )
        for dtype, name in ARRAY_COLUMN_BY_TYPE.items()
    }
    return split_df.withColumn("status", status).select(
        *lines.columns, "status", *alias_columns(array_cols)
    )


def infer_layouts(lines: DataFrame) -> DataFrame:
    """Infer each feed's column names and types from all its records, with per-column counts of each value type.

    Column names come from the header of the feed's first file by name. Lines with a different field count
    and repeated headers are excluded.
    """
    headers = _distinct_headers(lines)
    first_headers = headers.rows.groupBy("feed").agg(
        F.min_by("line_text", "first_file").alias("line_text")
    )
    records = join_groups(
        lines.where(F.col("line_no") > 1), headers, ["feed", "line_text"], "left_anti"
    )

    def explode_fields(df: DataFrame) -> DataFrame:
        split_df = df.select(
            "feed", _optimizer_barrier(csv_fields("line_text")).alias("fields")
        )
        return split_df.select(
            "feed",
            F.size("fields").alias("width"),
            F.posexplode("fields").alias("index", "text"),
        )

    value_kind = (
        F.when(F.col("text").isin(*MISSING_MARKERS), "n_null")
        .when(matches("text", BIGINT_PATTERN), "n_integer")
        .when(matches("text", BIGINT_PATTERN + FRACTION_PATTERN), "n_decimal")
        .otherwise("n_text")
    )
    count_cols = ["n_null", "n_integer", "n_decimal", "n_text"]
    keys = ["feed", "width", "index"]
    count_exprs = [F.count_if(F.col("kind") == name).alias(name) for name in count_cols]
    counts = (
        explode_fields(records)
        .withColumn("kind", value_kind)
        .groupBy(keys)
        .agg(*count_exprs)
    )
    inferred_type = (
        F.when(
            (F.col("n_text") > 0) | (F.col("n_integer") + F.col("n_decimal") == 0),
            "string",
        )
        .when(F.col("n_decimal") > 0, "double")
        .otherwise("bigint")
    )
    fields = (
        explode_fields(first_headers).join(counts, keys, "left").fillna(0, count_cols)
    )
    position = (F.col("index") + 1).alias("position")
    name = F.col("text").alias("column_name")
    return fields.select(
        "feed", position, name, *count_cols, inferred_type.alias("inferred_type")
    )
