"""Remove boilerplate lines repeated across a site's pages, such as menus, footers and cookie notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, col
from tablewright.llm.rows import packed, optimiser_barrier, unpack_columns
from tablewright.operators.joins import join_groups
from tablewright.runtime import materialize


def find_boilerplate_lines(
    pages: DataFrame,
    host: ColumnOrName,
    text_col: str = "text",
    max_fraction: float = 0.05,
    min_pages: int = 3,
    count_copies: bool = True,
) -> DataFrame:
    """Return ``(host, line_key, n_pages, host_pages)`` for lines on more than ``max_fraction`` of a host's pages.

    ``min_pages`` protects small sites, where a single page already exceeds that fraction. Lines are trimmed and
    compared by a 64-bit hash, and only counts of those hashes are shuffled. The number of boilerplate lines per
    host is bounded by its average lines per page divided by ``max_fraction``.

    If ``count_copies`` is false, a host's pages with identical lines count as one. An article served under many
    URLs then keeps its text, and downstream deduplication chooses which copy to keep.
    """
    if not 0 < max_fraction <= 1:
        raise ValueError("max_share must be above 0 and at most 1")
    line_keys = F.array_distinct(F.transform(F.split("text", "\n"), _line_key))
    pages_with_host = pages.select(
        col(host).alias("host"), col(text_col).alias("text")
    ).where("host is not null")
    if not count_copies:
        pages_with_host = materialize(
            pages_with_host.select(
                "host", F.array_compact(line_keys).alias("keys")
            ).distinct()
        )
        line_keys = F.col("keys")
    host_totals = pages_with_host.groupBy("host").agg(F.count("*").alias("host_pages"))
    repeated_lines = (
        pages_with_host.select("host", F.explode(line_keys).alias("line_key"))
        .where("line_key is not null")
        .groupBy("host", "line_key")
        .agg(F.count("*").alias("n_pages"))
        .where(F.col("n_pages") >= min_pages)
    )
    line_counts = join_groups(
        repeated_lines, host_totals, ["host"], "inner", size="host_pages"
    )
    return line_counts.where(F.col("n_pages") / F.col("host_pages") > max_fraction)


def drop_boilerplate(
    pages: DataFrame,
    host: ColumnOrName,
    text_col: str = "text",
    max_share: float = 0.05,
    min_pages: int = 3,
    count_copies: bool = True,
) -> DataFrame:
    """Remove the lines found by :func:`find_boilerplate_lines` from each page and add ``n_lines`` and ``n_dropped``.

    ``host`` is a column or an expression such as :func:`tablewright.llm.urls.extract_host`. Pages of the largest
    hosts are never shuffled. By default every row counts as a page, including duplicates and rows without text.
    A line is counted once per page, but all of its occurrences are removed. Blank lines and pages without a host
    are unchanged. Null text stays null and has zero lines, and a page containing only boilerplate becomes empty.
    Other columns are preserved, but the added columns overwrite any with the same name.
    """
    boilerplate_lines = find_boilerplate_lines(
        pages, host, text_col, max_share, min_pages, count_copies
    )
    host_boilerplate = boilerplate_lines.groupBy("host", "host_pages").agg(
        F.collect_list("line_key").alias("boilerplate")
    )
    packed_pages = packed(pages, host=col(host), lines=F.split(col(text_col), "\n"))
    joined = join_groups(packed_pages, host_boilerplate, ["host"], size="host_pages")
    output_cols = {
        text_col: F.array_join("kept", "\n"),
        "n_lines": F.expr("coalesce(array_size(lines), 0L)"),
        "n_dropped": F.expr("coalesce(array_size(lines) - array_size(kept), 0L)"),
    }
    return unpack_columns(
        joined.withColumn(
            "kept",
            optimiser_barrier(
                _remove_boilerplate_lines(F.col("lines"), F.col("boilerplate"))
            ),
        ),
        output_cols,
    )


def _remove_boilerplate_lines(lines: Column, boilerplate_keys: Column) -> Column:
    line_keys = F.transform(lines, _line_key)

    def drop_matching_lines(matched_keys: Column) -> Column:
        masked = F.zip_with(
            lines,
            line_keys,
            lambda line, key: F.when(~_sorted_array_contains(key, matched_keys), line),
        )
        return F.when(F.size(matched_keys) > 0, F.array_compact(masked)).otherwise(
            lines
        )

    # Bind the page's boilerplate keys to a lambda argument so they are computed once rather than per line.
    return F.transform(
        F.array(F.sort_array(F.array_intersect(line_keys, boilerplate_keys))),
        drop_matching_lines,
    )[0]


def _line_key(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _sorted_array_contains(key: Column, sorted_keys: Column) -> Column:
    """Check membership by binary search. A linear scan per line would be quadratic on long boilerplate pages."""

    def advance(position: Column, bit: Column) -> Column:
        candidate = position + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_keys, candidate) <= key, candidate).otherwise(
            position
        )

    bits = F.sequence(F.log2(F.size(sorted_keys)).cast("int"), F.lit(0))
    return F.get(sorted_keys, F.aggregate(bits, F.lit(0), advance)).eqNullSafe(key)
