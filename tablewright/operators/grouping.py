"""Breakdowns, shares and contingency tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnOrName,
    all_not_null,
    col,
    cols,
    explode_variants,
)
from tablewright.functions.numbers import ratio
from tablewright.operators.joins import join_groups, with_group_aggregates
from tablewright.operators.ordering import with_rank
from tablewright.runtime import materialize_with_size

MARGIN_LABEL = "All"


def explode_breakdowns(
    dimensions: Mapping[str, ColumnOrName], label_col: str = "breakdown"
) -> Column:
    """Explode each row into ``(label_col, level)`` pairs, so that one aggregation covers several dimensions."""
    return explode_variants(
        {label_col: F.lit(label), "level": col(level).cast("string")}
        for label, level in dimensions.items()
    )


def union_labelled(dfs_by_label: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's label as ``label_col``."""
    labelled_dfs = [
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def with_share(
    counts_df: DataFrame,
    count_col: str,
    by: Sequence[str] = (),
    output_col: str = "share",
) -> DataFrame:
    """Add each row's share of its group's ``count_col`` total. ``counts_df`` is computed only once."""
    with_totals_df = with_group_aggregates(
        materialize_with_size(counts_df), by, {"_total": F.sum(col(count_col))}
    )
    return with_totals_df.withColumn(output_col, ratio(count_col, "_total")).drop(
        "_total"
    )


def level_shares(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n`` and ``share`` of each level of ``column`` within its group."""
    return with_share(
        df.groupBy(cols([*by, column])).agg(F.count("*").alias("n")), "n", by
    )


def condition_shares(
    df: DataFrame, conditions: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` and ``percent`` of each group's rows matching each ``condition``. Null counts as false."""
    condition_stats = explode_variants(
        {
            "condition": F.lit(name),
            "n": F.count_if(predicate),
            "percent": ratio(100 * F.count_if(predicate), F.count("*")),
        }
        for name, predicate in conditions.items()
    )
    return df.groupBy(cols(by)).agg(condition_stats)


def levels_by_first_appearance(df: DataFrame, column: str, order_col: str) -> DataFrame:
    """Return each non-null level with its count ``n`` and one-based rank ``place`` by first appearance."""
    grouped = df.where(col(column).isNotNull()).groupBy(col(column))
    levels_df = grouped.agg(
        F.count("*").alias("n"), F.min(col(order_col)).alias("first_seen")
    )
    return with_rank(levels_df, ["first_seen", column], "place")


def crosstab(
    df: DataFrame,
    predictor: str,
    outcome: str,
    by: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Build a long-format contingency table with empty cells, margins, shares and expected counts.

    Rows with a null in either column are dropped. ``margin`` identifies the dimension a row sums over (``none``,
    ``level``, ``outcome`` or ``both``), and that dimension is labelled ``All``. ``bar_position`` orders the levels
    for a stacked bar chart by their count of the rarest outcome. The predictor may have any cardinality, but
    the outcome should be low-cardinality because every level gets one row per outcome. If ``df`` is
    pre-aggregated, ``weight_col`` names the column that holds the row counts.
    """
    level = F.col("level")
    is_level_margin = F.col("level").isNull()
    pairs_df = df.where(all_not_null([predictor, outcome])).select(
        *cols(by),
        col(predictor).cast("string").alias("level"),
        col(outcome).cast("string").alias("outcome"),
        (F.lit(1) if weight_col is None else col(weight_col)).alias("n"),
    )
    counts_df = pairs_df.groupBy(*cols(by), level, "outcome").agg(F.sum("n").alias("n"))
    # Duplicate each cell under a null level to aggregate the column totals.
    with_totals_df = counts_df.withColumn(
        "level", F.explode(F.array(level, F.lit(None)))
    )
    counts_df = with_totals_df.groupBy(*cols(by), level, "outcome").agg(
        F.sum("n").alias("n")
    )
    level_stats = materialize_with_size(
        counts_df.groupBy(*cols(by), level).agg(
            F.map_from_entries(F.collect_list(F.struct("outcome", "n"))).alias(
                "counts"
            ),
            F.sum("n").alias("row_total"),
            F.min(F.struct("n", "outcome"))["outcome"].alias("rarest"),
        )
    )
    totals_df = level_stats.rows.where(is_level_margin).drop("level")
    totals_df = totals_df.withColumnsRenamed(
        {"counts": "column_totals", "row_total": "grand_total"}
    )
    level_stats = join_groups(
        level_stats.rows.drop("rarest"),
        level_stats.standing_for(totals_df),
        by,
        size="grand_total",
    )

    def get_outcome_count(outcome_col: str) -> Column:
        return F.coalesce(F.try_element_at("counts", F.col(outcome_col)), F.lit(0))

    level_stats = with_rank(
        level_stats,
        [is_level_margin, get_outcome_count("rarest").desc(), level],
        "bar_position",
        by,
    )
    margin_entry = F.struct(
        F.lit(None).cast("string").alias("key"), F.col("grand_total").alias("value")
    )
    outcome_totals = F.inline(
        F.array_append(F.map_entries("column_totals"), margin_entry)
    )
    is_outcome_margin = F.col("outcome").isNull()
    n = F.when(is_outcome_margin, F.col("row_total")).otherwise(
        get_outcome_count("outcome")
    )
    margin = (
        F.when(is_level_margin & is_outcome_margin, "both")
        .when(is_level_margin, "level")
        .when(is_outcome_margin, "outcome")
        .otherwise("none")
    )
    return level_stats.select(
        "*", outcome_totals.alias("outcome", "column_total")
    ).select(
        *cols(by),
        margin.alias("margin"),
        F.coalesce(level, F.lit(MARGIN_LABEL)).alias("level"),
        F.coalesce("outcome", F.lit(MARGIN_LABEL)).alias("outcome"),
        n.alias("n"),
        ratio(n, "row_total").alias("row_share"),
        ratio(n, "grand_total").alias("total_share"),
        (ratio("row_total", "grand_total") * F.col("column_total")).alias("expected"),
        F.when(~is_level_margin, F.col("bar_position").cast("int")).alias(
            "bar_position"
        ),
    )
