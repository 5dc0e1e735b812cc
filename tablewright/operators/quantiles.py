"""Exact quantiles and moments for any number of columns and groups, in a single scan.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead builds a
frequency table, computes cumulative counts over range partitions, and evaluates each quantile as an ordinary
``min`` aggregate over those counts. A few quantiles of whole columns can be computed without sorting; see
:mod:`.order_statistics`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnOrName,
    col,
    cols,
    alias_columns,
    stack_columns,
)
from tablewright.functions.numbers import positive_or_null, ratio, total, has_variance
from tablewright.operators.ordering import with_running_totals
from tablewright.runtime import SizedTable, materialize_with_size
from tablewright.sources.tables import literal_table


def value_frequencies(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the ``rows`` per group and ``value``; missing values are counted under a null ``value``."""
    return df.groupBy(*cols(by), "value").agg(F.count("*").alias("rows"))


@dataclass(frozen=True)
class Distribution:
    """The cumulative frequency table of a numeric value, per group.

    ``table`` has one row per group and distinct ``value``, with its row count ``rows``, ``n`` (the same, but 0
    for null), the cumulative non-null count ``n_running``, and the group's ``n_total`` and ``centre``
    (mean). It is materialized, so any number of summaries can be computed without rescanning the source.
    """

    table: DataFrame
    by: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, value_col: ColumnOrName, by: Sequence[str] = ()
    ) -> Distribution:
        """Build the distribution of a single column or expression."""
        values_df = df.select(*cols(by), col(value_col).cast("double").alias("value"))
        return cls.of_frequencies(value_frequencies(values_df, by), by)

    @classmethod
    def of_columns(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> Distribution:
        """Build the distributions of several columns, with ``column_name`` as an additional grouping key."""
        keys = [*by, "column_name"]
        frequencies_df = value_frequencies(stack_columns(df, columns, by), keys)
        if not by:
            # Add placeholder rows so that every column is reported even when the table is empty.
            placeholder_rows = [(name, None, 0) for name in columns]
            schema = "column_name string, value double, rows bigint"
            frequencies_df = frequencies_df.unionByName(
                literal_table(df.sparkSession, placeholder_rows, schema)
            )
        return cls.of_frequencies(frequencies_df, keys)

    @classmethod
    def of_frequencies(
        cls, frequencies_df: DataFrame | SizedTable, by: Sequence[str]
    ) -> Distribution:
        """Build a distribution from counts in the format returned by :func:`value_frequencies`."""
        counts = materialize_with_size(frequencies_df)
        weighted_df = counts.rows.selectExpr(
            "*", "if(value is null, 0, rows) as n", "coalesce(value * rows, 0) as mass"
        )
        cumulative_df = with_running_totals(
            counts.standing_for(weighted_df), ["value"], ["n", "mass"], by
        )
        group_mean = ratio("mass_total", "n_total").alias("centre")
        return cls(
            cumulative_df.select(
                *cols(by), "value", "rows", "n", "n_running", "n_total", group_mean
            ),
            tuple(by),
        )

    def summarise(self, **aggregates: Column) -> DataFrame:
        """Return one row per group with the given aggregates, such as :func:`mean` or :func:`quantile`."""
        return self.table.groupBy(cols(self.by)).agg(*alias_columns(aggregates))

    def describe(self) -> DataFrame:
        """Return each group's row and non-null counts, mean, standard deviation, min, max and quartiles."""
        return self.summarise(
            n_rows=total("rows"),
            n=count(),
            mean=mean(),
            std=std(),
            min_value=F.min("value"),
            **quartiles(),
            max_value=F.max("value"),
        )


def count(condition: Column | None = None) -> Column:
    """Aggregate function: count the non-null values, optionally filtered by a condition on ``value``."""
    return total("n" if condition is None else F.when(condition, F.col("n")))


def share(condition: Column) -> Column:
    """Aggregate function: return the fraction of non-null values that meet a condition on ``value``."""
    return ratio(count(condition), count())


def mean() -> Column:
    """Aggregate function: return the mean."""
    return F.max("centre")


def central_moment(power: int) -> Column:
    """Aggregate function: return the central moment of order ``power``, or 0 if all values are equal."""
    deviation_sum = F.sum(F.col("n") * F.pow(F.col("value") - F.col("centre"), power))
    return ratio(deviation_sum, count()) * has_variance("value").cast("double")


def std() -> Column:
    """Aggregate function: return the sample standard deviation, or null for fewer than two values."""
    return F.sqrt(central_moment(2) * count() / positive_or_null(count() - 1))


def quantile(probability: float) -> Column:
    """Aggregate function: return the linearly interpolated value at 0-based rank ``probability * (n - 1)``."""
    rank = f"({float(probability)!r}D * (n_total - 1))"
    lower = f"min(if(n_running > floor({rank}), value, null))"
    upper = f"min(if(n_running > ceil({rank}), value, null))"
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * max({rank} % 1))"
    )


def quartiles() -> dict[str, Column]:
    """Return the aggregate expressions for ``q1``, ``median`` and ``q3``."""
    return {"q1": quantile(0.25), "median": quantile(0.5), "q3": quantile(0.75)}


def approximate_percentiles(
    df: DataFrame,
    value_col: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate percentiles with a mergeable sketch, without sorting. Returns ``(*by, percent, n, value)``.

    Each ``value`` occurs in its group, and its rank is off by at most ``rank_error`` times the group size.
    """
    probabilities = [percent / 100 for percent in percents]
    percentiles = F.percentile_approx(
        col(value_col), probabilities, round(1 / rank_error)
    ).alias("value")
    percentiles_df = (
        df.where(col(value_col).isNotNull())
        .groupBy(cols(by))
        .agg(F.count("*").alias("n"), percentiles)
    )
    exploded_pairs = F.inline(
        F.arrays_zip(F.lit(list(percents)).alias("percent"), "value")
    )
    return percentiles_df.select(*cols(by), "n", exploded_pairs).select(
        *cols(by), "percent", "n", "value"
    )
