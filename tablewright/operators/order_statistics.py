"""Exact quantiles of whole columns, computed by histogram refinement instead of sorting.

One scan counts the values in a few thousand ordered buckets, which identifies the bucket containing each
target rank. If that bucket has a single distinct value, the search ends. Otherwise only its values are
recounted, in finer buckets. Only counts are shuffled, regardless of the column's cardinality.

For quantiles of many groups, or for anything that needs every rank, see :mod:`.quantiles`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import col
from tablewright.functions.numbers import variance
from tablewright.runtime import materialize
from tablewright.sources.tables import literal_table

MINIMUM, Q1, MEDIAN, Q3, MAXIMUM = (Fraction(quartile, 4) for quartile in range(5))

# Significant bits kept in the initial bucketing, so each integer up to 1,024 gets its own bucket.
LEADING_BITS = 10
# Number of buckets in each refinement pass, shared across all unresolved ranks.
REFINEMENT_BUCKETS = 2**16


class ColumnStatistics(NamedTuple):
    """A column's count and moments, and its values at the requested 0-based ranks."""

    n: int
    mean: float | None
    std: float | None
    at_rank: Mapping[int, float]

    def quantile(self, probability: Fraction) -> float | None:
        """Return the linearly interpolated value at rank ``probability * (n - 1)``, or None if ``n`` is 0."""
        if not self.n:
            return None
        rank, fraction = divmod(probability * (self.n - 1), 1)
        lower = self.at_rank[rank]
        upper = self.at_rank[rank + bool(fraction)]
        return lower if lower == upper else lower + (upper - lower) * float(fraction)


class _RankSearch(NamedTuple):
    """Search state: ``rank`` of the column at index ``column`` lies at ``offset`` in a bucket of ``n`` values."""

    column: int
    rank: int
    cell: int
    bucket: float
    offset: int
    n: int
    low: float
    high: float

    @classmethod
    def at(cls, column_index: int, rank: int, row: Row) -> _RankSearch:
        return cls(
            column_index,
            rank,
            row.cell,
            row.bucket,
            row.offset,
            row.n,
            row.low,
            row.high,
        )

    @property
    def value(self) -> float | None:
        """The value at this rank if the bucket's min and max determine it, otherwise None."""
        if self.offset == 0 or self.low == self.high:
            return self.low
        return self.high if self.offset == self.n - 1 else None


def column_statistics(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, ColumnStatistics]:
    """Compute each column's count, mean, sample standard deviation and order statistics for ``probabilities``."""
    targets = product(range(len(columns)), probabilities, (0, 1))
    rows = [
        (cell, probability.numerator, probability.denominator, step)
        for cell, probability, step in targets
    ]
    targets_df = literal_table(
        df.sparkSession,
        rows,
        "cell int, numerator bigint, denominator bigint, step int",
    )
    rank = F.expr("numerator * (size - 1) div denominator + step")
    is_needed = "step = 0 or numerator * (size - 1) % denominator > 0"
    buckets_df = _count_buckets(_assign_coarse_buckets(df, dict(enumerate(columns))))
    # Safe to collect: at most two rows per column and probability.
    matches = _locate_ranks(buckets_df, targets_df, rank).where(is_needed).collect()

    resolved = _refine_searches(
        df,
        columns,
        {_RankSearch.at(row.cell, row.before + row.offset, row) for row in matches},
    )
    moments = {row.cell: (row.size, row.cell_mean, row.cell_std) for row in matches}
    return {
        name: ColumnStatistics(
            *moments.get(column_index, (0, None, None)),
            at_rank={
                search.rank: search.value
                for search in resolved
                if search.column == column_index
            },
        )
        for column_index, name in enumerate(columns)
    }


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column."""
    return {
        name: stats.quantile(MEDIAN)
        for name, stats in column_statistics(df, columns, [MEDIAN]).items()
    }


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, standard deviation, min, max and exact quartiles."""
    probabilities = {
        "min_value": MINIMUM,
        "q1": Q1,
        "median": MEDIAN,
        "q3": Q3,
        "max_value": MAXIMUM,
    }
    rows = [
        (
            name,
            stats.n,
            stats.mean,
            stats.std,
            *map(stats.quantile, probabilities.values()),
        )
        for name, stats in column_statistics(
            df, columns, list(probabilities.values())
        ).items()
    ]
    stats_schema = ", ".join(
        f"{name} double" for name in ("mean", "std", *probabilities)
    )
    return literal_table(
        df.sparkSession, rows, f"column_name string, n bigint, {stats_schema}"
    )


def _assign_coarse_buckets(df: DataFrame, columns: Mapping[int, str]) -> DataFrame:
    """Unpivot non-null values to ``(cell, bucket, value, rows)``, where ``cell`` is the column index."""
    value = F.col("value")
    # Veltkamp splitting rounds to the leading bits, preserving order. It turns infinities into NaN, hence nanvl.
    scaled = value * (2.0 ** (53 - LEADING_BITS) + 1)
    bucket = F.nanvl(scaled - (scaled - value), value)
    stacked_df = df.select(
        F.posexplode(F.array(*[col(name).cast("double") for name in columns.values()]))
    )
    indexed_df = stacked_df.select(
        F.get(F.lit(list(columns)), "pos").alias("cell"), F.col("col").alias("value")
    )
    return indexed_df.where(value.isNotNull()).withColumns(
        {"bucket": bucket, "rows": F.lit(1)}
    )


def _count_buckets(values_df: DataFrame) -> DataFrame:
    """Compute each bucket's count ``n``, min, max and preceding count ``before``, plus its cell's size and moments.

    The windows run over buckets rather than raw values, and the number of buckets per cell is bounded.
    """
    n = F.col("n")
    mean = F.col("mean")
    size = F.col("size")
    buckets_df = values_df.groupBy("cell", "bucket").agg(
        F.sum("rows").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.avg("value").alias("mean"),
        F.coalesce(variance("value"), F.lit(0.0)).alias("variance"),
    )
    running_window = Window.partitionBy("cell").orderBy("bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_of_squares = (n - 1) * F.col("variance") + n * (mean - F.col("cell_mean")) ** 2
    return (
        buckets_df.withColumns(
            {
                "before": F.sum(n).over(running_window) - n,
                "size": F.sum(n).over(full_window),
            }
        )
        .withColumn("cell_mean", F.sum(mean * (n / size)).over(full_window))
        .withColumn(
            "cell_std",
            F.sqrt(F.try_divide(F.sum(sum_of_squares).over(full_window), size - 1)),
        )
    )


def _locate_ranks(
    buckets_df: DataFrame, targets_df: DataFrame, rank: Column
) -> DataFrame:
    """For each row of the small ``targets_df``, find the bucket containing its ``rank`` and the ``offset`` in it."""
    candidates_df = buckets_df.join(F.broadcast(targets_df), "cell").withColumn(
        "offset", rank - F.col("before")
    )
    return candidates_df.where(F.col("offset").between(0, F.col("n") - 1))


def _refine_searches(
    df: DataFrame, columns: Sequence[str], searches: set[_RankSearch]
) -> list[_RankSearch]:
    """Split the buckets that contain a target rank until every search is resolved."""
    spark = df.sparkSession
    resolved = []
    values_df = None
    while True:
        resolved += [search for search in searches if search.value is not None]
        pending = sorted(search for search in searches if search.value is None)
        if not pending:
            return resolved
        if values_df is None:
            values_df = _assign_coarse_buckets(
                df, {search.column: columns[search.column] for search in pending}
            )
        parents = {(search.cell, search.bucket): search for search in pending}
        values_df = _split_buckets(values_df, list(parents.values()))
        cell_ids = {parent: cell for cell, parent in enumerate(parents)}
        rows = [
            (
                cell_ids[search.cell, search.bucket],
                search.offset,
                search.column,
                search.rank,
            )
            for search in pending
        ]
        targets_df = literal_table(
            spark, rows, "cell int, place bigint, column int, rank bigint"
        )
        matches_df = _locate_ranks(
            _count_buckets(values_df), targets_df, F.col("place")
        ).select(*_RankSearch._fields)
        searches = {_RankSearch(*row) for row in matches_df.collect()}


def _split_buckets(values_df: DataFrame, parents: Sequence[_RankSearch]) -> DataFrame:
    """Filter to the parent buckets and split each into finer buckets under a new ``cell`` ID."""
    rows = [
        (parent.cell, parent.bucket, cell, parent.low, parent.high)
        for cell, parent in enumerate(parents)
    ]
    bounds_df = literal_table(
        values_df.sparkSession,
        rows,
        "cell int, bucket double, finer int, low double, high double",
    )
    bucket_expr = f"double(floor((value - low) / (high - low) * {max(2, REFINEMENT_BUCKETS // len(parents))}))"
    refined_df = values_df.join(F.broadcast(bounds_df), ["cell", "bucket"])
    refined_df = refined_df.selectExpr(
        "finer as cell", f"{bucket_expr} as bucket", "value", "rows"
    )
    if sum(parent.n for parent in parents) <= REFINEMENT_BUCKETS:
        return refined_df
    # More passes are likely, so materialize to avoid rescanning the source.
    return materialize(
        refined_df.groupBy("cell", "bucket", "value").agg(F.sum("rows").alias("rows"))
    )
