"""Deterministic splits, folds and samples with exact class counts.

Rows are assigned by a hash of their ``key``, which must be unique. Results do not depend on row order or
partitioning, and the full table is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols
from tablewright.functions.draws import random_bits, random_fraction
from tablewright.functions.numbers import count_true, positive_or_null, ratio
from tablewright.functions.text import lookup
from tablewright.operators.joins import join_groups, with_group_aggregates
from tablewright.operators.ordering import add_row_index, top_per_group, with_rank
from tablewright.runtime import materialize_with_size

# Maps a class size to the number of rows to take from that class.
Quota = Callable[[Column], Column]

BUCKET_BITS = 12
# Oversampling margin for Bernoulli samples, in standard deviations above the required size.
SAMPLE_SLACK = 5


def fraction_quota(share: Fraction) -> Quota:
    """Return a quota of ``share`` times the class size, rounded down using exact integer arithmetic."""
    return lambda size: F.call_function(
        "div", size * share.numerator, F.lit(share.denominator)
    )


def assign_stratified_buckets(
    rows: DataFrame,
    key: str,
    by: Sequence[str],
    cut_points: Callable[[Column], list[Column]],
    seed: str,
    name: str,
) -> DataFrame:
    """Order each class by hash and split it at ``cut_points(class size)`` into buckets 0, 1, 2, ...

    To avoid ranking every row, only the hash threshold at each cut point is computed. Hashes are uniform, so
    counts per hash prefix locate each cut point in one of 4,096 equal ranges, and only those ranges are ranked.
    """
    hashed_df = rows.withColumn("_draw", random_bits(seed, key))
    hashes = hashed_df.select(
        *cols(by), "_draw", F.shiftright("_draw", 64 - BUCKET_BITS).alias("_bucket")
    )
    bucket_keys = [*by, "_bucket"]
    positions = cut_points(F.col("_size"))

    class_window = Window.partitionBy(*cols(by)).orderBy("_bucket")
    bucket_offset = F.sum("count").over(class_window) - F.col("count")
    size = F.sum("count").over(
        class_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    boundary_buckets = (
        hashes.groupBy(cols(bucket_keys))
        .count()
        .withColumns({"_before": bucket_offset, "_size": size})
        .withColumn(
            "_cut",
            F.explode(
                F.array(*[position + 1 - F.col("_before") for position in positions])
            ),
        )
        .where(F.col("_cut").between(1, F.col("count")))
        .groupBy(cols(bucket_keys))
        .agg(F.collect_list("_cut").alias("_cuts"))
    )
    thresholds = (
        with_rank(
            join_groups(hashes, boundary_buckets, bucket_keys, "inner"),
            ["_draw"],
            "_place",
            bucket_keys,
        )
        .withColumn("_cut", F.explode("_cuts"))
        .where(F.col("_cut") == F.col("_place"))
        .groupBy(cols(by))
        .agg(F.collect_list("_draw").alias("_thresholds"))
    )
    bucket_index = count_true(
        *[F.get("_thresholds", i) <= F.col("_draw") for i in range(len(positions))]
    )
    return (
        join_groups(hashed_df, thresholds, by)
        .withColumn(name, bucket_index)
        .drop("_draw", "_thresholds")
    )


def _even_cut_points(start: Column, stop: Column, num_parts: int) -> list[Column]:
    return [
        start + fraction_quota(Fraction(i, num_parts))(stop - start)
        for i in range(1, num_parts)
    ]


def stratified_split(
    rows: DataFrame,
    key: str,
    label: str,
    holdouts: Mapping[str, Quota],
    folds: int | None = None,
    seed: str = "split",
) -> DataFrame:
    """Add a ``split`` column, giving each holdout set its exact quota of every class and ``train`` the rest.

    If ``folds`` is set, training rows also get a ``fold`` as in :func:`stratified_folds`, using the same hash order.
    """

    def get_cut_points(size: Column) -> list[Column]:
        holdout_ends = list(accumulate(quota(size) for quota in holdouts.values()))
        return holdout_ends + _even_cut_points(holdout_ends[-1], size, folds or 1)

    bucket_index = F.col("_part")
    columns = {
        "split": F.coalesce(F.get(F.lit(list(holdouts)), bucket_index), F.lit("train"))
    }
    if folds:
        columns["fold"] = positive_or_null(bucket_index - len(holdouts) + 1)
    return (
        assign_stratified_buckets(rows, key, [label], get_cut_points, seed, "_part")
        .withColumns(columns)
        .drop("_part")
    )


def stratified_folds(
    rows: DataFrame, key: str, by: Sequence[str], folds: int, seed: str = "folds"
) -> DataFrame:
    """Add a ``fold`` column from 1 to ``folds``. Fold sizes within a class differ by at most one row."""
    df = assign_stratified_buckets(
        rows,
        key,
        by,
        lambda size: _even_cut_points(F.lit(0), size, folds),
        seed,
        "fold",
    )
    return df.withColumn("fold", F.col("fold") + 1)


def random_split(
    key: str, fractions: Mapping[str, float], seed: str = "split"
) -> Column:
    """Return a split name chosen with the given probabilities, or null for the remainder if they sum to less than one.

    This needs no pass over the data, but split sizes and class proportions hold only in expectation.
    """
    rand = random_fraction(seed, key)
    return F.coalesce(
        *[
            F.when(rand < bound, name)
            for name, bound in zip(fractions, accumulate(fractions.values()))
        ]
    )


def split_by_last_digit(
    key: str, holdout_digits: int, holdout_name: str = "test"
) -> Column:
    """Return ``holdout_name`` if the key's last digit is below ``holdout_digits``, otherwise ``train``."""
    return F.when(F.abs(col(key) % 10) < holdout_digits, holdout_name).otherwise(
        "train"
    )


def sample_per_class(
    rows: DataFrame, key: str, label: str, count: int, seed: str = "sample"
) -> DataFrame:
    """Sample exactly ``count`` rows per class without replacement. Smaller classes are returned in full."""
    hashed_df = rows.withColumn("_draw", random_bits(seed, key))
    return top_per_group(hashed_df, [label], ["_draw", key], count, "_place").drop(
        "_draw", "_place"
    )


def take_random_rows(
    rows: DataFrame, key: str, count: int, size: int, seed: str, name: str
) -> DataFrame:
    """Sample ``count`` of the ``size`` input rows, adding a zero-based index in random order as column ``name``.

    Only rows with a random value below a threshold are sorted. The threshold doubles until enough rows qualify.
    """
    df = rows.withColumn("_draw", random_fraction(seed, key))
    expected_count = count + SAMPLE_SLACK * math.sqrt(count)
    while True:
        indexed_df, row_count = add_row_index(
            df.where(F.col("_draw") * size < expected_count), ["_draw", key], name
        )
        if row_count >= count or expected_count >= size:
            return indexed_df.where(col(name) < count).drop("_draw")
        expected_count *= 2


def sample_by_fractions(
    rows: DataFrame,
    key: str,
    label: str,
    fractions: Mapping[object, float],
    seed: str = "fractions",
) -> DataFrame:
    """Sample rows with the per-class probabilities in ``fractions``. Unlisted classes are dropped."""
    return rows.where(random_fraction(seed, key) < lookup(label, fractions))


def undersample(
    rows: DataFrame, key: str, label: str, seed: str = "undersample"
) -> DataFrame:
    """Add a ``kept`` flag marking a random sample of each class, equal in size to the minority class."""
    minority_count = (
        rows.groupBy(col(label)).count().agg(F.min("count")).first()[0] or 0
    )
    bucketed_df = assign_stratified_buckets(
        rows, key, [label], lambda size: [F.lit(minority_count)], seed, "kept"
    )
    return bucketed_df.withColumn("kept", F.col("kept") == 0)


def with_balanced_weights(
    rows: DataFrame, label: str, counted: Column, name: str = "class_weight"
) -> DataFrame:
    """Add class weights that give every class the same total weight over the rows where ``counted`` is true."""
    class_counts = materialize_with_size(
        rows.groupBy(col(label)).agg(F.count_if(counted).alias("_rows"))
    )
    counts_with_mean = with_group_aggregates(
        class_counts, [], {"_even_share": F.avg("_rows")}
    )
    weights = counts_with_mean.select(
        col(label), ratio("_even_share", "_rows").alias(name)
    )
    return join_groups(rows, class_counts.standing_for(weights), [label])
