"""Analytic and bootstrap confidence intervals for means, and simulated sampling distributions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tablewright.functions.columns import ColumnOrName, col, cols, alias_columns
from tablewright.functions.distributions import t_quantile, z_critical
from tablewright.functions.draws import (
    GOLDEN_GAMMA,
    mix64,
    poisson_counts,
    random_bits,
    random_index,
)
from tablewright.functions.numbers import clip, ratio, variance
from tablewright.operators.blocks import matrix_to_arrow
from tablewright.operators.joins import null_safe_join
from tablewright.operators.ordering import add_row_index
from tablewright.operators.quantiles import value_frequencies
from tablewright.operators.sampling import take_random_rows
from tablewright.runtime import materialize

# Maximum number of elements in the (values x resamples) matrix of draws for one bootstrap batch.
MAX_DRAWS_PER_BATCH = 2**20


def z_interval(
    mean: Column, n: Column, sigma: float, confidence: float = 0.95
) -> dict[str, Column]:
    """Return ``ci_low`` and ``ci_high`` for a mean with known population standard deviation ``sigma``."""
    margin_of_error = ratio(F.lit(z_critical((1 + confidence) / 2) * sigma), F.sqrt(n))
    return {"ci_low": mean - margin_of_error, "ci_high": mean + margin_of_error}


def t_intervals(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = (), confidence: float = 0.95
) -> DataFrame:
    """Compute each group's mean, standard error and Student's t interval. The last two are null for a single value."""
    n = F.count(col(value))
    agg_exprs = {
        "n": n,
        "mean": F.avg(col(value)),
        "std_error": F.sqrt(ratio(variance(value), n)),
    }
    margin_of_error = F.col("t_critical") * F.col("std_error")
    return (
        df.groupBy(cols(by))
        .agg(*alias_columns(agg_exprs))
        .withColumn("t_critical", t_quantile((1 + confidence) / 2, F.col("n") - 1))
        .withColumns(
            {
                "ci_low": F.col("mean") - margin_of_error,
                "ci_high": F.col("mean") + margin_of_error,
            }
        )
    )


def bootstrap_intervals(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    num_resamples: int = 1000,
    confidence: float = 0.95,
    seed: str = "bootstrap",
) -> DataFrame:
    """Compute each group's mean and percentile confidence interval using a Poisson bootstrap.

    Each resample gives every row a Poisson(1) weight, which needs no coordination between tasks. Equal values
    are pre-aggregated and weighted by Poisson(count), so the cost scales with the number of distinct values.
    """
    values_df = df.select(*cols(by), col(value).cast("double").alias("value")).where(
        "value is not null"
    )
    group_keys = [*by, "_group"]
    # Hashing skips nulls, so include null flags to distinguish keys with nulls in different positions.
    group_hash = random_bits(seed, *by, *[key.isNull() for key in cols(by)])
    frequencies_df = materialize(
        value_frequencies(values_df, by).withColumn("_group", group_hash)
    )
    stats_df = frequencies_df.groupBy(cols(group_keys)).agg(
        F.sum("rows").alias("n"),
        ratio(F.sum(F.col("value") * F.col("rows")), F.sum("rows")).alias("mean"),
        F.min("value").alias("_low"),
        F.max("value").alias("_high"),
    )

    partial_sums_df = _partial_resample_sums(
        frequencies_df.withColumn("_seed", F.xxhash64("_group", "value")),
        group_keys,
        num_resamples,
    )
    resamples_df = partial_sums_df.select(
        *cols(group_keys),
        F.posexplode(F.arrays_zip("sums", "sizes")).alias("resample", "part"),
    )
    mean = ratio(F.sum("part.sums"), F.sum("part.sizes")).alias("mean")
    # Each group has only ``num_resamples`` means, so Spark's exact percentile is safe here.
    ci_bounds = F.percentile(
        "mean", [(1 - confidence) / 2, (1 + confidence) / 2]
    ).alias("_ends")
    intervals_df = (
        resamples_df.groupBy(*cols(group_keys), "resample")
        .agg(mean)
        .groupBy(cols(group_keys))
        .agg(ci_bounds)
    )
    low, high = (clip(F.col("_ends")[i], F.col("_low"), F.col("_high")) for i in (0, 1))
    joined_df = null_safe_join(stats_df, intervals_df, group_keys, "left")
    return joined_df.select(
        *cols(by), "n", "mean", low.alias("ci_low"), high.alias("ci_high")
    )


def _partial_resample_sums(
    frequencies_df: DataFrame, group_keys: Sequence[str], num_resamples: int
) -> DataFrame:
    """Compute per-resample partial sums and sizes for each contiguous run of a group's values within a batch."""

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_offsets = np.arange(num_resamples, dtype=np.uint64) * GOLDEN_GAMMA
        chunk_size = max(MAX_DRAWS_PER_BATCH // num_resamples, 1)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            values, counts, seeds, group_hashes = (
                chunk[name].to_numpy() for name in ("value", "rows", "_seed", "_group")
            )
            bits = mix64(seeds.view(np.uint64)[:, None] + seed_offsets)
            weights = np.empty(bits.shape)
            for count in np.unique(counts):
                weights[counts == count] = poisson_counts(count, bits[counts == count])
            group_starts = np.flatnonzero(
                np.r_[True, group_hashes[1:] != group_hashes[:-1]]
            )
            sums, sizes = (
                matrix_to_arrow(np.add.reduceat(matrix, group_starts))
                for matrix in (weights * values[:, None], weights)
            )
            yield chunk.select(list(group_keys)).take(group_starts).append_column(
                "sums", sums
            ).append_column("sizes", sizes)

    array_fields = [
        StructField(name, ArrayType(DoubleType())) for name in ("sums", "sizes")
    ]
    schema = StructType(
        [*frequencies_df.select(cols(group_keys)).schema.fields, *array_fields]
    )
    # Each row needs one draw per resample, so use more partitions than the data size alone would suggest.
    num_partitions = max(
        frequencies_df.rdd.getNumPartitions(),
        frequencies_df.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned_df = frequencies_df.repartitionByRange(
        num_partitions, "_group", "value"
    ).sortWithinPartitions("_group", "value")
    return repartitioned_df.mapInArrow(resample_batches, schema)


def sample_means(
    df: DataFrame,
    key: str,
    value_col: str,
    sizes: Sequence[int],
    replicates: int,
    seed: str = "sample means",
) -> DataFrame:
    """Draw ``replicates`` samples of each size with replacement, returning their ``keys`` and ``sample_mean``.

    The full table is never sorted. Each draw picks a position in a virtual permutation of the rows, which
    determines which draws share a row. Each distinct position is then assigned a distinct random row.
    """
    population_df = df.where(col(value_col).isNotNull()).select(
        col(key).alias("_id"), col(value_col).alias("_value")
    )
    population_size = population_df.count()
    draws_df = (
        df.sparkSession.range(1, replicates + 1)
        .select(
            F.explode(F.lit(list(sizes))).alias("sample_size"),
            F.col("id").cast("int").alias("replicate"),
        )
        .withColumn("draw", F.explode(F.sequence(F.lit(1), "sample_size")))
    )
    position = random_index(max(population_size, 1), seed, *draws_df.columns).alias(
        "position"
    )
    positions_df = draws_df.groupBy(position).agg(
        F.collect_list(F.struct(*draws_df.columns)).alias("draws")
    )
    indexed_positions_df, num_positions = add_row_index(
        positions_df, ["position"], "slot"
    )
    sampled_rows_df = take_random_rows(
        population_df, "_id", num_positions, population_size, seed, "slot"
    )
    draw_values_df = sampled_rows_df.join(indexed_positions_df, "slot").select(
        "_id", "_value", F.inline("draws")
    )
    samples_df = draw_values_df.groupBy("sample_size", "replicate").agg(
        F.sort_array(F.collect_list(F.struct("draw", "_id", "_value"))).alias("sample")
    )
    mean = F.expr(
        "aggregate(sample._value, 0D, (so_far, value) -> so_far + value) / sample_size"
    )
    return samples_df.select(
        "sample_size",
        "replicate",
        F.col("sample._id").alias("keys"),
        mean.alias("sample_mean"),
    )
