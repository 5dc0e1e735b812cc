"""Normality tests and diagnostics, computed over all values without sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, col, cols
from tablewright.functions.distributions import (
    normal_sf,
    rational_normal_cdf,
    rational_normal_quantile,
    z_critical,
)
from tablewright.functions.numbers import clip, polynomial, ratio, has_variance
from tablewright.operators import quantiles
from tablewright.operators.joins import join_groups
from tablewright.operators.order_statistics import column_statistics
from tablewright.operators.ordering import explode_range
from tablewright.operators.quantiles import Distribution
from tablewright.operators.significance import with_decision
from tablewright.sources.tables import literal_table

# Polynomial coefficients of Royston's algorithm AS R94 (Applied Statistics 44, 1995), lowest power first.
_LAST_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_LAST_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_SAMPLE_LIMIT_COEFFS = (-2.273, 0.459)
_SMALL_SAMPLE_MEAN_COEFFS = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_SAMPLE_LOG_SD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_SAMPLE_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_SAMPLE_LOG_SD_COEFFS = (-0.4803, -0.082676, 0.0030302)

SHAPIRO_MAX_SAMPLE_SIZE = 5000
SHAPIRO_MIN_RANGE = 1e-9


def _with_jarque_bera(moments_df: DataFrame) -> DataFrame:
    statistic = (
        F.col("n") / 6 * (F.col("skewness") ** 2 + F.col("excess_kurtosis") ** 2 / 4)
    )
    # With two degrees of freedom, the chi-square survival function reduces to exp(-x / 2).
    return with_decision(
        moments_df.withColumn("statistic", statistic), F.exp(-F.col("statistic") / 2)
    )


def jarque_bera(
    df: DataFrame, value_col: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Run the Jarque-Bera test using population skewness and kurtosis, in one aggregation with no sort."""
    moments_df = df.groupBy(cols(by)).agg(
        F.count(col(value_col)).alias("n"),
        F.when(has_variance(value_col), F.skewness(col(value_col))).alias("skewness"),
        F.when(has_variance(value_col), F.kurtosis(col(value_col))).alias(
            "excess_kurtosis"
        ),
    )
    return _with_jarque_bera(moments_df)


def normality_summary(distribution: Distribution) -> DataFrame:
    """Return the :func:`jarque_bera` results and the exact Kolmogorov-Smirnov distance to the fitted normal."""
    with_std_df = join_groups(
        distribution.table, distribution.summarise(sd=quantiles.std()), distribution.by
    )
    z_scores_df = with_std_df.withColumn(
        "z", ratio(F.col("value") - F.col("centre"), "sd")
    )
    fitted_df = z_scores_df.withColumn("fitted", rational_normal_cdf(F.col("z")))
    d_plus = ratio("n_running", "n_total") - F.col("fitted")
    d_minus = F.col("fitted") - ratio(F.col("n_running") - F.col("n"), "n_total")
    m2, m3, m4 = map(quantiles.central_moment, (2, 3, 4))
    moments_df = Distribution(fitted_df, distribution.by).summarise(
        n=quantiles.count(),
        skewness=ratio(m3, m2**1.5),
        excess_kurtosis=ratio(m4, m2**2) - 3,
        ks_distance=F.max(F.greatest(d_plus, d_minus)),
    )
    return _with_jarque_bera(moments_df)


def probability_plot(df: DataFrame, column: str, num_points: int = 200) -> DataFrame:
    """Pair exact order statistics at evenly spaced ranks with normal quantiles at Filliben's plotting positions."""
    probabilities = [Fraction(point, num_points - 1) for point in range(num_points)]
    n, _, _, value_by_rank = column_statistics(df, [column], probabilities)[column]

    def plotting_position(rank: int) -> float:
        max_position = 0.5 ** (1 / n)
        return {1: 1 - max_position, n: max_position}.get(
            rank, (rank - 0.3175) / (n + 0.365)
        )

    ranks = [
        1 + math.floor(probability * (n - 1)) for probability in probabilities if n
    ]
    rows = [
        (point, rank, value_by_rank[rank - 1], z_critical(plotting_position(rank)))
        for point, rank in enumerate(ranks)
    ]
    schema = "point int, value_rank bigint, sample_value double, theoretical double"
    return literal_table(df.sparkSession, rows, schema)


def shapiro_wilk(distribution: Distribution) -> DataFrame:
    """Compute each group's Shapiro-Wilk ``w`` using Royston's weights, with a p-value for up to 5,000 values.

    All weights except the two outermost pairs are proportional to the normal scores of the ranks, so ``w``
    can be computed from a few sums over the ranked values, for groups of any size.
    """
    n, rank = F.col("n_total"), F.col("rank")
    ranked_df = explode_range(
        distribution.table,
        F.col("n_running") - F.col("n") + 1,
        F.col("n_running"),
        "rank",
    )
    positions_df = ranked_df.withColumn("share", (rank - 0.375) / (n + 0.25))
    scores_df = positions_df.withColumn(
        "score", rational_normal_quantile(F.col("share"))
    )
    score = F.col("score")
    deviation = F.col("value") - F.col("centre")
    rank_from_end = F.least(rank, n + 1 - rank)
    is_outer_pair = rank_from_end == 1
    is_second_pair = (rank_from_end == 2) & (n > 5)

    def sum_where(condition: Column, term: Column) -> Column:
        return F.sum(F.when(condition, term).otherwise(0.0))

    sums_df = Distribution(scores_df, distribution.by).summarise(
        n=F.count("*"),
        span=F.max("value") - F.min("value"),
        squares=F.sum(deviation**2),
        score_length=F.sqrt(F.sum(score**2)),
        last_score=sum_where(is_outer_pair, F.abs(score) / 2),
        last_gap=sum_where(is_outer_pair, F.signum(score) * deviation),
        second_score=sum_where(is_second_pair, F.abs(score) / 2),
        second_gap=sum_where(is_second_pair, F.signum(score) * deviation),
        inner_squares=sum_where(~is_outer_pair & ~is_second_pair, score**2),
        inner_products=sum_where(~is_outer_pair & ~is_second_pair, score * deviation),
    )
    stats_df = sums_df.select(
        *cols(distribution.by), "n", _shapiro_statistic().alias("w")
    )
    return with_decision(stats_df, _shapiro_p_value(F.col("w"), F.col("n")))


def _shapiro_statistic() -> Column:
    n = F.col("n")
    inv_sqrt_n = F.pow(n, -0.5)
    last_weight = ratio("last_score", "score_length") + polynomial(
        _LAST_WEIGHT_COEFFS, inv_sqrt_n
    )
    second_weight = ratio("second_score", "score_length") + polynomial(
        _SECOND_LAST_WEIGHT_COEFFS, inv_sqrt_n
    )
    second_weight = F.when(n > 5, second_weight).otherwise(0.0)
    inner_scale = F.sqrt(
        ratio(1 - 2 * last_weight**2 - 2 * second_weight**2, "inner_squares")
    )
    weighted_sum = (
        last_weight * F.col("last_gap")
        + second_weight * F.col("second_gap")
        + inner_scale * F.col("inner_products")
    )
    weighted_sum = F.when(n == 3, math.sqrt(0.5) * F.col("last_gap")).otherwise(
        weighted_sum
    )
    is_testable = (n >= 3) & (F.col("span") >= SHAPIRO_MIN_RANGE)
    return F.when(is_testable, F.least(ratio(weighted_sum**2, "squares"), F.lit(1.0)))


def _shapiro_p_value(w: Column, n: Column) -> Column:
    log1m_w = F.log(1 - w)
    small_z = (
        -F.log(polynomial(_SMALL_SAMPLE_LIMIT_COEFFS, n) - log1m_w)
        - polynomial(_SMALL_SAMPLE_MEAN_COEFFS, n)
    ) / F.exp(polynomial(_SMALL_SAMPLE_LOG_SD_COEFFS, n))
    log_n = F.log(n)
    large_z = (log1m_w - polynomial(_LARGE_SAMPLE_MEAN_COEFFS, log_n)) / F.exp(
        polynomial(_LARGE_SAMPLE_LOG_SD_COEFFS, log_n)
    )
    return (
        F.when(w.isNull() | (n > SHAPIRO_MAX_SAMPLE_SIZE), None)
        .when(w == 1, 1.0)
        .when(n == 3, clip(6 / math.pi * (F.asin(F.sqrt(w)) - math.pi / 3), 0.0, 1.0))
        .when(n <= 11, F.coalesce(normal_sf(small_z), F.lit(0.0)))
        .otherwise(normal_sf(large_z))
    )
