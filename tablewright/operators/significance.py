"""Hypothesis tests over a whole table or per group.

Each test is one aggregation followed by arithmetic on the result. It returns one row per group with ``n`` (the
usable row count), ``estimate``, ``statistic``, ``dof``, ``p_value`` and ``reject``. If a test is undefined due to
too few rows, too few levels or zero variance, the group is still returned, with nulls in the last four columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, col, cols, alias_columns
from tablewright.functions.distributions import (
    chi2_cdf,
    chi2_sf,
    f_sf,
    normal_cdf,
    normal_sf,
    t_sf,
    z_critical,
)
from tablewright.functions.numbers import positive_or_null, ratio, total, variance
from tablewright.operators.joins import join_groups, with_group_aggregates
from tablewright.operators.quantiles import Distribution, quantile
from tablewright.runtime import materialize_with_size

Alternative = Literal["two-sided", "greater", "less"]

ALPHA = 0.05
# Smaller p-values are reported as 0 because distributional assumptions are unreliable that far into the tail.
MIN_P_VALUE = 1e-12


def zero_small_p_value(p_value: Column) -> Column:
    """Replace p-values below ``MIN_P_VALUE`` with 0."""
    return F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def with_decision(
    results: DataFrame, p_value: Column, alpha: float = ALPHA
) -> DataFrame:
    """Add ``p_value`` and ``reject``. Reapply to a test result to use a different significance level."""
    decision_cols = {
        "p_value": zero_small_p_value(F.col("p_value")),
        "reject": F.col("p_value") < alpha,
    }
    return results.withColumn("p_value", p_value).withColumns(decision_cols)


def _tail_probability(lower: Column, upper: Column, alternative: Alternative) -> Column:
    tails = {"less": lower, "greater": upper, "two-sided": 2 * F.least(lower, upper)}
    if alternative not in tails:
        raise ValueError(
            f"alternative must be one of {', '.join(tails)}, not {alternative!r}"
        )
    return tails[alternative]


def _summarise(rows: DataFrame, by: Sequence[str], **aggregates: Column) -> DataFrame:
    return rows.groupBy(cols(by)).agg(*alias_columns(aggregates))


class Test(NamedTuple):
    """A hypothesis test split into aggregation and evaluation, so several tests can share one aggregation.

    ``conclude`` computes the result from a DataFrame of per-group ``aggregates``, which may have extra columns.
    """

    aggregates: dict[str, Column]
    conclude: Callable[[DataFrame], DataFrame]

    def run(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Aggregate ``rows`` and evaluate this test on its own."""
        return self.conclude(_summarise(rows, by, **self.aggregates))


def _with_statistic(
    summary: DataFrame, statistic: Column, dof: Column | None
) -> DataFrame:
    defined_dof = F.when(F.col("statistic").isNotNull(), dof).cast("double")
    return summary.withColumn("statistic", statistic).withColumn("dof", defined_dof)


def _z_result(
    summary: DataFrame, statistic: Column, alternative: Alternative
) -> DataFrame:
    z = F.col("statistic")
    p_value = _tail_probability(normal_cdf(z), normal_sf(z), alternative)
    return with_decision(_with_statistic(summary, statistic, None), p_value)


def _t_result(
    summary: DataFrame, statistic: Column, dof: Column, alternative: Alternative
) -> DataFrame:
    t = F.col("statistic")
    p_value = _tail_probability(
        t_sf(-t, F.col("dof")), t_sf(t, F.col("dof")), alternative
    )
    return with_decision(_with_statistic(summary, statistic, dof), p_value)


def critical_z(alternative: Alternative, alpha: float = ALPHA) -> float:
    """Return the critical value of a z-test, or the upper critical value if the test is two-sided."""
    return z_critical(
        {"less": alpha, "greater": 1 - alpha, "two-sided": 1 - alpha / 2}[alternative]
    )


def z_test(
    rows: DataFrame,
    value: ColumnOrName,
    hypothesized_mean: float,
    sigma: float,
    alternative: Alternative = "two-sided",
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a one-sample z-test of the mean with known population standard deviation ``sigma``."""
    summary = _summarise(rows, by, n=F.count(col(value)), estimate=F.avg(col(value)))
    return _z_result(
        summary,
        (F.col("estimate") - hypothesized_mean) * F.sqrt("n") / sigma,
        alternative,
    )


def t_test(
    rows: DataFrame,
    value: ColumnOrName,
    hypothesized_mean: float,
    alternative: Alternative = "two-sided",
    by: Sequence[str] = (),
    smallest_sd: float = 0.0,
) -> DataFrame:
    """Run Student's one-sample t-test. A standard deviation below ``smallest_sd`` is treated as zero."""
    sd = F.sqrt(variance(value))
    summary = _summarise(
        rows, by, n=F.count(col(value)), estimate=F.avg(col(value)), sd=sd
    )
    valid_sd = F.when(F.col("sd") >= smallest_sd, F.col("sd"))
    statistic = ratio((F.col("estimate") - hypothesized_mean) * F.sqrt("n"), valid_sd)
    return _t_result(summary, statistic, F.col("n") - 1, alternative)


def paired_t_test(
    rows: DataFrame,
    after: str,
    before: str,
    alternative: Alternative = "two-sided",
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a paired t-test of the mean of ``after - before`` against zero.

    A small tolerance prevents floating-point error in otherwise equal differences from being treated as variance.
    """
    return t_test(
        rows,
        col(after).cast("double") - col(before),
        0.0,
        alternative,
        by,
        smallest_sd=1e-9,
    )


def build_welch_test(
    value: ColumnOrName,
    in_a: Column,
    in_b: Column,
    alternative: Alternative = "two-sided",
) -> Test:
    """Build the aggregation and evaluation steps of :func:`welch_t_test`."""

    def aggregate_sample(in_sample: Column) -> Column:
        values = F.when(in_sample, col(value))
        squared_se = ratio(variance(values), F.count(values))
        return F.struct(
            F.count(values).alias("n"),
            F.avg(values).alias("mean"),
            squared_se.alias("error"),
        )

    def evaluate(sample_stats: DataFrame) -> DataFrame:
        a, b = F.col("_a"), F.col("_b")
        summary = sample_stats.withColumns(
            {"n": a.n + b.n, "estimate": a.mean - b.mean}
        )
        squared_se = a.error + b.error
        dof = ratio(
            squared_se**2, ratio(a.error**2, a.n - 1) + ratio(b.error**2, b.n - 1)
        )
        return _t_result(
            summary, ratio("estimate", F.sqrt(squared_se)), dof, alternative
        ).drop("_a", "_b")

    return Test({"_a": aggregate_sample(in_a), "_b": aggregate_sample(in_b)}, evaluate)


def welch_t_test(
    rows: DataFrame,
    value: ColumnOrName,
    in_a: Column,
    in_b: Column,
    alternative: Alternative = "two-sided",
    by: Sequence[str] = (),
) -> DataFrame:
    """Run Welch's unequal-variance t-test on the samples selected by the conditions ``in_a`` and ``in_b``."""
    return build_welch_test(value, in_a, in_b, alternative).run(rows, by)


def proportion_test(
    rows: DataFrame,
    success: Column,
    hypothesized_proportion: float,
    alternative: Alternative = "two-sided",
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a one-proportion z-test, estimating the variance from the sample proportion. Adds ``successes``."""
    summary = _summarise(rows, by, n=F.count(success), successes=F.count_if(success))
    proportion = F.col("estimate")
    statistic = ratio(
        proportion - hypothesized_proportion,
        F.sqrt(ratio(proportion * (1 - proportion), "n")),
    )
    return _z_result(
        summary.withColumn("estimate", ratio("successes", "n")), statistic, alternative
    )


def pooled_z(
    successes_a: Column, n_a: Column, successes_b: Column, n_b: Column
) -> Column:
    """Return the z-statistic for the difference of two proportions (A minus B), using pooled variance."""
    pooled = ratio(successes_a + successes_b, n_a + n_b)
    standard_error = F.sqrt(
        pooled * (1 - pooled) * (ratio(F.lit(1), n_a) + ratio(F.lit(1), n_b))
    )
    return ratio(ratio(successes_a, n_a) - ratio(successes_b, n_b), standard_error)


def build_two_proportion_test(
    success: Column, in_a: Column, in_b: Column, alternative: Alternative = "two-sided"
) -> Test:
    """Build the aggregation and evaluation steps of :func:`two_proportion_test`."""
    aggregates = {
        "yes_first": F.count_if(in_a & success),
        "n_first": F.count(F.when(in_a, success)),
        "yes_second": F.count_if(in_b & success),
        "n_second": F.count(F.when(in_b, success)),
    }

    def evaluate(counts: DataFrame) -> DataFrame:
        lift = ratio("yes_first", "n_first") - ratio("yes_second", "n_second")
        summary = counts.withColumns(
            {"n": F.col("n_first") + F.col("n_second"), "estimate": lift}
        )
        return _z_result(summary, pooled_z(*cols(aggregates)), alternative)

    return Test(aggregates, evaluate)


def two_proportion_test(
    rows: DataFrame,
    success: Column,
    in_a: Column,
    in_b: Column,
    alternative: Alternative = "two-sided",
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a two-proportion z-test on the samples selected by the conditions ``in_a`` and ``in_b``."""
    return build_two_proportion_test(success, in_a, in_b, alternative).run(rows, by)


def variance_test(
    rows: DataFrame,
    value: ColumnOrName,
    hypothesized_sd: float,
    alternative: Alternative = "two-sided",
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a one-sample chi-square test of variance. ``estimate`` is the sample variance."""
    summary = _summarise(rows, by, n=F.count(col(value)), estimate=variance(value))
    results = _with_statistic(
        summary,
        (F.col("n") - 1) * F.col("estimate") / hypothesized_sd**2,
        F.col("n") - 1,
    )
    statistic, dof = F.col("statistic"), F.col("dof")
    return with_decision(
        results,
        _tail_probability(
            chi2_cdf(statistic, dof), chi2_sf(statistic, dof), alternative
        ),
    )


def independence_test(
    rows: DataFrame,
    a: ColumnOrName,
    b: ColumnOrName,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Run Pearson's chi-square test of independence, with Yates' correction for a 2x2 contingency table.

    Adds ``min_expected``, the smallest expected count. Empty cells are never materialized; they are covered by the
    identity ``sum((O - E)^2 / E) = n * (sum(O^2 / (row * column)) - 1)``. For pre-aggregated input,
    ``weight`` names the column holding the source row count.
    """
    is_complete = col(a).isNotNull() & col(b).isNotNull()
    exprs = {
        "_a": col(a),
        "_b": col(b),
        "_rows": F.lit(1) if weight is None else col(weight),
    }
    pairs = rows.select(
        *cols(by),
        *[F.when(is_complete, expr).alias(name) for name, expr in exprs.items()],
    )
    cells = materialize_with_size(
        pairs.groupBy(*cols(by), "_a", "_b").agg(F.sum("_rows").alias("observed"))
    )
    observed = F.col("observed")
    row_total = F.col("row_total")
    column_total = F.col("column_total")
    for margin, key in (("row_total", "_a"), ("column_total", "_b")):
        cells = cells.standing_for(
            with_group_aggregates(
                cells, [*by, key], {margin: F.sum(observed.cast("double"))}
            )
        )
    n = total(observed)
    # Cell proportions sum to one within each level, so these sums count the distinct levels.
    dof = (F.round(F.sum(observed / row_total)) - 1) * (
        F.round(F.sum(observed / column_total)) - 1
    )
    summary = _summarise(
        cells.rows,
        by,
        n=n,
        estimate=F.lit(None).cast("double"),
        dof=positive_or_null(dof),
        min_expected=F.when(dof > 0, ratio(F.min(row_total) * F.min(column_total), n)),
        _pearson=F.greatest(
            n * (F.sum(observed / row_total * observed / column_total) - 1), F.lit(0.0)
        ),
        _cell=F.max(F.struct(observed, row_total, column_total)),
    )
    # |O - E| is the same for all four cells of a 2x2 table, so one cell is enough for Yates' correction.
    n, cell = F.col("n"), F.col("_cell")
    diff = F.greatest(
        F.abs(cell.observed - ratio(cell.row_total * cell.column_total, n)) - 0.5,
        F.lit(0.0),
    )
    denominator = (
        cell.row_total
        * (n - cell.row_total)
        * cell.column_total
        * (n - cell.column_total)
    )
    statistic = F.when(F.col("dof") == 1, ratio(diff**2 * n**3, denominator)).when(
        F.col("dof") > 1, F.col("_pearson")
    )
    results = _with_statistic(summary, statistic, F.col("dof")).drop(
        "_pearson", "_cell"
    )
    return with_decision(results, chi2_sf(F.col("statistic"), F.col("dof")))


def anova(
    rows: DataFrame, value: ColumnOrName, factor: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Run a one-way ANOVA F-test of equal means across the levels of ``factor``. Adds ``dof_within``."""
    values = F.when(col(factor).isNotNull(), col(value)).alias("_value")
    samples = rows.select(*cols(by), col(factor).alias("_level"), values)
    keys = [*cols(by), F.col("_level")]
    stats = samples.groupingSets([keys, keys[:-1]], *keys).agg(
        *alias_columns(anova_aggregates("_value", "_level"))
    )
    return anova_from_aggregates(stats, by)


def anova_aggregates(value: str, factor: str) -> dict[str, Column]:
    """Return the :func:`anova` aggregates for grouping sets with and without ``factor``.

    ``value`` must be null wherever ``factor`` is null.
    """
    sum_of_squares = F.coalesce(variance(value) * (F.count(col(value)) - 1), F.lit(0.0))
    return {
        "overall": F.grouping(col(factor)) == 1,
        "size": F.count(col(value)),
        "squares": sum_of_squares,
    }


def anova_from_aggregates(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run :func:`anova` on a DataFrame of precomputed :func:`anova_aggregates`."""
    is_total = F.col("overall")
    n = total(F.when(is_total, F.col("size")))
    n_levels = F.count_if(~is_total & (F.col("size") > 0))
    ss_within = F.sum(F.when(~is_total, F.col("squares")))
    ss_between = F.greatest(
        F.sum(F.when(is_total, F.col("squares"))) - ss_within, F.lit(0.0)
    )
    f_stat = ratio(
        ratio(ss_between, positive_or_null(n_levels - 1)),
        ratio(ss_within, positive_or_null(n - n_levels)),
    )
    results = _summarise(
        stats,
        by,
        n=n,
        estimate=F.lit(None).cast("double"),
        statistic=f_stat,
        dof=F.when(f_stat.isNotNull(), n_levels - 1.0),
        dof_within=F.when(f_stat.isNotNull(), n - n_levels).cast("double"),
    )
    return with_decision(
        results, f_sf(F.col("statistic"), F.col("dof"), F.col("dof_within"))
    )


def levene_test(
    rows: DataFrame, value: ColumnOrName, factor: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Levene's test of equal variances across the levels of ``factor``, centred on each level's exact median."""
    group_keys = [*by, factor]
    medians = Distribution.of(rows, value, group_keys).summarise(
        _median=quantile(0.5), _size=total("rows")
    )
    joined_df = join_groups(rows, medians, group_keys, size="_size")
    return anova(joined_df, F.abs(col(value) - F.col("_median")), factor, by)
