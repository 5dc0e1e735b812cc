"""Check hypothesis tests, confidence intervals and normality tests against worked examples and textbook definitions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators import estimation, normality, significance
from tablewright.operators.quantiles import Distribution
from tablewright.sources.tables import literal_table
from tests import brute_force
from tests.support import to_indexed_pandas, to_spark


def make_samples_with_stats(spark, **group_stats: tuple[int, float, float]):
    """Build a DataFrame of ``group`` and ``x`` with exactly the given size, mean and standard deviation per group."""
    samples = []
    for group, (n, mean, sd) in group_stats.items():
        offsets = np.arange(n) - (n - 1) / 2
        samples.append(
            pd.DataFrame(
                {"group": group, "x": mean + sd * offsets / offsets.std(ddof=1)}
            )
        )
    return to_spark(spark, pd.concat(samples))


def outcome(result_df) -> tuple:
    return tuple(result_df.select("statistic", "dof", "p_value").first())


def test_welch_t_test(spark):
    df = make_samples_with_stats(
        spark, new=(50, 6.2232, 1.8170310), old=(50, 4.5324, 2.5819749)
    )
    result_df = significance.welch_t_test(
        df, "x", F.col("group") == "new", F.col("group") == "old", "greater"
    )
    assert outcome(result_df) == pytest.approx(
        (3.786770269, 87.97447943, 0.000139238), rel=1e-5
    )


def test_anova(spark):
    df = make_samples_with_stats(
        spark,
        a=(24, -3.3, math.sqrt(5.018260870)),
        b=(27, -3.025925926, math.sqrt(6.367378917)),
        c=(27, -5.148148148, math.sqrt(5.738746439)),
    )
    assert outcome(significance.anova(df, "x", "group")) == pytest.approx(
        (6.197447453, 2, 0.003229014)
    )


def test_one_sample_variance_test(spark):
    result_df = significance.variance_test(
        make_samples_with_stats(spark, a=(32, 0, 26.4)), "x", 22.4, "greater"
    )
    assert outcome(result_df) == pytest.approx((43.05994898, 31, 0.073392363))


def test_proportion_z_tests(spark):
    df = spark.range(100).selectExpr("id < 50 as treated", "id < 33 or id >= 79 as yes")
    two_sample_df = significance.two_proportion_test(
        df, F.col("yes"), F.col("treated"), ~F.col("treated"), "greater"
    )
    assert outcome(two_sample_df) == pytest.approx((2.407717062, None, 0.008026308))
    one_sample = significance.proportion_test(df, F.col("yes"), 0.5).first()
    assert one_sample.statistic == pytest.approx(0.04 / math.sqrt(0.54 * 0.46 / 100))


@pytest.mark.parametrize(
    ("alternative", "p_value"),
    [("greater", 0.025), ("less", 0.975), ("two-sided", 0.05)],
)
def test_p_value_for_each_alternative_hypothesis(spark, alternative, p_value):
    df = make_samples_with_stats(spark, a=(25, 10.0, 5.0))
    assert significance.t_test(
        df, "x", 10 - 2.0638986, alternative
    ).first().p_value == pytest.approx(p_value)
    assert significance.z_test(
        df, "x", 10 - 1.959964, 5.0, alternative
    ).first().p_value == pytest.approx(p_value)


def test_unknown_alternative_raises(rows):
    with pytest.raises(ValueError, match="alternative"):
        significance.t_test(rows, "x", 0.0, "larger")


def test_independence_test_applies_continuity_correction_to_2x2_tables(spark):
    df = spark.range(100).selectExpr("id < 50 as treated", "id < 33 or id >= 79 as yes")
    result = significance.independence_test(df, "treated", "yes").first()
    assert result.statistic == pytest.approx(2 * 5.5**2 * (1 / 27 + 1 / 23))


def test_levene_uses_deviations_from_median(rows, frame):
    deviations = [
        (x - x.median()).abs() for _, x in frame.dropna(subset="x").groupby("tied").x
    ]
    pooled = pd.concat(deviations)
    ms_between = sum(len(d) * (d.mean() - pooled.mean()) ** 2 for d in deviations) / 4
    ms_within = sum(((d - d.mean()) ** 2).sum() for d in deviations) / (len(pooled) - 5)
    assert significance.levene_test(
        rows, "x", "tied"
    ).first().statistic == pytest.approx(ms_between / ms_within)


def test_degenerate_inputs_return_null_results(rows):
    shifted_df = rows.withColumn("after", F.col("x") + 0.1)
    for result_df in (
        significance.t_test(rows, "constant", 0.0),
        significance.t_test(rows.limit(0), "x", 0.0),
        significance.paired_t_test(shifted_df, "after", "x"),
        significance.anova(rows, "x", "constant"),
        significance.anova(rows, "constant", "group"),
        significance.independence_test(rows, "group", "constant"),
        significance.proportion_test(rows, F.col("tied") >= 0, 0.9),
        normality.jarque_bera(rows, "constant"),
    ):
        assert result_df.select("statistic", "p_value", "reject").collect() == [
            (None, None, None)
        ]


def test_shapiro_wilk_matches_example_from_original_paper(spark):
    weights_df = literal_table(
        spark, zip([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]), "x int"
    )
    result = normality.shapiro_wilk(Distribution.of(weights_df, "x")).first()
    assert (result.w, result.p_value) == pytest.approx((0.78881, 0.006704), rel=1e-4)


def test_shapiro_wilk_across_sample_sizes(spark):
    rng = np.random.default_rng(2)
    groups = {
        n: rng.gamma(9, size=n).round(1) for n in (2, 3, 4, 5, 6, 11, 12, 300, 5001)
    }
    pdf = pd.concat(
        pd.DataFrame({"size": n, "x": values}) for n, values in groups.items()
    )
    results = to_indexed_pandas(
        normality.shapiro_wilk(Distribution.of(to_spark(spark, pdf), "x", ["size"])),
        "size",
    )
    assert list(results.w.drop(2)) == pytest.approx(
        [brute_force.shapiro_w(groups[n]) for n in groups if n > 2]
    )
    assert list(results.index[results.p_value.isna()]) == [2, 5001]


@pytest.mark.parametrize("n", [3, 8, 40])
def test_shapiro_wilk_p_values_are_uniform_for_normal_samples(spark, n):
    pdf = pd.DataFrame(
        {
            "sample": np.repeat(range(600), n),
            "x": np.random.default_rng(n).normal(size=600 * n),
        }
    )
    results = normality.shapiro_wilk(
        Distribution.of(to_spark(spark, pdf), "x", ["sample"])
    ).toPandas()
    assert np.abs(np.sort(results.p_value) - np.linspace(0, 1, 600)).max() < 0.07


def test_confidence_intervals_for_mean(spark):
    t_interval = estimation.t_intervals(
        make_samples_with_stats(spark, a=(25, 10.0, 5.0)), "x"
    ).first()
    assert (t_interval.ci_low, t_interval.ci_high) == pytest.approx(
        (10 - 2.0638986, 10 + 2.0638986)
    )
    z_interval = (
        spark.range(1)
        .select(*estimation.z_interval(F.lit(110), F.lit(50), sigma=7.0).values())
        .first()
    )
    assert tuple(z_interval) == pytest.approx((108.06, 111.94), abs=0.005)


def test_bootstrap_does_not_depend_on_partitioning(rows):
    first, second = (
        to_indexed_pandas(
            estimation.bootstrap_intervals(
                rows.repartition(n_partitions), "tied", ["group"]
            ),
            "group",
        )
        for n_partitions in (1, 5)
    )
    np.testing.assert_allclose(first, second)
    assert first.ci_low["alone"] == first["mean"]["alone"] == first.ci_high["alone"]


def test_bootstrap_distinguishes_group_keys_by_null_position(spark):
    key_exprs = ["if(id < 50, 1, null) as a", "if(id < 50, null, 1) as b"]
    intervals = estimation.bootstrap_intervals(
        spark.range(130).selectExpr("id", *key_exprs), "id", ["a", "b"]
    ).toPandas()
    np.testing.assert_allclose(
        (intervals.ci_low + intervals.ci_high) / 2, intervals["mean"], atol=1
    )


def test_empty_population_returns_no_samples(rows):
    assert (
        estimation.sample_means(
            rows.where("x is null"), "id", "x", sizes=[5], replicates=3
        ).count()
        == 0
    )
