"""Confidence intervals, hypothesis tests and distribution fitting for exam results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import complete_rows, alias_columns
from tablewright.functions.distributions import (
    normal_cdf,
    normal_pdf,
    normal_sf,
    t_pdf,
    uniform_cdf,
    uniform_quantile,
    z_critical,
)
from tablewright.functions.numbers import positive_or_null, ratio
from tablewright.operators import quantiles
from tablewright.operators.charts import grid_point
from tablewright.operators.estimation import t_intervals, z_interval
from tablewright.operators.grouping import union_labelled
from tablewright.operators.normality import normality_summary
from tablewright.operators.quantiles import Distribution
from tablewright.operators.scaling import with_z_scores
from tablewright.operators.significance import (
    critical_z,
    proportion_test,
    zero_small_p_value,
    variance_test,
    z_test,
)
from tablewright.sources.outputs import JobOutput
from tablewright.sources.tables import read_table

TABLE = "exam_scores"
CENTRE = "centre_id"

# The examiners' hypothesised mean and the alternative hypothesis per subject, then the known standard deviation.
HYPOTHESES = {
    "computer_science": (85.0, "greater"),
    "chemistry": (85.0, "greater"),
    "mathematics": (82.0, "less"),
    "physics": (82.0, "less"),
}
KNOWN_SD = 10.0
PASS_MARK = 70
HYPOTHESISED_PASS_RATE = 0.9
DENSITY_POINTS = 100
# Half-width of the density curve around a mean, in standard errors.
CURVE_HALF_WIDTH = 4.0


def exam_score_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval and a z-test for each subject's mean, using the known standard deviation.

    Returns one row per subject. Each test uses the one-sided alternative in ``HYPOTHESES``; null scores are excluded.
    """
    scores = read_table(spark, data_dir, TABLE)
    n = F.col("n")
    tests = {
        subject: z_test(scores, subject, null_mean, KNOWN_SD, alternative).withColumn(
            "critical_z", F.when(n > 0, critical_z(alternative))
        )
        for subject, (null_mean, alternative) in HYPOTHESES.items()
    }
    results = union_labelled(tests, "subject").withColumnsRenamed(
        {"estimate": "mean", "statistic": "z"}
    )
    interval = alias_columns(z_interval(F.col("mean"), n, KNOWN_SD))
    return results.select(
        "subject", "n", "mean", *interval, "z", "critical_z", "p_value", "reject"
    )


def strongest_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert subject scores to z-scores and find the subject with each student's highest z-score.

    Returns one row per student. A missed exam has a null z-score and is never selected.
    """
    scores = with_z_scores(read_table(spark, data_dir, TABLE), list(HYPOTHESES))
    z_scores = {subject: F.col(f"{subject}_z") for subject in HYPOTHESES}
    max_z = F.greatest(*z_scores.values())
    strongest = F.coalesce(
        *[F.when(z == max_z, subject) for subject, z in z_scores.items()]
    )
    return scores.select("student_id", *z_scores.values(), strongest.alias("strongest"))


def t_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Student's t and normal density curves showing the uncertainty in each centre's mean entrance score.

    Returns one row per centre and grid point. The smaller a centre's sample, the more the two curves differ.
    """
    intervals = t_intervals(
        read_table(spark, data_dir, TABLE), "entrance_score", [CENTRE]
    ).where("std_error > 0")
    points = intervals.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(DENSITY_POINTS - 1)))
    )
    t = grid_point(
        F.col("point"),
        DENSITY_POINTS,
        F.lit(-CURVE_HALF_WIDTH),
        F.lit(CURVE_HALF_WIDTH),
    )
    dof = F.col("n") - 1
    curve_columns = {
        "dof": dof,
        "t": t,
        "score": F.col("mean") + t * F.col("std_error"),
        "t_density": t_pdf(t, dof),
        "normal_density": normal_pdf(t),
    }
    return points.select(CENTRE, "point", *alias_columns(curve_columns))


def one_proportion_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each centre's mathematics pass rate is below 90%, using a one-proportion z-test.

    Returns one row per centre. The variance is estimated from the sample proportion, so the test is undefined
    when the pass rate is 0% or 100%.
    """
    scores = complete_rows(read_table(spark, data_dir, TABLE), ["mathematics"])
    tests = proportion_test(
        scores,
        F.col("mathematics") >= PASS_MARK,
        HYPOTHESISED_PASS_RATE,
        "less",
        by=[CENTRE],
    )
    return tests.drop("dof").withColumnsRenamed(
        {"successes": "passed", "estimate": "share", "statistic": "z"}
    )


def variance_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the standard deviation of each centre's physics scores exceeds ``KNOWN_SD``.

    Returns one row per centre. The one-sided chi-square test requires at least two scores.
    """
    scores = complete_rows(read_table(spark, data_dir, TABLE), ["physics"])
    tests = variance_test(scores, "physics", KNOWN_SD, "greater", by=[CENTRE])
    return tests.drop("dof").withColumnRenamed("estimate", "sample_variance")


def normality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each score column for normality with the Jarque-Bera test and the Kolmogorov-Smirnov (KS) distance.

    Returns one row per column. On large samples the test rejects even tiny deviations, so use the KS distance
    from the fitted normal as the effect size.
    """
    columns = [*HYPOTHESES, "entrance_score", "project_hours"]
    summary = normality_summary(
        Distribution.of_columns(read_table(spark, data_dir, TABLE), columns)
    )
    moments = ["skewness", "excess_kurtosis", "statistic as jarque_bera"]
    return summary.selectExpr(
        "column_name", "n", *moments, "p_value", "reject", "ks_distance"
    )


def normal_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a normal distribution to each centre's entrance scores and compare the fitted and observed tails.

    Returns one row per centre; the fitted values are null if its scores are constant. Writes ``fits`` and the
    density curves as ``densities``.
    """
    scores = complete_rows(read_table(spark, data_dir, TABLE), ["entrance_score"])
    value = F.col("value")
    mean = F.col("mean")
    sd = positive_or_null("sd")

    def standardise(score: Column | float) -> Column:
        return (score - mean) / sd

    observed = {
        "share_below_800": quantiles.share(value < 800),
        "share_above_1300": quantiles.share(value > 1300),
        "observed_q90": quantiles.quantile(0.9),
    }
    fitted = {
        "p_below_800": zero_small_p_value(normal_cdf(standardise(800))),
        "p_above_1300": zero_small_p_value(normal_sf(standardise(1300))),
        "fitted_q90": mean + z_critical(0.9) * sd,
        "fitted_q95": mean + z_critical(0.95) * sd,
        "top_z": standardise(F.col("high")),
    }
    centre_stats = Distribution.of(scores, "entrance_score", [CENTRE]).summarise(
        n=quantiles.count(),
        mean=quantiles.mean(),
        sd=quantiles.std(),
        low=F.min(value),
        high=F.max(value),
        **observed,
    )
    with JobOutput(spark, "normal_fit", out_dir) as out:
        fits = out.store("fits", centre_stats.withColumns(fitted))
        points = fits.where("sd > 0").withColumn(
            "point", F.explode(F.sequence(F.lit(0), F.lit(DENSITY_POINTS - 1)))
        )
        x = grid_point(F.col("point"), DENSITY_POINTS, F.col("low"), F.col("high"))
        curve_columns = {"x": x, "density": normal_pdf(standardise(x)) / sd}
        out.report(
            "densities", points.select(CENTRE, "point", *alias_columns(curve_columns))
        )
    return fits.select(CENTRE, "n", "mean", "sd", *fitted, *observed)


def uniform_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a uniform distribution to each centre's project hours and compare it with the observed proportions.

    Returns one row per centre. The bounds are the centre's minimum and maximum; probabilities are null if they are equal.
    """
    hours = F.col("project_hours")
    low = F.col("low")
    high = F.col("high")
    summary_aggs = {"n": F.count("*"), "low": F.min(hours), "high": F.max(hours)}
    observed = {
        "share_at_most_3": F.avg((hours <= 3).cast("int")),
        "share_above_2": F.avg((hours > 2).cast("int")),
    }
    fitted = {
        "density": ratio(F.lit(1), high - low),
        "p_at_most_3": uniform_cdf(3, low, high),
        "p_above_2": 1 - uniform_cdf(2, low, high),
        "fitted_median": uniform_quantile(0.5, low, high),
    }
    by_centre = (
        read_table(spark, data_dir, TABLE).where(hours.isNotNull()).groupBy(CENTRE)
    )
    return by_centre.agg(*alias_columns(summary_aggs | observed)).select(
        CENTRE, *summary_aggs, *alias_columns(fitted), *observed
    )
