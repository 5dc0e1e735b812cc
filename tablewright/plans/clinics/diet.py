"""Hypothesis tests for the effect of each diet on patient weight after six weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import complete_rows
from tablewright.operators.grouping import union_labelled
from tablewright.operators.normality import jarque_bera, shapiro_wilk
from tablewright.operators.quantiles import Distribution
from tablewright.operators.significance import anova, levene_test, paired_t_test
from tablewright.plans.clinics.screening import CLINIC, TABLE
from tablewright.sources.outputs import JobOutput
from tablewright.sources.tables import read_table

BEFORE, AFTER = "preweight", "weight6weeks"


def _with_weight_change(patients: DataFrame) -> DataFrame:
    return complete_rows(patients, [BEFORE, AFTER]).withColumn(
        "change", F.col(AFTER) - F.col(BEFORE)
    )


def diet_anova_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare weight change across diets with ANOVA, checking its normality and equal-variance assumptions.

    Returns one row per test: Jarque-Bera, Levene and the one-way F-test. Writes ``tests`` and
    ``change_by_diet``.
    """
    trial_df = complete_rows(
        _with_weight_change(read_table(spark, data_dir, TABLE)), ["diet"]
    )
    with JobOutput(spark, "diet_anova_study", out_dir) as out:
        out.report(
            "change_by_diet",
            lambda: Distribution.of(trial_df, "change", ["diet"])
            .describe()
            .drop("n_rows"),
        )
        chi2_dof = {
            "dof": F.when(F.col("statistic").isNotNull(), 2),
            "dof_within": F.lit(None),
        }
        tests = {
            "normality": jarque_bera(trial_df, "change").withColumns(chi2_dof),
            "levene": levene_test(trial_df, "change", "diet"),
            "anova": anova(trial_df, "change", "diet"),
        }
        columns = [
            "n",
            "statistic",
            "bigint(dof) as dof1",
            "bigint(dof_within) as dof2",
            "p_value",
            "reject",
        ]
        results = {name: df.selectExpr(*columns) for name, df in tests.items()}
        return out.store("tests", union_labelled(results, "test"))


def paired_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-sided paired t-test for weight loss in each clinic.

    Returns one row per clinic with at least one patient who has both measurements. The test result is null if
    the weight changes have zero variance.
    """
    tests = paired_t_test(
        _with_weight_change(read_table(spark, data_dir, TABLE)),
        AFTER,
        BEFORE,
        "less",
        by=[CLINIC],
    )
    return tests.selectExpr(
        CLINIC,
        "n",
        "estimate as mean_difference",
        "statistic as t",
        "p_value",
        "reject",
    )


def shapiro_wilk_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Shapiro-Wilk test on each clinic's weight changes to check the normality that small-sample tests assume.

    Returns one row per clinic. ``w`` uses all patients and requires at least three; its p-value is valid only
    for up to 5,000 patients.
    """
    return shapiro_wilk(
        Distribution.of(
            _with_weight_change(read_table(spark, data_dir, TABLE)),
            "change",
            by=[CLINIC],
        )
    )
