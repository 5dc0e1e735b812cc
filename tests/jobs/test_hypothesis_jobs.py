"""Validate the hypothesis testing and distribution fitting jobs for exams, experiments and diets against pandas."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tablewright.plans.clinics import diet
from tablewright.plans.exams import scores
from tablewright.plans.experiments import landing_pages
from tests.brute_force import chi_square, one_way_f, pooled_z
from tests.support import assert_rows_match, load

SUBJECTS = ["computer_science", "chemistry", "mathematics", "physics"]
NORMAL = NormalDist()


@pytest.fixture
def exams(rough_dir) -> pd.DataFrame:
    return load(rough_dir, "exam_scores")


@pytest.fixture
def visits(rough_dir) -> pd.DataFrame:
    return load(rough_dir, "page_visits").rename(
        columns={"time_spent_on_the_page": "time"}
    )


def group_by_centre(exams: pd.DataFrame, column: str):
    return exams.dropna(subset=column).groupby("centre_id")[column]


def statistics_by_test(**statistics: float) -> dict[str, pd.Series]:
    return {"statistic": pd.Series(statistics).rename_axis("test")}


def test_subject_mean_z_tests(run, exams):
    subject_scores = exams[SUBJECTS].rename_axis(columns="subject")
    sem = 10 / np.sqrt(subject_scores.count())
    z = (subject_scores.mean() - [85, 85, 82, 82]) / sem
    ci_low = subject_scores.mean() - NORMAL.inv_cdf(0.975) * sem
    expected = {
        "z": z,
        "ci_low": ci_low,
        "p_value": (z * [-1, -1, 1, 1]).map(NORMAL.cdf),
    }
    assert_rows_match(run(scores.exam_score_study), expected)


def test_normal_fits_and_density_curves(publish, exams):
    fits, read_table = publish(scores.normal_fit)
    centres = group_by_centre(exams, "entrance_score")
    mean, sd = centres.mean(), centres.std()
    expected = {
        "p_above_1300": ((mean - 1300) / sd).map(NORMAL.cdf),
        "fitted_q95": mean + NORMAL.inv_cdf(0.95) * sd,
        "share_below_800": centres.agg(lambda values: (values < 800).mean()),
        "observed_q90": centres.quantile(0.9),
    }
    assert_rows_match(fits, expected)
    endpoints = pd.DataFrame(
        {
            "x": centres.max(),
            "density": ((centres.max() - mean) / sd).map(NORMAL.pdf) / sd,
        }
    )
    assert_rows_match(read_table("densities").where("point = 99"), endpoints.dropna())


def test_normality(run, exams):
    def compute_normality_stats(column: pd.Series) -> pd.Series:
        centered = column.dropna().sort_values() - column.mean()
        z = centered / centered.std(ddof=0)
        fitted_cdf = (centered / centered.std()).map(NORMAL.cdf)
        n = len(centered)
        ks_distance = np.abs(fitted_cdf - (np.arange(n) + 0.5) / n).max() + 0.5 / n
        return pd.Series(
            {
                "skewness": (z**3).mean(),
                "excess_kurtosis": (z**4).mean() - 3,
                "ks_distance": ks_distance,
            }
        )

    exam_results = exams.drop(columns="centre_id").rename_axis(columns="column_name")
    assert_rows_match(
        run(scores.normality_tests), exam_results.apply(compute_normality_stats).T
    )


def test_pass_rates_and_variances(run, exams):
    mathematics = group_by_centre(exams, "mathematics")
    physics = group_by_centre(exams, "physics")
    pass_rate = mathematics.agg(lambda values: (values >= 70).mean())
    z = (
        (pass_rate - 0.9) / np.sqrt(pass_rate * (1 - pass_rate) / mathematics.size())
    ).where(np.isfinite)
    assert_rows_match(
        run(scores.one_proportion_tests),
        {"share": pass_rate, "z": z, "p_value": z.map(NORMAL.cdf)},
    )
    assert_rows_match(
        run(scores.variance_tests),
        {"statistic": (physics.size() - 1) * physics.var() / 100},
    )


def test_strongest_subjects(run, exams):
    z = (exams[SUBJECTS] - exams[SUBJECTS].mean()) / exams[SUBJECTS].std()
    expected = z.add_suffix("_z").assign(strongest=z.dropna(how="all").idxmax(axis=1))
    assert_rows_match(run(scores.strongest_subjects), expected)


def test_t_distribution_density_curves(run, exams):
    curves = run(scores.t_density_curves).where("point = 30")
    centres = group_by_centre(exams, "entrance_score")
    t = curves.first().t
    dof = centres.size()[centres.sem() > 0] - 1
    peak_density = dof.map(
        lambda v: math.exp(math.lgamma((v + 1) / 2) - math.lgamma(v / 2))
        / math.sqrt(v * math.pi)
    )
    density = peak_density * (1 + t * t / dof) ** (-(dof + 1) / 2)
    assert_rows_match(
        curves,
        {
            "score": (centres.mean() + t * centres.sem())[dof.index],
            "t_density": density,
        },
    )


def test_uniform_fits(run, exams):
    hours = group_by_centre(exams, "project_hours")
    density = (1 / (hours.max() - hours.min())).where(np.isfinite)
    fitted = {
        "density": density,
        "p_at_most_3": ((3 - hours.min()) * density).clip(0, 1),
    }
    assert_rows_match(
        run(scores.uniform_fit),
        fitted | {"share_above_2": hours.agg(lambda values: (values > 2).mean())},
    )


def test_binomial_tables(run, visits):
    rate = (visits.converted.dropna() == "yes").groupby(visits.experiment_id).mean()
    pmf = pd.concat(
        {k: math.comb(10, k) * rate**k * (1 - rate) ** (10 - k) for k in range(11)},
        names=["k"],
    )
    assert_rows_match(
        run(landing_pages.binomial_tables),
        {"pmf": pmf, "cdf": pmf.groupby("experiment_id").cumsum()},
    )


def test_engagement_study(publish, visits):
    result, read_table = publish(landing_pages.engagement_study)
    t = (visits.engagement_time.mean() - 6) / visits.engagement_time.sem()
    assert_rows_match(
        result,
        statistics_by_test(
            engagement_t=t,
            age_chi2=chi_square(visits.age_group, visits.subscription_status),
        ),
    )
    counts = pd.crosstab(
        visits.age_group, visits.subscription_status, margins=True
    ).stack()
    assert_rows_match(
        read_table("age_by_subscription"),
        {"n": counts.rename_axis(["level", "outcome"])},
    )


def test_landing_page_ab_study_and_reports(publish, visits):
    def compute_statistics(experiment: pd.DataFrame) -> pd.DataFrame:
        new, old = (
            experiment[experiment.landing_page == page] for page in ("new", "old")
        )
        converted = experiment.converted.dropna() == "yes"
        stats = statistics_by_test(
            time_welch=(new.time.mean() - old.time.mean())
            / math.hypot(new.time.sem(), old.time.sem()),
            conversion_z=pooled_z(
                converted[experiment.test_group == "treatment"],
                converted[experiment.test_group == "control"],
            ),
            language_chi2=chi_square(
                experiment.language_preferred, experiment.converted
            ),
            language_anova=one_way_f(new.time, new.language_preferred),
        )
        return pd.DataFrame(stats)

    result, read_table = publish(landing_pages.landing_page_ab_study)
    assert_rows_match(
        result,
        visits.groupby("experiment_id").apply(compute_statistics, include_groups=False),
    )
    counts = visits.value_counts(["experiment_id", "language_preferred", "converted"])
    nonzero_cells = read_table("language_by_conversion").where(
        "margin = 'none' and n > 0"
    )
    assert_rows_match(
        nonzero_cells, {"n": counts.rename_axis(["experiment_id", "level", "outcome"])}
    )
    times = (
        visits.dropna(subset="time")
        .groupby(["experiment_id", visits.converted.rename("level")])
        .time
    )
    assert_rows_match(
        read_table("time_summary").where("breakdown = 'converted'"),
        times.agg(n="size", median_time="median"),
    )
    assert read_table("nulls").toPandas().n_null.sum() == visits.isna().sum().sum()
    assert (
        read_table("repeated_entries").first().repeated_rows
        == visits.duplicated().sum()
    )


def test_weight_change_paired_t_tests_and_anova(publish, run, rough_dir):
    patients = (
        load(rough_dir, "clinic_patients")
        .eval("change = weight6weeks - preweight")
        .dropna(subset="change")
    )
    clinics = patients.groupby("clinic_id").change
    t = clinics.mean() / clinics.sem()[clinics.std() > 1e-9]
    assert_rows_match(run(diet.paired_t_tests), {"n": clinics.size(), "t": t})

    result, read_table = publish(diet.diet_anova_study)
    change = patients.dropna(subset="diet").change
    diets = patients.diet.dropna()
    z = (change - change.mean()) / change.std(ddof=0)
    jarque_bera = len(z) / 6 * ((z**3).mean() ** 2 + ((z**4).mean() - 3) ** 2 / 4)
    levene = one_way_f(
        (change - change.groupby(diets).transform("median")).abs(), diets
    )
    assert_rows_match(
        result,
        statistics_by_test(
            normality=jarque_bera, levene=levene, anova=one_way_f(change, diets)
        ),
    )
    assert_rows_match(read_table("change_by_diet"), {"n": diets.value_counts()})
