"""Test the random sampling jobs for sample size, bias and reproducibility."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tablewright.plans.churn.exploration import class_fraction_sample
from tablewright.plans.housing.market import sampling_distribution
from tests.support import to_indexed_pandas, load


def assert_unbiased(sample, population) -> None:
    assert (
        abs(np.mean(sample) - np.mean(population))
        <= 4 * np.std(population) / len(sample) ** 0.5
    )


def test_stratified_sample_matches_class_fractions(spark, data_dir):
    class_counts = (
        load(data_dir, "telecom_accounts")
        .query("origin == 'train'")
        .churn.value_counts()
    )
    sampled_fractions = (
        class_fraction_sample(spark, data_dir).toPandas().churn.value_counts()
        / class_counts
    )
    assert list(sampled_fractions.sort_index()) == pytest.approx([0.2, 0.8], abs=0.05)


def test_standard_error_decreases_with_sqrt_of_sample_size(spark, rough_dir):
    distances = load(rough_dir, "housing_sales").distance.dropna()
    samples = to_indexed_pandas(
        sampling_distribution(spark, rough_dir), "sample_size", "replicate"
    )
    for size in (5, 15, 30, 50):
        ids = np.concatenate(list(samples.sale_ids[size]))
        means = samples.sample_mean[size]
        np.testing.assert_allclose(
            means, distances[ids].to_numpy().reshape(500, size).mean(axis=1)
        )
        assert_unbiased(distances[ids], distances)
        assert means.std() == pytest.approx(distances.std() / size**0.5, rel=0.2)
