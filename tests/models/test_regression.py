from __future__ import annotations

import math

import numpy as np
import pytest

from tablewright.models.linear import LeastSquares
from tests import brute_force
from tests.support import assert_model_terms_match


def test_fit_summary_matches_reference_formulas(spark, rows, design, terms, frame):
    summary = (
        LeastSquares.scan(rows, design, "target").fit().summary_table(spark).first()
    )
    (n, n_terms), r2 = terms.shape, brute_force.r_squared(terms, frame.target)
    deviance = n * math.log(2 * math.pi * math.e * (1 - r2) * frame.target.var(ddof=0))
    assert (summary.r2, summary.adj_r2) == pytest.approx(
        (r2, 1 - (1 - r2) * (n - 1) / (n - n_terms))
    )
    assert summary.f == pytest.approx(r2 / (n_terms - 1) / (1 - r2) * (n - n_terms))
    assert (summary.aic, summary.bic) == pytest.approx(
        (deviance + 2 * n_terms, deviance + math.log(n) * n_terms)
    )
    assert summary.total_mean_square == pytest.approx(frame.target.var())


def test_single_scan_supports_vif_and_backward_elimination(
    spark, rows, design, terms, frame
):
    ols = LeastSquares.scan(rows, design, "target")
    assert ols.inflation() == pytest.approx(
        {term: brute_force.inflation(terms, term) for term in design.names[1:]}
    )
    assert ols.collinear_terms(design.numbers) == ["near_a"]
    final_model, dropped_terms = ols.eliminate(design.names)
    expected = brute_force.eliminate(terms, frame.target, brute_force.least_squares)
    assert_model_terms_match(final_model.coefficient_table(spark), expected)
    assert set(dropped_terms) == set(terms) - set(expected.index)
