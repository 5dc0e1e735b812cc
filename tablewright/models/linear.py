"""Ordinary least squares regression and diagnostics, computed from a single scan of the data.

The scan reduces the table to the R factor of its QR decomposition, whose size depends only on the number of
terms. Fits on any subset of the terms, including variance inflation factors (VIFs) and backward elimination,
are derived from that factor. This avoids both rescanning the data and the precision loss of the normal equations.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, col, cols
from tablewright.functions.distributions import f_sf, t_critical, t_sf
from tablewright.functions.numbers import positive_or_null, ratio
from tablewright.operators.blocks import TallMatrix
from tablewright.operators.encoding import INTERCEPT, Design
from tablewright.operators.ordering import add_row_index
from tablewright.operators.significance import ALPHA, zero_small_p_value, with_decision
from tablewright.runtime import run_concurrently
from tablewright.sources.tables import literal_table

Part = TypeVar("Part")
# A row count and the R factor of those rows.
Reduced = tuple[int, np.ndarray]

# A column is linearly dependent if less than this fraction of its norm lies outside the span of earlier columns.
RANK_TOLERANCE = 1e-10
# A VIF is undefined if the other terms leave less than this fraction of the variance unexplained.
MIN_UNEXPLAINED_VARIANCE_RATIO = 1e-10
VIF_THRESHOLD = 5.0


def triangular_factor(*blocks: np.ndarray) -> np.ndarray:
    """Return the square R factor from the QR decomposition of the vertically stacked blocks."""
    width = blocks[0].shape[1]
    return np.linalg.qr(np.vstack([*blocks, np.zeros((width, width))]), mode="r")


def _reduce_block(block: np.ndarray) -> Reduced:
    return len(block), triangular_factor(block)


def _merge_factors(left: Reduced, right: Reduced) -> Reduced:
    return left[0] + right[0], triangular_factor(left[1], right[1])


class Solution(NamedTuple):
    """A least-squares solution over the linearly independent ``columns``; ``inverse_gram`` is the inverse of X'X."""

    columns: list[int]
    coefficients: np.ndarray
    inverse_gram: np.ndarray
    explained: float
    sse: float


def solve(factor: np.ndarray, columns: Sequence[int], target: int) -> Solution:
    """Regress one column of an R factor on ``columns``, dropping any that are linearly dependent on earlier ones."""
    active = list(columns)
    while True:
        reduced = triangular_factor(factor[:, [*active, target]])
        independent = np.abs(np.diag(reduced)[:-1]) > RANK_TOLERANCE * np.linalg.norm(
            factor[:, active], axis=0
        )
        if independent.all():
            break
        del active[independent.argmin()]
    inverse = np.linalg.inv(reduced[:-1, :-1])
    projection = reduced[:-1, -1]
    return Solution(
        active,
        inverse @ projection,
        inverse @ inverse.T,
        projection @ projection,
        reduced[-1, -1] ** 2,
    )


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. ``dependent`` terms are linear combinations of the others and have no coefficient."""

    coefficients: dict[str, float]
    std_errors: dict[str, float | None]
    dependent: tuple[str, ...]
    n: int
    sse: float
    sst: float

    @property
    def terms(self) -> list[str]:
        """The terms that have a coefficient."""
        return list(self.coefficients)

    @property
    def dof(self) -> int:
        """The residual degrees of freedom."""
        return self.n - len(self.coefficients)

    @property
    def residual_variance(self) -> float | None:
        """The sum of squared errors divided by the residual degrees of freedom."""
        return self.sse / self.dof if self.dof > 0 else None

    @property
    def adjusted_r2(self) -> float | None:
        """Adjusted R-squared: one minus the ratio of residual variance to target variance."""
        if self.dof <= 0 or not self.sst > 0:
            return None
        return (
            1
            - self.residual_variance
            * (self.n - (INTERCEPT in self.coefficients))
            / self.sst
        )

    def weakest_term(self, alpha: float = ALPHA) -> str | None:
        """Return the term with the largest p-value if it exceeds ``alpha``, breaking ties by ascending name."""
        t_stats = [
            (abs(self.coefficients[term]) / error, term)
            for term, error in self.std_errors.items()
            if error
        ]
        if t_stats and min(t_stats)[0] < t_critical(1 - alpha / 2, self.dof):
            return min(t_stats)[1]
        return None

    def coefficient_table(
        self, spark: SparkSession, confidence: float = 0.95
    ) -> DataFrame:
        """Return each term's coefficient, standard error, t-statistic, two-sided p-value and confidence interval.

        These are null for linearly dependent terms.
        """
        entries = [
            (term, value, self.std_errors[term])
            for term, value in self.coefficients.items()
        ]
        entries += [(term, None, None) for term in self.dependent]
        table = literal_table(
            spark, entries, "term string, coefficient double, std_error double"
        )
        dof = max(self.dof, 1)
        t = ratio("coefficient", "std_error")
        margin = t_critical((1 + confidence) / 2, dof) * F.col("std_error")
        inference = {"t": t, "p_value": zero_small_p_value(2 * t_sf(F.abs(t), dof))}
        interval = {
            "ci_low": F.col("coefficient") - margin,
            "ci_high": F.col("coefficient") + margin,
        }
        return table.withColumns(inference | interval)

    def summary_table(self, spark: SparkSession) -> DataFrame:
        """Return a single row of fit statistics.

        Includes n, R-squared, adjusted R-squared, the overall F-test, log-likelihood, AIC, BIC and total mean square.
        """
        schema = (
            "n bigint, sse double, sst double, residual_variance double, adj_r2 double"
        )
        table = literal_table(
            spark,
            [(self.n, self.sse, self.sst, self.residual_variance, self.adjusted_r2)],
            schema,
        )
        n = F.col("n")
        n_params = len(self.coefficients)
        intercept_dof = int(INTERCEPT in self.coefficients)
        f = ratio(
            ratio(F.col("sst") - F.col("sse"), F.lit(n_params - intercept_dof)),
            "residual_variance",
        )
        log_likelihood = -n / 2 * (F.log(2 * math.pi * ratio("sse", n)) + 1)
        return table.withColumns(
            {
                "r2": 1 - ratio("sse", "sst"),
                "f": f,
                "f_p_value": zero_small_p_value(
                    f_sf(f, n_params - intercept_dof, self.dof)
                ),
                "log_likelihood": log_likelihood,
                "aic": 2 * n_params - 2 * log_likelihood,
                "bic": F.log(n) * n_params - 2 * log_likelihood,
                "total_mean_square": ratio("sst", positive_or_null(n - intercept_dof)),
            }
        )


@dataclass(frozen=True)
class LeastSquares:
    """Sufficient statistics for regressing a target on any subset of a design's terms."""

    terms: tuple[str, ...]
    n: int
    factor: np.ndarray

    @classmethod
    def scan(
        cls, rows: DataFrame, design: Design, target: ColumnOrName
    ) -> LeastSquares:
        """Compute the R factor in one pass. Requires rows with no missing values and a design with an intercept."""
        return cls.of_matrix(
            TallMatrix.of(rows, [*design.columns().values(), target]), design.names
        )

    @classmethod
    def of_matrix(cls, matrix: TallMatrix, terms: Sequence[str]) -> LeastSquares:
        """Like :meth:`scan`, for a matrix whose leading columns are the terms followed by the target."""
        width = len(terms) + 1
        return cls(
            tuple(terms),
            *matrix.reduce(
                lambda block: _reduce_block(block[:, :width]), _merge_factors
            ),
        )

    @classmethod
    def scan_parts(
        cls,
        rows: DataFrame,
        design: Design,
        target: ColumnOrName,
        filters: Mapping[Part, Column],
    ) -> dict[Part, LeastSquares]:
        """Like :meth:`scan`, for several possibly overlapping subsets of the rows in a single pass."""
        width = len(design.terms) + 1
        summaries = TallMatrix.of(
            rows, [*design.columns().values(), target, *filters.values()]
        ).reduce(
            lambda block: [
                _reduce_block(block[mask == 1, :width]) for mask in block[:, width:].T
            ],
            lambda left, right: list(map(_merge_factors, left, right)),
        )
        return {
            key: cls(tuple(design.names), *summary)
            for key, summary in zip(filters, summaries)
        }

    def _solve(self, terms: Sequence[str], target: int = -1) -> Solution:
        return solve(self.factor, [self.terms.index(term) for term in terms], target)

    def fit(self, terms: Sequence[str] | None = None) -> LinearFit:
        """Fit a model on ``terms`` (all terms by default)."""
        terms = self.terms if terms is None else terms
        solution = self._solve(terms)
        names = [self.terms[column] for column in solution.columns]
        dof = self.n - len(names)
        scales = np.diag(solution.inverse_gram)
        std_errors = [
            math.sqrt(scale * solution.sse / dof) if dof > 0 else None
            for scale in scales
        ]
        return LinearFit(
            coefficients=dict(zip(names, solution.coefficients.tolist())),
            std_errors=dict(zip(names, std_errors)),
            dependent=tuple(term for term in terms if term not in names),
            n=self.n,
            sse=float(solution.sse),
            sst=(
                self._spread(-1)
                if INTERCEPT in terms
                else float(solution.explained + solution.sse)
            ),
        )

    def _spread(self, column: int) -> float:
        """Return a column's sum of squared deviations from its mean, or exactly 0 if it is constant."""
        centred = self._solve([INTERCEPT], column)
        return (
            float(centred.sse)
            if centred.sse > RANK_TOLERANCE**2 * centred.explained
            else 0.0
        )

    def inflation(self, terms: Sequence[str] | None = None) -> dict[str, float | None]:
        """Return each term's VIF among ``terms``, or None if it is perfectly collinear with the others."""
        features = [
            term
            for term in (self.terms if terms is None else terms)
            if term != INTERCEPT
        ]
        full_solution = self._solve([INTERCEPT, *features])
        vifs = {}
        for i, term in enumerate(features, start=1):
            column = self.terms.index(term)
            if len(full_solution.columns) > len(features):
                sse = 1 / full_solution.inverse_gram[i, i]
            else:
                sse = self._solve([INTERCEPT, *without(features, term)], column).sse
            sst = self._spread(column)
            is_defined = sst > 0 and sse >= MIN_UNEXPLAINED_VARIANCE_RATIO * sst
            vifs[term] = float(sst / sse) if is_defined else None
        return vifs

    def inflation_table(
        self, spark: SparkSession, terms: Sequence[str] | None = None
    ) -> DataFrame:
        """Return each feature's VIF, along with the adjusted R-squared and RMSE of the model without it."""
        terms = self.terms if terms is None else terms
        entries = []
        for term, vif in self.inflation(terms).items():
            reduced_fit = self.fit(without(terms, term))
            dof = self.n - (len(terms) - 1)
            if dof <= 0:
                entries.append((term, None, True, None, None))
                continue
            variance = reduced_fit.sse / dof
            adjusted_r2 = (
                1 - variance * (self.n - 1) / reduced_fit.sst
                if reduced_fit.sst > 0
                else None
            )
            entries.append(
                (term, vif, _is_high_vif(vif), adjusted_r2, math.sqrt(variance))
            )
        schema = "feature string, vif double, high boolean, adj_r2_without double, rmse_without double"
        return literal_table(spark, entries, schema)

    def collinear_terms(self, candidates: Sequence[str]) -> list[str]:
        """Return the ``candidates`` to drop, in order, until none has a high VIF.

        Each step drops the high-VIF term whose removal leaves the highest adjusted R-squared, breaking ties by
        ascending name.
        """
        dropped: list[str] = []
        while True:
            terms = without(self.terms, *dropped)
            vifs = self.inflation(terms)
            high_vif_terms = sorted(
                term for term in candidates if term in vifs and _is_high_vif(vifs[term])
            )
            if not high_vif_terms:
                return dropped
            scores = [
                self.fit(without(terms, term)).adjusted_r2 for term in high_vif_terms
            ]
            dropped.append(
                high_vif_terms[
                    np.argmax(
                        [-math.inf if score is None else score for score in scores]
                    )
                ]
            )

    def eliminate(
        self, terms: Sequence[str], alpha: float = ALPHA
    ) -> tuple[LinearFit, list[str]]:
        """Run backward elimination until all terms are significant; return the fit and the dropped terms."""
        fit = self.fit(terms)
        dropped = list(fit.dependent)
        while (least_significant := fit.weakest_term(alpha)) is not None:
            dropped.append(least_significant)
            fit = self.fit(without(fit.terms, least_significant))
        return self.fit(fit.terms), dropped


def without(terms: Sequence[str], *excluded: str) -> list[str]:
    """Return ``terms`` with ``excluded`` removed, preserving order."""
    return [term for term in terms if term not in excluded]


def _is_high_vif(vif: float | None) -> bool:
    return vif is None or vif > VIF_THRESHOLD


def with_residuals(
    rows: DataFrame, design: Design, fit: LinearFit, target: str
) -> DataFrame:
    """Add ``actual``, ``fitted`` and ``residual`` columns."""
    values = {
        "actual": col(target).cast("double"),
        "fitted": design.weighted_sum(fit.coefficients),
    }
    return rows.withColumns(values).withColumn(
        "residual", F.col("actual") - F.col("fitted")
    )


def goldfeld_quandt(
    rows: DataFrame,
    design: Design,
    target: str,
    orderings: Mapping[str, Sequence[str]],
    terms: Sequence[str] | None = None,
) -> DataFrame:
    """Run the Goldfeld-Quandt test for increasing error variance, fitting each ordering's two halves separately.

    Each ordering is a list of columns ending in a unique key. Only those columns are sorted to find the
    middle row; all halves are then fitted in a single scan.
    """
    spark = rows.sparkSession
    in_second = run_concurrently(
        spark,
        {
            name: partial(_in_second_half, rows, order)
            for name, order in orderings.items()
        },
    )
    filters = {
        (name, second): flag == second
        for name, flag in in_second.items()
        for second in (False, True)
    }
    fits = {
        key: half.fit(terms)
        for key, half in LeastSquares.scan_parts(rows, design, target, filters).items()
    }
    entries = []
    for name in orderings:
        first, second = fits[name, False], fits[name, True]
        variances = first.residual_variance, second.residual_variance
        entries.append((name, first.n, second.n, *variances, first.dof, second.dof))
    schema = (
        "ordering string, n_first bigint, n_second bigint, variance_first double, variance_second double, "
        "dof_first bigint, dof_second bigint"
    )
    table = literal_table(spark, entries, schema).withColumn(
        "f", ratio("variance_second", "variance_first")
    )
    return with_decision(table, f_sf(*cols(["f", "dof_second", "dof_first"]))).drop(
        "dof_first", "dof_second"
    )


def _in_second_half(rows: DataFrame, order: Sequence[str]) -> Column:
    indexed, n_rows = add_row_index(rows.select(cols(order)), order, "_position")
    middle_row = indexed.where(F.col("_position") == n_rows // 2).first()
    if middle_row is None:
        return F.lit(True)
    boundary = [
        F.lit(middle_row[name]).cast(rows.schema[name].dataType).alias(name)
        for name in order
    ]
    return F.struct(*cols(order)) >= F.struct(*boundary)
