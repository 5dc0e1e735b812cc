"""Densities, tail probabilities and quantiles as column expressions.

Spark SQL has no special functions, but every Spark distribution ships Apache Commons Math. Calling it
through ``try_reflect`` keeps full double precision and needs no Python worker. Null arguments return null.
Spark does not allow these calls inside an aggregate function, so select the result as a column first. They are
intended for aggregated results; the ``rational_`` approximations use only arithmetic and are suitable for full tables.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.numbers import Number, clip, polynomial, ratio

# Minimum degrees of freedom at which the series for the Student's t quantile is accurate to ten digits.
_T_SERIES_DOF = 200
# Rational approximations, stored as (numerator, denominator) coefficient pairs in ascending order of power.
# Normal tail probability divided by exp(-z^2/2) (Hart, 1968).
_NORMAL_TAIL_COEFFS = (
    (220.206867912376, 440.413735824752),
    (221.213596169931, 793.826512519948),
    (112.079291497871, 637.333633378831),
    (33.912866078383, 296.564248779674),
    (6.37396220353165, 86.7807322029461),
    (0.700383064443688, 16.064177579207),
    (0.0352624965998911, 1.75566716318264),
    (0.0, 0.0883883476483184),
)
# Normal quantile: the cutoff probability, then coefficients for the central and tail regions (Acklam, 2003).
_QUANTILE_TAIL_CUTOFF = 0.02425
_CENTRAL_QUANTILE_COEFFS = (
    (2.506628277459239, 1.0),
    (-30.66479806614716, -13.28068155288572),
    (138.357751867269, 66.80131188771972),
    (-275.9285104469687, -155.6989798598866),
    (220.9460984245205, 161.5858368580409),
    (-39.69683028665376, -54.47609879822406),
)
_TAIL_QUANTILE_COEFFS = (
    (2.938163982698783, 1.0),
    (4.374664141464968, 3.754408661907416),
    (-2.549732539343734, 2.445134137142996),
    (-2.400758277161838, 0.3224671290700398),
    (-0.3223964580411365, 0.007784695709041462),
    (-0.007784894002430293, 0.0),
)


def _call_special_function(class_name: str, method: str, *args: Number) -> Column:
    double_args = [F.lit(arg).cast("double") for arg in args]
    class_name = f"org.apache.commons.math3.special.{class_name}"
    return F.try_reflect(F.lit(class_name), F.lit(method), *double_args).cast("double")


def _incomplete_beta(x: Number, a: Number, b: Number) -> Column:
    return _call_special_function("Beta", "regularizedBeta", x, a, b)


def normal_pdf(z: Column) -> Column:
    """Return the standard normal density."""
    return F.exp(-z * z / 2) / math.sqrt(2 * math.pi)


def normal_sf(z: Column) -> Column:
    """Return the standard normal survival function (upper-tail probability)."""
    return _call_special_function("Erf", "erfc", z / math.sqrt(2)) / 2


def normal_cdf(z: Column) -> Column:
    """Return the standard normal CDF."""
    return normal_sf(-z)


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) at ``probability``."""
    return _call_special_function("Erf", "erfInv", 2 * probability - 1) * math.sqrt(2)


def _evaluate_rational(
    coefficients: Sequence[tuple[float, float]], x: Column
) -> Column:
    numerator, denominator = zip(*coefficients)
    return polynomial(numerator, x) / polynomial(denominator, x)


def rational_normal_cdf(z: Column) -> Column:
    """Approximate :func:`normal_cdf` to fourteen decimal places.

    ``z`` is referenced many times, so pass a plain column rather than a complex expression.
    """
    tail_prob = F.exp(-z * z / 2) * _evaluate_rational(_NORMAL_TAIL_COEFFS, F.abs(z))
    return F.when(z < 0, tail_prob).otherwise(1 - tail_prob)


def rational_normal_quantile(probability: Column) -> Column:
    """Approximate :func:`normal_quantile` to nearly nine digits.

    ``probability`` is referenced many times, so pass a plain column rather than a complex expression.
    """
    offset = probability - 0.5
    tail_prob = F.least(probability, 1 - probability)
    tail_quantile = -F.signum(offset) * _evaluate_rational(
        _TAIL_QUANTILE_COEFFS, F.sqrt(-2 * F.log(tail_prob))
    )
    return F.when(tail_prob < _QUANTILE_TAIL_CUTOFF, tail_quantile).otherwise(
        offset * _evaluate_rational(_CENTRAL_QUANTILE_COEFFS, offset * offset)
    )


def z_critical(probability: float) -> float:
    """Compute :func:`normal_quantile` for a Python scalar."""
    return NormalDist().inv_cdf(probability)


def chi2_sf(statistic: Column, dof: Number) -> Column:
    """Return the chi-square survival function."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def chi2_cdf(statistic: Column, dof: Number) -> Column:
    """Return the chi-square CDF."""
    return _call_special_function("Gamma", "regularizedGammaP", dof / 2, statistic / 2)


def f_sf(statistic: Column, dof1: Number, dof2: Number) -> Column:
    """Return the F distribution's survival function, computed from whichever tail preserves more precision."""
    scaled = dof1 * statistic
    lower_tail = _incomplete_beta(ratio(scaled, scaled + dof2), dof1 / 2, dof2 / 2)
    upper_tail = _incomplete_beta(ratio(F.lit(dof2), scaled + dof2), dof2 / 2, dof1 / 2)
    return F.when(statistic < 1, 1 - lower_tail).otherwise(upper_tail)


def t_sf(statistic: Column, dof: Number) -> Column:
    """Return the Student's t survival function."""
    tail_prob = f_sf(statistic * statistic, 1.0, dof) / 2
    return F.when(statistic < 0, 1 - tail_prob).otherwise(tail_prob)


def t_pdf(statistic: Column, dof: Column) -> Column:
    """Return the Student's t density."""
    log_kernel = -(dof + 1) / 2 * F.log1p(ratio(statistic * statistic, dof))
    return ratio(
        F.exp(log_kernel - _call_special_function("Beta", "logBeta", dof / 2, 0.5)),
        F.sqrt(dof),
    )


def t_quantile(probability: float, dof: Column) -> Column:
    """Return the Student's t quantile for a column of integer degrees of freedom, or null where ``dof < 1``."""
    lookup_json = json.dumps(
        [t_critical(probability, small_dof) for small_dof in range(1, _T_SERIES_DOF)]
    )
    tabulated = F.get(
        F.from_json(F.lit(lookup_json), "array<double>"), (dof - 1).try_cast("int")
    )
    return F.coalesce(
        tabulated,
        F.when(
            dof >= _T_SERIES_DOF, _t_quantile_series(probability, ratio(F.lit(1), dof))
        ),
    )


@cache
def t_critical(probability: float, dof: int) -> float:
    """Compute :func:`t_quantile` for Python scalars."""
    if dof >= _T_SERIES_DOF:
        return _t_quantile_series(probability, 1 / dof)
    low, high = -math.pi / 2, math.pi / 2
    while high - low > 1e-15:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _t_cdf_at_angle(middle, dof) < probability
            else (low, middle)
        )
    return math.sqrt(dof) * math.tan((low + high) / 2)


def _t_cdf_at_angle(angle: float, dof: int) -> float:
    """Evaluate the Student's t CDF at ``sqrt(dof) * tan(angle)`` (Abramowitz and Stegun 26.7.3 and 26.7.4)."""
    cosine, odd = math.cos(angle), dof % 2
    term, series = cosine**odd, 0.0
    for power in range(odd, dof - 1, 2):
        series += term
        term *= cosine * cosine * (power + 1) / (power + 2)
    central = math.sin(angle) * series
    return 0.5 + ((angle + central) / math.pi if odd else central / 2)


def _t_quantile_series(probability: float, inverse_dof: Number) -> Number:
    """Approximate the Student's t quantile by expanding around the normal quantile (Abramowitz and Stegun 26.7.5)."""
    z = z_critical(probability)
    g1 = (z**3 + z) / 4
    g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96
    g3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384
    g4 = (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160
    return z + inverse_dof * (
        g1 + inverse_dof * (g2 + inverse_dof * (g3 + inverse_dof * g4))
    )


def binomial_pmf(successes: Column, trials: int, rate: Column) -> Column:
    """Return the probability of exactly ``successes``, computed in log space to support any number of trials."""
    failures = trials - successes
    log_binom_coeff = -math.log(trials + 1) - _call_special_function(
        "Beta", "logBeta", successes + 1, failures + 1
    )
    pmf = F.exp(log_binom_coeff + successes * F.log(rate) + failures * F.log1p(-rate))
    return F.when(
        rate.isin(0.0, 1.0), (successes == rate * trials).cast("double")
    ).otherwise(pmf)


def binomial_cdf(successes: Column, trials: int, rate: Column) -> Column:
    """Return the probability of at most ``successes``."""
    cdf = _incomplete_beta(1 - rate, trials - successes, successes + 1)
    return F.when(successes >= trials, 1.0).otherwise(cdf)


def uniform_cdf(value: Number, low: Column, high: Column) -> Column:
    """Return the continuous uniform CDF, or null if ``low`` equals ``high``."""
    return clip(ratio(value - low, high - low), 0.0, 1.0)


def uniform_quantile(probability: float, low: Column, high: Column) -> Column:
    """Return the quantile of the uniform distribution at ``probability``."""
    return low + probability * (high - low)
