"""Arithmetic helpers with well-defined results for empty groups, zero denominators and missing values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, col

Number = Column | float

# Relative tolerance below which differences are treated as floating-point rounding error.
ROUNDING_TOLERANCE = 1e-13


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or null if the denominator is zero."""
    return F.try_divide(col(numerator), col(denominator))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or 0 if it is undefined, following the convention for precision, recall and F1."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is positive, otherwise null."""
    return F.when(col(value) > 0, col(value))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite."""
    return F.abs(col(value)) < float("inf")


def count_true(*conditions: Column) -> Column:
    """Count the conditions that are true for each row."""
    return sum((is_true(condition).cast("int") for condition in conditions), F.lit(0))


def total(value: ColumnOrName) -> Column:
    """Return the group's sum, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(col(value)), F.lit(0))


def has_variance(value: ColumnOrName) -> Column:
    """Check whether the group's values differ by more than rounding error."""
    low = F.min(col(value)).cast("double")
    high = F.max(col(value)).cast("double")
    return high - low > ROUNDING_TOLERANCE * F.greatest(F.abs(low), F.abs(high))


def variance(value: ColumnOrName) -> Column:
    """Return the group's sample variance: null for fewer than two values and exactly 0 for constant values.

    Merging partial variances leaves a small rounding error even for a constant column, and a test statistic
    that divides by that error would be huge instead of undefined.
    """
    return F.var_samp(col(value)) * has_variance(value).cast("double")


def clip(value: ColumnOrName, low: Number | None, high: Number | None) -> Column:
    """Clip the value to ``[low, high]``. Null values are preserved and null bounds are ignored."""
    value = col(value)
    return (
        F.when(value < F.lit(low), low).when(value > F.lit(high), high).otherwise(value)
    )


def polynomial(coefficients: Sequence[float], x: Column) -> Column:
    """Evaluate a polynomial using Horner's method. Coefficients start with the constant term."""
    return reduce(
        lambda acc, coefficient: acc * x + coefficient, reversed(coefficients)
    )


def pairwise_sum(terms: Sequence[Column]) -> Column:
    """Sum expressions pairwise to keep the expression tree shallow."""
    if len(terms) <= 1:
        return terms[0] if terms else F.lit(0.0)
    middle = len(terms) // 2
    return pairwise_sum(terms[:middle]) + pairwise_sum(terms[middle:])
