"""Brute-force reference implementations of the library's computations, for data that fits in memory."""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np
import pandas as pd


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    score_diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return np.mean((score_diffs > 0) + (score_diffs == 0) / 2)


def kernel_density(values: np.ndarray, points: int) -> np.ndarray:
    """Evaluate a Gaussian KDE with Scott's bandwidth at evenly spaced points over the range of ``values``."""
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    z = (
        np.subtract.outer(np.linspace(values.min(), values.max(), points), values)
        / bandwidth
    )
    return np.exp(-z * z / 2).mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))


def shapiro_w(values: np.ndarray) -> float:
    """Compute the Shapiro-Wilk statistic from the full vector of Royston's weights."""
    n, u = len(values), len(values) ** -0.5
    scores = np.array(
        [NormalDist().inv_cdf((rank - 0.375) / (n + 0.25)) for rank in range(1, n + 1)]
    )
    weights = scores / np.linalg.norm(scores)
    if n > 3:
        last = weights[-1] + np.polyval(
            [-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0], u
        )
        second_last = weights[-2] + np.polyval(
            [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], u
        )
        outer = np.array([second_last, last] if n > 5 else [last])
        inner = scores[len(outer) : -len(outer)]
        inner = inner / np.linalg.norm(inner) * math.sqrt(1 - 2 * outer @ outer)
        weights = np.concatenate([-outer[::-1], inner, outer])
    return (weights @ np.sort(values)) ** 2 / (n * values.var())


def t_tail(statistic: float, dof: int) -> float:
    """Compute the upper-tail probability of Student's t by numerically integrating its density."""
    nodes, weights = np.polynomial.legendre.leggauss(60)
    half_width = math.atan(statistic / math.sqrt(dof)) / 2
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return 0.5 - scale * half_width * weights @ np.cos(half_width * (nodes + 1)) ** (
        dof - 1
    )


def design_matrix(
    features: pd.DataFrame, is_train: np.ndarray | None = None
) -> pd.DataFrame:
    """Build a design matrix with an intercept, numeric features and dummies for all but the first training level."""
    encoded_train = pd.get_dummies(
        features if is_train is None else features[is_train], drop_first=True
    )
    return pd.get_dummies(features)[list(encoded_train)].assign(const=1).astype(float)


def least_squares(x: pd.DataFrame, y: pd.Series) -> pd.DataFrame:
    """Fit OLS and return each term's coefficient and classical standard error."""
    x_pinv = np.linalg.pinv(x)
    coefficients = x_pinv @ y
    variance = ((y - x @ coefficients) ** 2).sum() / (len(x) - x.shape[1])
    return pd.DataFrame(
        {
            "coefficient": coefficients,
            "std_error": np.sqrt(variance * (x_pinv**2).sum(1)),
        },
        list(x),
    )


def r_squared(x: pd.DataFrame, y: pd.Series) -> float:
    """Compute the fraction of variance explained by an OLS fit."""
    return 1 - (y - x @ least_squares(x, y).coefficient).var() / y.var()


def inflation(x: pd.DataFrame, term: str) -> float:
    """Compute the variance inflation factor by regressing ``term`` on the other terms."""
    return 1 / (1 - r_squared(x.drop(columns=term), x[term]))


def logit(
    x: pd.DataFrame, y: pd.Series, ridge: float = 0.0, weights: np.ndarray | float = 1.0
) -> pd.DataFrame:
    """Fit a logistic regression with Newton's method and return each term's coefficient and standard error."""
    matrix = x.to_numpy()
    coefficients = np.zeros(x.shape[1])
    penalty = np.diag(ridge * (x.columns != "const"))
    for _ in range(12):
        probability = 1 / (1 + np.exp(-matrix @ coefficients))
        covariance = np.linalg.inv(
            matrix.T * (weights * probability * (1 - probability)) @ matrix + penalty
        )
        coefficients += covariance @ (
            matrix.T @ (weights * (y.to_numpy() - probability)) - penalty @ coefficients
        )
    return pd.DataFrame(
        {"coefficient": coefficients, "std_error": np.sqrt(np.diag(covariance))},
        list(x),
    )


def eliminate(
    x: pd.DataFrame,
    y: pd.Series,
    fit: Callable[[pd.DataFrame, pd.Series], pd.DataFrame],
) -> pd.DataFrame:
    """Run backward elimination, dropping the least significant term until all are significant at the 5% level."""
    while True:
        terms = fit(x, y).sort_index()
        abs_stats = (terms.coefficient / terms.std_error).abs()
        tail_prob = (
            NormalDist().cdf(-abs_stats.min())
            if fit is logit
            else t_tail(abs_stats.min(), len(x) - x.shape[1])
        )
        if 2 * tail_prob <= 0.05:
            return terms
        x = x.drop(columns=abs_stats.idxmin())


def tree_means(
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    depth: int,
    min_split_size: int = 2,
) -> np.ndarray:
    """Return each row's leaf mean in a greedy tree with exhaustive split search (equivalent to Gini for 0/1 labels)."""

    def squared_error(mask: np.ndarray) -> float:
        return (
            weights[mask] @ (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        )

    means = np.full(len(y), np.average(y, weights=weights))
    splits = [
        col <= threshold
        for col in x.T
        for threshold in np.unique(col)[:-1]
        if depth and len(y) >= min_split_size
    ]
    best = min(
        splits,
        key=lambda mask: squared_error(mask) + squared_error(~mask),
        default=None,
    )
    if (
        best is not None
        and squared_error(best) + squared_error(~best)
        < squared_error(best | ~best) - 1e-9
    ):
        for mask in (best, ~best):
            means[mask] = tree_means(
                x[mask], y[mask], weights[mask], depth - 1, min_split_size
            )
    return means


def describe_with_pandas(summary: pd.DataFrame) -> pd.DataFrame:
    """Rename the columns of pandas ``describe`` output (one row per group or column) to match the library's."""
    names = {
        "count": "n",
        "min": "min_value",
        "25%": "q1",
        "50%": "median",
        "75%": "q3",
        "max": "max_value",
    }
    return summary.rename(columns=names)


def box(values: pd.Series) -> pd.Series:
    """Compute box plot statistics: count, median, whiskers and number of outliers."""
    q1, median, q3 = values.quantile([0.25, 0.5, 0.75])
    inliers = values[values.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
    whiskers = {
        "whisker_low": min(inliers.min(), q1),
        "whisker_high": max(inliers.max(), q3),
    }
    return pd.Series(
        {
            "n": values.count(),
            "median": median,
            **whiskers,
            "n_outliers": values.count() - len(inliers),
        }
    )


def equal_bins(values: pd.Series, bins: int) -> pd.Series:
    """Assign each non-null value to an equal-width bin between the minimum and maximum."""
    valid = values.dropna()
    return (
        np.floor((valid - valid.min()) * bins / (valid.max() - valid.min()))
        .clip(upper=bins - 1)
        .astype(int)
    )


def chi_square(a: pd.Series, b: pd.Series) -> float:
    """Compute Pearson's chi-square statistic for independence, with Yates' correction for a 2x2 table."""
    observed = pd.crosstab(a, b).to_numpy()
    if min(observed.shape) < 2:
        return np.nan
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    return (
        np.maximum(np.abs(observed - expected) - 0.5 * (observed.size == 4), 0) ** 2
        / expected
    ).sum()


def one_way_f(values: pd.Series, levels: pd.Series) -> float:
    """Compute the one-way ANOVA F statistic over rows where both the value and the level are non-null."""
    values = values[levels.notna()].dropna()
    means = values.groupby(levels).transform("mean")
    n_groups = levels[values.index].nunique()
    ss_between = ((means - values.mean()) ** 2).sum()
    ss_within = ((values - means) ** 2).sum()
    return (
        ss_between / (n_groups - 1) / (ss_within / (len(values) - n_groups))
        if n_groups > 1 and ss_within
        else np.nan
    )


def pooled_z(first: pd.Series, second: pd.Series) -> float:
    """Compute the pooled two-proportion z statistic for two boolean samples."""
    pooled_rate = pd.concat([first, second]).mean()
    if first.empty or second.empty or pooled_rate in (0, 1):
        return np.nan
    return (first.mean() - second.mean()) / np.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / len(first) + 1 / len(second))
    )
