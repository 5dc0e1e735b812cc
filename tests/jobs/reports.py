"""Shared assertions that validate study output tables by recomputing them from the underlying rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import roc_auc

Reader = Callable[[str], pd.DataFrame]


def assert_importances(importances: pd.DataFrame, top_feature_pattern: str) -> None:
    """Assert that importances sum to one and rank in descending order, and the top feature matches the pattern."""
    ranked = importances.sort_values("place")
    assert (
        ranked.importance.sum() == pytest.approx(1)
        and ranked.importance.is_monotonic_decreasing
    )
    assert ranked.feature.str.match(top_feature_pattern).iloc[0], ranked.feature.iloc[0]


def assert_confusion_matrix(
    matrix: pd.DataFrame, actual: pd.Series, predicted: pd.Series
) -> None:
    """Assert that all four confusion matrix counts match the actual and predicted labels."""
    expected = {
        (a, p): ((actual == a) & (predicted == p)).sum() for a in (0, 1) for p in (0, 1)
    }
    assert matrix.set_index(["actual", "predicted"]).n.to_dict() == expected


def assert_predictions(predictions: pd.DataFrame, test_results: pd.DataFrame) -> None:
    """Assert that the test predictions reproduce each model's true and false positive counts."""
    assert (predictions.predicted == (predictions.score > 0.5)).all()
    predicted_positives = (
        predictions.query("split == 'test' and predicted == 1").groupby("model").label
    )
    assert predicted_positives.sum().to_dict() == test_results.tp.to_dict()
    assert (
        predicted_positives.size() - predicted_positives.sum()
    ).to_dict() == test_results.fp.to_dict()


def assert_regressor_study(
    read_table: Reader, test_results: pd.DataFrame, top_feature_pattern: str
) -> None:
    """Assert that the test predictions and model comparison match the reported metrics, and validate importances."""
    errors = (
        read_table("predictions")
        .query("split == 'test'")
        .eval("miss = abs(actual - predicted)")
    )
    assert errors.groupby("model").miss.mean().to_dict() == pytest.approx(
        test_results.mae.to_dict()
    )
    comparison = read_table("side_by_side").set_index(["split", "metric"])
    assert comparison.loc["test", "r2"].to_dict() == test_results.r2.to_dict()
    assert_importances(read_table("importances"), top_feature_pattern)


def assert_linear_study(read_table: Reader, target: pd.Series) -> None:
    """Validate a linear regression's residuals, error metrics and diagnostics against the training target."""
    train = read_table("residuals").query("split == 'train'")
    assert sorted(train.actual) == sorted(target)
    assert list(train.residual) == pytest.approx(list(train.actual - train.fitted))
    rmse = read_table("metrics").set_index(["model", "split"]).rmse
    assert (
        rmse["first", "train"]
        <= rmse["final", "train"]
        == pytest.approx(np.mean(train.residual**2) ** 0.5)
    )
    skewness = np.mean((train.residual / train.residual.std(ddof=0)) ** 3)
    assert read_table("residual_jarque_bera").skewness.item() == pytest.approx(skewness)
    assert (
        read_table("residual_probability_plot").sample_value.max()
        == train.residual.max()
    )
    assert read_table("equal_variance").eval("n_first + n_second").item() == len(train)


def assert_logit_study(read_table: Reader, labels: pd.Series) -> None:
    """Validate a logistic regression's probabilities, curves and confusion matrices against the training labels."""
    train = read_table("probabilities").query("split == 'train'")
    class_shares, curve, auc_scores, matrices, metrics = (
        read_table(name).query("split == 'train'")
        for name in (
            "class_shares",
            "curves",
            "roc_areas",
            "confusion_matrices",
            "threshold_metrics",
        )
    )
    assert sorted(train.label) == sorted(labels)
    assert class_shares.set_index("label").share[1] == pytest.approx(labels.mean())
    assert (
        set(curve.threshold) == set(train.probability)
        and curve.tp.max() == labels.sum()
    )
    assert auc_scores.auc.item() == pytest.approx(
        roc_auc(train.label, train.probability)
    )
    for rule, threshold, recall in metrics[["rule", "threshold", "recall"]].itertuples(
        index=False
    ):
        assert_confusion_matrix(
            matrices[matrices.rule == rule], train.label, train.probability > threshold
        )
        assert recall == pytest.approx(
            np.mean(train.probability[train.label == 1] > threshold)
        )
    assert len(read_table("variance_inflation")) + 1 >= read_table("fits").terms.max()
    assert len(read_table("coefficients")) == read_table("fits").terms.min()


def assert_tree_study(
    read_table: Reader, tuned_model: str, top_feature_pattern: str
) -> None:
    """Assert that both pruned trees' rules match their training results and the post-pruned size is on the pruning path."""
    train = read_table("comparison").query("split == 'train'").set_index("model")
    for name in (tuned_model, "post_pruned"):
        rules = read_table(f"{name}_rules")
        assert list(
            rules[rules.predicted == 1][["n_positive", "n_negative"]].sum()
        ) == list(train.loc[name, "tp":"fp"])
        assert_importances(read_table(f"{name}_importances"), top_feature_pattern)
    assert len(read_table("post_pruned_rules")) in set(
        read_table("pruning_path").leaves
    )
    assert_importances(read_table("full_importances"), ".")
