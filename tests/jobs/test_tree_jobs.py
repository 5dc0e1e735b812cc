"""Test the decision tree and ensemble jobs for consistency with their source tables and for holdout performance."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tablewright.plans.churn import classifiers
from tablewright.plans.churn.exploration import FEATURES
from tablewright.plans.hotels.cancellations import hotel_tree_study
from tablewright.sources.outputs import read_output
from tablewright.sources.tables import read_table
from tests.brute_force import roc_auc
from tests.jobs import prepared, reports
from tests.support import to_indexed_pandas, load


def youden_index(results: pd.DataFrame) -> pd.Series:
    """Return recall minus the false positive rate. A random classifier scores 0."""
    return results.tp / results.positives - results.fp / (results.n - results.positives)


def majority_share(labels: pd.Series) -> float:
    return labels.value_counts(normalize=True).max()


def assert_class_sizes(results: pd.DataFrame, class_counts: pd.Series) -> None:
    assert set(zip(results.n, results.positives)) == {
        (class_counts.sum(), class_counts[1])
    }


def settings_tried(spark, out_dir: str, job_name: str) -> dict[str, int]:
    """Count distinct hyperparameter sets per model, asserting five folds per trial and one best trial per model."""
    trials = read_output(spark, out_dir, job_name, "settings_tried").toPandas()
    assert set(trials.fold_scores.map(len)) == {5} and set(
        trials.groupby("model").best.sum()
    ) == {1}
    assert trials[trials.best].dropped_at.isna().all()
    return trials.groupby("model").settings.nunique().to_dict()


def test_hotel_tree_study(spark, data_dir, out_dir, tables_of):
    test_metrics = to_indexed_pandas(
        hotel_tree_study(spark, data_dir, out_dir), "split", "model"
    ).loc["test"]
    features, label = prepared.bookings(data_dir)
    assert_class_sizes(test_metrics, label[~prepared.is_train(features)].value_counts())
    assert (
        youden_index(test_metrics)
        >= pd.Series({"full": 0.25, "post_pruned": 0.35, "pre_pruned": 0.35})
    ).all()
    assert (
        read_output(spark, out_dir, "hotel_tree_study", "settings_tried").count()
        == 3 * 4 * 4
    )
    reports.assert_tree_study(tables_of("hotel_tree_study"), "pre_pruned", "lead_time")
    assert (
        tables_of("hotel_tree_study")("class_shares").groupby("label").n.sum()[1]
        == label.sum()
    )


def test_churn_feature_importances(spark, data_dir):
    importance = (
        to_indexed_pandas(
            classifiers.forest_feature_importance(spark, data_dir), "place"
        )
        .set_index("feature")
        .importance
    )
    assert (
        len(importance) == 15
        and importance.is_monotonic_decreasing
        and importance.sum() == pytest.approx(1)
    )
    assert importance[["day_mins", "day_charge", "custserv_calls"]].sum() >= 0.5
    assert importance.filter(regex="night|account_length").max() < 0.05


def test_churn_analysis(spark, data_dir, out_dir, tables_of):
    test_metrics = to_indexed_pandas(
        classifiers.churn_analysis_job(spark, data_dir, out_dir), "split", "model"
    ).loc["test"]
    ingestion_stats = to_indexed_pandas(
        read_output(spark, out_dir, "churn_analysis_job", "intake"), "origin"
    )
    assert (
        list(test_metrics.n)
        == list(test_metrics.tp + test_metrics.fp + test_metrics.fn + test_metrics.tn)
        == 3 * [ingestion_stats.n_rows["test"]]
    )
    assert (
        test_metrics.accuracy
        >= (test_metrics.fp + test_metrics.tn) / test_metrics.n + 0.04
    ).all()
    load_output = tables_of("churn_analysis_job")
    reports.assert_predictions(load_output("predictions"), test_metrics)
    reports.assert_importances(load_output("forest_importances"), "custserv_calls|day_")
    train_df = (
        load_output("records").query("origin == 'train' and status == 'ok'").dropna()
    )
    expected_corr = pytest.approx(train_df.day_mins.corr(train_df.churn))
    assert (
        load_output("churn_correlations").set_index("feature").r["day_mins"]
        == expected_corr
    )
    assert (
        load_output("correlations")
        .set_index(["column_a", "column_b"])
        .r["churn", "day_mins"]
        == expected_corr
    )
    assert load_output("sizes").eval("sample == train + validation").all()

    accounts = load_output("records").query("origin == 'train' and status == 'ok'")
    numeric_summary, text_summary = (
        load_output(name).set_index("column_name")
        for name in ("number_summary", "text_summary")
    )
    np.testing.assert_allclose(
        numeric_summary, accounts[numeric_summary.index].describe().T
    )
    assert (
        text_summary.n_distinct.to_dict()
        == accounts[["state_code", "phone"]].nunique().to_dict()
    )
    chart_counts = (
        load_output("charts").set_index(["chart", "churn", "level"]).n.sort_index()
    )
    assert (
        chart_counts["day_mins"].groupby("churn").sum().to_dict()
        == accounts.churn.value_counts().to_dict()
    )
    for chart in ("vmail_plan", "intl_plan", "area_code"):
        assert (
            chart_counts[chart].to_dict()
            == accounts.groupby(["churn", chart]).size().to_dict()
        )


def test_churn_class_report(spark, data_dir, out_dir, tables_of):
    report = to_indexed_pandas(
        classifiers.churn_class_report(spark, data_dir, out_dir),
        "split",
        "label",
        "model",
    )
    n_churned = (
        load(data_dir, "telecom_accounts")
        .dropna(subset=FEATURES)
        .query("origin == 'train'")
        .churn.sum()
    )
    assert len(report) == 24
    assert set(report.support["test", "1"]) == {n_churned // 5}
    assert set(report.support["validation", "1"]) == {(n_churned - n_churned // 5) // 5}
    assert (report.f1["test", "1"] >= 0.55).all()
    predictions, accuracy = map(
        tables_of("churn_class_report"), ("predictions", "accuracy")
    )
    reports.assert_predictions(
        predictions, accuracy.query("split == 'test'").set_index("model")
    )


def test_stacked_classifier_scores(spark, data_dir, out_dir, tables_of):
    scores = to_indexed_pandas(
        classifiers.stacked_classifier(spark, data_dir, out_dir), "account_id"
    )
    coefficients = (
        tables_of("stacked_classifier")("combiner").set_index("term").coefficient
    )
    np.testing.assert_allclose(
        scores.probability,
        1 / (1 + np.exp(-scores.assign(const=1)[coefficients.index] @ coefficients)),
    )
    test_df = (
        load(data_dir, "telecom_accounts")
        .dropna(subset=FEATURES)
        .query("origin == 'test'")
    )
    assert scores.churn.equals(test_df.churn)
    assert scores.drop(columns="churn").stack().between(0, 1).all()
    assert roc_auc(scores.churn, scores.probability) >= 0.84
