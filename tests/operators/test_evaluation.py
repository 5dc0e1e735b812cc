from __future__ import annotations

import pytest

from tablewright.operators import evaluation
from tablewright.sources.tables import literal_table
from tests.support import to_indexed_pandas, records


@pytest.fixture(scope="module")
def counts(spark):
    """Confusion counts with 3 true positives, 1 false positive, 2 false negatives and 4 true negatives."""
    labelled_scores = 3 * [(1, 0.9)] + [(0, 0.6)] + 2 * [(1, 0.5)] + 4 * [(0, 0.1)]
    df = literal_table(spark, labelled_scores, "label int, score double")
    return evaluation.confusion_counts(df, "label", evaluation.binarize("score"))


def test_score_equal_to_threshold_is_classified_negative(counts):
    assert set(records(evaluation.confusion_matrix(counts))) == {
        (1, 1, 3, 30.0),
        (0, 1, 1, 10.0),
        (1, 0, 2, 20.0),
        (0, 0, 4, 40.0),
    }


def test_classification_metrics_and_report(counts):
    metrics = (
        evaluation.with_class_metrics(counts).select(*evaluation.CLASS_METRICS).first()
    )
    assert tuple(metrics) == pytest.approx((0.7, 0.6, 0.75, 2 / 3))
    report = to_indexed_pandas(evaluation.class_report(counts), "label")
    assert report.recall.to_dict() == pytest.approx(
        {"0": 0.8, "1": 0.6, "macro": 0.7, "weighted": 0.7}
    )
    assert report.f1["macro"] == pytest.approx((8 / 11 + 2 / 3) / 2)


def test_undefined_classification_metrics_are_zero(rows):
    counts_df = evaluation.confusion_counts(rows.where("label = 0"), "label", "label")
    assert evaluation.with_class_metrics(counts_df).select(
        *evaluation.CLASS_METRICS
    ).first() == (1, 0, 0, 0)


def test_regression_metrics_exclude_zero_targets_from_mape(spark):
    df = literal_table(
        spark,
        [(0.0, 1.0), (2.0, 1.0), (4.0, 4.0), (10.0, 8.0)],
        "actual double, predicted double",
    )
    metrics = evaluation.regression_metrics(
        df, "actual", "predicted", predictors=1
    ).first()
    assert tuple(metrics) == pytest.approx(
        (4, 1.5**0.5, 1, 1 - 6 / 56, 1 - 9 / 56, 70 / 3)
    )
    assert (
        evaluation.regression_metrics(df, "actual", "predicted", predictors=3)
        .first()
        .adj_r2
        is None
    )


def test_auc_is_null_for_single_class(rows, frame):
    summary = evaluation.curve_summary(
        evaluation.threshold_curve(rows.where("label = 1"), "tied", "label")
    ).first()
    assert tuple(summary) == (frame.label.sum(), None, None, None, None)


def test_comparison_table_pivots_models_into_columns(spark):
    metrics_df = literal_table(
        spark,
        [("a", "test", 0.5), ("b", "test", 0.7)],
        "model string, split string, f1 double",
    )
    assert evaluation.comparison_table(
        metrics_df, ["a", "b"], ["f1"], ["split"]
    ).collect() == [("test", "f1", 0.5, 0.7)]
