"""Model evaluation: confusion matrices, classification and regression metrics, exact curves and thresholds.

Labels and predicted classes are 0 or 1, with 1 as the positive class. Include the model and split columns in
``by`` to compare any number of them in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnOrName,
    col,
    cols,
    explode_variants,
    alias_columns,
)
from tablewright.functions.numbers import (
    positive_or_null,
    ratio,
    ratio_or_zero,
    variance,
)
from tablewright.operators.ordering import with_running_totals

# The (actual, predicted) classes for each cell of the confusion matrix.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
CLASS_METRICS = ("accuracy", "recall", "precision", "f1")


def binarize(score: ColumnOrName, threshold: Column | float = 0.5) -> Column:
    """Return 1 where the score is strictly above the threshold, otherwise 0."""
    return (col(score) > threshold).cast("int")


def confusion_counts(
    df: DataFrame, label: ColumnOrName, predicted: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``positives``, ``tp``, ``fp``, ``fn`` and ``tn`` per group."""
    cell_exprs = {
        name: F.count_if((col(label) == y_true) & (col(predicted) == y_pred))
        for name, (y_true, y_pred) in CONFUSION_CELLS.items()
    }
    total_exprs = {"n": F.count("*"), "positives": F.count_if(col(label) == 1)}
    return df.groupBy(cols(by)).agg(*alias_columns({**total_exprs, **cell_exprs}))


def _class_metric_exprs() -> dict[str, dict[str, Column]]:
    """Build count and metric expressions for classes '0' and '1' and their 'macro' and 'weighted' averages."""

    def build_class_metrics(
        true_positives: Column, false_positives: Column, false_negatives: Column
    ) -> dict[str, Column]:
        support = true_positives + false_negatives
        predicted = true_positives + false_positives
        return {
            "support": support,
            "predicted": predicted,
            "correct": true_positives,
            "precision": ratio_or_zero(true_positives, predicted),
            "recall": ratio_or_zero(true_positives, support),
            "f1": ratio_or_zero(2 * true_positives, support + predicted),
        }

    tp, fp, fn, tn = cols(CONFUSION_CELLS)
    negative_class = build_class_metrics(tn, fn, fp)
    positive_class = build_class_metrics(tp, fp, fn)

    def average_metrics(positive_weight: Column | float) -> dict[str, Column]:
        counts = {
            name: negative_class[name] + positive_class[name]
            for name in ("support", "predicted", "correct")
        }
        metrics = ("precision", "recall", "f1")
        return counts | {
            name: (1 - positive_weight) * negative_class[name]
            + positive_weight * positive_class[name]
            for name in metrics
        }

    weighted_avg = average_metrics(
        ratio_or_zero(
            positive_class["support"],
            negative_class["support"] + positive_class["support"],
        )
    )
    return {
        "0": negative_class,
        "1": positive_class,
        "macro": average_metrics(0.5),
        "weighted": weighted_avg,
    }


def with_class_metrics(
    counts_df: DataFrame, metrics: Sequence[str] = CLASS_METRICS
) -> DataFrame:
    """Add classification metrics to :func:`confusion_counts` output. Undefined metrics are 0.

    Supported metrics are ``accuracy``, the positive class's ``recall``, ``precision`` and ``f1``, and the last
    three prefixed with ``macro_`` or ``weighted_``.
    """
    class_metrics = _class_metric_exprs()
    metric_exprs = {
        "accuracy": ratio_or_zero(F.col("tp") + F.col("tn"), "n"),
        **class_metrics["1"],
    }
    for average in ("macro", "weighted"):
        metric_exprs |= {
            f"{average}_{name}": expr for name, expr in class_metrics[average].items()
        }
    return counts_df.withColumns({name: metric_exprs[name] for name in metrics})


def class_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand each :func:`confusion_counts` row into four: one per class, plus the macro and weighted averages."""
    report_rows = explode_variants(
        {"label": F.lit(label), **metrics}
        for label, metrics in _class_metric_exprs().items()
    )
    return counts_df.select(*cols(by), report_rows)


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot :func:`confusion_counts` output to one row per cell, with its percentage of the group's rows."""
    cells = explode_variants(
        {
            "actual": F.lit(y_true),
            "predicted": F.lit(y_pred),
            "n": F.col(cell),
            "percent": 100 * ratio(cell, "n"),
        }
        for cell, (y_true, y_pred) in CONFUSION_CELLS.items()
    )
    return counts_df.select(*cols(by), cells)


def regression_metrics(
    df: DataFrame,
    actual: ColumnOrName,
    predicted: ColumnOrName,
    predictors: Column | int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n``, ``rmse``, ``mae``, ``r2``, ``adj_r2`` (given the number of ``predictors``) and ``mape`` per group.

    The percentage error divides by the signed actual value and skips rows where that value is zero.
    """
    error = col(actual) - col(predicted)
    n = F.count("*")
    r2 = 1 - ratio(F.sum(error * error), variance(actual) * (n - 1))
    return df.groupBy(cols(by)).agg(
        n.alias("n"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        r2.alias("r2"),
        (1 - ratio((1 - r2) * (n - 1), positive_or_null(n - predictors - 1))).alias(
            "adj_r2"
        ),
        F.avg(ratio(100 * F.abs(error), actual)).alias("mape"),
    )


def threshold_curve(
    df: DataFrame, score: ColumnOrName, label: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ROC and precision-recall curves, with one row per distinct score as ``threshold``.

    ``tp`` and ``fp`` count rows scoring at or above the threshold and determine ``tpr``, ``fpr`` and ``precision``.
    ``tp_tied`` and ``fp_tied`` count rows exactly at the threshold. ``positives`` and ``negatives`` are group totals.
    """
    valid_df = df.where(col(score).isNotNull() & col(label).isin(0, 1))
    score_counts_df = valid_df.groupBy(
        *cols(by), col(score).cast("double").alias("threshold")
    ).agg(
        F.count_if(col(label) == 1).alias("tp_tied"),
        F.count_if(col(label) == 0).alias("fp_tied"),
    )
    curve_df = with_running_totals(
        score_counts_df, [F.desc("threshold")], ["tp_tied", "fp_tied"], by
    ).withColumnsRenamed(
        {
            "tp_tied_running": "tp",
            "fp_tied_running": "fp",
            "tp_tied_total": "positives",
            "fp_tied_total": "negatives",
        }
    )
    precision = ratio("tp", F.col("tp") + F.col("fp"))
    return curve_df.withColumns(
        {
            "tpr": ratio("tp", "positives"),
            "fpr": ratio("fp", "negatives"),
            "precision": precision,
        }
    )


def curve_summary(curve_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC and two optimal thresholds from a :func:`threshold_curve`. All are null if a class is absent.

    ``roc_threshold`` maximises TPR - FPR (Youden's J, returned as ``roc_gap``), and ``pr_threshold`` brings
    precision closest to recall. Candidates are compared using integer arithmetic so that rounding errors
    cannot break ties. Ties resolve to the highest threshold.
    """
    tp, fp, positives, negatives = (
        F.col(name).cast("decimal(18, 0)")
        for name in ("tp", "fp", "positives", "negatives")
    )
    threshold = F.col("threshold")
    predicted_positives = tp + fp
    youden_j = (F.col("tpr") - F.col("fpr")).alias("gap")
    best_roc_point = F.max(
        F.struct(tp * negatives - fp * positives, threshold, youden_j)
    )
    # Represent |precision - recall| * positives as the integer and fractional parts of a quotient.
    numerator = tp * F.abs(positives - predicted_positives)
    integer_part = F.call_function("div", numerator, predicted_positives)
    fractional_part = (numerator % predicted_positives).cast(
        "double"
    ) / predicted_positives
    best_pr_point = F.max(
        F.when(tp > 0, F.struct(-integer_part, -fractional_part, threshold))
    )
    concordant_pairs = F.col("fp_tied") * (F.col("tp") - F.col("tp_tied") / 2)
    metric_exprs = {
        "auc": ratio(
            F.sum(concordant_pairs),
            F.max("positives").cast("double") * F.max("negatives"),
        ),
        "roc_threshold": best_roc_point["threshold"],
        "roc_gap": best_roc_point["gap"],
        "pr_threshold": best_pr_point["threshold"],
    }
    has_both_classes = (F.max("positives") > 0) & (F.max("negatives") > 0)
    n = F.coalesce(F.max(F.col("positives") + F.col("negatives")), F.lit(0)).alias("n")
    return curve_df.groupBy(cols(by)).agg(
        n,
        *[
            F.when(has_both_classes, expr).alias(name)
            for name, expr in metric_exprs.items()
        ],
    )


def comparison_table(
    metrics_df: DataFrame,
    models: Sequence[str],
    metric_names: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Pivot one row per ``model`` into one row per metric with a column per model, for side-by-side comparison."""
    cast_df = metrics_df.withColumns(
        {name: col(name).cast("double") for name in metric_names}
    )
    long_df = cast_df.unpivot(
        ["model", *cols(by)], cols(metric_names), "metric", "value"
    )
    return (
        long_df.groupBy(*cols(by), "metric")
        .pivot("model", list(models))
        .agg(F.max("value"))
    )
