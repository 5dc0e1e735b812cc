"""Shared training and reporting helpers for modelling studies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, explode_variants
from tablewright.models.examples import (
    EQUAL_WEIGHTS,
    ClassWeights,
    Examples,
    Model,
    importance_table,
    score_table,
)
from tablewright.models.linear import LinearFit, goldfeld_quandt, with_residuals
from tablewright.models.logistic import (
    LogisticData,
    LogitFit,
    elimination_table,
    sigmoid,
)
from tablewright.models.trees import UNPRUNED_DEPTH, CountedTree, TreeSettings
from tablewright.models.tuning import FoldTrees, best_step, best_trial, trial_table
from tablewright.operators.encoding import Design
from tablewright.operators.evaluation import (
    CLASS_METRICS,
    binarize,
    confusion_counts,
    confusion_matrix,
    curve_summary,
    regression_metrics,
    threshold_curve,
    with_class_metrics,
)
from tablewright.operators.grouping import level_shares
from tablewright.operators.normality import jarque_bera, probability_plot, shapiro_wilk
from tablewright.operators.quantiles import Distribution
from tablewright.runtime import materialize
from tablewright.sources.outputs import JobOutput
from tablewright.sources.tables import literal_table

IS_TRAIN = "split = 'train'"
# Hyperparameter search space for bagged trees.
BAGGING_PARAM_GRID = {
    "tree_feature_share": [0.7, 0.8, 0.9, 1.0],
    "row_share": [0.7, 0.8, 0.9, 1.0],
    "members": [10, 20, 30, 40, 50],
}


def split_examples(
    df: DataFrame,
    key: str,
    label: str,
    design: Design | None = None,
    regression: bool = False,
) -> Examples:
    """Build ``Examples`` from null-free rows with a ``split`` column.

    By default, all columns except the key, label and split are features, with encodings learned from the train split.
    """
    if design is None:
        design = Design.of_all_columns(
            df.where(IS_TRAIN), exclude=[key, label, "split"]
        )
    return Examples.of(df, key, design, label, ["split"], regression)


def report_linear_study(
    out: JobOutput,
    df: DataFrame,
    key: str,
    design: Design,
    target: str,
    initial_fit: LinearFit,
    final_fit: LinearFit,
    shapiro: bool,
) -> DataFrame:
    """Write both models' error metrics per split and the final model's residual diagnostics; return its coefficients.

    Writes ``coefficients``, ``metrics``, ``residuals``, ``equal_variance`` and two normality checks.
    ``shapiro`` adds the Shapiro-Wilk test, which sorts all residuals and reports a p-value only for n <= 5,000.
    """
    predictions = explode_variants(
        {
            "model": F.lit(name),
            "terms": F.lit(len(fit.terms)),
            "fitted": design.weighted_sum(fit.coefficients),
        }
        for name, fit in (("first", initial_fit), ("final", final_fit))
    )
    scored = df.select("split", col(target), predictions)
    train = df.where(IS_TRAIN)
    out.report(
        "metrics",
        regression_metrics(
            scored, target, "fitted", F.col("terms"), ["model", "terms", "split"]
        ),
    )
    out.report(
        "equal_variance",
        lambda: goldfeld_quandt(train, design, target, {key: [key]}, final_fit.terms),
    )

    columns = [key, "split", "actual", "fitted", "residual"]
    residuals = out.store(
        "residuals", with_residuals(df, design, final_fit, target).select(columns)
    ).where(IS_TRAIN)
    out.report("residual_jarque_bera", jarque_bera(residuals, "residual"))
    if shapiro:
        out.report(
            "residual_shapiro_wilk",
            lambda: shapiro_wilk(Distribution.of(residuals, "residual")),
        )
    out.report(
        "residual_probability_plot", lambda: probability_plot(residuals, "residual")
    )
    return out.store("coefficients", final_fit.coefficient_table(out.spark)).select(
        "term", "coefficient", "std_error"
    )


class LogitStudy(NamedTuple):
    """A reduced logistic model, all rows scored with its ``probability``, and thresholds tuned on the train split."""

    fit: LogitFit
    scored: DataFrame
    roc_threshold: float | None
    pr_threshold: float | None


def run_logit_study(
    out: JobOutput, df: DataFrame, key: str, left_out: Sequence[str] = ()
) -> LogitStudy:
    """Fit a logistic regression of ``label`` on the other columns, keeping only the significant terms.

    Expects null-free rows with a ``split`` column. Writes ``class_shares``, ``variance_inflation``, the
    intermediate ``fits`` with their convergence status, per-row ``probabilities``, and the ``curves`` and
    ``roc_areas`` for both splits.
    """
    df = materialize(df)
    train = df.where(IS_TRAIN)
    out.report("class_shares", lambda: level_shares(df, "label", ["split"]))
    design = Design.of_all_columns(
        train, [key, "label", "split"], constant=True
    ).without(*left_out)
    with LogisticData.hold(train, design.columns(), "label") as data:
        out.report(
            "variance_inflation", partial(data.least_squares.inflation_table, out.spark)
        )
        fits = data.eliminate()
    out.report("fits", elimination_table(out.spark, fits))

    probability = sigmoid(design.weighted_sum(fits[-1].coefficients)).alias(
        "probability"
    )
    scored = out.store("probabilities", df.select(key, "split", "label", probability))
    curves = out.store(
        "curves", threshold_curve(scored, "probability", "label", ["split"])
    )
    auc_summary = out.store("roc_areas", curve_summary(curves, ["split"]))
    thresholds = auc_summary.where(IS_TRAIN).select(
        "roc_threshold", "pr_threshold"
    ).first() or (None, None)
    return LogitStudy(fits[-1], scored, *thresholds)


def report_thresholds(
    out: JobOutput, scored: DataFrame, rules: Mapping[str, float | None]
) -> DataFrame:
    """Write ``confusion_matrices`` and ``threshold_metrics`` per threshold rule and split, and return the metrics."""
    thresholds = explode_variants(
        {"rule": F.lit(rule), "threshold": F.lit(value).cast("double")}
        for rule, value in rules.items()
    )
    group_cols = ["rule", "split", "threshold"]
    counts = confusion_counts(
        scored.select("*", thresholds),
        "label",
        binarize("probability", F.col("threshold")),
        group_cols,
    )
    metrics = out.store("threshold_metrics", with_class_metrics(counts))
    out.report("confusion_matrices", confusion_matrix(metrics, group_cols))
    return metrics.select(*group_cols, "n", *CLASS_METRICS)


def _report_comparison(out: JobOutput, counts: DataFrame) -> DataFrame:
    metrics = out.store("comparison", with_class_metrics(counts))
    return metrics.select(
        "model", "split", "n", "positives", "tp", "fp", *CLASS_METRICS
    )


def report_predictions(
    out: JobOutput, examples: Examples, models: Mapping[str, Model], key: str
) -> DataFrame:
    """Write every row's split and each classifier's prediction; return the confusion counts per model and split."""
    scores = score_table(examples, models).withColumnRenamed("key", key)
    predictions = out.store(
        "predictions", scores.withColumn("predicted", binarize("score"))
    )
    return confusion_counts(predictions, "label", "predicted", ["model", "split"])


def compare_classifiers(
    out: JobOutput, examples: Examples, models: Mapping[str, Model], key: str
) -> DataFrame:
    """Write the predictions; return counts and metrics per model and split."""
    return _report_comparison(out, report_predictions(out, examples, models, key))


def run_tree_study(
    out: JobOutput,
    examples: Examples,
    tuned_name: str,
    candidates: Sequence[TreeSettings],
    metric: str,
    class_weights: ClassWeights = EQUAL_WEIGHTS,
) -> DataFrame:
    """Compare an unpruned tree, the best of ``candidates`` and a cost-complexity pruned tree on train and test.

    The last two are selected by five-fold cross-validation of ``metric`` on the train split, and are the only
    ones to use ``class_weights``. Writes ``comparison``, ``settings_tried``, ``pruning_path``, each tree's feature
    importances and the pruned trees' decision rules.
    """
    spark = out.spark
    unpruned = TreeSettings(UNPRUNED_DEPTH)
    fit_tree = partial(CountedTree.grow, examples, F.expr(IS_TRAIN))
    tasks = {
        weights: partial(fit_tree, unpruned, weights)
        for weights in (EQUAL_WEIGHTS, class_weights)
    }
    tasks["folds"] = partial(
        FoldTrees,
        examples.split("train"),
        [*candidates, unpruned],
        class_weights=class_weights,
    )
    models = examples.side_by_side(tasks)

    trials = models["folds"].trials(candidates, metric)
    out.report("settings_tried", trial_table(spark, {tuned_name: trials}))
    cv_scores = models["folds"].pruning_scores(models[class_weights], unpruned, metric)
    step_scores = literal_table(
        spark, enumerate(cv_scores), f"step int, cross_validated_{metric} double"
    )
    column_renames = {
        "fitted_score": f"train_{metric}",
        "held_out_score": f"test_{metric}",
    }
    pruning_path = (
        models[class_weights]
        .path_table(spark, metric)
        .withColumnsRenamed(column_renames)
    )
    out.report("pruning_path", pruning_path.join(step_scores, "step"))

    trees = {
        "full": models[EQUAL_WEIGHTS],
        tuned_name: fit_tree(best_trial(trials).settings, class_weights),
        "post_pruned": models[class_weights].pruned(best_step(cv_scores)),
    }
    records = []
    for name, tree in trees.items():
        out.report(
            f"{name}_importances", importance_table(examples, tree.importances())
        )
        if name != "full":
            out.report(f"{name}_rules", tree.rule_table(spark))
        for split, counts in (("train", tree.fitted), ("test", tree.held_out)):
            records.append((name, split, sum(counts), counts.tp + counts.fn, *counts))
    schema = "model string, split string, n bigint, positives bigint, tp bigint, fp bigint, fn bigint, tn bigint"
    return _report_comparison(out, literal_table(spark, records, schema))
