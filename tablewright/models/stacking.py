"""Stacked generalisation (Wolpert, 1992): a logistic regression meta-model trained on base model scores."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.models.examples import Examples, Learner, Model, fit_all, with_scores
from tablewright.models.logistic import LogisticData, LogitFit, sigmoid
from tablewright.models.tuning import FOLDS
from tablewright.operators.encoding import Design
from tablewright.runtime import materialize


@dataclass(frozen=True)
class StackedModel:
    """Base models fitted on all examples, and a meta-model (``combiner``) fitted on out-of-fold scores."""

    bases: dict[str, Model]
    design: Design
    combiner: LogitFit

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a score column named after each base model, and the stacked class 1 probability as ``output_col``."""
        probability = sigmoid(self.design.weighted_sum(self.combiner.coefficients))
        return with_scores(df, self.bases).withColumn(output_col, probability)


def fit_stack(
    examples: Examples, learners: Mapping[str, Learner], n_folds: int = FOLDS
) -> StackedModel:
    """Fit a stacked ensemble, training the meta-model only on out-of-fold scores to avoid leakage."""
    cv_data = examples.with_folds(n_folds)
    # Fold 0 is empty, so holding it out fits the final base models alongside the per-fold models.
    jobs = {
        fold: partial(fit_all, cv_data.where(F.col("fold") != fold), learners)
        for fold in range(n_folds + 1)
    }
    fold_models = examples.side_by_side(jobs)
    final_models = fold_models.pop(0)
    scores = [
        with_scores(cv_data.rows.where(F.col("fold") == fold), models)
        for fold, models in fold_models.items()
    ]
    out_of_fold = materialize(reduce(DataFrame.unionByName, scores).drop("features"))
    design = Design.learn(out_of_fold, list(learners), constant=True)
    with LogisticData.hold(out_of_fold, design.columns(), "label", ridge=1.0) as data:
        return StackedModel(final_models, design, data.fit_all_terms()[0])
