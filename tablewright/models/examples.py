"""Training data format, shared protocols and helpers for tree and ensemble models."""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, col, cols, columns_except
from tablewright.operators.blocks import arrow_to_matrix, matrix_to_arrow
from tablewright.operators.encoding import Design
from tablewright.operators.sampling import stratified_folds
from tablewright.runtime import (
    MAX_CONCURRENT_JOBS,
    Key,
    Result,
    run_concurrently,
    materialize,
)
from tablewright.sources.tables import literal_table

ClassWeights = tuple[float, float]
# A prediction function that maps an (n_features, n_samples) array to one score per sample.
Predictor = Callable[[np.ndarray], np.ndarray]

EQUAL_WEIGHTS: ClassWeights = (1.0, 1.0)
SEED = 1
# Small tables are split across a few tasks; larger tables get more tasks to keep the partition size bounded.
SMALL_TASK_ROWS = 10_000
SMALL_TABLE_TASKS = 8
FULL_TASK_ROWS = 500_000
# A fit leaves cores idle between passes, so several queued tasks are needed to keep each core busy.
QUEUED_TASKS_PER_CORE = 4


def task_count(n_rows: int) -> int:
    """Return the number of tasks for an iterative job over ``n_rows`` rows, independent of cluster size."""
    return max(
        1,
        min(SMALL_TABLE_TASKS, math.ceil(n_rows / SMALL_TASK_ROWS)),
        math.ceil(n_rows / FULL_TASK_ROWS),
    )


@dataclass(frozen=True)
class Examples:
    """A materialized dataset with a unique ``key``, a ``features`` vector and a ``label``.

    MLlib's random sampling depends on partition and row position. Rows are therefore partitioned and sorted by
    key, which makes fits reproducible regardless of the source's ordering and partitioning.

    ``size`` is the number of materialized rows.
    """

    rows: DataFrame
    design: Design
    regression: bool
    size: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        design: Design,
        label: ColumnOrName,
        keep: Sequence[str] = (),
        regression: bool = False,
        features: Column | None = None,
    ) -> Examples:
        """Materialize the design's terms with a 0/1 label, or any numeric label for ``regression``.

        Pass ``features`` if ``df`` already contains the terms as an array.
        """
        features = design.array() if features is None else features
        n_rows = df.count()
        # Declaring the vector size and class count saves MLlib a pass over the data in every fit.
        features_metadata = {"ml_attr": {"num_attrs": len(design.terms)}}
        label_metadata = (
            {} if regression else {"ml_attr": {"type": "nominal", "num_vals": 2}}
        )
        labelled = df.select(
            col(key).alias("key"),
            array_to_vector(features).alias("features", metadata=features_metadata),
            col(label).cast("double").alias("label", metadata=label_metadata),
            *cols(keep),
        )
        partitioned = labelled.repartition(
            task_count(n_rows), "key"
        ).sortWithinPartitions("key")
        return cls(materialize(partitioned), design, regression, n_rows)

    @property
    def feature_names(self) -> list[str]:
        """The name of each element of ``features``."""
        return self.design.names

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    @property
    def fits_at_once(self) -> int:
        """The concurrent fit limit: just enough to saturate the cores, as each fit caches its own copy of the data."""
        capacity = (
            QUEUED_TASKS_PER_CORE
            * self.spark.sparkContext.defaultParallelism
            // task_count(self.size)
        )
        return max(1, min(capacity, MAX_CONCURRENT_JOBS))

    def side_by_side(
        self, jobs: Mapping[Key, Callable[[], Result]]
    ) -> dict[Key, Result]:
        """Run independent training jobs concurrently, at most :attr:`fits_at_once` at a time."""
        return run_concurrently(self.spark, jobs, self.fits_at_once)

    def where(self, condition: Column) -> Examples:
        """Filter the examples by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def split(self, *names: str) -> Examples:
        """Return the examples whose ``split`` column (retained via ``keep``) is one of ``names``."""
        return self.where(F.col("split").isin(*names))

    def with_folds(self, n_folds: int) -> Examples:
        """Add a 1-based ``fold`` column, stratified by label for classification."""
        folds_df = stratified_folds(
            self.rows, "key", [] if self.regression else ["label"], n_folds
        )
        return replace(self, rows=materialize(folds_df))

    def balanced_weights(self) -> ClassWeights:
        """Return weights for classes 0 and 1 that give both classes the same total weight."""
        counts = self.rows.agg(
            F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
        ).first()
        negative, positive = (
            sum(counts) / (2 * count) if count else 1.0 for count in counts
        )
        return negative, positive

    def weighted(self, class_weights: ClassWeights) -> DataFrame:
        """Return the rows with their class weight in a ``weight`` column."""
        negative, positive = map(float, class_weights)
        return self.rows.withColumn(
            "weight", F.when(F.col("label") == 1, positive).otherwise(negative)
        )


class Scorer(Protocol):
    """An object that computes predictions from the ``features`` column."""

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the probability of class 1, or the predicted value for regression."""


class Model(Scorer, Protocol):
    """A fitted model."""

    def importances(self) -> np.ndarray:
        """Return the feature importances, on an arbitrary scale."""

    def stages(self, input_cols: Sequence[str]) -> list[Transformer]:
        """Return standard MLlib stages that add ``prediction`` from ``input_cols``, one column per feature."""


class Learner(Protocol):
    """An estimator and its hyperparameters, as a frozen dataclass.

    If ``STAGED_BY`` names its tree count parameter, its model provides ``after(trees)``. A learner that can fit
    several folds and configurations in shared passes provides ``fit_together(examples, learners, holdout_folds)``,
    plus a ``recipe(regression, fold)`` for building its model inside a task.
    """

    def fit(self, examples: Examples) -> Model:
        """Fit a model on all of ``examples``."""


def group_learners_by_pass(learners: Mapping[Key, Learner]) -> list[tuple[Key, ...]]:
    """Group the keys of learners that can be fitted in the same passes over the data."""
    groups = []
    for learner_type in dict.fromkeys(map(type, learners.values())):
        keys = [
            key for key, learner in learners.items() if type(learner) is learner_type
        ]
        groups += [tuple(keys)] if hasattr(learner_type, "fit_together") else zip(keys)
    return groups


def fit_group(
    examples: Examples, learners: Sequence[Learner], holdout_folds: Sequence[int | None]
) -> list[Model]:
    """Fit one group from :func:`group_learners_by_pass`, excluding each learner's holdout fold, if any."""
    if hasattr(learners[0], "fit_together"):
        return learners[0].fit_together(examples, learners, holdout_folds)
    train_sets = [
        examples if fold is None else examples.where(F.col("fold") != fold)
        for fold in holdout_folds
    ]
    return [learner.fit(train_set) for learner, train_set in zip(learners, train_sets)]


def fit_all(examples: Examples, learners: Mapping[str, Learner]) -> dict[str, Model]:
    """Fit several learners concurrently."""

    def fit(names: Sequence[str]) -> dict[str, Model]:
        return dict(
            zip(
                names,
                fit_group(
                    examples, [learners[name] for name in names], [None] * len(names)
                ),
            )
        )

    jobs = {names: partial(fit, names) for names in group_learners_by_pass(learners)}
    models = ChainMap(*examples.side_by_side(jobs).values())
    return {name: models[name] for name in learners}


def with_feature_sql(df: DataFrame, output_col: str, sql: str) -> DataFrame:
    """Add ``output_col`` from a SQL expression over the feature array ``_x``."""
    return (
        df.withColumn("_x", vector_to_array(F.col("features")))
        .withColumn(output_col, F.expr(sql))
        .drop("_x")
    )


def prediction_array(predictors: Sequence[Predictor]) -> Column:
    """Return an array column with each predictor's score for ``features``.

    Uses a UDF because the SQL for thousands of tree nodes would be too large to compile.
    """

    def predict(vectors: pa.Array) -> pa.Array:
        columns = np.ascontiguousarray(arrow_to_matrix(vectors).T)
        return matrix_to_arrow(
            np.column_stack([predictor(columns) for predictor in predictors])
        )

    return F.arrow_udf(predict, "array<double>").asNondeterministic()(
        vector_to_array(F.col("features"))
    )


def with_scores(df: DataFrame, models: Mapping[str, Scorer]) -> DataFrame:
    """Add a score column named after each model. Models with a ``predictor`` share a single Python UDF call."""
    scored = df
    udf_model_names = [
        name for name, model in models.items() if hasattr(model, "predictor")
    ]
    if udf_model_names:
        scored = df.withColumn(
            "_shared",
            prediction_array([models[name].predictor for name in udf_model_names]),
        )
        scored = scored.withColumns(
            {name: F.col("_shared")[i] for i, name in enumerate(udf_model_names)}
        )
    for name, model in models.items():
        if name not in udf_model_names:
            scored = model.score(scored, name)
    return scored.select(cols(dict.fromkeys([*df.columns, *models])))


def score_table(examples: Examples, models: Mapping[str, Scorer]) -> DataFrame:
    """Return one row per example and ``model`` with its ``score``, computed in a single pass."""
    id_cols = columns_except(examples.rows, "features")
    return with_scores(examples.rows, models).unpivot(
        cols(id_cols), cols(models), "model", "score"
    )


def as_pipeline(design: Design, model: Model) -> PipelineModel:
    """Export the model and its feature preprocessing as a pipeline that loads and runs without this library."""
    term_exprs = {f"_term{i}": term.sql for i, term in enumerate(design.terms)}
    terms = ", ".join(f"{sql} as {name}" for name, sql in term_exprs.items())
    return PipelineModel(
        [
            SQLTransformer(statement=f"select *, {terms} from __THIS__"),
            *model.stages(list(term_exprs)),
        ]
    )


def sql_stages(
    input_cols: Sequence[str], score_sql: str, regression: bool
) -> list[Transformer]:
    """Build :meth:`Model.stages` from ``score_sql``, a SQL expression over the feature array ``_x``."""
    prediction = score_sql if regression else f"double({score_sql} > 0.5)"
    subquery = f"select *, array({', '.join(input_cols)}) as _x from __THIS__"
    return [
        SQLTransformer(
            statement=f"select * except (_x), {prediction} as prediction from ({subquery})"
        )
    ]


def importance_table(examples: Examples, importances: np.ndarray) -> DataFrame:
    """Rank features by normalised importance, breaking ties by name. Importances are uniform if all are zero."""
    weights = importances if importances.sum() > 0 else np.ones(len(importances))
    ranked = sorted(
        zip(examples.feature_names, weights / weights.sum()),
        key=lambda entry: (-entry[1], entry[0]),
    )
    entries = [(*entry, rank) for rank, entry in enumerate(ranked, start=1)]
    return literal_table(
        examples.spark, entries, "feature string, importance double, place int"
    )
