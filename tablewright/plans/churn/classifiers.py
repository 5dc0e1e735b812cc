"""Churn prediction with decision tree, random forest and gradient-boosted tree classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import complete_rows, numeric_columns, text_columns
from tablewright.functions.text import INT_PATTERN, parse_number
from tablewright.models.ensembles import DecisionTree, Forest, GradientBoosting
from tablewright.models.examples import Examples, fit_all, importance_table
from tablewright.models.stacking import fit_stack
from tablewright.operators.correlation import correlation_matrix, target_correlations
from tablewright.operators.encoding import Design
from tablewright.operators.evaluation import (
    CONFUSION_CELLS,
    class_report,
    with_class_metrics,
)
from tablewright.operators.order_statistics import describe_numeric_columns
from tablewright.operators.profiling import column_profile
from tablewright.operators.sampling import (
    random_split,
    fraction_quota,
    stratified_split,
)
from tablewright.plans.churn.exploration import (
    FEATURES,
    FEED,
    KEY,
    LAYOUT,
    MEASURES,
    TABLE,
    churn_charts,
    ingestion_summary,
    parse_churn_lines,
)
from tablewright.plans.studies import report_predictions
from tablewright.sources.csv_files import Layout, read_feed_lines
from tablewright.sources.outputs import JobOutput
from tablewright.sources.tables import read_table

IS_LABELLED = "churn in (0, 1)"
# Sample 80% of the training data, then split the sample 80:20.
SPLIT_FRACTIONS = {"train": 0.8 * 0.8, "validation": 0.8 * 0.2}


def training_accounts(accounts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the labelled training accounts with no missing ``features``."""
    return complete_rows(
        accounts.where(f"origin = 'train' and {IS_LABELLED}"), features
    )


def account_examples(
    accounts: DataFrame, key: str, features: Sequence[str], keep: Sequence[str] = ()
) -> Examples:
    """Build ``Examples`` with ``churn`` as the label from accounts that have no missing features."""
    return Examples.of(accounts, key, Design.learn(accounts, features), "churn", keep)


def _parse_modelling_records(lines: DataFrame) -> DataFrame:
    """Parse churn lines, rejecting only those with an invalid structure, label or measure.

    Unparseable values in other columns become null.
    """
    types = LAYOUT.types
    required_cols = [*MEASURES, "churn"]
    lenient_layout = Layout(
        ", ".join(
            f"{name} {'double' if name in required_cols else 'string'}"
            for name in types
        )
    )
    records = parse_churn_lines(lines, lenient_layout)
    is_valid = F.expr(
        " and ".join(
            [IS_LABELLED, *[f"abs({name}) < double('inf')" for name in MEASURES]]
        )
    )
    status = (
        F.when(is_valid, "ok")
        .when(F.col("status") == "ok", "bad_value")
        .otherwise(F.col("status"))
    )
    optional_int_cols = [
        name
        for name, data_type in types.items()
        if data_type == "int" and name not in required_cols
    ]
    parsed_cols = {
        name: parse_number(name, INT_PATTERN, "int") for name in optional_int_cols
    }
    typed_df = records.withColumns(
        {**parsed_cols, "status": status, "churn": F.col("churn").try_cast("int")}
    )
    return typed_df.select("line_id", "origin", "status", *types)


def _report_exploration(out: JobOutput, accounts: DataFrame) -> None:
    df = accounts.select(list(LAYOUT.types))
    out.report(
        "number_summary", lambda: describe_numeric_columns(df, numeric_columns(df))
    )
    out.report("text_summary", lambda: column_profile(df.select(text_columns(df))))
    out.report("charts", lambda: churn_charts(df))
    out.report("correlations", lambda: correlation_matrix(df, [*MEASURES, "churn"]))
    out.report("churn_correlations", lambda: target_correlations(df, MEASURES, "churn"))


def churn_analysis_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end analysis from the CSV files: explore, sample, then fit and compare three classifiers.

    Returns confusion counts and metrics per model for the validation and test splits. Also writes the parsed
    ``records``, the ``intake`` ingestion summary, numeric and text summaries, ``charts``, ``correlations``,
    ``churn_correlations``, sample ``sizes``, ``predictions`` and ``forest_importances``.
    """
    estimators = {
        "tree": DecisionTree(depth=5),
        "forest": Forest(trees=100, depth=5),
        "boosted": GradientBoosting(rounds=50, depth=5),
    }
    with JobOutput(spark, "churn_analysis_job", out_dir) as out:
        records = out.store(
            "records", _parse_modelling_records(read_feed_lines(spark, data_dir, FEED))
        )
        split = F.when(F.col("origin") == "test", "test").otherwise(
            random_split("line_id", SPLIT_FRACTIONS)
        )
        accounts = records.where("status = 'ok'").withColumn("split", split)
        examples = account_examples(
            accounts.where("split is not null"), "line_id", MEASURES, keep=["split"]
        )

        out.report("intake", ingestion_summary(records))
        train_df = accounts.where("origin = 'train'")
        split_counts = [
            F.count_if(F.col("split") == name).alias(name) for name in SPLIT_FRACTIONS
        ]
        out.report(
            "sizes",
            train_df.groupBy("churn").agg(
                F.count("split").alias("sample"), *split_counts
            ),
        )
        _report_exploration(out, train_df)

        models = fit_all(examples.split("train"), estimators)
        out.report(
            "forest_importances",
            importance_table(examples, models["forest"].importances()),
        )
        counts = report_predictions(
            out, examples.split("validation", "test"), models, "line_id"
        )
        metrics = ["accuracy", "weighted_recall", "weighted_precision"]
        comparison = with_class_metrics(counts, metrics).select(
            "model", "split", "n", *CONFUSION_CELLS, *metrics
        )
        return out.store("comparison", comparison)


def churn_class_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a classification report for three classifiers on stratified validation and test splits.

    The classes are imbalanced, so accuracy alone is misleading. Each model and split has one row per class,
    plus rows for the macro and weighted averages. Also writes ``predictions`` and ``accuracy``.
    """
    estimators = {
        "tree": DecisionTree(depth=7),
        "forest": Forest(trees=100),
        "boosted": GradientBoosting(rounds=100),
    }
    holdout_quota = fraction_quota(Fraction(1, 5))
    holdouts = {
        "test": holdout_quota,
        "validation": lambda size: holdout_quota(size - holdout_quota(size)),
    }
    accounts = training_accounts(read_table(spark, data_dir, TABLE), FEATURES)
    examples = account_examples(
        stratified_split(accounts, KEY, "churn", holdouts),
        KEY,
        FEATURES,
        keep=["split"],
    )
    models = fit_all(examples.split("train"), estimators)
    with JobOutput(spark, "churn_class_report", out_dir) as out:
        counts = report_predictions(out, examples, models, KEY)
        counts = out.store("accuracy", with_class_metrics(counts, ["accuracy"]))
        return out.store(
            "class_report",
            class_report(counts.where("split != 'train'"), ["model", "split"]),
        )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the usage measures by feature importance in a random forest churn model.

    Returns one row per measure with its normalized impurity decrease across 100 trees of depth 5.
    """
    examples = account_examples(
        training_accounts(read_table(spark, data_dir, TABLE), MEASURES), KEY, MEASURES
    )
    importances = importance_table(
        examples, Forest(trees=100, depth=5).fit(examples).importances()
    )
    return importances.select(
        "feature", F.lit(examples.size).cast("long").alias("n"), "importance", "place"
    )


def stacked_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the test accounts with a logistic meta-model trained on the out-of-fold scores of three tree models.

    Returns one row per test account with complete features, labelled or not, with the three base model scores
    and the stacked score. Writes ``scores`` and the meta-model coefficients as ``combiner``.
    """
    estimators = {
        "p_tree": DecisionTree(depth=5),
        "p_forest": Forest(trees=30, depth=5),
        "p_boosted": GradientBoosting(rounds=15, depth=4, rate=0.2),
    }
    accounts = read_table(spark, data_dir, TABLE)
    stack = fit_stack(
        account_examples(training_accounts(accounts, FEATURES), KEY, FEATURES),
        estimators,
    )
    test = account_examples(
        complete_rows(accounts.where("origin = 'test'"), FEATURES),
        KEY,
        FEATURES,
        ["churn"],
    )
    scores = stack.score(test.rows, "probability").select(
        F.col("key").alias(KEY), "churn", *estimators, "probability"
    )
    with JobOutput(spark, "stacked_classifier", out_dir) as out:
        out.report(
            "combiner", stack.combiner.odds_table(spark).select("term", "coefficient")
        )
        return out.store("scores", scores)
