"""Explanatory and predictive models for booking cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.columns import complete_rows
from tablewright.models.trees import TreeSettings
from tablewright.models.tuning import grid
from tablewright.operators.grouping import level_shares
from tablewright.operators.sampling import split_by_last_digit
from tablewright.plans.hotels.bookings import (
    KEY,
    TABLE,
    clean_bookings,
    upper_price_whisker,
)
from tablewright.plans.studies import (
    report_thresholds,
    run_logit_study,
    run_tree_study,
    split_examples,
)
from tablewright.sources.outputs import JobOutput
from tablewright.sources.tables import read_table

# Decision threshold chosen to balance precision and recall.
CHOSEN_THRESHOLD = 0.42
PRE_PRUNING_GRID = grid(
    TreeSettings(),
    max_depth=[2, 4, 6],
    max_leaves=[50, 75, 150, 250],
    split_size=[10, 30, 50, 70],
)


def prepare_modelling_data(bookings: DataFrame) -> DataFrame:
    """Clean bookings, drop rows with nulls, and add a cancellation ``label`` and a 70/30 train/test split."""
    cleaned = clean_bookings(bookings, upper_price_whisker(bookings)).drop(
        "booking_status", "price_capped"
    )
    labelled = complete_rows(cleaned).withColumnRenamed("canceled", "label")
    return labelled.withColumn("split", split_by_last_digit(KEY, 3))


def hotel_logit_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression of cancellations on the significant terms and compare decision thresholds.

    Returns one row per retained term, with its effect on the odds of cancellation. Writes ``coefficients`` and the
    outputs of :func:`run_logit_study` and :func:`report_thresholds`.
    """
    with JobOutput(spark, "hotel_logit_study", out_dir) as out:
        study = run_logit_study(
            out, prepare_modelling_data(read_table(spark, data_dir, TABLE)), KEY
        )
        report_thresholds(
            out,
            study.scored,
            {"default": 0.5, "chosen": CHOSEN_THRESHOLD, "roc": study.roc_threshold},
        )
        odds = out.store("coefficients", study.fit.odds_table(spark))
    return odds.select("term", "coefficient", "std_error", "odds", "change_percent")


def hotel_tree_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict cancellations with unpruned, pre-pruned and post-pruned trees, tuning the last two on F1.

    Returns one row of metrics per tree and split. The pruned trees use balanced class weights. Writes
    ``class_shares`` and the outputs of :func:`run_tree_study`.
    """
    examples = split_examples(
        prepare_modelling_data(read_table(spark, data_dir, TABLE)), KEY, "label"
    )
    with JobOutput(spark, "hotel_tree_study", out_dir) as out:
        out.report(
            "class_shares", lambda: level_shares(examples.rows, "label", ["split"])
        )
        class_weights = examples.split("train").balanced_weights()
        return run_tree_study(
            out, examples, "pre_pruned", PRE_PRUNING_GRID, "f1", class_weights
        )
