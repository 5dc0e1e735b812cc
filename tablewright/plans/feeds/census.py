"""Income crosstabs and low-income classification for the census feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import all_not_null, stack_columns
from tablewright.operators.grouping import crosstab
from tablewright.operators.outliers import clip_to_fences, quartile_fences
from tablewright.operators.sampling import split_by_last_digit
from tablewright.plans.studies import report_thresholds, run_logit_study
from tablewright.runtime import materialize
from tablewright.sources.csv_files import Layout, parse_records, read_feed_lines
from tablewright.sources.outputs import JobOutput

FEED = "census"
KEY = "line_id"
# The salary class has a leading space in the source files.
LOW_INCOME = " <=50K"

# Schema of a census file, in field order.
LAYOUT = Layout(
    """age bigint, workclass string, fnlwgt bigint, education string, education_no_of_years bigint,
    marital_status string, occupation string, race string, sex string, capital_gain bigint,
    capital_loss bigint, working_hours_per_week bigint, native_continent string, salary string""",
    missing_markers=[""],
)
NUMERIC_COLUMNS = ["age", "fnlwgt", "working_hours_per_week"]
# Capital gains and losses are nearly always zero, and years of education is redundant with education level.
UNUSED_COLUMNS = ["capital_gain", "capital_loss", "education_no_of_years"]


def census_income_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the salary class against every other string column in the raw files, for stacked bar charts.

    Returns one row per column, level and salary class, including zero-count cells.
    """
    records = parse_records(read_feed_lines(spark, data_dir, FEED), LAYOUT)
    categorical_columns = [
        name
        for name, data_type in LAYOUT.types.items()
        if data_type == "string" and name != "salary"
    ]
    crosstabs = crosstab(
        stack_columns(records, categorical_columns, ["salary"], "string"),
        "value",
        "salary",
        by=["column_name"],
    )
    cells = crosstabs.where("margin = 'none'")
    return cells.selectExpr(
        "column_name as trait",
        "level",
        "outcome as salary",
        "n",
        "row_share",
        "bar_position",
    )


def income_logit_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify low incomes from the raw files: cap outliers, fit a logistic regression and keep the significant terms.

    Returns one row per retained term, with its odds ratio. Lines whose ID ends in 0, 1 or 2 form the test set.
    Writes ``lines`` (counts by status), ``coefficients``, and the outputs of :func:`run_logit_study` and
    :func:`report_thresholds`.
    """
    status = F.when(
        (F.col("status") == "ok") & ~all_not_null(LAYOUT.types), "incomplete"
    ).otherwise(F.col("status"))
    parsed = parse_records(read_feed_lines(spark, data_dir, FEED), LAYOUT)
    records = materialize(
        parsed.select(KEY, status.alias("status"), *LAYOUT.types).drop(*UNUSED_COLUMNS)
    )
    derived_columns = {
        "label": (F.col("salary") == LOW_INCOME).cast("int"),
        "split": split_by_last_digit(KEY, 3),
    }
    valid_records = (
        records.where("status = 'ok'")
        .withColumns(derived_columns)
        .drop("status", "salary")
    )
    with JobOutput(spark, "income_logit_study", out_dir) as out:
        out.report("lines", records.groupBy("status").agg(F.count("*").alias("n")))
        capped = clip_to_fences(
            valid_records, quartile_fences(valid_records, NUMERIC_COLUMNS)
        )
        # Occupation and work class are unknown on the same rows, so drop one of the two collinear indicators.
        study = run_logit_study(out, capped, KEY, left_out=["occupation_Unknown"])
        thresholds = {
            "default": 0.5,
            "roc": study.roc_threshold,
            "precision_recall": study.pr_threshold,
        }
        report_thresholds(out, study.scored, thresholds)
        coefficients = out.store("coefficients", study.fit.odds_table(spark))
    return coefficients.select("term", "coefficient", "std_error", "odds")
