"""Rating distributions and regression analysis for the shows feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import complete_rows, stack_columns
from tablewright.models.linear import LeastSquares
from tablewright.operators.encoding import Design, Term
from tablewright.operators.imputation import fill_with_medians
from tablewright.operators.outliers import box_statistics
from tablewright.operators.quantiles import Distribution
from tablewright.operators.sampling import split_by_last_digit
from tablewright.plans.studies import IS_TRAIN, report_linear_study
from tablewright.runtime import materialize
from tablewright.sources.csv_files import Layout, parse_records, read_feed_lines
from tablewright.sources.outputs import JobOutput

FEED = "shows"
KEY = "line_id"
TARGET = "rating"
IMPUTATION_KEYS = ["genre", "mediaType"]

# Schema of a shows file, in field order.
LAYOUT = Layout(
    """title string, mediaType string, eps double, duration double, startYr double, finishYr double,
    description string, contentWarn string, watched double, watching double, rating double, votes double,
    studio_primary string, studios_colab string, genre string"""
)


def show_rating_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of ratings by media type, genre, studio and content warning from the raw files.

    Returns one row per column and level, computed over the parseable lines with a non-null rating.
    """
    shows = parse_records(read_feed_lines(spark, data_dir, FEED), LAYOUT)
    unpivoted = stack_columns(
        shows,
        ["mediaType", "genre", "studio_primary", "contentWarn"],
        [TARGET],
        "string",
    )
    ratings = complete_rows(unpivoted.toDF(TARGET, "trait", "level"))
    return box_statistics(Distribution.of(ratings, TARGET, by=["trait", "level"]))


def _vif_with_votes(shows: DataFrame, design: Design) -> DataFrame:
    """Compute variance inflation factors with ``votes`` included, to show why the model excludes it."""
    train = complete_rows(
        fill_with_medians(shows, ["votes"], [IMPUTATION_KEYS]).rows
    ).where(IS_TRAIN)
    design_with_votes = Design((*design.terms, Term("votes")))
    return LeastSquares.scan(train, design_with_votes, TARGET).inflation_table(
        shows.sparkSession
    )


def show_rating_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shapiro: bool = False,
) -> DataFrame:
    """Model ratings from the raw files: parse, impute with group medians, fit OLS and keep the significant terms.

    Returns one row per retained term. Lines whose ID ends in 0, 1 or 2 form the test set. ``votes`` is excluded
    because it is collinear with the audience counts. Writes ``lines`` (counts by status), the VIFs with and
    without ``votes``, and the outputs of :func:`report_linear_study`, which also documents ``shapiro``.
    """
    fields = [name for name in LAYOUT.types if name not in ("title", "description")]
    parsed = parse_records(read_feed_lines(spark, data_dir, FEED), LAYOUT)
    records = materialize(parsed.select(KEY, "status", *fields))
    derived_columns = {
        "years_running": F.col("finishYr") - F.col("startYr"),
        "split": split_by_last_digit(KEY, 3),
    }
    with JobOutput(spark, "show_rating_study", out_dir) as out:
        out.report("lines", records.groupBy("status").agg(F.count("*").alias("n")))
        valid_records = records.where("status = 'ok'").fillna({"mediaType": "Other"})
        imputed = fill_with_medians(
            valid_records, ["duration"], [IMPUTATION_KEYS, ["genre"]]
        ).rows
        shows = materialize(
            imputed.withColumns(derived_columns).drop(
                "status", "n_filled", "startYr", "finishYr"
            )
        )

        complete_shows = complete_rows(shows.drop("votes"))
        train = complete_shows.where(IS_TRAIN)
        design = Design.of_all_columns(
            train, exclude=[KEY, TARGET, "split"], constant=True
        )
        out.report("inflation_with_votes", lambda: _vif_with_votes(shows, design))
        ols = LeastSquares.scan(train, design, TARGET)
        out.report("inflation_without_votes", lambda: ols.inflation_table(spark))
        final_fit, _ = ols.eliminate(design.names)
        return report_linear_study(
            out, complete_shows, KEY, design, TARGET, ols.fit(), final_fit, shapiro
        )
