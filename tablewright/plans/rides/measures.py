"""Profiling jobs for the raw pickup and weather measures. Reports are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import complete_rows, stack_columns
from tablewright.operators.charts import pair_grid
from tablewright.operators.correlation import line_fits
from tablewright.operators.order_statistics import describe_numeric_columns
from tablewright.operators.outliers import (
    box_statistics,
    outlier_report,
    quartile_fences,
)
from tablewright.operators.profiling import approximate_distinct_counts
from tablewright.operators.quantiles import Distribution
from tablewright.plans.rides.demand import TABLE, UNKNOWN_BOROUGH
from tablewright.sources.tables import read_table

WEATHER_COLUMNS = [
    "spd",
    "vsb",
    "temp_f",
    "dewp",
    "slp",
    "pcp01",
    "pcp06",
    "pcp24",
    "sd",
]
MEASURES = ["pickups", *WEATHER_COLUMNS]
OUTLIER_SHARE_THRESHOLD = 0.11


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure.

    Returns one row per measure. Nulls are ignored separately for each column.
    """
    return describe_numeric_columns(read_table(spark, data_dir, TABLE), MEASURES)


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's IQR fences and outlier share, flagging shares above 11%.

    Returns one row per measure. Values equal to a fence are not outliers, and the share is relative to all rows.
    """
    reports = read_table(spark, data_dir, TABLE)
    outliers = outlier_report(reports, quartile_fences(reports, MEASURES))
    return outliers.withColumn(
        "flagged", F.col("outlier_share") > OUTLIER_SHARE_THRESHOLD
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for pickups by borough and holiday flag.

    Returns one row per group. Whiskers extend to the most extreme values within 1.5 * IQR of the box.
    """
    reports = complete_rows(
        read_table(spark, data_dir, TABLE), ["borough", "hday", "pickups"]
    )
    return box_statistics(Distribution.of(reports, "pickups", by=["borough", "hday"]))


def pair_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20x20 histogram for each pair of four measures, for a pair plot that scales to any row count.

    Returns one row per pair and non-empty cell.
    """
    return pair_grid(
        read_table(spark, data_dir, TABLE),
        ["pickups", "spd", "temp_f", "dewp"],
        bins=20,
    )


def weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress pickups on each weather measure per borough, so that borough size does not mask the effect.

    Returns one row per borough and measure, with the regression slope and correlation.
    """
    reports = read_table(spark, data_dir, TABLE).fillna(UNKNOWN_BOROUGH)
    weather = stack_columns(reports, WEATHER_COLUMNS, keep=["borough", "pickups"])
    group_cols = ["borough", "column_name"]
    return line_fits(weather, "value", "pickups", group_cols).select(
        *group_cols, "n", "slope", "r"
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count in a single pass, with about 1% relative error.

    Returns one row per column. Row order and duplicate rows do not affect the estimate.
    """
    return approximate_distinct_counts(read_table(spark, data_dir, TABLE))
