"""Data cleaning and exploratory analysis for hotel bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import complete_rows
from tablewright.functions.numbers import is_true
from tablewright.functions.text import recode
from tablewright.operators.charts import auto_histogram, densities_by_hue
from tablewright.operators.duplicates import (
    deduplicate_with_counts,
    duplicate_counts,
    repeated_entries,
)
from tablewright.operators.estimation import t_intervals
from tablewright.operators.grouping import explode_breakdowns, condition_shares
from tablewright.operators.outliers import box_statistics, quartile_fences
from tablewright.operators.quantiles import Distribution
from tablewright.sources.outputs import JobOutput
from tablewright.sources.tables import read_table

TABLE = "hotel_bookings"
KEY = "booking_id"
PRICE = "avg_price_per_room"

# Prices at or above the threshold, and the child counts remapped below, are treated as data entry errors.
PRICE_OUTLIER_THRESHOLD = 500
CHILD_COUNT_CORRECTIONS = {9: 3, 10: 3}

# SQL predicate for each booking category. Categories may overlap.
BOOKING_CONDITIONS = {
    "free_stay": f"{PRICE} = 0",
    "with_children": "no_of_children > 0",
    "returning_guest": "repeated_guest = 1",
    "needs_parking": "required_car_parking_space = 1",
    "canceled_early_booking": "lead_time > 150 and booking_status = 'Canceled'",
}


def upper_price_whisker(bookings: DataFrame) -> float | None:
    """Return the upper IQR fence of the non-null room prices."""
    return quartile_fences(bookings, [PRICE])[PRICE].upper_fence


def clean_bookings(bookings: DataFrame, price_cap: float | None) -> DataFrame:
    """Replace outlier prices with ``price_cap``, correct child counts, and add ``canceled`` and ``price_capped``."""
    is_outlier = is_true(F.col(PRICE) >= PRICE_OUTLIER_THRESHOLD)
    return bookings.withColumns(
        {
            PRICE: F.when(is_outlier, price_cap).otherwise(F.col(PRICE)),
            "no_of_children": recode("no_of_children", CHILD_COUNT_CORRECTIONS),
            "canceled": (F.col("booking_status") == "Canceled").cast("int"),
            "price_capped": is_outlier,
        }
    )


def hotel_clean_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prepare bookings for analysis: cap outlier prices, correct child counts and add a cancellation flag.

    Returns one row per booking. Duplicates are kept because groups legitimately make identical bookings. Writes
    ``clean_bookings`` with all columns, ``price_cap``, ``repeated_entries`` and ``zero_prices`` by segment.
    """
    bookings = read_table(spark, data_dir, TABLE)
    with JobOutput(spark, "hotel_clean_table", out_dir) as out:
        free_stays = bookings.where(F.col(PRICE) == 0).groupBy("market_segment_type")
        out.report("zero_prices", free_stays.agg(F.count("*").alias("bookings")))
        out.report(
            "repeated_entries", duplicate_counts(deduplicate_with_counts(bookings, KEY))
        )
        price_cap = upper_price_whisker(bookings)
        cleaned = out.store("clean_bookings", clean_bookings(bookings, price_cap))
        cap_aggs = [
            F.lit(price_cap).cast("double").alias("upper_whisker"),
            F.count_if("price_capped").alias("capped"),
        ]
        out.report("price_cap", cleaned.agg(*cap_aggs))
    return cleaned.select(KEY, PRICE, "no_of_children", "canceled", "price_capped")


def hotel_cancellation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate cancellations and prices by segment, requests, repeat guest flag, month, family size and stay length.

    Returns one row per predictor and level, over the cleaned bookings with a non-null status. Family size covers
    only bookings with at least two adults, and stay length only those with both weekday and weekend nights.
    Writes ``cancellations``.
    """
    raw = read_table(spark, data_dir, TABLE)
    bookings = clean_bookings(raw, upper_price_whisker(raw)).where(
        "canceled is not null"
    )
    adults = F.col("no_of_adults").cast("long")
    children = F.col("no_of_children")
    week_nights = F.col("no_of_week_nights").cast("long")
    weekend_nights = F.col("no_of_weekend_nights")
    passthrough_columns = [
        "market_segment_type",
        "no_of_special_requests",
        "repeated_guest",
        "arrival_month",
    ]
    predictors = {
        **{name: name for name in passthrough_columns},
        "no_of_family_members": F.when(
            (adults > 1) & (children >= 0), adults + children
        ),
        "total_days": F.when(
            (week_nights > 0) & (weekend_nights > 0), week_nights + weekend_nights
        ),
    }
    unpivoted = bookings.select(
        "canceled", PRICE, explode_breakdowns(predictors, "predictor")
    ).where("level is not null")
    report = unpivoted.groupBy("predictor", "level").agg(
        F.count("*").alias("bookings"),
        F.sum("canceled").alias("canceled"),
        F.avg("canceled").alias("cancel_share"),
        F.avg(PRICE).alias("mean_price"),
    )
    with JobOutput(spark, "hotel_cancellation_report", out_dir) as out:
        return out.store("cancellations", report)


def room_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean room price and its 95% confidence interval by segment and arrival month, for a line chart.

    Returns one row per segment and month. Outlier prices are capped first.
    """
    raw = read_table(spark, data_dir, TABLE)
    by = ["market_segment_type", "arrival_month"]
    bookings = complete_rows(
        clean_bookings(raw, upper_price_whisker(raw)), [*by, PRICE]
    )
    return t_intervals(bookings, PRICE, by).selectExpr(
        *by, "n", "mean as mean_price", "ci_low", "ci_high"
    )


def booking_kind_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bookings in each ``BOOKING_CONDITIONS`` category by market segment.

    Returns one row per segment and category, with its percentage of the segment's bookings.
    """
    bookings = complete_rows(
        read_table(spark, data_dir, TABLE), ["market_segment_type"]
    )
    conditions = {
        name: F.expr(predicate) for name, predicate in BOOKING_CONDITIONS.items()
    }
    return condition_shares(
        bookings, conditions, by=["market_segment_type"]
    ).withColumnRenamed("condition", "kind")


def duplicate_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find bookings that duplicate an earlier booking on every column except the ID.

    Returns one row per duplicate, with its group's lowest ID and size. Writes ``repeats`` and ``row_counts``.
    """
    bookings = read_table(spark, data_dir, TABLE)
    duplicates = repeated_entries(
        bookings, deduplicate_with_counts(bookings, KEY), KEY
    ).select(KEY, "first_booking_id", "copies")
    with JobOutput(spark, "duplicate_groups", out_dir) as out:
        duplicates = out.store("repeats", duplicates)
        counts = duplicates.agg(F.count("*").alias("n")).withColumn(
            "total_rows", bookings.agg(F.count("*")).scalar()
        )
        columns = [
            "total_rows",
            "total_rows - n as distinct_rows",
            "n as repeated_rows",
        ]
        out.report("row_counts", counts.selectExpr(*columns))
    return duplicates


def histogram_auto_bins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute histograms with automatic bin counts, along with box plot statistics for each column.

    Returns one row per column and bin, including empty bins. Writes ``bins`` and ``boxes``.
    """
    columns = [
        "lead_time",
        PRICE,
        "no_of_previous_cancellations",
        "no_of_previous_bookings_not_canceled",
    ]
    distribution = Distribution.of_columns(read_table(spark, data_dir, TABLE), columns)
    with JobOutput(spark, "histogram_auto_bins", out_dir) as out:
        out.report("boxes", lambda: box_statistics(distribution))
        return out.store("bins", auto_histogram(distribution))


def density_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of lead time and price by booking status, using a bin width of 5.

    Returns one row per column, status and non-empty bin. Densities make classes of different sizes comparable.
    """
    return densities_by_hue(
        read_table(spark, data_dir, TABLE),
        ["lead_time", PRICE],
        "booking_status",
        width=5.0,
    )
