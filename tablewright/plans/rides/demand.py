"""Jobs that build the analysis table and demand reports from raw pickup reports.

A report may be delivered more than once as an exact duplicate; these jobs deduplicate their input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import complete_rows, explode_variants
from tablewright.functions.dates import (
    WEEKDAYS,
    month_name,
    parse_day_first_time,
    weekday_name,
    weekday_number,
)
from tablewright.functions.numbers import ratio, total
from tablewright.operators.estimation import t_intervals
from tablewright.operators.joins import join_groups
from tablewright.operators.profiling import null_counts
from tablewright.runtime import materialize
from tablewright.sources.outputs import JobOutput
from tablewright.sources.tables import read_table

TABLE = "ride_pickups"
UNKNOWN_BOROUGH = {"borough": "Unknown"}
IMPUTED_COLUMNS = ["borough", "temp_f"]
IS_VALID = "pickup_time is not null and pickups is not null"


def with_pickup_time(reports: DataFrame) -> DataFrame:
    """Add ``pickup_time`` by parsing ``pickup_dt`` as ``dd-MM-yyyy HH:mm``; invalid timestamps become null."""
    return reports.withColumn("pickup_time", parse_day_first_time("pickup_dt"))


def ride_clean_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse report timestamps, derive date parts, and impute missing boroughs and temperatures.

    Missing temperatures are imputed with the mean for the same borough and month. Reports with unparseable
    timestamps are quarantined.

    Returns one row per report. Writes ``distinct_reports``, ``clean_reports`` (including all weather columns and
    the original borough and temperature), ``unreadable_times``, ``nulls_before``, ``nulls_after``,
    ``missing_temperatures`` and ``time_span``.
    """
    time = F.col("pickup_time")
    date_parts = {
        "start_year": F.year(time),
        "start_month": month_name(time),
        "start_day": F.day(time),
        "start_hour": F.hour(time),
        "week_day": weekday_name(time),
    }
    month_keys = ["borough", "start_year", "start_month"]
    raw_names = {name: f"reported_{name}" for name in IMPUTED_COLUMNS}
    raw_cols = {raw_name: F.col(name) for name, raw_name in raw_names.items()}
    raw_reports = read_table(spark, data_dir, TABLE)
    with JobOutput(spark, "ride_clean_table", out_dir) as out:
        # Scan, shuffle and parse the raw reports only once. Downstream steps read just the columns they need.
        reports = out.store(
            "distinct_reports",
            with_pickup_time(raw_reports.dropDuplicates(["report_id"])),
        )
        out.report("unreadable_times", reports.where(time.isNull()).drop("pickup_time"))
        parsed = reports.where(time.isNotNull()).drop("pickup_dt")
        enriched = parsed.withColumns(date_parts | raw_cols).fillna(UNKNOWN_BOROUGH)
        monthly_means = enriched.groupBy(month_keys).agg(
            F.avg("temp_f").alias("_mean"), F.count("*").alias("_size")
        )
        joined = join_groups(enriched, monthly_means, month_keys, size="_size")
        imputed = joined.withColumn("temp_f", F.coalesce("temp_f", "_mean")).drop(
            "_mean", "_size"
        )
        cleaned = out.store("clean_reports", imputed)
        before_imputation = cleaned.withColumns(
            {name: F.col(raw_name) for name, raw_name in raw_names.items()}
        )
        out.report(
            "nulls_before",
            null_counts(before_imputation.drop(*date_parts, *raw_names.values())),
        )
        out.report("nulls_after", null_counts(cleaned.drop(*raw_names.values())))
        out.report(
            "time_span",
            cleaned.agg(
                F.min(time).alias("first_pickup"), F.max(time).alias("last_pickup")
            ),
        )
        missing_temps_by_day = cleaned.where("reported_temp_f is null").groupBy(
            *month_keys, "start_day"
        )
        out.report(
            "missing_temperatures",
            missing_temps_by_day.agg(F.count("*").alias("reports")),
        )
    return cleaned.select(
        "report_id", "borough", "pickups", "temp_f", "hday", *date_parts
    )


def _demand_breakdowns() -> Column:
    time = F.col("pickup_time")
    holiday = F.col("hday")
    no_sort_order = F.lit(None).cast("int")
    day, hour = F.day(time), F.hour(time)
    all_boroughs = F.lit("All")
    borough = F.col("borough")
    breakdowns = {
        "month": (all_boroughs, month_name(time), F.month(time)),
        "day": (all_boroughs, day, day),
        "day_no_february": (all_boroughs, F.when(F.month(time) != 2, day), day),
        "hour": (all_boroughs, hour, hour),
        "week_day": (all_boroughs, weekday_name(time), weekday_number(time)),
        "holiday": (all_boroughs, holiday, no_sort_order),
        "borough_hour": (borough, hour, hour),
        "borough_holiday": (borough, holiday, no_sort_order),
    }
    return explode_variants(
        {
            "breakdown": F.lit(name),
            "borough": borough_col,
            "level": level.cast("string"),
            "calendar_order": sort_order,
        }
        for name, (borough_col, level, sort_order) in breakdowns.items()
    )


def _hourly_totals(raw_reports: DataFrame) -> DataFrame:
    """Count raw ``rows``, distinct reports and those with non-null pickups, and sum pickups, by borough and hour.

    Pre-aggregating makes parsing and breakdowns scale with the time range rather than the number of fleets.
    """
    hour_keys = ["pickup_dt", "borough", "hday"]
    reports = raw_reports.groupBy("report_id", "pickups", *hour_keys).count()
    hourly = reports.groupBy(hour_keys).agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("distinct_reports"),
        F.count("pickups").alias("reports"),
        F.sum("pickups").alias("pickups"),
    )
    return materialize(with_pickup_time(hourly).fillna(UNKNOWN_BOROUGH))


def ride_demand_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate pickups by month, day, hour, weekday, borough and holiday.

    Returns one row per breakdown, borough and level, with ``calendar_order`` as a sort key. A second day-of-month
    breakdown excludes February, which distorts month-end totals because it is shorter. Writes ``demand``,
    partitioned by breakdown, and ``intake``, with counts of duplicate and invalid rows.
    """
    hourly = _hourly_totals(read_table(spark, data_dir, TABLE))
    exploded = (
        hourly.where(IS_VALID)
        .select("reports", "pickups", _demand_breakdowns())
        .where("level is not null")
    )
    demand = exploded.groupBy("breakdown", "borough", "level", "calendar_order").agg(
        F.sum("reports").alias("reports"),
        F.sum("pickups").alias("total_pickups"),
        ratio(F.sum("pickups"), F.sum("reports")).alias("mean_pickups"),
    )
    ingestion_stats = hourly.agg(
        total("rows").alias("rows"),
        (total("rows") - total("distinct_reports")).alias("repeated"),
        (
            total("distinct_reports")
            - total(F.when(F.expr(IS_VALID), F.col("reports")))
        ).alias("unusable"),
    )
    with JobOutput(spark, "ride_demand_report", out_dir) as out:
        out.report("intake", ingestion_stats)
        return out.store("demand", demand, partition_by=["breakdown"])


def pickups_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot pickups to one row per borough and hour and one column per weekday; days without reports are null."""
    valid_df = _hourly_totals(read_table(spark, data_dir, TABLE)).where(IS_VALID)
    enriched = valid_df.withColumns(
        {"start_hour": F.hour("pickup_time"), "weekday": weekday_number("pickup_time")}
    )
    weekday_sums = [
        F.sum(F.when(F.col("weekday") == number, F.col("pickups"))).alias(name.lower())
        for number, name in enumerate(WEEKDAYS, start=1)
    ]
    return enriched.groupBy("borough", "start_hour").agg(
        *weekday_sums, F.sum("pickups").alias("total")
    )


def mean_t_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fleet's mean pickups per report, with a 95% Student's t confidence interval.

    Returns one row per fleet. Fleets with a single report have a mean but no interval.
    """
    reports = complete_rows(
        read_table(spark, data_dir, TABLE).select("report_id", "fleet_id", "pickups")
    )
    return t_intervals(reports.distinct(), "pickups", by=["fleet_id"])
