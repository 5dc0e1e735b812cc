"""Compare the ride pickup and bike rental jobs with pandas reference implementations."""

from __future__ import annotations

import calendar
from itertools import combinations

import pandas as pd
import pytest
from tablewright.plans.rides import demand, measures
from tests.brute_force import box, describe_with_pandas, equal_bins
from tests.jobs.prepared import fences
from tests.support import assert_rows_match, load

MEASURES = [
    "pickups",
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


@pytest.fixture
def delivered(rough_dir) -> pd.DataFrame:
    return (
        load(rough_dir, "ride_pickups").reset_index().rename_axis(columns="column_name")
    )


@pytest.fixture
def reports(delivered) -> pd.DataFrame:
    timestamp_strings = delivered.pickup_dt.str.extract(
        r"^(\d\d-\d\d-\d{4} \d\d:\d\d)$"
    )[0]
    parsed_df = delivered.assign(
        time=pd.to_datetime(timestamp_strings, format="%d-%m-%Y %H:%M", errors="coerce")
    )
    return (
        parsed_df.drop_duplicates("report_id")
        .dropna(subset=["time", "pickups"])
        .fillna({"borough": "Unknown"})
    )


@pytest.fixture
def hours(rough_dir) -> pd.DataFrame:
    return load(rough_dir, "bike_hours").dropna(subset="cnt").convert_dtypes()


def test_demand_breakdowns(publish, delivered, reports):
    report, read_output = publish(demand.ride_demand_report)
    pickup_time = reports.time.dt
    all_boroughs = reports.assign(borough="All")
    breakdowns = {
        "month": all_boroughs.assign(level=pickup_time.month_name()),
        "day": all_boroughs.assign(level=pickup_time.day.astype(str)),
        "day_no_february": all_boroughs.assign(level=pickup_time.day.astype(str))[
            pickup_time.month != 2
        ],
        "hour": all_boroughs.assign(level=pickup_time.hour.astype(str)),
        "week_day": all_boroughs.assign(level=pickup_time.day_name()),
        "holiday": all_boroughs.assign(level=reports.hday),
        "borough_hour": reports.assign(level=pickup_time.hour.astype(str)),
        "borough_holiday": reports.assign(level=reports.hday),
    }
    pickups = (
        pd.concat(breakdowns, names=["breakdown"])
        .groupby(["breakdown", "borough", "level"])
        .pickups
    )
    assert_rows_match(
        report, pickups.agg(reports="size", total_pickups="sum", mean_pickups="mean")
    )
    assert_rows_match(read_output("demand"), pickups.agg(reports="size"))
    n_distinct = delivered.report_id.nunique()
    assert read_output("intake").first() == (
        len(delivered),
        len(delivered) - n_distinct,
        n_distinct - len(reports),
    )


def test_weekday_pivot(run, reports):
    index_keys = ["borough", reports.time.dt.hour.rename("start_hour")]
    weekdays = reports.time.dt.day_name().str.lower()
    pivot_df = reports.pivot_table("pickups", index_keys, weekdays, "sum")
    assert_rows_match(
        run(demand.pickups_weekday_pivot), pivot_df.assign(total=pivot_df.sum(axis=1))
    )


def test_summary_statistics_and_iqr_outliers(run, delivered):
    values = delivered[MEASURES]
    assert_rows_match(
        run(measures.describe_numeric), describe_with_pandas(values.describe().T)
    )
    lower_fence, upper_fence = (
        values.apply(lambda column: fences(column)[side]) for side in (0, 1)
    )
    n_below = (values < lower_fence - 1e-9).sum()
    n_above = (values > upper_fence + 1e-9).sum()
    expected = {
        "lower_fence": lower_fence,
        "n_below": n_below,
        "n_above": n_above,
        "flagged": n_below + n_above > 0.11 * len(values),
    }
    assert_rows_match(run(measures.iqr_outlier_report), expected)


def test_pickup_boxplot_stats(run, delivered):
    pickups = delivered.dropna(subset="pickups").groupby(["borough", "hday"]).pickups
    assert_rows_match(run(measures.boxplot_stats), pickups.apply(box).unstack())


def test_pair_density_grid(run, delivered):
    bins = delivered[["pickups", "spd", "temp_f", "dewp"]].apply(equal_bins, bins=20)
    bin_counts = {pair: bins.value_counts(list(pair)) for pair in combinations(bins, 2)}
    expected = pd.concat(bin_counts, names=["column_x", "column_y", "bin_x", "bin_y"])
    assert_rows_match(run(measures.pair_density_grid), {"n": expected})


def test_wind_speed_regression_slope_by_borough(run, delivered):
    by_borough = (
        delivered.fillna({"borough": "Unknown"})
        .dropna(subset=["spd", "pickups"])
        .groupby("borough")
    )
    slopes = by_borough.spd.cov(delivered.pickups) / by_borough.spd.var()
    assert_rows_match(
        run(measures.weather_effects).where("column_name = 'spd'"),
        {"n": by_borough.size(), "slope": slopes},
    )
