"""Validate estimates and chart data that cannot be expressed in SQL against pandas."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pytest
from tablewright.plans.devices.market import qq_points
from tablewright.plans.hotels.bookings import room_price_trend
from tablewright.plans.housing.market import filtered_search, kde_curves
from tablewright.plans.rides.demand import mean_t_intervals
from tablewright.plans.rides.measures import approx_distinct_counts
from tests import brute_force
from tests.jobs import prepared
from tests.support import to_indexed_pandas, load, get_physical_plan


def test_fleet_confidence_intervals_deduplicate_reports(spark, rough_dir):
    reports = load(rough_dir, "ride_pickups").dropna(subset="pickups")
    expected = (
        reports[~reports.index.duplicated()]
        .groupby("fleet_id")
        .pickups.agg(["count", "mean", "sem"])
    )
    fleets = to_indexed_pandas(mean_t_intervals(spark, rough_dir), "fleet_id")
    np.testing.assert_allclose(fleets[["n", "mean", "std_error"]], expected)
    np.testing.assert_allclose(
        list(map(brute_force.t_tail, fleets.t_critical, fleets.n - 1)), 0.025
    )
    np.testing.assert_allclose(
        fleets.ci_low, fleets["mean"] - fleets.t_critical * fleets.std_error
    )


def test_room_price_confidence_intervals(spark, rough_dir):
    bookings = load(rough_dir, "hotel_bookings")
    keys = ["market_segment_type", "arrival_month"]
    price = bookings.avg_price_per_room.dropna()
    groups = price.mask(price >= 500, prepared.fences(price)[1]).groupby(
        [bookings[key][price.index] for key in keys]
    )
    trend = to_indexed_pandas(room_price_trend(spark, rough_dir), *keys)
    np.testing.assert_allclose(
        trend[["n", "mean_price"]], groups.agg(["count", "mean"])
    )
    intervals = trend.assign(error=groups.sem().to_numpy()).query("error > 0")
    t_critical = (intervals.ci_high - intervals.mean_price) / intervals.error
    np.testing.assert_allclose(
        list(map(brute_force.t_tail, t_critical, intervals.n - 1)), 0.025
    )


def test_price_kde_curves(spark, rough_dir):
    curves = to_indexed_pandas(kde_curves(spark, rough_dir), "property_type", "point")
    for property_type, prices in (
        load(rough_dir, "housing_sales")
        .dropna(subset="price")
        .groupby("property_type")
        .price
    ):
        expected = brute_force.kernel_density(prices.to_numpy(), points=200)
        np.testing.assert_allclose(
            curves.x[property_type], np.linspace(prices.min(), prices.max(), 200)
        )
        np.testing.assert_allclose(
            curves.density[property_type], expected, atol=1e-3 * expected.max()
        )


def test_qq_plot_points(spark, rough_dir):
    prices = np.sort(load(rough_dir, "used_devices").normalized_used_price.dropna())
    n = len(prices)
    points = to_indexed_pandas(qq_points(spark, rough_dir), "point")
    ranks = 1 + np.arange(200) * (n - 1) // 199
    positions = [
        1 - 0.5 ** (1 / n),
        *(ranks[1:-1] - 0.3175) / (n + 0.365),
        0.5 ** (1 / n),
    ]
    assert list(points.value_rank) == list(ranks) and list(points.sample_value) == list(
        prices[ranks - 1]
    )
    np.testing.assert_allclose(points.theoretical.map(NormalDist().cdf), positions)


def test_approx_distinct_counts(spark, rough_dir):
    reports = load(rough_dir, "ride_pickups").reset_index().sort_index(axis=1)
    counts = to_indexed_pandas(approx_distinct_counts(spark, rough_dir), "column_name")
    assert counts.n_values.to_dict() == reports.count().to_dict()
    np.testing.assert_allclose(counts.approx_distinct, reports.nunique(), rtol=0.03)


def test_search_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    filters, schema = (
        get_physical_plan(filtered_search(session, small_dir))
        .split("PushedFilters")[1]
        .split("ReadSchema")
    )
    assert (
        "LessThanOrEqual(rooms,4)" in filters
        and "LessThanOrEqual(price,1000000.0)" in filters
    )
    assert "seller" in schema and "postcode" not in schema


@pytest.mark.parametrize("job", [approx_distinct_counts, mean_t_intervals])
def test_summary_jobs_scan_source_table_once(spark, small_dir, job):
    assert get_physical_plan(job(spark, small_dir)).count("FileScan") == 1
