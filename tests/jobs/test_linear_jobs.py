"""Validate the OLS regression jobs against reference implementations that refit the model at each step."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tablewright.plans.devices import pricing
from tablewright.plans.devices.market import NUMERIC_COLUMNS, PRICE, SPECIFICATIONS
from tablewright.plans.feeds.shows import show_rating_study
from tablewright.plans.housing.market import log_price_model, ols_residuals
from tests.brute_force import (
    design_matrix,
    eliminate,
    inflation,
    least_squares,
    r_squared,
    t_tail,
)
from tests.jobs import prepared, reports
from tests.support import assert_model_terms_match, to_indexed_pandas, load

HOUSE_FEATURES = ["rooms", "bathroom", "distance", "property_type", "region_name"]


@pytest.fixture(scope="module")
def devices(rough_dir) -> pd.DataFrame:
    return load(rough_dir, "used_devices").dropna(subset=[*NUMERIC_COLUMNS, PRICE])


def test_coefficient_table(spark, rough_dir, out_dir, tables_of, devices):
    complete = devices.dropna()
    expected = least_squares(
        design_matrix(complete.drop(columns=PRICE)), complete[PRICE]
    )
    result = pricing.ols_summary(spark, rough_dir, out_dir)
    fit, collinear_terms = map(tables_of("ols_summary"), ("fit", "dependent_terms"))
    assert fit.r2.item() == pytest.approx(
        r_squared(design_matrix(complete.drop(columns=PRICE)), complete[PRICE])
    )
    assert collinear_terms.empty
    assert_model_terms_match(result, expected)
    dof = len(complete) - len(expected)
    for term in result.collect():
        assert term.p_value == pytest.approx(2 * t_tail(abs(term.t), dof), abs=1e-9)
        assert t_tail(
            (term.ci_high - term.ci_low) / 2 / term.std_error, dof
        ) == pytest.approx(0.025)


def test_holdout_metrics(spark, rough_dir, devices):
    x = design_matrix(devices[NUMERIC_COLUMNS])
    y = devices[PRICE]
    train_mask = prepared.is_train(devices)
    errors = y - x @ least_squares(x[train_mask], y[train_mask]).coefficient
    metrics = to_indexed_pandas(pricing.ols_holdout_metrics(spark, rough_dir), "split")
    for split, mask in (("train", train_mask), ("test", ~train_mask)):
        n = mask.sum()
        mse = np.mean(errors[mask] ** 2)
        abs_errors = errors[mask].abs()
        r2 = 1 - mse / y[mask].var(ddof=0)
        adjusted_r2 = 1 - (1 - r2) * (n - 1) / (n - 12)
        mape = 100 * np.mean(abs_errors / y[mask])
        assert list(metrics.loc[split]) == pytest.approx(
            [n, mse**0.5, abs_errors.mean(), r2, adjusted_r2, mape]
        )


def test_vif_table(spark, rough_dir, out_dir, tables_of, devices):
    x = design_matrix(devices[NUMERIC_COLUMNS])
    y = devices[PRICE]
    result = to_indexed_pandas(pricing.vif_table(spark, rough_dir, out_dir), "feature")
    assert list(tables_of("vif_table")("extremes").iloc[0]) == [
        result.vif.idxmin(),
        result.vif.idxmax(),
    ]
    assert set(result.index) == set(NUMERIC_COLUMNS)
    for feature, row in result.iterrows():
        vif = inflation(x, feature)
        unexplained_ratio = (
            (1 - r_squared(x.drop(columns=feature), y)) * (len(x) - 1) / (len(x) - 10)
        )
        assert list(row) == pytest.approx(
            [vif, vif > 5, 1 - unexplained_ratio, (unexplained_ratio * y.var()) ** 0.5]
        )


def test_goldfeld_quandt(spark, rough_dir, devices):
    def compute_residual_variance(df: pd.DataFrame) -> float:
        x = design_matrix(df[NUMERIC_COLUMNS])
        residuals = df[PRICE] - x @ least_squares(x, df[PRICE]).coefficient
        return residuals @ residuals / (len(x) - np.linalg.matrix_rank(x))

    result = to_indexed_pandas(
        pricing.goldfeld_quandt_test(spark, rough_dir), "ordering"
    )
    for sort_key in ("device_id", "days_used"):
        sorted_df = devices.sort_values(sort_key, kind="stable")
        mid = len(devices) // 2
        first_var = compute_residual_variance(sorted_df[:mid])
        second_var = compute_residual_variance(sorted_df[mid:])
        expected = [
            mid,
            len(devices) - mid,
            first_var,
            second_var,
            second_var / first_var,
        ]
        assert list(result.loc[sort_key, :"f"]) == pytest.approx(expected)


def test_device_price_study(spark, data_dir, out_dir, tables_of):
    df = load(data_dir, "used_devices")
    for keys in (["release_year", "brand_name"], ["brand_name"]):
        df = df.fillna(df.groupby(keys)[SPECIFICATIONS].transform("median"))
    df = df.fillna(df[SPECIFICATIONS].median()).dropna()
    df["years_since_release"] = 2021 - df.pop("release_year")
    train = df[prepared.is_train(df)]
    x, y = design_matrix(train.drop(columns=PRICE)), train[PRICE]
    while high_vif_terms := [
        term for term in sorted(set(x) & set(df)) if inflation(x, term) > 5
    ]:
        x = max(
            (x.drop(columns=term) for term in high_vif_terms),
            key=lambda x_reduced: r_squared(x_reduced, y),
        )

    expected = eliminate(x, y, least_squares)
    read_table = tables_of("device_price_study")
    assert_model_terms_match(
        pricing.device_price_study(spark, data_dir, out_dir, shapiro=True), expected
    )
    reports.assert_linear_study(read_table, y)
    assert len(read_table("residuals")) == len(df) and set(
        read_table("inflation_after").feature
    ) < set(x)
    assert set(read_table("dropped_terms").term) == set(
        read_table("inflation_before").feature
    ) - set(expected.index)
    null_counts = read_table("nulls_by_stage").groupby("after_stage").n_null.sum()
    assert (null_counts[0], null_counts[3]) == (
        load(data_dir, "used_devices")[SPECIFICATIONS].isna().sum().sum(),
        0,
    )
    assert read_table("residual_shapiro_wilk").n.item() == len(y)


def test_show_rating_study(spark, data_dir, out_dir, tables_of):
    raw = prepared.feed_records(data_dir, "shows").drop(
        columns=["title", "description"]
    )
    raw = raw.mask(raw.isin(["", "missing", "inf"])).fillna({"mediaType": "Other"})
    numeric_strings = raw[
        [
            "eps",
            "duration",
            "startYr",
            "finishYr",
            "watched",
            "watching",
            "rating",
            "votes",
        ]
    ]
    parsed = numeric_strings.apply(pd.to_numeric, errors="coerce")
    shows = raw.assign(**parsed)[(parsed.isna() == numeric_strings.isna()).all(axis=1)]
    for keys in (["genre", "mediaType"], ["genre"]):
        shows = shows.fillna(shows.groupby(keys)[["duration"]].transform("median"))
    shows["years_running"] = shows.pop("finishYr") - shows.pop("startYr")
    train = shows[prepared.is_train(shows)].drop(columns="votes").dropna()
    expected = eliminate(
        design_matrix(train.drop(columns="rating")), train.rating, least_squares
    )
    assert_model_terms_match(show_rating_study(spark, data_dir, out_dir), expected)
    read_table = tables_of("show_rating_study")
    reports.assert_linear_study(read_table, train.rating)
    assert read_table("lines").set_index("status").n["ok"] == len(shows)
    assert set(read_table("inflation_with_votes").feature) - set(
        read_table("inflation_without_votes").feature
    ) == {"votes"}


def test_house_price_residuals(spark, rough_dir, out_dir, tables_of):
    sales = load(rough_dir, "housing_sales").dropna(subset=["price", *HOUSE_FEATURES])
    x = design_matrix(sales[HOUSE_FEATURES])
    residuals = to_indexed_pandas(ols_residuals(spark, rough_dir, out_dir), "sale_id")
    trend, histogram = map(
        tables_of("ols_residuals"), ("residual_trend", "residual_histogram")
    )
    assert list(histogram.sort_values("bin").n) == list(
        np.histogram(residuals.residual, 50)[0]
    )
    assert trend.n @ trend.mean_fitted == pytest.approx(sales.price.sum())
    np.testing.assert_allclose(
        residuals.fitted, x @ least_squares(x, sales.price).coefficient
    )
    np.testing.assert_allclose(
        residuals.residual.groupby(sales.region_name).sum(), 0, atol=1e-3
    )


def test_log_price_model(spark, rough_dir):
    sales = (
        load(rough_dir, "housing_sales")
        .dropna(subset=HOUSE_FEATURES)
        .query("price > 0")
    )
    expected = least_squares(design_matrix(sales[HOUSE_FEATURES]), np.log(sales.price))
    assert_model_terms_match(log_price_model(spark, rough_dir), expected)
