"""Compare slices, pair plots, LOWESS residuals, feature ablation and one-hot encoding with pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tablewright.plans.devices.market import one_hot_design
from tablewright.plans.devices.pricing import family_drop_effects
from tablewright.plans.housing.market import residual_lowess
from tablewright.sources.outputs import read_output
from tests import brute_force
from tests.support import to_indexed_pandas, load


def lowess(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    offsets, robust_weights = x - x[:, None], np.ones(len(x))
    bandwidth = np.sort(np.abs(offsets))[:, [2 * len(x) // 3 - 1]]
    tricube_weights = np.maximum(1 - (np.abs(offsets) / bandwidth) ** 3, 0) ** 3
    for _ in range(4):
        smoothed = np.array(
            [
                np.polyfit(dx, y, 1, w=np.sqrt(weights * robust_weights))[1]
                for dx, weights in zip(offsets, tricube_weights)
            ]
        )
        robust_weights = (
            np.maximum(
                1 - ((y - smoothed) / (6 * np.median(np.abs(y - smoothed)))) ** 2, 0
            )
            ** 2
        )
    return smoothed


@pytest.mark.parametrize("tables", ["rough_dir", "data_dir"])
def test_smoothed_residuals_match_exact_lowess_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    sales = load(input_dir, "housing_sales")[
        ["price", "rooms", "bathroom", "distance", "property_type", "region_name"]
    ]
    price = sales.dropna().price
    x = brute_force.design_matrix(sales.dropna().drop(columns="price"))
    fitted = x @ np.linalg.lstsq(x, price)[0]
    actual = to_indexed_pandas(residual_lowess(spark, input_dir), "sale_id")
    assert actual.fitted.to_dict() == pytest.approx(fitted.to_dict())
    residuals = (price - fitted).to_numpy()
    np.testing.assert_allclose(
        actual.smooth,
        lowess(fitted.to_numpy(), residuals),
        atol=0.005 * residuals.std(),
    )


def test_feature_ablation_matches_refitted_models(spark, rough_dir, out_dir):
    devices = load(rough_dir, "used_devices").dropna()
    price = devices.pop("normalized_used_price")

    def compute_fit_metrics(features: pd.DataFrame) -> tuple[float, float]:
        x = brute_force.design_matrix(features)
        coefficients, _, rank, _ = np.linalg.lstsq(x, price)
        variance = ((price - x @ coefficients) ** 2).sum() / (len(price) - rank)
        return 1 - variance / price.var(), variance**0.5

    effects = to_indexed_pandas(family_drop_effects(spark, rough_dir, out_dir), "place")
    assert (
        sorted(effects.feature) == sorted(devices)
        and effects.adj_r2_without.is_monotonic_decreasing
    )
    for feature, n, n_terms, *metrics in effects.itertuples(index=False):
        assert (n, n_terms) == (
            len(devices),
            devices[feature].nunique() - 1 if devices[feature].dtype == object else 1,
        )
        assert metrics == pytest.approx(
            compute_fit_metrics(devices.drop(columns=feature))
        )
    assert read_output(
        spark, out_dir, "family_drop_effects", "full_model"
    ).first() == pytest.approx(compute_fit_metrics(devices))


@pytest.mark.parametrize(("levels", "drop_first"), [(5_000, True), (3, False)])
def test_one_hot_encoding_handles_high_and_low_cardinality(
    spark, tmp_path, out_dir, levels, drop_first
):
    devices = pd.DataFrame(
        {
            "screen_size": 1.5,
            "days_used": range(levels + 1),
            "normalized_new_price": np.nan,
        }
    )
    brands = [None, *(f"brand {i}" for i in range(levels))]
    devices = devices.assign(
        brand_name=brands,
        os="only",
        has_4g=np.resize(["yes", "no"], levels + 1),
        has_5g="no",
    )
    devices.reset_index(names="device_id").to_parquet(tmp_path / "used_devices.parquet")
    expected = pd.get_dummies(devices, drop_first=drop_first)
    expected.insert(0, "const", 1.0)

    encoded_df = one_hot_design(spark, str(tmp_path), out_dir, drop_first).where(
        "device_id < 4 or device_id % 500 = 0"
    )
    actual = to_indexed_pandas(encoded_df, "device_id").features
    np.testing.assert_array_equal(
        np.stack(actual), expected.loc[actual.index].astype(float)
    )
    feature_names = to_indexed_pandas(
        read_output(spark, out_dir, "one_hot_design", "feature_names"), "position"
    ).feature
    assert feature_names.to_dict() == dict(enumerate(expected))
