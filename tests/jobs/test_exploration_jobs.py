"""Validate the audit, exploration and cleaning jobs against pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tablewright.plans.audit.sanity import table_sanity_audit
from tablewright.plans.churn import exploration
from tablewright.plans.devices import market
from tablewright.plans.feeds.census import census_income_crosstabs
from tablewright.plans.feeds.shows import show_rating_boxes
from tablewright.plans.hotels import bookings
from tablewright.plans.vectors.embeddings import matrix_product, vector_arithmetic
from tests.brute_force import box, equal_bins
from tests.jobs.prepared import fences
from tests.support import assert_rows_match, to_indexed_pandas, load

PRICE = "avg_price_per_room"
USED_PRICE = "normalized_used_price"


def test_sanity_audit(run, rough_dir):
    def audit_table(name: str) -> dict:
        df = load(rough_dir, name)
        null_stats = {
            "missing_cells": df.isna().sum().sum(),
            "complete_rows": len(df.dropna()),
        }
        return {
            "table_name": name,
            "n_columns": df.shape[1] + 1,
            "repeated_rows": df.duplicated().sum(),
            **null_stats,
        }

    names = (
        "housing_sales",
        "hotel_bookings",
        "visa_cases",
        "used_devices",
        "credit_applications",
    )
    assert_rows_match(
        run(table_sanity_audit),
        pd.DataFrame(map(audit_table, names)).set_index("table_name"),
    )


def test_booking_cleaning_and_cancellation_reports(publish, run, rough_dir):
    raw = load(rough_dir, "hotel_bookings")
    price_cap = fences(raw[PRICE])[1]
    is_capped = raw[PRICE] >= 500
    cleaned = raw.replace({"no_of_children": {9: 3, 10: 3}}).assign(
        avg_price_per_room=raw[PRICE].mask(is_capped, price_cap)
    )
    cleaned = cleaned.assign(
        price_capped=is_capped,
        canceled=1.0 * (raw.booking_status.dropna() == "Canceled"),
    )
    _, read_table = publish(bookings.hotel_clean_table)
    assert_rows_match(read_table("clean_bookings"), cleaned)
    zero_price_segments = raw.market_segment_type[raw[PRICE] == 0]
    assert_rows_match(
        read_table("zero_prices").dropna(),
        {"bookings": zero_price_segments.value_counts()},
    )
    assert read_table("price_cap").first() == pytest.approx(
        (price_cap, is_capped.sum())
    )
    assert (
        read_table("repeated_entries").first().repeated_rows == raw.duplicated().sum()
    )

    levels = cleaned[
        [
            "market_segment_type",
            "no_of_special_requests",
            "repeated_guest",
            "arrival_month",
        ]
    ].assign(
        no_of_family_members=cleaned.query("no_of_adults > 1").eval(
            "no_of_adults + no_of_children"
        ),
        total_days=cleaned.filter(like="nights")
        .replace(0, np.nan)
        .sum(axis=1, skipna=False),
    )
    levels = (
        levels.convert_dtypes()
        .astype("string")
        .melt(var_name="predictor", value_name="level", ignore_index=False)
    )
    groups = (
        levels.join(cleaned).dropna(subset="canceled").groupby(["predictor", "level"])
    )
    expected = {
        "bookings": groups.size(),
        "cancel_share": groups.canceled.mean(),
        "mean_price": groups[PRICE].mean(),
    }
    assert_rows_match(run(bookings.hotel_cancellation_report), expected)


def test_booking_charts(publish, run, rough_dir):
    raw = load(rough_dir, "hotel_bookings")
    zero_price_pct = 100 * (raw[PRICE] == 0).groupby(raw.market_segment_type).mean()
    assert_rows_match(
        run(bookings.booking_kind_shares).where("kind = 'free_stay'"),
        {"percent": zero_price_pct},
    )

    lead_time = raw.dropna(subset=["lead_time", "booking_status"]).lead_time
    shares = (
        ((lead_time - lead_time.min()) // 5)
        .rename("bin")
        .groupby(raw.booking_status)
        .value_counts(normalize=True)
    )
    assert_rows_match(
        run(bookings.density_by_target).where("column_name = 'lead_time'"),
        {"density": shares / 5},
    )

    histograms, read_table = publish(bookings.histogram_auto_bins)
    n_bins = max(
        len(np.histogram_bin_edges(raw[PRICE].dropna(), rule)) - 1
        for rule in ("sturges", "fd")
    )
    counts = pd.Series(np.bincount(equal_bins(raw[PRICE], n_bins))).rename_axis("bin")
    assert_rows_match(histograms.where(f"column_name = '{PRICE}'"), {"n": counts})
    boxplot_stats = raw[[PRICE]].apply(box).T.rename_axis("column_name")
    assert_rows_match(
        read_table("boxes").where(f"column_name = '{PRICE}'"), boxplot_stats
    )


def test_churn_charts_and_correlations(publish, run, rough_dir):
    accounts = load(rough_dir, "telecom_accounts").query("origin == 'train'")
    charts, read_table = publish(exploration.churn_eda_report)
    by_churn = accounts.groupby("churn")
    counts = {
        name: by_churn[name].value_counts()
        for name in ("vmail_plan", "intl_plan", "area_code")
    }
    counts["day_mins"] = by_churn.day_mins.apply(
        lambda minutes: pd.Series(np.bincount(equal_bins(minutes, 30)))
    )
    assert_rows_match(
        charts, {"n": pd.concat(counts, names=["chart", "churn", "level"])}
    )
    assert_rows_match(
        read_table("day_minutes"), by_churn.day_mins.agg(mean_day_mins="mean")
    )
    means = (
        accounts.dropna(subset="churn")
        .mean(numeric_only=True)
        .rename_axis("column_name")
    )
    assert_rows_match(read_table("summary"), {"mean": means})

    correlations = (
        accounts.filter(regex="length|message|mins|calls|charge|churn").corr().stack()
    )
    assert_rows_match(
        run(exploration.correlation_matrix),
        {"r": correlations.rename_axis(["column_a", "column_b"])},
    )


def test_device_market(run, rough_dir):
    devices = load(rough_dir, "used_devices")
    large_battery_devices = devices.query("battery > 4500")
    by_brand = large_battery_devices.groupby("brand_name")
    expected = {
        "percent": 100 * by_brand.size() / len(large_battery_devices),
        "median_ram": by_brand.ram.median(),
    }
    assert_rows_match(
        run(market.device_market_report).where("segment = 'large_battery'"), expected
    )

    imputed = devices[market.SPECIFICATIONS]
    for keys in ([devices.release_year, devices.brand_name], devices.brand_name):
        imputed = imputed.fillna(imputed.groupby(keys).transform("median"))
    assert_rows_match(run(market.fill_median_cascade), imputed.fillna(imputed.median()))

    prices = devices.dropna(subset=["normalized_new_price", USED_PRICE]).groupby(
        ["brand_name", "os"]
    )
    slopes = prices.normalized_new_price.agg(
        lambda x: (
            np.polyfit(x, devices[USED_PRICE][x.index], 1)[0]
            if x.nunique() > 1
            else np.nan
        )
    )
    assert_rows_match(
        run(market.group_trend_lines), {"n": prices.size(), "slope": slopes}
    )
    r = (
        devices.corr(numeric_only=True)[USED_PRICE]
        .drop(USED_PRICE)
        .rename_axis("feature")
    )
    assert_rows_match(
        run(market.target_correlation_ranking),
        {"r": r, "place": (-r).rank(), "strong": r.abs() >= 0.7},
    )


def test_charts_from_raw_feeds(spark, tmp_path):
    # Synthetic records; the last one in each feed is malformed.
    people = [
        ("30", "F", " >50K"),
        ("41", "F", " <=50K"),
        ("52", "M", " <=50K"),
        ("junk", "M", " >50K"),
    ]
    lines = {
        "census": [
            f"{age},Private,1,School,9,Single,Sales,Other,{sex},0,0,40,Asia,{salary}"
            for age, sex, salary in people
        ],
        "shows": [
            f"T,TV,1,20,2001,2002,text,No,5,5,{rating},9,Studio,0,Drama"
            for rating in (1, 2, 3, 4, 50, "", "x")
        ],
    }
    for feed, records in lines.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "part.csv").write_text("\n".join(["header", *records]))
    crosstab = census_income_crosstabs(spark, str(tmp_path)).where("trait = 'sex'")
    assert to_indexed_pandas(crosstab, "level", "salary").row_share.tolist() == [
        0.5,
        0.5,
        1,
        0,
    ]
    boxplot_stats = to_indexed_pandas(
        show_rating_boxes(spark, str(tmp_path)), "trait", "level"
    )
    assert (
        boxplot_stats[["n", "median", "whisker_high", "n_outliers"]].to_numpy().tolist()
        == [[5, 3, 4, 1]] * 4
    )


def test_matrix_product_and_vector_arithmetic(run, rough_dir):
    vectors = load(rough_dir, "embeddings").embedding.dropna()
    matrix = np.stack(
        [
            vector
            for vector in vectors
            if len(vector) == 64 and np.isfinite(vector).all()
        ]
    ).astype(float)
    products = to_indexed_pandas(run(matrix_product), "row_index", "column_index")[
        "product"
    ]
    np.testing.assert_allclose(products.unstack(), matrix.T @ matrix, atol=1e-12)
    result = to_indexed_pandas(run(vector_arithmetic), "vec_id")
    mean = matrix.mean(axis=0)
    np.testing.assert_allclose(
        np.stack(result.combined), (matrix + mean) * matrix, atol=1e-12
    )
    np.testing.assert_allclose(np.stack(result.cosines), np.cos(matrix[:, 2:7]))
    np.testing.assert_array_equal(
        np.stack(result.assigned), np.where(np.arange(64) // 8 == 2, 5, matrix)
    )
