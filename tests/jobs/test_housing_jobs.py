"""Validate the housing sales jobs against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tablewright.plans.housing import cleaning, market
from tests.brute_force import describe_with_pandas, equal_bins
from tests.support import assert_rows_match, load


@pytest.fixture
def sales(rough_dir) -> pd.DataFrame:
    return load(rough_dir, "housing_sales").rename_axis(columns="column_name")


def test_category_codes(run, sales):
    codes = {
        f"{name}_code": sales[name].rank(method="dense") - 1
        for name in ("suburb", "seller")
    }
    assert_rows_match(run(cleaning.category_codes), codes)


def test_column_profile(run, sales):
    df = sales.reset_index()
    text_df = sales.select_dtypes(object)
    mode_stats = {
        "top_value": text_df.mode().iloc[0],
        "top_percent": 100 * text_df.describe().loc["freq"] / text_df.count(),
    }
    assert_rows_match(
        run(cleaning.column_profile),
        {"n_null": df.isna().sum(), "n_distinct": df.nunique()} | mode_stats,
    )


def test_drops_sparse_columns_and_imputes_remaining_nulls(publish, sales):
    summary, read_table = publish(cleaning.drop_sparse_and_fill)
    dense_df = sales.loc[:, sales.isna().mean() <= 0.25]
    means = dense_df.mean(numeric_only=True)
    modes = dense_df.select_dtypes(object).mode().iloc[0]
    assert_rows_match(
        summary,
        {"n_missing": sales.isna().sum(), "fill_number": means, "fill_text": modes},
    )
    assert_rows_match(read_table("treated_sales"), dense_df.fillna(means).fillna(modes))


def test_group_mean_imputation(run, sales):
    means = sales.groupby(["region_name", "property_type"]).bedroom.transform("mean")
    expected = {
        "bedroom": sales.bedroom.fillna(means),
        "filled": sales.bedroom.isna() & means.notna(),
    }
    assert_rows_match(run(cleaning.fill_group_mean), expected | {"group_mean": means})


def test_clean_table_and_data_quality_reports(publish, sales):
    cleaned, read_table = publish(cleaning.housing_clean_table)
    areas = sales.building_area.str.extract(r"^(\d+(?:\.\d+)?)$")[0].astype(float)
    dates = pd.to_datetime(
        sales.sale_date.str.extract(r"^(\d\d-\d\d-\d{4})$")[0],
        format="%d-%m-%Y",
        errors="coerce",
    )
    expected = sales.assign(
        building_area=areas, sale_date=dates.dt.date
    ).drop_duplicates()
    expected = expected.eval("total_space = rooms + bedroom + bathroom")
    assert_rows_match(cleaned, expected)
    assert_rows_match(
        read_table("nulls"), {"n_null": expected.reset_index().isna().sum()}
    )
    assert read_table("repeated_entries").first() == (
        len(sales),
        len(expected),
        len(sales) - len(expected),
    )
    assert areas.count() in {
        value for row in read_table("building_area_kinds").collect() for value in row
    }


def test_missing_value_patterns(publish, sales):
    result, read_table = publish(cleaning.missing_value_patterns)
    patterns = (
        sales.isna()
        .apply(lambda null_mask: ",".join(sales.columns[null_mask]), axis=1)
        .rename("pattern")
    )
    by_region = patterns.groupby(sales.region_name.fillna("Unknown"))
    expected = {
        "n": by_region.value_counts(),
        "share": by_region.value_counts(normalize=True),
    }
    assert_rows_match(result, expected)
    assert_rows_match(read_table("incomplete_sales"), sales[patterns != ""])


def test_scaled_columns(run, sales):
    x = sales[["price", "distance"]]
    scaled = {
        "minmax": (x - x.min()) / (x.max() - x.min()),
        "l2": x / np.sqrt((x**2).sum()),
        "zscore": (x - x.mean()) / x.std(),
        "log_value": np.log(x[x > 0]),
    }
    assert_rows_match(
        run(cleaning.scale_columns),
        {name: values.stack() for name, values in scaled.items()},
    )


def test_value_counts(run, sales):
    levels = sales[
        ["suburb", "property_type", "seller", "postcode", "region_name"]
    ].melt(value_name="level")
    counts = levels.value_counts().sort_index()
    ranks = counts.groupby("column_name").rank(method="first", ascending=False)
    result = run(cleaning.value_counts_catalog).where("level is not null")
    assert_rows_match(
        result,
        {"n": counts, "share_of_all": counts / len(sales), "frequency_rank": ranks},
    )


def test_high_volume_suburbs_and_top_sellers(run, sales):
    high_volume = sales.assign(
        suburb_sales=sales.groupby("suburb").suburb.transform("size")
    ).query("suburb_sales >= 50")
    assert_rows_match(
        run(market.busy_suburb_sales), high_volume[["suburb", "price", "suburb_sales"]]
    )
    sellers = high_volume.groupby(["suburb", "seller"]).bedroom.agg(
        bedrooms="sum", seller_sales="size"
    )
    top_sellers = sellers.loc[sellers.groupby("suburb").bedrooms.idxmax()]
    assert_rows_match(run(market.suburb_top_seller), top_sellers.reset_index("seller"))


def test_prices_by_suburb_and_type(run, sales):
    prices = sales.groupby(["suburb", "property_type"]).price
    assert_rows_match(
        run(market.describe_by_group),
        describe_with_pandas(prices.describe()).assign(n_rows=prices.size()),
    )


def test_price_histograms_use_same_bins_across_regions(run, sales):
    bins = equal_bins(sales.dropna(subset="region_name").price, 40).rename("bin")
    counts = pd.crosstab(sales.region_name, bins).reindex(
        columns=range(40), fill_value=0
    )
    assert_rows_match(run(market.price_histogram_by_region), {"n": counts.stack()})


def test_sellers_ranked_by_first_sale(run, sales):
    sellers = (
        sales.reset_index()
        .groupby("seller")
        .sale_id.agg(sales="size", first_sale_id="min")
    )
    assert_rows_match(
        run(market.sellers_by_first_sale),
        sellers.assign(place=sellers.first_sale_id.rank()),
    )


def test_sorted_positions_with_head_and_tail(publish, sales):
    positions, read_table = publish(market.sorted_positions)
    expected = sales.assign(entry_position=range(len(sales))).sort_values(
        "price", ascending=False, kind="stable"
    )
    assert_rows_match(
        positions,
        expected[["price", "entry_position"]].assign(price_position=range(len(sales))),
    )
    assert_rows_match(read_table("head"), expected.head())
    assert_rows_match(read_table("tail"), expected.tail())


def test_top_seller_counts_by_property_type(run, sales):
    top_sellers = sales.groupby("seller").size().nlargest(10).index
    counts = sales[sales.seller.isin(top_sellers)].value_counts(
        ["seller", "property_type"]
    )
    assert_rows_match(
        run(market.top_levels_by_hue),
        {"n": counts, "percent": 100 * counts / len(sales)},
    )
