"""Search, ranking and summary jobs for the property market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import columns_except, complete_rows
from tablewright.functions.numbers import total
from tablewright.functions.text import contains_text
from tablewright.models.linear import LeastSquares, with_residuals
from tablewright.models.smoothing import with_lowess
from tablewright.operators import charts
from tablewright.operators.encoding import INTERCEPT, Design
from tablewright.operators.estimation import sample_means
from tablewright.operators.grouping import levels_by_first_appearance
from tablewright.operators.ordering import add_row_index
from tablewright.operators.quantiles import Distribution
from tablewright.operators.selection import (
    TableSlice,
    extract_slice_cells,
    is_distinct_from,
    first_rows,
    filter_by_group_size,
    last_rows,
)
from tablewright.plans.housing.cleaning import KEY, TABLE
from tablewright.runtime import materialize
from tablewright.sources.outputs import JobOutput
from tablewright.sources.tables import read_raw_table, read_table

PREVIEW_ROWS = 5
MIN_SUBURB_SALES = 50


def filtered_search(
    spark: SparkSession, data_dir: str, seller_substring: str = "él"
) -> DataFrame:
    """Search by seller substring for sales with two to four rooms, priced up to one million, excluding units.

    Matching is case-insensitive but accent-sensitive. Sales with a null property type are included because they
    are not known to be units.
    """
    # Read the raw table so the price filter is pushed down to Parquet. NaN sorts above all numbers and is excluded.
    predicate = (
        contains_text("seller", seller_substring)
        & F.col("rooms").between(2, 4)
        & (F.col("price") > 0)
        & (F.col("price") <= 1_000_000)
        & is_distinct_from("property_type", "u")
    )
    sales = read_raw_table(spark, data_dir, TABLE).where(predicate)
    return sales.select(KEY, "suburb", "seller", "property_type", "rooms", "price")


def sorted_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add consecutive row indexes by entry order and by descending price, and write the sales in price order.

    Use :mod:`tablewright.operators.selection` to select heads, tails, ranges and id lists from the stored table.
    """
    df = read_table(spark, data_dir, TABLE)
    entry_index, _ = add_row_index(df.select(KEY), [KEY], "entry_position")
    by_price, _ = add_row_index(
        df.join(entry_index, KEY), [F.desc_nulls_last("price"), KEY], "price_position"
    )
    with JobOutput(spark, "sorted_positions", out_dir) as out:
        sales = out.store(
            "sales_by_price", by_price.sortWithinPartitions("price_position")
        )
        out.report("head", first_rows(sales, "price_position", PREVIEW_ROWS))
        out.report("tail", last_rows(sales, "price_position", PREVIEW_ROWS))
    return sales.select(KEY, "price", "entry_position", "price_position")


def table_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice the sales by row and column position, and by row label and column name.

    Returns one row per cell of each slice, including nulls. Positions are zero-based: rows follow entry order
    and columns exclude the id.
    """
    sales = read_table(spark, data_dir, TABLE)
    indexed, row_count = add_row_index(sales, [KEY], "row_position")
    slices = {
        "leading": TableSlice(range(0, 5), slice(1, 4)),
        "offset": TableSlice(range(1, 5), slice(0, 4)),
        "middle": TableSlice(range(row_count // 4, 3 * row_count // 4), slice(6, 8)),
        "tail": TableSlice(range(row_count - 5, row_count)),
        "labels": TableSlice([1, 5], ["seller", "price", "rooms"]),
    }
    return extract_slice_cells(
        indexed, "row_position", columns_except(sales, KEY), slices, keep=[KEY]
    ).selectExpr(
        "block as slice_name",
        "row_position",
        "column_position",
        KEY,
        "column_name",
        "number_value",
        "text_value",
    )


def describe_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price summary statistics, including exact quartiles, by suburb and property type.

    Returns one row per group. Groups with no prices are included with null statistics.
    """
    group_cols = ["suburb", "property_type"]
    return Distribution.of(
        complete_rows(read_table(spark, data_dir, TABLE), group_cols),
        "price",
        group_cols,
    ).describe()


def busy_suburb_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to suburbs with at least 50 sales, a large enough sample to compare sellers or prices.

    Returns one row per matching sale, with its suburb's sales count.
    """
    sales = complete_rows(read_table(spark, data_dir, TABLE), ["suburb"]).select(
        KEY, "suburb", "seller", "price"
    )
    return filter_by_group_size(
        sales, ["suburb"], MIN_SUBURB_SALES, name="suburb_sales"
    )


def sellers_by_first_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by first appearance in entry order, for use as a chart axis or an ordered category.

    Returns one row per seller, with its sales count and one-based position.
    """
    sellers = levels_by_first_appearance(
        read_table(spark, data_dir, TABLE), "seller", KEY
    )
    return sellers.withColumnsRenamed({"n": "sales", "first_seen": "first_sale_id"})


def suburb_top_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top seller by total bedrooms sold in each suburb with at least 50 sales.

    Returns one row per suburb, breaking ties by ascending seller name. Sales with a null seller count only towards
    the suburb total.
    """
    sales = complete_rows(read_table(spark, data_dir, TABLE), ["suburb"])
    sellers = sales.groupBy("suburb", "seller").agg(
        total("bedroom").alias("bedrooms"), F.count("*").alias("seller_sales")
    )
    sort_key = F.struct(
        (-F.col("bedrooms")).alias("order"), "seller", "bedrooms", "seller_sales"
    )
    suburbs = sellers.groupBy("suburb").agg(
        F.sum("seller_sales").alias("suburb_sales"),
        F.min(F.when(F.col("seller").isNotNull(), sort_key)).alias("top"),
    )
    eligible_suburbs = suburbs.where(
        (F.col("suburb_sales") >= MIN_SUBURB_SALES) & F.col("top").isNotNull()
    )
    return eligible_suburbs.select(
        "suburb", "suburb_sales", "top.seller", "top.bedrooms", "top.seller_sales"
    )


def top_levels_by_hue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count plot data for the ten most frequent sellers, split by property type.

    Returns one row per seller and property type, labelled with its percentage of all sales.
    """
    counts = charts.top_levels_by_hue(
        read_table(spark, data_dir, TABLE), "seller", "property_type", count=10
    )
    return counts.withColumnRenamed("level_total", "seller_total")


def price_histogram_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price histogram per region, using 40 shared bins so that chart facets are comparable.

    Returns one row per region and bin, including empty bins.
    """
    sales = complete_rows(read_table(spark, data_dir, TABLE), ["region_name"])
    return charts.histogram(
        sales, "price", bins=40, by=["region_name"], shared_range=True
    )


def kde_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of price per property type, for density and violin plots.

    Returns 200 rows per type, evenly spaced between its minimum and maximum price.
    """
    sales = complete_rows(read_table(spark, data_dir, TABLE), ["property_type"])
    return charts.kernel_densities(sales, "price", by=["property_type"]).drop("size")


def sampling_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the sampling distribution of mean distance, with 500 samples each of 5, 15, 30 and 50 sales.

    Returns one row per sample, with the sampled sale ids. The means approach a normal distribution as the sample
    size grows, regardless of skew in the distances.
    """
    samples = sample_means(
        read_table(spark, data_dir, TABLE),
        KEY,
        "distance",
        sizes=[5, 15, 30, 50],
        replicates=500,
    )
    return samples.withColumnRenamed("keys", "sale_ids")


def _prepare_price_model_inputs(sales: DataFrame) -> tuple[DataFrame, Design]:
    """Return the sales with non-null price and predictors, and the ``Design`` for those predictors."""
    numeric_cols = ["rooms", "bathroom", "distance"]
    categorical_cols = ["property_type", "region_name"]
    complete_sales = complete_rows(sales, ["price", *numeric_cols, *categorical_cols])
    return complete_sales, Design.learn(
        complete_sales, numeric_cols, categorical_cols, constant=True
    )


def log_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of log price, which reduces skew and expresses each term's effect as a percentage.

    Returns one row per term. Only sales with a positive price and non-null predictors are used.
    """
    sales, design = _prepare_price_model_inputs(
        read_table(spark, data_dir, TABLE).where("price > 0")
    )
    terms = (
        LeastSquares.scan(sales, design, F.log("price")).fit().coefficient_table(spark)
    )
    return terms.withColumn(
        "change_percent",
        F.when(F.col("term") != INTERCEPT, 100 * F.expm1("coefficient")),
    )


def ols_residuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit an OLS price model and return each sale's fitted value and residual.

    A trend in the residuals indicates a missing model term. Writes ``residuals`` and the chart tables
    ``residual_trend`` and ``residual_histogram``.
    """
    sales, design = _prepare_price_model_inputs(read_table(spark, data_dir, TABLE))
    fitted = with_residuals(
        sales, design, LeastSquares.scan(sales, design, "price").fit(), "price"
    )
    with JobOutput(spark, "ols_residuals", out_dir) as out:
        residuals = out.store(
            "residuals", fitted.select(KEY, "actual", "fitted", "residual")
        )
        out.report(
            "residual_trend",
            lambda: charts.binned_means(residuals, "fitted", "residual", bins=20),
        )
        out.report(
            "residual_histogram",
            lambda: charts.histogram(residuals, "residual", bins=50),
        )
    return residuals


def residual_lowess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the price model's linearity with a robust LOWESS curve of residuals against fitted values.

    Returns one row per modelled sale, with its smoothed residual. The curve stays near zero for a well-specified model.
    """
    sales, design = _prepare_price_model_inputs(read_table(spark, data_dir, TABLE))
    fitted = with_residuals(
        sales, design, LeastSquares.scan(sales, design, "price").fit(), "price"
    )
    return with_lowess(
        materialize(fitted.select(KEY, "fitted", "residual")), "fitted", "residual"
    ).drop("residual")
