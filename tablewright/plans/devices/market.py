"""Used-device market analysis and feature preparation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import complete_rows
from tablewright.operators.correlation import line_fits, target_correlations
from tablewright.operators.encoding import one_hot_encode
from tablewright.operators.grouping import with_share
from tablewright.operators.imputation import CascadeFill, fill_with_medians
from tablewright.operators.normality import probability_plot
from tablewright.operators.quantiles import Distribution
from tablewright.sources.outputs import JobOutput
from tablewright.sources.tables import read_table

TABLE = "used_devices"
KEY = "device_id"
PRICE = "normalized_used_price"
SPECIFICATIONS = [
    "main_camera_mp",
    "selfie_camera_mp",
    "int_memory",
    "ram",
    "battery",
    "weight",
]
NUMERIC_COLUMNS = [
    "screen_size",
    *SPECIFICATIONS,
    "release_year",
    "days_used",
    "normalized_new_price",
]
CATEGORICAL_COLUMNS = ["brand_name", "os", "has_4g", "has_5g"]

# SQL predicate for each market segment. Segments may overlap; 15.24 cm is six inches.
SEGMENTS = {
    "all": "true",
    "large_battery": "battery > 4500",
    "large_screen": "screen_size > 15.24",
    "selfie_camera": "selfie_camera_mp > 8",
    "main_camera": "main_camera_mp > 16",
}


def impute_specifications(devices: DataFrame) -> CascadeFill:
    """Impute missing specifications with the brand and year median, then the brand median, then the global median."""
    return fill_with_medians(
        devices,
        SPECIFICATIONS,
        stages=[["release_year", "brand_name"], ["brand_name"], []],
    )


def device_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare brands overall and within the large-battery, large-screen and high-resolution camera segments.

    Returns one row per segment and brand. Devices with a null brand get no row but are included in the
    percentage denominators.
    """
    segments = F.array_compact(
        F.array(
            *[F.when(F.expr(predicate), name) for name, predicate in SEGMENTS.items()]
        )
    )
    devices = read_table(spark, data_dir, TABLE).withColumn(
        "segment", F.explode(segments)
    )
    column_stats = Distribution.of_columns(
        devices, ["ram", "weight", PRICE], by=["segment", "brand_name"]
    ).describe()

    def get_statistic(column: str, statistic: str) -> Column:
        return F.max(F.when(F.col("column_name") == column, F.col(statistic)))

    brand_stats = column_stats.groupBy("segment", "brand_name").agg(
        F.max("n_rows").alias("devices"),
        get_statistic("ram", "median").alias("median_ram"),
        get_statistic("weight", "median").alias("median_weight"),
        get_statistic(PRICE, "mean").alias("mean_used_price"),
    )
    shares = with_share(brand_stats, "devices", by=["segment"]).where(
        "brand_name is not null"
    )
    percent = (100 * F.col("share")).alias("percent")
    return shares.select(
        "segment",
        "brand_name",
        "devices",
        percent,
        "median_ram",
        "median_weight",
        "mean_used_price",
    )


def fill_median_cascade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute specifications with medians of progressively coarser groups and report the nulls left after each stage.

    Returns one row per device, with its imputed value count. Writes ``specifications`` and ``nulls_by_stage``.
    """
    imputed = impute_specifications(read_table(spark, data_dir, TABLE))
    with JobOutput(spark, "fill_median_cascade", out_dir) as out:
        out.report("nulls_by_stage", imputed.nulls_by_stage)
        return out.store(
            "specifications", imputed.rows.select(KEY, *SPECIFICATIONS, "n_filled")
        )


def one_hot_design(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_first: bool = True,
) -> DataFrame:
    """Build each device's feature vector: an intercept, three numeric features and one-hot encoded categoricals.

    If ``drop_first`` is true, the lowest level of each categorical column is the baseline and gets no indicator.

    Writes ``design`` and ``feature_names``, which maps vector positions to names.
    """
    devices = read_table(spark, data_dir, TABLE)
    numeric_columns = ["screen_size", "days_used", "normalized_new_price"]
    encoded, feature_names = one_hot_encode(
        devices, numeric_columns, CATEGORICAL_COLUMNS, drop_first
    )
    with JobOutput(spark, "one_hot_design", out_dir) as out:
        out.report("feature_names", feature_names)
        return out.store("design", encoded.select(KEY, "features"))


def target_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by their correlation with the used price and flag strong correlations.

    Returns one row per feature, computed over devices where both the feature and the price are non-null.
    A correlation is strong if its absolute value is at least 0.7.
    """
    return target_correlations(
        read_table(spark, data_dir, TABLE), NUMERIC_COLUMNS, PRICE
    )


def group_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a simple linear regression of used price on new price for each brand and operating system.

    Returns one row per group, with its range of new prices. A fit requires at least two distinct new prices.
    """
    by = ["brand_name", "os"]
    new_price = "normalized_new_price"
    return line_fits(
        complete_rows(read_table(spark, data_dir, TABLE), [*by, new_price, PRICE]),
        new_price,
        PRICE,
        by,
    )


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 200 points of the normal Q-Q plot of used prices, taken at exact ranks.

    The closer the points are to a straight line, the closer the prices are to a normal distribution.
    """
    return probability_plot(read_table(spark, data_dir, TABLE), PRICE)
