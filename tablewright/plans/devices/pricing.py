"""Linear regression models and diagnostics for used-device prices."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import complete_rows
from tablewright.models.linear import LeastSquares, LinearFit, goldfeld_quandt, without
from tablewright.operators.encoding import Design
from tablewright.operators.evaluation import regression_metrics
from tablewright.operators.sampling import split_by_last_digit
from tablewright.plans.devices.market import (
    CATEGORICAL_COLUMNS,
    KEY,
    NUMERIC_COLUMNS,
    PRICE,
    TABLE,
    impute_specifications,
)
from tablewright.plans.studies import IS_TRAIN, report_linear_study
from tablewright.runtime import materialize
from tablewright.sources.outputs import JobOutput
from tablewright.sources.tables import literal_table, read_table

# The year in which the prices were collected.
PRICE_YEAR = 2021


def _prepare_numeric_model_inputs(devices: DataFrame) -> tuple[DataFrame, Design]:
    """Return the devices with no missing price or numeric feature, and a design of those features plus an intercept."""
    complete_devices = complete_rows(devices, [*NUMERIC_COLUMNS, PRICE])
    return complete_devices, Design.learn(
        complete_devices, NUMERIC_COLUMNS, constant=True
    )


def ols_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Regress the used price on all features and return the full coefficient table.

    Returns one row per term, fitted on all devices with no missing values. Writes ``coefficients``, the ``fit``
    summary and ``dependent_terms``, the linearly dependent terms that have no estimates.
    """
    devices = complete_rows(read_table(spark, data_dir, TABLE))
    fit = LeastSquares.scan(
        devices,
        Design.learn(devices, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, constant=True),
        PRICE,
    ).fit()
    with JobOutput(spark, "ols_summary", out_dir) as out:
        out.report("fit", lambda: fit.summary_table(spark))
        out.report(
            "dependent_terms", literal_table(spark, zip(fit.dependent), "term string")
        )
        return out.store("coefficients", fit.coefficient_table(spark))


def ols_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear price model using a 70/30 train/test split and compute regression metrics for both sets.

    Returns one row per split. Devices whose ID ends in 0, 1 or 2 form the test set.
    """
    devices, design = _prepare_numeric_model_inputs(read_table(spark, data_dir, TABLE))
    devices = devices.withColumn("split", split_by_last_digit(KEY, 3))
    fit = LeastSquares.scan(devices.where(IS_TRAIN), design, PRICE).fit()
    predictions = devices.withColumn("fitted", design.weighted_sum(fit.coefficients))
    return regression_metrics(
        predictions, PRICE, "fitted", predictors=len(design.terms), by=["split"]
    )


def vif_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each feature's variance inflation factor (VIF) and the effect of dropping it from the price model.

    Returns one row per numeric feature; the VIF is null under perfect collinearity. Writes
    ``variance_inflation`` and ``extremes``, the features with the lowest and highest VIF.
    """
    vifs = LeastSquares.scan(
        *_prepare_numeric_model_inputs(read_table(spark, data_dir, TABLE)), PRICE
    ).inflation_table(spark)
    sort_key = F.struct(F.coalesce("vif", F.lit(float("inf"))).alias("vif"), "feature")
    with JobOutput(spark, "vif_table", out_dir) as out:
        out.report(
            "extremes",
            vifs.agg(
                F.min(sort_key).feature.alias("lowest"),
                F.max(sort_key).feature.alias("highest"),
            ),
        )
        return out.store("variance_inflation", vifs)


def family_drop_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the price model without each feature in turn, dropping a categorical feature's indicators together.

    Returns one row per feature, ranked from least to most important. All refits share one scan of the devices
    with no missing values. Writes ``effects`` and ``full_model``, the full model's adjusted R-squared and RMSE.
    """

    def get_fit_metrics(fit: LinearFit) -> tuple[float | None, float | None]:
        return fit.adjusted_r2, fit.residual_variance and math.sqrt(
            fit.residual_variance
        )

    devices = complete_rows(read_table(spark, data_dir, TABLE))
    design = Design.learn(
        devices, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, constant=True, max_levels=None
    )
    ols = LeastSquares.scan(devices, design, PRICE)
    remaining_terms = {
        feature: design.without(feature).names
        for feature in [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS]
    }
    fits = {feature: ols.fit(terms) for feature, terms in remaining_terms.items()}
    ranked_features = sorted(
        fits,
        key=lambda name: (
            fits[name].adjusted_r2 is None,
            -(fits[name].adjusted_r2 or 0),
            name,
        ),
    )
    rows = [
        (
            feature,
            ols.n,
            len(design.terms) - len(remaining_terms[feature]),
            *get_fit_metrics(fits[feature]),
            rank,
        )
        for rank, feature in enumerate(ranked_features, start=1)
    ]
    schema = "feature string, n bigint, n_terms int, adj_r2_without double, rmse_without double, place int"
    with JobOutput(spark, "family_drop_effects", out_dir) as out:
        out.report(
            "full_model",
            literal_table(
                spark, [get_fit_metrics(ols.fit())], "adj_r2 double, rmse double"
            ),
        )
        return out.store("effects", literal_table(spark, rows, schema))


def goldfeld_quandt_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Goldfeld-Quandt heteroscedasticity test on the price model, ordering by device ID and by days used.

    Returns one row per ordering, comparing the residual variances of its two halves. Unequal variances make
    standard errors unreliable.
    """
    devices, design = _prepare_numeric_model_inputs(read_table(spark, data_dir, TABLE))
    return goldfeld_quandt(
        devices, design, PRICE, {KEY: [KEY], "days_used": ["days_used", KEY]}
    )


def device_price_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shapiro: bool = False,
) -> DataFrame:
    """Build the price model from raw rows: impute, encode, drop collinear and insignificant terms, and run diagnostics.

    Returns one row per retained term. Devices whose ID ends in 0, 1 or 2 form the test set. Writes
    ``nulls_by_stage``, ``inflation_before``, ``inflation_after``, ``dropped_terms`` and the outputs of
    :func:`report_linear_study`, which also documents ``shapiro``.
    """
    imputed = impute_specifications(read_table(spark, data_dir, TABLE))
    age = PRICE_YEAR - F.col("release_year").cast("long")
    derived_columns = {"years_since_release": age, "split": split_by_last_digit(KEY, 3)}
    with JobOutput(spark, "device_price_study", out_dir) as out:
        out.report("nulls_by_stage", imputed.nulls_by_stage)
        devices = materialize(
            complete_rows(imputed.rows.drop("n_filled"))
            .withColumns(derived_columns)
            .drop("release_year")
        )
        train = devices.where(IS_TRAIN)
        design = Design.of_all_columns(
            train, exclude=[KEY, PRICE, "split"], constant=True
        )
        ols = LeastSquares.scan(train, design, PRICE)

        collinear = ols.collinear_terms(design.numbers)
        independent = without(design.names, *collinear)
        final_fit, insignificant = ols.eliminate(independent)
        out.report("inflation_before", lambda: ols.inflation_table(spark))
        out.report("inflation_after", lambda: ols.inflation_table(spark, independent))
        drop_reasons = [(term, "collinear") for term in collinear] + [
            (term, "insignificant") for term in insignificant
        ]
        steps = [(step, *entry) for step, entry in enumerate(drop_reasons, start=1)]
        out.report(
            "dropped_terms",
            literal_table(spark, steps, "step int, term string, reason string"),
        )
        return report_linear_study(
            out, devices, KEY, design, PRICE, ols.fit(), final_fit, shapiro
        )
