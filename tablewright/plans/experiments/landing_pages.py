"""Analysis of landing page A/B tests and app engagement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import complete_rows, alias_columns
from tablewright.functions.distributions import binomial_cdf, binomial_pmf
from tablewright.operators import quantiles
from tablewright.operators.duplicates import deduplicate_with_counts, duplicate_counts
from tablewright.operators.grouping import explode_breakdowns, crosstab, union_labelled
from tablewright.operators.profiling import null_counts
from tablewright.operators.quantiles import Distribution
from tablewright.operators.significance import (
    anova_from_aggregates,
    independence_test,
    anova_aggregates,
    t_test,
    build_two_proportion_test,
    build_welch_test,
)
from tablewright.runtime import materialize_with_size
from tablewright.sources.outputs import JobOutput
from tablewright.sources.tables import read_table

TABLE = "page_visits"
EXPERIMENT = "experiment_id"
TIME = "time_spent_on_the_page"
LANGUAGE = "language_preferred"
HYPOTHESISED_ENGAGEMENT_HOURS = 6.0
ADDITIONAL_VISITORS = 10


def converted() -> Column:
    """Return a boolean column indicating whether the visit converted, or null if unknown."""
    return F.col("converted") == "yes"


def _time_summary(visits: DataFrame) -> DataFrame:
    breakdowns = explode_breakdowns(
        {name: name for name in ("landing_page", "converted", LANGUAGE)}
    )
    times = complete_rows(visits.select(EXPERIMENT, TIME, breakdowns))
    return Distribution.of(times, TIME, [EXPERIMENT, "breakdown", "level"]).summarise(
        n=quantiles.count(),
        mean_time=quantiles.mean(),
        median_time=quantiles.quantile(0.5),
    )


def landing_page_ab_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test whether the new page increases time on page and conversion, and whether either varies by language.

    Returns four rows per experiment, one per test. A test with too few rows or zero variance has a null
    statistic. Also writes ``time_summary``, ``language_by_conversion``, ``nulls`` and ``repeated_entries``.
    """
    visits = read_table(spark, data_dir, TABLE)
    by = [EXPERIMENT]
    is_new_page = F.col("landing_page") == "new"
    is_old_page = F.col("landing_page") == "old"
    is_treatment = F.col("test_group") == "treatment"
    is_control = F.col("test_group") == "control"
    time_test = build_welch_test(TIME, is_new_page, is_old_page, "greater")
    conversion_test = build_two_proportion_test(
        F.col("_success"), is_treatment, is_control, "greater"
    )
    aggregates = (
        time_test.aggregates
        | conversion_test.aggregates
        | anova_aggregates("_new_time", LANGUAGE)
        | {"visits": F.count("*")}
    )
    derived_columns = {
        "_success": converted(),
        "_new_time": F.when(is_new_page & F.isnotnull(LANGUAGE), F.col(TIME)),
    }
    keys = [EXPERIMENT, LANGUAGE, "converted"]
    grouped = visits.withColumns(derived_columns).groupingSets(
        [keys, keys[:2], keys[:1]], *keys
    )
    with JobOutput(spark, "landing_page_ab_study", out_dir) as out:
        out.report("time_summary", lambda: _time_summary(visits))
        out.report("nulls", null_counts(visits))
        out.report(
            "repeated_entries",
            duplicate_counts(deduplicate_with_counts(visits, "user_id")),
        )
        # All four tests and the contingency table reuse this single aggregation.
        summary = materialize_with_size(
            grouped.agg(
                *alias_columns(aggregates), (F.grouping_id() == 0).alias("cell")
            )
        ).rows
        cells = summary.where("cell")
        experiment_totals = summary.where("overall")
        out.report(
            "language_by_conversion",
            lambda: crosstab(cells, LANGUAGE, "converted", by, "visits"),
        )
        tests = {
            "time_welch": time_test.conclude(experiment_totals),
            "conversion_z": conversion_test.conclude(experiment_totals),
            "language_chi2": independence_test(
                cells, LANGUAGE, "converted", by, "visits"
            ),
            "language_anova": anova_from_aggregates(summary.where("not cell"), by),
        }
        columns = ["n", "statistic", "dof", "p_value", "reject"]
        results = union_labelled(
            {name: test.select(*by, *columns) for name, test in tests.items()}, "test"
        )
        return out.store("tests", results.select(*by, "test", *columns))


def engagement_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test whether mean weekly app engagement exceeds six hours and whether subscription status depends on age group.

    Returns one row per test, computed over all visits. Writes ``tests`` and the ``age_by_subscription`` crosstab.
    """
    visits = read_table(spark, data_dir, TABLE)
    with JobOutput(spark, "engagement_study", out_dir) as out:
        out.report(
            "age_by_subscription",
            lambda: crosstab(visits, "age_group", "subscription_status"),
        )
        tests = {
            "engagement_t": t_test(
                visits, "engagement_time", HYPOTHESISED_ENGAGEMENT_HOURS, "greater"
            ),
            "age_chi2": independence_test(visits, "age_group", "subscription_status"),
        }
        columns = [
            "n",
            "estimate",
            "statistic",
            F.col("dof").cast("long"),
            "p_value",
            "reject",
        ]
        return out.store(
            "tests",
            union_labelled(
                {name: test.select(columns) for name, test in tests.items()}, "test"
            ),
        )


def binomial_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the binomial probabilities of 0 to 10 conversions among ten additional visitors.

    Returns eleven rows per experiment, with the PMF and CDF at that experiment's observed conversion rate.
    """
    visits = complete_rows(read_table(spark, data_dir, TABLE), ["converted"])
    rates = visits.groupBy(EXPERIMENT).agg(
        F.avg(converted().cast("double")).alias("rate")
    )
    outcomes = rates.select(
        EXPERIMENT,
        F.explode(F.sequence(F.lit(0), F.lit(ADDITIONAL_VISITORS))).alias("k"),
        "rate",
    )
    binomial_args = F.col("k"), ADDITIONAL_VISITORS, F.col("rate")
    return outcomes.withColumns(
        {"pmf": binomial_pmf(*binomial_args), "cdf": binomial_cdf(*binomial_args)}
    )
