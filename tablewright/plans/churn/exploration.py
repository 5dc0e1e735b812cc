"""Ingestion of the churn CSV files and exploratory analysis of usage and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import complete_rows, numeric_columns, stack_columns
from tablewright.functions.text import FRACTION_PATTERN, INT_PATTERN
from tablewright.operators import correlation
from tablewright.operators.charts import histogram
from tablewright.operators.profiling import numeric_summary
from tablewright.operators.sampling import sample_by_fractions
from tablewright.sources.csv_files import Layout, parse_records, read_feed_lines
from tablewright.sources.outputs import JobOutput
from tablewright.sources.tables import read_table

TABLE = "telecom_accounts"
KEY = "account_id"
FEED = "churn"

# Schema of the churn CSV files, in column order.
LAYOUT = Layout(
    """state_code string, area_code int, phone string, account_length int, intl_plan int, vmail_plan int,
    vmail_message int, day_mins double, day_calls int, day_charge double, eve_mins double, eve_calls int,
    eve_charge double, night_mins double, night_calls int, night_charge double, intl_mins double,
    intl_calls int, intl_charge double, custserv_calls int, churn int""",
    number_patterns={"int": INT_PATTERN, "double": f"{INT_PATTERN}{FRACTION_PATTERN}?"},
)
USAGE = [
    f"{period}_{unit}"
    for period in ("day", "eve", "night", "intl")
    for unit in ("mins", "calls", "charge")
]
MEASURES = ["account_length", "vmail_message", *USAGE, "custserv_calls"]
FEATURES = ["account_length", "intl_plan", "vmail_plan", *MEASURES[1:]]


def parse_churn_lines(lines: DataFrame, layout: Layout = LAYOUT) -> DataFrame:
    """Parse lines into typed records. ``origin`` is ``test`` for files under ``churn/test/``, otherwise ``train``."""
    origin = F.when(F.col("file_name").startswith(f"{FEED}/test/"), "test").otherwise(
        "train"
    )
    return parse_records(lines.withColumn("origin", origin), layout)


def ingestion_summary(records: DataFrame) -> DataFrame:
    """Return the accepted row count, column count and rejected line counts by reason for each origin."""
    status = F.col("status")
    return records.groupBy("origin").agg(
        F.count_if(status == "ok").alias("n_rows"),
        F.lit(len(LAYOUT.types)).alias("n_columns"),
        F.count_if(status == "bad_shape").alias("bad_shape"),
        F.count_if(status == "bad_value").alias("bad_value"),
    )


def churn_charts(accounts: DataFrame) -> DataFrame:
    """Return chart data per churn label: a 30-bin histogram of day minutes and counts by plan and area code."""
    labelled_df = complete_rows(accounts, ["churn"])
    unpivoted_df = stack_columns(
        labelled_df, ["vmail_plan", "intl_plan", "area_code"], ["churn"], "int"
    )
    unpivoted_df = unpivoted_df.toDF("churn", "chart", "level").where(
        "level is not null"
    )
    category_counts = unpivoted_df.groupBy("chart", "churn", "level").agg(
        F.count("*").alias("n")
    )
    minutes_histogram = histogram(
        labelled_df, "day_mins", bins=30, by=["churn"]
    ).select(
        F.lit("day_mins").alias("chart"),
        "churn",
        F.col("bin").cast("int").alias("level"),
        "bin_low",
        "bin_high",
        "n",
    )
    return minutes_histogram.unionByName(category_counts, allowMissingColumns=True)


def churn_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the train and test files into a typed table, ignoring their headers, and quarantine malformed lines.

    Returns one row per data line with its ``status`` and, if that is ``ok``, its parsed fields. Writes ``records``
    in a single pass, partitioned by status and origin, so ``records/status=ok`` is the typed accounts table. Also
    writes the raw rejected lines to ``quarantine`` and the accepted and rejected counts to ``intake``.
    """
    parsed_df = parse_churn_lines(read_feed_lines(spark, data_dir, FEED)).drop("feed")
    output_df = parsed_df.withColumn(
        "line_text", F.expr("if(status = 'ok', null, line_text)")
    )
    quarantine_cols = [
        "line_id",
        "origin",
        "file_name",
        "line_no",
        "status as reason",
        "line_text",
    ]
    with JobOutput(spark, "churn_csv_ingest", out_dir) as out:
        records = out.store("records", output_df, partition_by=["status", "origin"])
        out.report(
            "quarantine", records.where("status != 'ok'").selectExpr(*quarantine_cols)
        )
        out.report("intake", ingestion_summary(records))
    return records.select("line_id", "origin", "status", *LAYOUT.types)


def churn_eda_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build EDA chart data for the training accounts: day minutes, plans and area codes by churn label.

    Returns one row per bar; each label's histogram spans its own range. Writes ``charts`` partitioned by chart, a
    ``summary`` of the numeric columns and the mean ``day_minutes`` by churn label.
    """
    accounts = read_table(spark, data_dir, TABLE).where(
        "origin = 'train' and churn is not null"
    )
    with JobOutput(spark, "churn_eda_report", out_dir) as out:
        out.report(
            "summary",
            numeric_summary(accounts, numeric_columns(accounts, exclude=[KEY])),
        )
        out.report(
            "day_minutes",
            accounts.groupBy("churn").agg(F.avg("day_mins").alias("mean_day_mins")),
        )
        return out.store("charts", churn_charts(accounts), partition_by=["chart"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the usage measures and churn, flagging the lower triangle and largest entry.

    Returns one row per ordered pair, computed over the training accounts where both columns are non-null.
    """
    accounts = read_table(spark, data_dir, TABLE).where("origin = 'train'")
    return correlation.correlation_matrix(accounts, [*MEASURES, "churn"])


def class_fraction_sample(
    spark: SparkSession, data_dir: str, p_retained: float = 0.2, p_churned: float = 0.8
) -> DataFrame:
    """Take a deterministic stratified sample of the training accounts, favouring the minority churned class.

    ``p_retained`` and ``p_churned`` are per-account sampling probabilities, so sample sizes are approximate.
    """
    accounts = read_table(spark, data_dir, TABLE).where("origin = 'train'")
    return sample_by_fractions(
        accounts, KEY, "churn", {0: p_retained, 1: p_churned}
    ).select(KEY, *FEATURES, "churn")
