"""Track each experiment's cumulative conversions and z statistic by day from a stream of visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import cols, alias_columns
from tablewright.operators.significance import pooled_z
from tablewright.plans.experiments.landing_pages import EXPERIMENT, TABLE, converted
from tablewright.streaming.keyed_table import KeyedTable
from tablewright.streaming.landing import (
    MAX_BATCH_BYTES,
    Landing,
    run_available_now,
    get_state_dir,
)

VISIT_SCHEMA = "experiment_id bigint, visited_at timestamp_ntz, test_group string, converted string"
DAILY_SCHEMA = (
    "experiment_id bigint, visit_date date, n_control bigint, n_treatment bigint, "
    "yes_control bigint, yes_treatment bigint"
)
DAILY_KEY = [EXPERIMENT, "visit_date"]


def update_monitor(spark: SparkSession, landing: Landing, state_dir: str) -> DataFrame:
    """Aggregate new visits into the daily counts table, and return the cumulative counts and z statistics.

    Counts are stored per day and running totals are computed on read, so a late-arriving visit updates one
    stored row and is still reflected on its own date and all later ones.
    """
    daily_table = KeyedTable(
        spark, f"{state_dir}/daily_counts", DAILY_SCHEMA, DAILY_KEY
    )
    is_control = F.col("test_group") == "control"
    is_treatment = F.col("test_group") == "treatment"
    counts = {
        "n_control": F.count_if(is_control),
        "n_treatment": F.count_if(is_treatment),
        "yes_control": F.count_if(is_control & converted()),
        "yes_treatment": F.count_if(is_treatment & converted()),
    }
    visits = landing.stream(spark, VISIT_SCHEMA).where(
        (is_control | is_treatment) & converted().isNotNull()
    )
    daily_df = (
        visits.withColumn("visit_date", F.to_date("visited_at"))
        .groupBy(DAILY_KEY)
        .agg(*alias_columns(counts))
    )
    writer = daily_df.writeStream.outputMode("update").foreachBatch(
        daily_table.upsert_batch
    )
    run_available_now(
        spark, writer.option("checkpointLocation", f"{state_dir}/progress")
    )

    # Each window partition holds only one row per day of the experiment.
    running_window = Window.partitionBy(EXPERIMENT).orderBy("visit_date")
    cumulative_df = daily_table.read().withColumns(
        {name: F.sum(name).over(running_window) for name in counts}
    )
    return cumulative_df.withColumn(
        "z",
        pooled_z(*cols(["yes_treatment", "n_treatment", "yes_control", "n_control"])),
    )


def stream_ab_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream all stored visits into the cumulative conversion rate monitor.

    Returns one row per experiment and day with visits, containing the cumulative counts and their z statistic.
    Each run processes only new files, in micro-batches limited by ``batch_bytes``.
    """
    state_dir = get_state_dir(spark, "stream_ab_monitor", out_dir)
    return update_monitor(
        spark, Landing.of_table(data_dir, TABLE, batch_bytes), state_dir
    )
