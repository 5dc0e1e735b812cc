"""Aggregate hourly demand per borough from a stream of pickup reports that may be late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.duplicates import deduplicate_stream
from tablewright.plans.rides.demand import (
    IS_VALID,
    TABLE,
    UNKNOWN_BOROUGH,
    with_pickup_time,
)
from tablewright.runtime import cached
from tablewright.streaming.keyed_table import KeyedTable
from tablewright.streaming.landing import (
    MAX_BATCH_BYTES,
    Landing,
    run_available_now,
    get_state_dir,
)

REPORT_SCHEMA = "report_id bigint, pickup_dt string, borough string, pickups int, received_at timestamp_ntz"
DEMAND_SCHEMA = "borough string, pickup_date date, start_hour int, reports bigint, total_pickups bigint, late_reports bigint"
HOURLY_KEY = ["borough", "pickup_date", "start_hour"]
IS_LATE = "received_at > pickup_time + interval 2 hours"


def get_quarantine_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the table of reports quarantined for lacking a parseable timestamp or a pickup count."""
    return KeyedTable(spark, f"{state_dir}/unusable", REPORT_SCHEMA, ["report_id"])


def update_hourly_demand(
    spark: SparkSession, landing: Landing, state_dir: str
) -> DataFrame:
    """Upsert the hourly aggregates affected by new reports, and return the demand table.

    Invalid reports are quarantined (see :func:`get_quarantine_table`). There is deliberately no watermark: late
    reports are never dropped and duplicates can arrive after any delay, so the state store keeps one key per
    report, on disk.
    """
    demand_table = KeyedTable(spark, f"{state_dir}/demand", DEMAND_SCHEMA, HOURLY_KEY)
    reports = deduplicate_stream(landing.stream(spark, REPORT_SCHEMA), "report_id")
    # Each invalid report forms its own group in the aggregation, so a single query reads and parses the input once.
    aggregated_df = (
        with_pickup_time(reports)
        .withColumn("unusable", F.when(~F.expr(IS_VALID), F.struct(*reports.columns)))
        .fillna(UNKNOWN_BOROUGH)
        .withColumns(
            {
                "pickup_date": F.to_date("pickup_time"),
                "start_hour": F.hour("pickup_time"),
            }
        )
        .groupBy(*HOURLY_KEY, "unusable")
        .agg(
            F.count("*").alias("reports"),
            F.sum("pickups").alias("total_pickups"),
            F.count_if(F.expr(IS_LATE)).alias("late_reports"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            invalid_df = batch_df.where("unusable is not null").select("unusable.*")
            get_quarantine_table(spark, state_dir).upsert_batch(invalid_df, batch_id)
            demand_table.upsert_batch(batch_df.where("unusable is null"), batch_id)

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch)
    run_available_now(
        spark, writer.option("checkpointLocation", f"{state_dir}/progress")
    )
    return demand_table.read()


def stream_ride_hourly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream all stored pickup reports into the table of hourly demand per borough.

    Returns one row per borough and hour, including a count of reports received over two hours after the hour began.
    Each run processes only new files, in micro-batches limited by ``batch_bytes``.
    """
    state_dir = get_state_dir(spark, "stream_ride_hourly", out_dir)
    return update_hourly_demand(
        spark, Landing.of_table(data_dir, TABLE, batch_bytes), state_dir
    )
