"""Maintain a data profile incrementally, merging each new batch without rereading earlier ones."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import nan_to_null, stack_columns
from tablewright.functions.numbers import positive_or_null, ratio, variance
from tablewright.plans.rides.demand import TABLE, UNKNOWN_BOROUGH
from tablewright.sources.files import Version, VersionedFolder
from tablewright.sources.tables import read_raw_table
from tablewright.streaming.keyed_table import KeyedTable
from tablewright.streaming.landing import get_state_dir

PROFILED_COLUMNS = ["pickups", "spd", "vsb", "temp_f", "dewp", "slp"]
_MOMENTS_SCHEMA = "n bigint, n_missing bigint, mean double, squares double, min_value double, max_value double"


class RunningProfile:
    """Running count, mean, standard deviation, min and max of ``columns``, grouped by the string column ``by``."""

    def __init__(self, spark: SparkSession, path: str, by: str, columns: Sequence[str]):
        self._columns = list(columns)
        self._keys = [by, "column_name"]
        self._table = KeyedTable(
            spark,
            path,
            f"{by} string, column_name string, {_MOMENTS_SCHEMA}",
            self._keys,
        )

    def merged_deliveries(self) -> list[str]:
        """Return the names of the batches already merged into the profile."""
        return self._table.labels()

    def merge(self, batch_name: str, batch_df: DataFrame) -> None:
        """Merge a batch into the profile. Repeating a ``batch_name`` is a no-op and reads no data."""
        value = F.col("value")
        n = F.col("n")
        mean = F.col("mean")
        batch_groups = stack_columns(batch_df, self._columns, self._keys[:1]).groupBy(
            self._keys
        )
        moments = batch_groups.agg(
            F.count(value).alias("n"),
            F.count_if(value.isNull()).alias("n_missing"),
            F.avg(value).alias("mean"),
            F.coalesce(variance(value) * (F.count(value) - 1), F.lit(0.0)).alias(
                "squares"
            ),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        # Each key has at most two rows, one stored and one new. Their squared deviations are recentered on the
        # pooled mean rather than recomputed from raw sums of squares, which would lose precision with every batch.
        key_window = Window.partitionBy(self._keys)
        pooled_mean = ratio(F.sum(n * mean).over(key_window), F.sum(n).over(key_window))
        combined_groups = (
            moments.unionByName(self._table.read())
            .withColumn("joint", pooled_mean)
            .groupBy(self._keys)
        )
        merged_df = combined_groups.agg(
            F.sum(n).alias("n"),
            F.sum("n_missing").alias("n_missing"),
            F.max("joint").alias("mean"),
            F.sum(F.col("squares") + n * (mean - F.col("joint")) ** 2).alias("squares"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
        self._table.upsert(merged_df, batch_name)

    def read(self) -> DataFrame:
        """Return the profile of all batches merged so far."""
        std = F.sqrt(F.col("squares") / positive_or_null(F.col("n") - 1)).alias("std")
        return self._table.read().select(
            *self._keys, "n", "n_missing", "mean", std, "min_value", "max_value"
        )


def _iter_monthly_batches(
    reports: DataFrame, manifest_dir: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(name, DataFrame)`` for every batch so far, one per ingestion run and ``received_at`` month.

    Each run that finds new files writes a manifest of the months they contain. A batch then reads only its own
    files, and its month is pushed down to the scan as a range filter.
    """
    spark = reports.sparkSession
    manifest_store = VersionedFolder(reports.sparkSession, manifest_dir)
    file = F.col("_metadata.file_path")
    received_at = F.col("received_at")

    def read_manifest(version: Version) -> list[Row]:
        return (
            spark.read.schema("month date, files array<string>")
            .parquet(version.path)
            .collect()
        )

    manifests = {
        version: read_manifest(version) for version in manifest_store.published()
    }
    seen = {
        file_path
        for rows in manifests.values()
        for row in rows
        for file_path in row.files
    }
    new_df = reports.where(~file.isin(seen)).select(
        F.trunc(received_at, "month").alias("month"), file.alias("file")
    )
    if not new_df.isEmpty():
        version = manifest_store.begin("intake")
        new_df.groupBy("month").agg(F.collect_set("file").alias("files")).write.parquet(
            version.path
        )
        manifest_store.publish(version)
        manifests[version] = read_manifest(version)
    for version, rows in manifests.items():
        for month, files in sorted(rows, key=lambda row: str(row.month)):
            month_start = F.lit(month).cast(reports.schema["received_at"].dataType)
            in_month = (received_at >= month_start) & (
                received_at < month_start + F.expr("interval 1 month")
            )
            batch_df = reports.where(
                file.isin(files) & (in_month if month else received_at.isNull())
            )
            yield f"{month}-intake{version.number}", batch_df


def incremental_profile_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the per-borough profile of the pickup reports by incrementally merging monthly batches.

    Returns one row per borough and profiled column, equivalent to profiling the full table. A rerun with the same
    ``out_dir`` merges only rows from new files, whether they belong to a new month or an existing one.
    """
    state_dir = get_state_dir(spark, "incremental_profile_merge", out_dir)
    profile = RunningProfile(spark, f"{state_dir}/profile", "borough", PROFILED_COLUMNS)
    merged_names = set(profile.merged_deliveries())
    for batch_name, batch_df in _iter_monthly_batches(
        read_raw_table(spark, data_dir, TABLE), f"{state_dir}/intakes"
    ):
        if batch_name not in merged_names:
            profile.merge(batch_name, nan_to_null(batch_df).fillna(UNKNOWN_BOROUGH))
    return profile.read()
