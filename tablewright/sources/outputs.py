"""Write and read versioned job outputs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.columns import cols
from tablewright.runtime import MAX_CONCURRENT_JOBS, scratch_path, submit
from tablewright.sources.files import VersionedFolder

log = logging.getLogger(__name__)


class JobOutput:
    """The output tables of a job run, published atomically when the ``with`` block exits without an error.

    Each run writes a new version of ``<out_dir>/<job>`` and :func:`read_output` reads the latest, so a rerun
    replaces the output instead of duplicating it. Without ``out_dir``, tables go to the shared scratch directory.
    """

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self._folder = VersionedFolder(
            spark, f"{out_dir}/{job}" if out_dir else scratch_path(spark, job)
        )
        self._version = self._folder.begin("run")
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
        self._reports: list[Future] = []

    def __enter__(self) -> JobOutput:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self._pool.shutdown(cancel_futures=error is not None)
        if error is None:
            for future in self._reports:
                future.result()
            self._folder.publish(self._version)
            log.info("published %s", self._version.path)

    def store(
        self, name: str, table: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table synchronously and read it back, so downstream steps do not recompute it."""
        path = f"{self._version.path}/{name}"
        table.write.parquet(path, partitionBy=list(partition_by) or None)
        return (
            self.spark.read.schema(table.schema)
            .parquet(path)
            .select(cols(table.columns))
        )

    def report(self, name: str, table: DataFrame | Callable[[], DataFrame]) -> None:
        """Asynchronously write a table that no downstream step reads.

        Pass a callable if building the table triggers Spark jobs, so those also run in the background.
        """

        def write() -> None:
            df = table if isinstance(table, DataFrame) else table()
            df.write.parquet(f"{self._version.path}/{name}")

        self._reports.append(submit(self.spark, self._pool, write))

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Save a fitted pipeline alongside the output tables."""
        model.save(f"{self._version.path}/{name}")


def output_path(spark: SparkSession, out_dir: str, job: str, name: str) -> str:
    """Return the path of a table or model from the latest published run of ``job``."""
    version = VersionedFolder(spark, f"{out_dir}/{job}").latest()
    if version is None:
        raise FileNotFoundError(f"{job} has no finished run under {out_dir}")
    return f"{version.path}/{name}"


def read_output(spark: SparkSession, out_dir: str, job: str, table: str) -> DataFrame:
    """Read a table from the latest published run of ``job``."""
    return spark.read.parquet(output_path(spark, out_dir, job, table))
