"""Session setup, shared scratch storage, and concurrent submission of Spark jobs."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StructField

from tablewright.functions.columns import quoted

Key = TypeVar("Key")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 16
# Up to this size, sorting a table in a single task is faster than shuffling it.
SINGLE_TASK_MAX_BYTES = 4 * 2**20
# Minimum and maximum target bytes per task when repartitioning a table.
SMALL_TASK_BYTES = 64 * 2**10
FULL_TASK_BYTES = 256 * 2**20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression takes longer than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("tablewright").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory set by ``spark.checkpoint.dir``, which all executors must be able to access.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tablewright-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage to truncate the lineage and survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


class SizedTable(NamedTuple):
    """A materialized DataFrame with upper-bound estimates of its total size and maximum row size, in bytes."""

    rows: DataFrame
    size: int
    widest_row: int

    @property
    def fits_one_task(self) -> bool:
        """Whether the estimated size is at most ``SINGLE_TASK_MAX_BYTES``."""
        return self.size <= SINGLE_TASK_MAX_BYTES

    @property
    def task_count(self) -> int:
        """One task per core, adjusted to keep task sizes between ``SMALL_TASK_BYTES`` and ``FULL_TASK_BYTES``."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(
            min(cores, math.ceil(self.size / SMALL_TASK_BYTES)),
            math.ceil(self.size / FULL_TASK_BYTES),
            1,
        )

    def standing_for(self, derived_df: DataFrame) -> SizedTable:
        """Reuse these size estimates for a derived DataFrame with no more rows and a similar row size."""
        return self._replace(rows=derived_df)


def materialize_with_size(rows: DataFrame | SizedTable) -> SizedTable:
    """:func:`materialize` the rows and estimate their size in the same pass, for size-based execution planning.

    A table that fits in one task is coalesced to a single partition, so Spark can group and sort it without shuffles.
    """
    if isinstance(rows, SizedTable):
        return rows
    # Eight bytes per column, plus overhead for the row's hash table entry.
    row_size = " + ".join(
        [
            f"{8 * (len(rows.columns) + 4)}L",
            *filter(None, map(_variable_size_expr, rows.schema)),
        ]
    )
    observed = rows.observe(
        "sizes",
        *(
            F.expr(f"coalesce({agg_func}({row_size}), 0)")
            for agg_func in ("sum", "max")
        ),
    )
    checkpointed = materialize(observed)
    # Read metrics from the executed plan: an Observation waits for a listener event that a busy session may drop.
    size_metrics = observed._jdf.queryExecution().observedMetrics().apply("sizes")
    table = SizedTable(checkpointed, size_metrics.getLong(0), size_metrics.getLong(1))
    return (
        table.standing_for(checkpointed.coalesce(1)) if table.fits_one_task else table
    )


def _variable_size_expr(field: StructField) -> str | None:
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, (NumericType, BooleanType)):
        return None
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"coalesce(16 + 9 * array_size({name}), 0)"
    return f"coalesce(octet_length(cast({name} as string)), 0)"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def submit(
    spark: SparkSession, pool: ThreadPoolExecutor, task: Callable[[], Result]
) -> Future[Result]:
    """Submit ``task`` to the pool under the caller's job group, so that cancellation propagates to it."""
    return pool.submit(inheritable_thread_target(spark)(task))


def run_concurrently(
    spark: SparkSession,
    tasks: Mapping[Key, Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> dict[Key, Result]:
    """Run independent chains of Spark jobs concurrently and return their results under the same keys."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = {key: submit(spark, pool, task) for key, task in tasks.items()}
        return {key: future.result() for key, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)
