"""Stream a table's incoming files directly from their landing zone."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.columns import nan_to_null
from tablewright.runtime import scratch_path
from tablewright.sources.tables import table_path

# A micro-batch reads whole files up to this total size, which bounds the work lost on failure.
MAX_BATCH_BYTES = 64 * 2**30

# Keep state on disk in RocksDB. With changelog checkpointing, each micro-batch uploads only its state changes.
_STATE_STORE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


class Landing(NamedTuple):
    """The path where Parquet files arrive and the byte limit per micro-batch."""

    path: str
    batch_bytes: int = MAX_BATCH_BYTES

    @classmethod
    def of_table(
        cls, data_dir: str, table: str, batch_bytes: int = MAX_BATCH_BYTES
    ) -> Landing:
        """Create a landing zone for a table in ``data_dir``. Uses a glob, which Spark needs to stream a single file."""
        return cls(table_path(data_dir, f"{{{table}}}"), batch_bytes)

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read incoming files as a stream with the given schema, converting NaN to null."""
        reader = spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        # By default Spark skips files more than a week older than the newest one, even if they have just arrived.
        return nan_to_null(reader.option("maxFileAge", "36500d").parquet(self.path))


def get_state_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """Return the directory for a job's tables and checkpoints. A rerun with the same ``out_dir`` resumes from it."""
    return f"{out_dir}/{job}" if out_dir else scratch_path(spark, job)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block. Explicit session settings take precedence."""
    with _settings_lock, ExitStack() as stack:
        for name, value in _STATE_STORE_SETTINGS.items():
            conf_key = f"spark.sql.streaming.stateStore.{name}"
            if spark.conf.get(conf_key, None) is None:
                spark.conf.set(conf_key, value)
                stack.callback(spark.conf.unset, conf_key)
        yield


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all available data."""
    with _use_rocksdb_state_store(spark):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
