"""A table with upsert support, backed by plain Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.columns import cols
from tablewright.sources.files import Version, VersionedFolder
from tablewright.sources.tables import literal_table

SNAPSHOT_EVERY = 16


class KeyedTable:
    """A merge-on-read table: upserts write only the changed rows, and reads return the latest row per key.

    Every ``SNAPSHOT_EVERY``-th upsert writes a full snapshot instead, so a read merges a bounded number of
    versions. An upsert and its label are published atomically, and each label is applied at most once, which
    makes replaying a batch idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._stored_schema = f"{schema}, _version int"
        self._columns = StructType.fromDDL(schema).names
        self._keys = list(keys)

    def labels(self) -> list[str]:
        """Return the labels of the applied upserts, oldest first."""
        return [version.label for version in self._folder.published()]

    def read(self) -> DataFrame:
        """Return the current state of the table. Later upserts do not affect the result."""
        return self._newest(self._stored(self._folder.published())).drop("_version")

    def upsert(self, updates_df: DataFrame, label: str) -> bool:
        """Insert or replace one row per key and return True, or return False if ``label`` was already applied."""
        published = self._folder.published()
        if any(version.label == label for version in published):
            return False
        version = self._folder.begin(label)
        rows = updates_df.select(
            *cols(self._columns), F.lit(version.number).alias("_version")
        )
        if published and len(published) % SNAPSHOT_EVERY == 0:
            rows = self._newest(rows.unionByName(self._stored(published)))
        rows.write.parquet(version.path)
        self._folder.publish(version)
        return True

    def upsert_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply :meth:`upsert` to a micro-batch. Use as the ``foreachBatch`` sink of a query in update mode."""
        if not self.upsert(batch_df, f"batch{batch_id}"):
            # A replayed batch must still be fully consumed, or the query will not commit its state.
            batch_df.write.format("noop").mode("append").save()

    def _stored(self, published: Sequence[Version]) -> DataFrame:
        if not published:
            return literal_table(self._spark, [], self._stored_schema)
        active_versions = published[
            (len(published) - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY :
        ]
        return self._spark.read.schema(self._stored_schema).parquet(
            *[version.path for version in active_versions]
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "_version").alias(name)
            for name in self._columns
            if name not in self._keys
        ]
        latest_df = rows.groupBy(cols(self._keys)).agg(
            *latest_values, F.max("_version").alias("_version")
        )
        return latest_df.select(*cols(self._columns), "_version")
