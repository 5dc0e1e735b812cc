"""Dense linear algebra on tall matrices, using NumPy on row blocks within tasks and tree aggregation to merge."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.functions.columns import ColumnOrName, col
from tablewright.runtime import cached

Summary = TypeVar("Summary")
Batches = Iterator[pa.RecordBatch]

# Above this many partitions, partial summaries are merged on the executors before being collected to the driver.
FAN_IN = 64


def arrow_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def matrix_to_arrow(block: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(block) + 1, dtype=np.int32) * block.shape[1], block.ravel()
    )


def reuse_freed_memory() -> None:
    """Make the allocator retain freed memory, avoiding page faults in tasks that create many short-lived arrays.

    glibc malloc retains freed memory up to twice the size of the largest allocation under 32 MB freed so far.
    """
    np.empty(31 * 2**20, np.uint8)


def _blocks_from_columns(batches: Batches, width: int) -> Iterator[np.ndarray]:
    return (
        batch.to_tensor(null_to_nan=True, row_major=False).to_numpy()
        for batch in batches
    )


def _blocks_from_bytes(batches: Batches, width: int) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(block.as_buffer()).reshape(width, -1).T
        for batch in batches
        for block in batch["block"]
    )


@dataclass(frozen=True)
class TallMatrix:
    """A distributed matrix with ``width`` doubles per row, processed in row blocks. Nulls are read as NaN."""

    rows: DataFrame
    width: int
    read_blocks: Callable[[Batches, int], Iterator[np.ndarray]] = _blocks_from_columns

    @classmethod
    def of(cls, df: DataFrame, columns: Iterable[ColumnOrName]) -> TallMatrix:
        """Build a matrix from the given columns or expressions."""
        double_cols = [
            col(column).cast("double").alias(f"x{i}")
            for i, column in enumerate(columns)
        ]
        return cls(df.select(double_cols), len(double_cols))

    @contextmanager
    def held(self) -> Iterator[TallMatrix]:
        """Yield this matrix cached as serialised blocks, so that repeated passes skip row conversion."""
        read_blocks, width = self.read_blocks, self.width

        def serialise_blocks(batches: Batches) -> Batches:
            return (
                pa.record_batch({"block": [block.tobytes("F")]})
                for block in read_blocks(batches, width)
            )

        with cached(self.rows.mapInArrow(serialise_blocks, "block binary")) as blocks:
            yield TallMatrix(blocks, width, _blocks_from_bytes)

    @cached_property
    def _tasks(self) -> int:
        return self.rows.rdd.getNumPartitions()

    def reduce(
        self,
        summarise: Callable[[np.ndarray], Summary],
        merge: Callable[[Summary, Summary], Summary],
    ) -> Summary:
        """Aggregate the matrix in a single pass.

        A summary must consist of plain containers and arrays, and its size must not depend on the row count.
        ``summarise`` must accept an empty block.
        """
        read_blocks, width = self.read_blocks, self.width
        initial = summarise(np.empty((0, width)))

        def summarise_partition(batches: Batches) -> Batches:
            summary = reduce(
                merge, map(summarise, read_blocks(batches, width)), initial
            )
            yield pa.record_batch({"summary": [pickle.dumps(summary)]})

        partials = self.rows.mapInArrow(summarise_partition, "summary binary")
        if self._tasks > FAN_IN:
            return partials.rdd.map(
                lambda row: pickle.loads(row.summary)
            ).treeAggregate(initial, merge, merge, depth=3)
        return reduce(
            merge, (pickle.loads(row.summary) for row in partials.collect()), initial
        )
