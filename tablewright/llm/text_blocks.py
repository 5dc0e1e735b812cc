"""Vectorised byte-level text processing that avoids creating a Python object per word or line."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, col
from tablewright.functions.draws import GOLDEN_GAMMA, mix64
from tablewright.llm.ragged import (
    batch_slices,
    counts_to_offsets,
    list_sums,
    concat_ranges,
)

# Bytes of text processed per block. Derived arrays are about 20 times larger and should fit in the CPU cache.
BLOCK_BYTES = 2**19
# Bytes of text per Arrow batch sent to Python. The JVM and the worker each hold several copies off-heap.
BATCH_BYTES = 4 * BLOCK_BYTES
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table for :meth:`TextBlock.mask` from a regular expression that matches a single byte."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of the runs of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2] - edges[::2]


class TextBlock(NamedTuple):
    """Concatenated UTF-8 texts, each terminated by a newline so that no word or line spans two texts."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Sequence[str | None]) -> TextBlock:
        """Concatenate ``texts`` into a block, treating nulls as empty strings."""
        terminated = pc.binary_join_element_wise(
            pa.array(texts, pa.string()).fill_null(""), "", "\n"
        )
        offsets = counts_to_offsets(np.asarray(pc.binary_length(terminated)))
        return cls(terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets)

    @property
    def values(self) -> np.ndarray:
        """A ``uint8`` view of the bytes."""
        return np.frombuffer(self.data, np.uint8)

    def mask(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def counts(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions that fall in each text. ``positions`` must be in ascending order."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return an unsigned 64-bit hash of each span's full contents, independent of position and adjacent bytes."""
        windows = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        state = mix64(windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_spans] - 1) // 8
        span = np.repeat(long_spans, n_extra_chunks)
        offset = 8 * concat_ranges(1, n_extra_chunks)
        chunks = (
            windows[starts[span] + offset]
            & _PREFIX_MASKS[np.minimum(lengths[span] - offset, 8)]
        )
        state[long_spans] += list_sums(
            mix64(mix64(chunks) + offset.view(np.uint64)), n_extra_chunks, np.uint64
        )
        return mix64(state + lengths.astype(np.uint64) * GOLDEN_GAMMA)


def map_text_blocks(
    func: Callable[[pa.Array], pa.Array], text: ColumnOrName, data_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to blocks of about ``BLOCK_BYTES``, without splitting any text.

    Spark configures Arrow batch size per session, not per UDF, so this sets ``BATCH_BYTES_CONFIG_KEY`` if it is unset.
    """

    def apply(texts: pa.Array) -> pa.Array:
        sizes = np.asarray(pc.binary_length(texts).fill_null(0))
        result = pa.concat_arrays(
            [
                func(texts[block_slice])
                for block_slice in batch_slices(sizes, BLOCK_BYTES)
            ]
        )
        # Python workers are reused across tasks and would otherwise hold the freed pages through all later stages.
        pa.default_memory_pool().release_unused()
        return result

    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    # Mark the UDF nondeterministic so the optimiser does not inline it into every filter and field that uses it.
    return F.arrow_udf(apply, data_type).asNondeterministic()(col(text).cast("string"))
