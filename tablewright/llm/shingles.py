"""Compute the set of word shingles of a text as 64-bit hashes."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tablewright.functions.columns import ColumnOrName
from tablewright.functions.draws import mix64
from tablewright.llm.ragged import (
    deduplicate_lists,
    counts_to_offsets,
    list_sums,
    concat_ranges,
    to_arrow,
)
from tablewright.llm.text_blocks import (
    TextBlock,
    map_text_blocks,
    byte_class,
    find_runs,
)

_WORD_BYTES = byte_class(rb"[^\x20\x09-\x0D]")


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct ``width``-word shingles, and the count per text.

    Words are split on ASCII whitespace, and A-Z is lower-cased. A text with fewer than ``width`` words produces
    one shingle, and a text with no words produces none.
    """
    block = TextBlock.of(pc.ascii_lower(texts))
    starts, lengths = find_runs(block.mask(_WORD_BYTES))
    word_counts = block.counts(starts)
    # Zero-pad each text so that a short one still forms a full shingle.
    padded_offsets = counts_to_offsets(word_counts + width)
    word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = block.hashes(
        starts, lengths
    )
    hashes = word_hashes[:-width]
    for offset in range(1, width):
        hashes = mix64(hashes) + word_hashes[offset : offset - width]
    counts = np.clip(word_counts - (width - 1), word_counts > 0, None)
    return deduplicate_lists(hashes[concat_ranges(padded_offsets[:-1], counts)], counts)


def shingle_set(text: ColumnOrName, width: int, sample_fraction: float = 1.0) -> Column:
    """Return ``struct<size, digest, shingles>``: the full shingle set's size and 128-bit digest, and sampled hashes.

    Only hashes in the lowest ``sample_fraction`` of the hash range are kept, so sampling is consistent across texts.
    """
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1)

    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        hashes, sizes = shingle_hashes(texts, width)
        digests = [
            hashlib.sha256(part).digest()[:16]
            for part in np.split(hashes, np.cumsum(sizes))[:-1]
        ]
        is_sampled = hashes <= max_hash
        shingles = to_arrow(
            hashes[is_sampled].view(np.int64), list_sums(is_sampled, sizes)
        )
        fields = {
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shingles": shingles,
        }
        return pa.record_batch(fields).to_struct_array()

    return map_text_blocks(
        build_shingle_sets, text, "size bigint, digest binary, shingles array<bigint>"
    )
