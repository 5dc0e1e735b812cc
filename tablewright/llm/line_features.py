"""Language-independent features for classifying a line as prose, computed from the line and its neighbours."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewright.llm.ragged import (
    deduplicate_lists,
    counts_to_offsets,
    list_sums,
    parent_indices,
    concat_ranges,
)
from tablewright.llm.text_blocks import TextBlock, byte_class, find_runs

_VISIBLE = byte_class(rb"\S")
_FIRST_BYTE = byte_class(rb"[^\x80-\xbf]")
_SENTENCE_END = np.frombuffer(byte_class(rb"""[.?!"')]"""), bool)
_CAPITAL = np.frombuffer(byte_class(rb"[A-Z]"), bool)
# Character classes whose relative frequency in a line is used as a feature.
_BYTE_CLASSES = {
    "capitals": byte_class(rb"[A-Z]"),
    "digits": byte_class(rb"[0-9]"),
    "punctuation": byte_class(rb"""[.,;:'"()-]"""),
    "exclamations": byte_class(rb"[!?]"),
    "separators": byte_class(rb"[|/\\_=~\t]"),
    "symbols": byte_class(rb"[#$%&*+@^`]"),
    "markup": byte_class(rb"[<>{}\[\]]"),
}
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "length",
    "word_length",
    "starts_with_capital",
    "ends_like_sentence",
    "repeated_words",
    "stuttered_words",
    "repeated_word_pairs",
    "repeated_line",
)


class LineFeatures(NamedTuple):
    """Non-blank lines of a batch of texts. ``counts`` has one entry per text; the other fields have one per line."""

    counts: np.ndarray
    numbers: np.ndarray
    characters: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute ``FEATURE_NAMES`` per line, each roughly in [0, 1]. Line numbers are 1-based and count blank lines."""
    block = TextBlock.of(texts)
    line_ends = np.flatnonzero(block.values == ord("\n"))
    bytes_per_line = np.diff(line_ends, prepend=-1)
    lines_per_text = block.counts(line_ends)
    word_starts, word_lengths = find_runs(block.mask(_VISIBLE))
    all_word_counts = np.diff(np.searchsorted(word_starts, line_ends), prepend=0)
    non_blank = all_word_counts > 0
    word_counts = all_word_counts[non_blank]
    text_indices = parent_indices(lines_per_text)[non_blank]
    first_word = counts_to_offsets(word_counts)[:-1]
    last_word = counts_to_offsets(word_counts)[1:] - 1

    def count_per_line(class_table: bytes) -> np.ndarray:
        return list_sums(block.mask(class_table), bytes_per_line, np.int32)[non_blank]

    word_hashes = block.hashes(word_starts, word_lengths)
    prev_hashes = np.roll(word_hashes, 1)
    prev_hashes[first_word] = 0
    bigram_hashes = 3 * prev_hashes + word_hashes
    line_keys = list_sums(
        bigram_hashes * bigram_hashes, word_counts, np.uint64
    ) + text_indices.astype(np.uint64)
    _, key_indices, occurrences = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    char_counts = count_per_line(_FIRST_BYTE) - 1

    features = {
        name: np.sqrt(count_per_line(table) / char_counts)
        for name, table in _BYTE_CLASSES.items()
    } | {
        "length": np.minimum(np.log1p(word_counts) / 5, 1),
        "word_length": np.minimum(np.log(char_counts / word_counts) / 4, 1),
        "starts_with_capital": _CAPITAL[block.values[word_starts[first_word]]],
        "ends_like_sentence": _SENTENCE_END[
            block.values[word_starts[last_word] + word_lengths[last_word] - 1]
        ],
        "repeated_words": 1
        - deduplicate_lists(word_hashes, word_counts)[1] / word_counts,
        "stuttered_words": list_sums(word_hashes == prev_hashes, word_counts)
        / word_counts,
        "repeated_word_pairs": 1
        - deduplicate_lists(bigram_hashes, word_counts)[1] / word_counts,
        "repeated_line": 1 - 1 / occurrences[key_indices],
    }
    matrix = np.column_stack([features[name] for name in FEATURE_NAMES]).astype(
        np.float32
    )
    return LineFeatures(
        np.bincount(text_indices, minlength=len(texts)),
        concat_ranges(1, lines_per_text)[non_blank],
        char_counts,
        matrix,
    )


def add_context_features(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return an intercept, each line's features, and deltas to the previous and next line (zero if there is none)."""
    row = np.arange(len(features))
    position = concat_ranges(0, counts)
    prev_row = row - (position > 0)
    next_row = row + (position + 1 < np.repeat(counts, counts))
    return np.column_stack(
        [
            np.ones(len(features)),
            features,
            features[prev_row] - features,
            features[next_row] - features,
        ]
    )
