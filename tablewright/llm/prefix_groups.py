"""Grouped prefix-filter similarity join within one bounded-size tile (based on GroupJoin; Bouros, Ge and Mamoulis, 2012)."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tablewright.llm.components import union_sets
from tablewright.llm.ragged import (
    counts_to_offsets,
    from_arrow,
    list_sums,
    parent_indices,
    concat_ranges,
    to_arrow,
)


class _GroupIndex:
    """An inverted index over the prefixes of the first ``n_indexed`` groups. Any group can probe it."""

    def __init__(
        self,
        shared: pa.ListArray,
        prefix_lengths: np.ndarray,
        sizes: np.ndarray,
        n_indexed: int,
    ):
        shingles, lengths = from_arrow(shared)
        self._sizes = sizes
        self._indexed = n_indexed
        self._bounds = counts_to_offsets(prefix_lengths)
        self._groups = parent_indices(prefix_lengths)
        self._remaining = -concat_ranges(-lengths, prefix_lengths)
        prefixes = shingles[
            concat_ranges(counts_to_offsets(lengths)[:-1], prefix_lengths)
        ]
        self._postings = np.argsort(prefixes[: self._bounds[n_indexed]])
        sorted_shingles = prefixes[self._postings]
        self._first = np.searchsorted(sorted_shingles, prefixes)
        self._matches = (
            np.searchsorted(sorted_shingles, prefixes, "right") - self._first
        )

    def partners(self, group: int, threshold: Fraction) -> np.ndarray:
        """Return the indexed groups that share a prefix shingle with ``group`` and pass the positional filter."""
        max_overlaps, (start, end), batch_size = (
            np.zeros(self._indexed, np.int64),
            self._bounds[group : group + 2],
            4,
        )
        # The first common shingle bounds a pair's overlap. Among near-duplicates, a few shingles match every group.
        while start < end and not max_overlaps.all():
            batch = slice(start, min(start + batch_size, end))
            postings = self._postings[
                concat_ranges(self._first[batch], self._matches[batch])
            ]
            bounds = np.minimum(
                self._remaining[postings],
                np.repeat(self._remaining[batch], self._matches[batch]),
            )
            np.maximum.at(max_overlaps, self._groups[postings], bounds)
            start, batch_size = batch.stop, 4 * batch_size
        return np.flatnonzero(
            _meets_jaccard_threshold(
                max_overlaps,
                self._sizes[group],
                self._sizes[: self._indexed],
                threshold,
            )
        )


def _make_overlap_counter(
    sets: pa.ListArray, shingle_count: int
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a function counting a probe set's overlap with each candidate. Uses bitmaps if they are more compact."""
    (shingles, lengths), words_per_bitmap = from_arrow(sets), -(-shingle_count // 64)
    if words_per_bitmap * len(sets) <= len(shingles):
        bitmaps = np.zeros((len(sets), words_per_bitmap), np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (parent_indices(lengths), shingles // 64),
            1 << shingles.astype(np.uint64) % 64,
        )
        return lambda probe, candidates: np.bitwise_count(
            bitmaps[candidates] & bitmaps[probe]
        ).sum(axis=1, dtype=np.int64)
    marked_by = np.full(shingle_count, -1, np.int32)

    def count_overlaps(probe: int, candidates: np.ndarray) -> np.ndarray:
        marked_by[np.asarray(sets[probe].values)] = probe
        return list_sums(
            marked_by[np.asarray(sets.take(candidates).values)] == probe,
            lengths[candidates],
        )

    return count_overlaps


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Join the tile's probe side (``visitor`` rows) to its build side (all other rows) on Jaccard similarity.

    When ``turn`` is 0, the build side is also self-joined unless it is already ``connected``.
    Candidates are generated once per group of equal prefix and size, then expanded to members and verified. The
    result has one row per linked set rather than per link: ``n_links`` counts its linked documents in this tile,
    and ``linked_id`` is the representative id of its connected component within the tile.
    """
    tile = tile.sort_by([("visitor", "ascending"), ("group", "ascending")])
    is_probe, group, sizes, doc_counts = (
        tile[name].to_numpy() for name in ("visitor", "group", "size", "copies")
    )
    hashes, lengths = from_arrow(tile["shared"])
    encoded = pa.array(hashes).dictionary_encode()
    sets = to_arrow(encoded.indices.cast(pa.int64()), lengths)

    group_starts = np.flatnonzero(
        np.append(True, (group[1:] != group[:-1]) | (is_probe[1:] != is_probe[:-1]))
    )
    member_counts = np.diff(group_starts, append=len(tile))
    n_build_groups = np.count_nonzero(~is_probe[group_starts])
    index = _GroupIndex(
        sets.take(group_starts),
        tile["prefix_length"].to_numpy()[group_starts],
        sizes[group_starts],
        n_build_groups,
    )

    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    count_overlaps = _make_overlap_counter(sets, len(encoded.dictionary))
    needs_self_join = tile["turn"][0].as_py() == 0 and not tile["connected"][0].as_py()
    for probe_group in range(
        0 if needs_self_join else n_build_groups, len(group_starts)
    ):
        candidate_groups = index.partners(probe_group, threshold)
        candidates = concat_ranges(
            group_starts[candidate_groups], member_counts[candidate_groups]
        )
        for probe in range(
            group_starts[probe_group],
            group_starts[probe_group] + member_counts[probe_group],
        ):
            if not len(preceding := candidates[candidates < probe]):
                continue
            linked = preceding[
                _meets_jaccard_threshold(
                    count_overlaps(probe, preceding),
                    sizes[probe],
                    sizes[preceding],
                    threshold,
                )
            ]
            n_links[probe] += doc_counts[linked].sum()
            n_links[linked] += doc_counts[probe]
            union_sets(roots, np.full(len(linked), probe), linked)

    result = {
        "set_id": tile["set_id"],
        "id": tile["id"],
        "linked_id": tile["id"].take(roots),
        "n_links": n_links,
    }
    return pa.table(result).filter(n_links > 0)


def _meets_jaccard_threshold(
    overlaps: np.ndarray, size: int, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlaps * threshold.denominator
        >= (size + other_sizes - overlaps) * threshold.numerator
    )
