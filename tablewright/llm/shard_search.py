"""Per-task steps of embedding deduplication: index a shard, and link similar vectors across two shards.

Beam search returns a limited number of neighbours, but a vector may have thousands. Each shard's vectors are
therefore grouped into clusters (the ``clump`` column), connected by graph edges that meet the threshold. One match
between two clusters makes all their members candidates, which are verified by a double-precision matrix product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewright.llm.components import union_sets
from tablewright.llm.hnsw import NO_NODE, HnswGraph
from tablewright.llm.ragged import (
    counts_to_offsets,
    from_arrow,
    concat_ranges,
    to_arrow,
)

INITIAL_BEAM_WIDTH = 16
CALIBRATION_PROBES = 512
# Maximum number of cosine similarities held in memory at once.
MATRIX_CELLS = 2**21
# The graph uses single precision, so similarities just below the threshold also count as candidates.
_ROUNDING_TOLERANCE = 1e-4

Candidates = Iterable[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SearchSettings:
    """Minimum cosine similarity for a link, target recall for audits, and HNSW graph parameters."""

    threshold: float = 0.9
    recall: float = 0.95
    degree: int = 16
    build_beam: int = 48
    max_beam: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.recall <= 1 and self.degree > 1):
            raise ValueError(
                "threshold and recall must lie within 0 and 1, and degree must exceed 1"
            )

    def beams_from(self, beam: int) -> Iterator[int]:
        """Yield beam widths, doubling from ``beam`` and ending with ``max_beam``."""
        while beam < self.max_beam:
            yield beam
            beam *= 2
        yield self.max_beam


class _Shard(NamedTuple):
    rows: pa.Table
    vectors: np.ndarray
    graph: HnswGraph
    clumps: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _Shard:
        table = table.sort_by("node")
        vectors, unit_vectors = _to_matrices(table["vector"])
        graph = HnswGraph.from_lists(unit_vectors, *from_arrow(table["links"]))
        return cls(
            table, vectors, graph, table["clump"].to_numpy(), table["copies"].to_numpy()
        )


def index_shard(table: pa.Table, settings: SearchSettings) -> pa.Table:
    """Build an HNSW index, adding each vector's ``node`` ID, ``links``, cluster (``clump``) and calibrated ``beam``."""
    table = table.sort_by("hash")
    _, unit_vectors = _to_matrices(table["vector"])
    graph = HnswGraph.build(unit_vectors, settings.degree, settings.build_beam)
    nodes = np.arange(len(table))
    cluster_ids = nodes.copy()
    for neighbours in graph.layers[0].T:
        is_similar = (neighbours != NO_NODE) & (
            np.vecdot(unit_vectors, unit_vectors[neighbours])
            >= settings.threshold - _ROUNDING_TOLERANCE
        )
        union_sets(cluster_ids, nodes[is_similar], neighbours[is_similar])
    beam = np.full(len(table), _calibrate_beam_width(graph, cluster_ids, settings))
    index_columns = {
        "node": nodes,
        "links": to_arrow(*graph.to_lists()),
        "clump": cluster_ids,
        "beam": beam,
    }
    return pa.table({name: table[name] for name in table.column_names} | index_columns)


def link_shards(table: pa.Table, settings: SearchSettings) -> pa.Table:
    """Link similar vectors within one shard, or across two shards by querying in both directions.

    Links of the ``audited`` vectors are also counted by brute force. The beam width doubles until their mean recall
    reaches ``settings.recall``, falling back to an all-pairs comparison if the widest beam fails. Returns one row
    per linked vector with its ``n_links``, its ``exact_links`` if audited, and ``linked_id``, the representative of
    its connected component within these shards. The result is empty if the ``low`` or ``high`` shard is empty.
    """
    shard_ids = table["shard"].to_numpy()
    shard_tables = [
        table.filter(shard_ids == shard_id)
        for shard_id in np.unique([table["low"][0].as_py(), table["high"][0].as_py()])
    ]
    if not all(map(len, shard_tables)):
        empty = np.zeros(0, np.int64)
        return _build_link_table(table[:0], empty, empty, empty)
    shards = list(map(_Shard.of, shard_tables))
    left, right = shards[0], shards[-1]
    exact_links = np.concatenate(
        [
            _count_exact_links(source, target, settings.threshold)
            for source, target in zip(shards, shards[::-1])
        ]
    )
    for beam in settings.beams_from(int(table["beam"].to_numpy().max())):
        n_links, roots = _verify_candidates(
            left,
            right,
            _find_candidates(left, right, beam, settings.threshold),
            settings.threshold,
        )
        if (
            not exact_links.any()
            or np.mean(n_links[exact_links > 0] / exact_links[exact_links > 0])
            >= settings.recall
        ):
            break
    else:
        all_pairs = [(np.arange(len(left.rows)), np.arange(len(right.rows)))]
        n_links, roots = _verify_candidates(left, right, all_pairs, settings.threshold)
    return _build_link_table(
        pa.concat_tables(shard.rows for shard in shards), roots, n_links, exact_links
    )


def _build_link_table(
    table: pa.Table, roots: np.ndarray, n_links: np.ndarray, exact_links: np.ndarray
) -> pa.Table:
    id_columns = {
        "vector_no": table["vector_no"],
        "id": table["id"],
        "linked_id": table["id"].take(roots),
    }
    return pa.table(
        id_columns | {"n_links": n_links, "exact_links": exact_links}
    ).filter(n_links + exact_links > 0)


def _to_matrices(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors, scaled by powers of two to avoid overflow when squared, and float32 unit vectors."""
    vectors = from_arrow(column)[0].reshape(len(column), -1).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )


def _calibrate_beam_width(
    graph: HnswGraph, cluster_ids: np.ndarray, settings: SearchSettings
) -> int:
    """Return the smallest beam width that meets the target recall on probes right at the threshold (the worst case).

    The probes are synthetic, so the data needs no duplicates. Most shard pairs have too few for the brute-force audit.
    """
    rng = np.random.default_rng(0)
    sources = rng.permutation(np.unique(cluster_ids))[:CALIBRATION_PROBES]
    source_vectors = graph.vectors[sources]
    orthogonal = rng.standard_normal(source_vectors.shape, np.float32)
    orthogonal -= source_vectors * np.vecdot(orthogonal, source_vectors)[:, None]
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), _ROUNDING_TOLERANCE
    )
    probes = (
        settings.threshold * source_vectors
        + (1 - settings.threshold**2) ** 0.5 * orthogonal
    )
    for beam in settings.beams_from(INITIAL_BEAM_WIDTH):
        probe_ids, nodes = graph.search(
            probes, beam, settings.threshold - _ROUNDING_TOLERANCE
        )
        if len(
            np.unique(probe_ids[cluster_ids[nodes] == sources[probe_ids]])
        ) >= settings.recall * len(probes):
            break
    return beam


def _find_candidates(
    left: _Shard, right: _Shard, beam: int, threshold: float
) -> Candidates:
    """Pair the members of each left cluster with those of all right clusters matched in either search direction."""
    left_queries, right_hits = right.graph.search(
        left.graph.vectors, beam, threshold - _ROUNDING_TOLERANCE
    )
    if left is right:
        left_queries = np.append(left_queries, np.arange(len(left.rows)))
        right_hits = np.append(right_hits, left.clumps)
        left_queries, right_hits = (
            left_queries[left_queries != right_hits],
            right_hits[left_queries != right_hits],
        )
        right_queries = left_queries
        left_hits = right_hits
    else:
        right_queries, left_hits = left.graph.search(
            right.graph.vectors, beam, threshold - _ROUNDING_TOLERANCE
        )
    pairs = np.unique(
        left.clumps[np.append(left_queries, left_hits)] << 32
        | right.clumps[np.append(right_hits, right_queries)]
    )
    left_clusters, starts = np.unique(pairs >> 32, return_index=True)
    right_clusters = np.split(pairs & 0xFFFFFFFF, starts[1:])
    return zip(
        _iter_cluster_members(left.clumps, left_clusters[:, None]),
        _iter_cluster_members(right.clumps, right_clusters),
    )


def _iter_cluster_members(
    cluster_ids: np.ndarray, selections: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    nodes_by_cluster = np.argsort(cluster_ids)
    sizes = np.bincount(cluster_ids)
    starts = counts_to_offsets(sizes)
    return (
        nodes_by_cluster[concat_ranges(starts[selection], sizes[selection])]
        for selection in selections
    )


def _verify_candidates(
    left: _Shard, right: _Shard, candidates: Candidates, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return link counts and component roots for the left vectors, then the right vectors if the shards differ."""
    offset = 0 if left is right else len(left.rows)
    roots = np.arange(offset + len(right.rows))
    n_links = np.zeros_like(roots)
    for left_nodes, right_nodes in candidates:
        for batch, link_mask in _iter_link_masks(
            left, left_nodes, right, right_nodes, threshold
        ):
            n_links[batch] += link_mask @ right.copies[right_nodes]
            if offset:
                n_links[offset + right_nodes] += left.copies[batch] @ link_mask
            row, column = np.nonzero(link_mask)
            union_sets(roots, batch[row], offset + right_nodes[column])
    return n_links, roots


def _count_exact_links(source: _Shard, target: _Shard, threshold: float) -> np.ndarray:
    exact_links = np.zeros(len(source.rows), np.int64)
    audited = np.flatnonzero(source.rows["audited"].to_numpy())
    for batch, link_mask in _iter_link_masks(
        source, audited, target, np.arange(len(target.rows)), threshold
    ):
        exact_links[batch] = link_mask @ target.copies
    return exact_links


def _iter_link_masks(
    left: _Shard,
    left_nodes: np.ndarray,
    right: _Shard,
    right_nodes: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``left_nodes``, each with a pairwise mask of the ``right_nodes`` that meet the threshold."""
    right_vectors = right.vectors[right_nodes]
    batch_size = max(MATRIX_CELLS // len(right_nodes), 1)
    right_sq_norms = np.vecdot(right_vectors, right_vectors)
    for batch in np.split(left_nodes, range(batch_size, len(left_nodes), batch_size)):
        vectors = left.vectors[batch]
        link_mask = (
            vectors
            @ right_vectors.T
            / np.sqrt(np.outer(np.vecdot(vectors, vectors), right_sq_norms))
            >= threshold
        )
        yield batch, (
            link_mask & (batch[:, None] != right_nodes) if left is right else link_mask
        )
