"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over the unit vectors of one shard.

Inserts and queries are batched so that each step is a single vectorised operation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tablewright.llm.ragged import counts_to_offsets, parent_indices, concat_ranges

NO_NODE = -1
BATCH_SIZE = 256
# A beam entry packs the distance bits, the node id and an expanded flag into one integer that sorts by distance.
_EMPTY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index in which ``layers[level][node]`` lists a node's neighbours, padded with ``NO_NODE``.

    The vectors must be in random order, so that each layer can be a prefix of the layer below it.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Link every vector to at most ``degree`` earlier ones per layer; reverse links may double that."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        graph = cls(
            vectors, [np.full((size, 2 * degree), NO_NODE) for size in layer_sizes]
        )
        n_inserted = 1
        for level, size in reversed(list(enumerate(layer_sizes))):
            while n_inserted < size:
                nodes = np.arange(
                    n_inserted, min(2 * n_inserted, n_inserted + BATCH_SIZE, size)
                )
                graph._insert(nodes, level, beam)
                n_inserted += len(nodes)
        return graph

    @classmethod
    def from_lists(
        cls, vectors: np.ndarray, links: np.ndarray, counts: np.ndarray
    ) -> HnswGraph:
        """Rebuild a graph from the output of :meth:`to_lists`."""
        rows = links.astype(np.intp).reshape(-1, counts[-1])
        layer_counts = counts // counts[-1]
        offsets = counts_to_offsets(layer_counts)[:-1]
        return cls(
            vectors,
            [
                rows[offsets[layer_counts > level] + level]
                for level in range(layer_counts[0])
            ],
        )

    def to_lists(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one adjacency list per node, covering all its layers, as flat values and counts."""
        nodes = concat_ranges(0, np.array([len(layer) for layer in self.layers]))
        rows = np.concatenate(self.layers)[np.argsort(nodes, kind="stable")]
        return rows.ravel().astype(np.int32), np.bincount(nodes) * rows.shape[1]

    def search(
        self, queries: np.ndarray, beam: int, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(query, node)`` for the ``beam`` approximate nearest neighbours, filtered by ``min_cosine``."""
        hits = []
        for start in range(0, len(queries), BATCH_SIZE):
            batch = queries[start : start + BATCH_SIZE]
            nodes, cosines = self._search_layer(
                self.layers[0], batch, self._descend(batch, 0), beam
            )
            query, rank = np.nonzero(cosines >= min_cosine)
            hits.append([start + query, nodes[query, rank]])
        return tuple(np.hstack(hits))

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find each query's entry point into ``level`` by greedy search of the layers above it."""
        entry_points = np.zeros(len(queries), np.intp)
        for links in self.layers[:level:-1]:
            entry_points = self._search_layer(links, queries, entry_points, 1)[0][:, 0]
        return entry_points

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search on one layer and return ``(nodes, cosines)``, padded with ``NO_NODE`` and NaN."""
        beams = np.full((len(queries), beam), _EMPTY)
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, NO_NODE] = True
        active = np.arange(len(queries))
        frontier = entry_points[:, None]
        while len(active):
            distances = np.maximum(1 - self._cosines(queries[active], frontier), 0)
            candidates = distances.view(np.int32).astype(np.int64) << 32 | frontier << 1
            candidates[visited[active[:, None], frontier]] = _EMPTY
            visited[active[:, None], frontier] = True
            beams[active] = merged = np.sort(np.hstack([beams[active], candidates]))[
                :, :beam
            ]
            expanded = (merged & 1).astype(bool)
            unfinished = ~expanded.all(axis=1)
            active = active[unfinished]
            nearest = expanded.argmin(axis=1)[unfinished]
            beams[active, nearest] |= 1
            frontier = links[beams[active, nearest].astype(np.int32) >> 1]
        with np.errstate(invalid="ignore"):
            return (beams.astype(np.int32) >> 1).astype(np.intp), 1 - (
                beams >> 32
            ).astype(np.int32).view(np.float32)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.matvec(self.vectors.take(nodes, axis=0), queries)

    def _insert(self, nodes: np.ndarray, level: int, beam: int) -> None:
        vectors = self.vectors[nodes]
        degree = self.layers[0].shape[1] // 2
        # Nodes in the same batch are not yet reachable through the graph, so compare them directly.
        batch_neighbours = nodes[np.argsort(-vectors @ vectors.T)[:, :degree]]
        entry_points = self._descend(vectors, level)
        for links in self.layers[level::-1]:
            candidates, _ = self._search_layer(links, vectors, entry_points, beam)
            links[nodes, :degree] = self._diverse(
                nodes, np.hstack([candidates, batch_neighbours]), degree
            )
            self._link_back(links, nodes)
            entry_points = candidates[:, 0]

    def _link_back(self, links: np.ndarray, nodes: np.ndarray) -> None:
        """Add reverse links to ``nodes`` from their neighbours, pruning any adjacency list that overflows."""
        max_degree = links.shape[1]
        row, column = np.nonzero(links[nodes] != NO_NODE)
        neighbours = links[nodes[row], column]
        targets, counts = np.unique(neighbours, return_counts=True)
        new_links = np.full((len(targets), counts.max()), NO_NODE)
        new_links[parent_indices(counts), concat_ranges(0, counts)] = nodes[
            row[np.argsort(neighbours, kind="stable")]
        ]
        candidates = _deduplicate_nodes(np.hstack([links[targets], new_links]))
        links[targets] = candidates[:, :max_degree]
        overflow_rows = np.flatnonzero(candidates[:, max_degree] != NO_NODE)
        for batch in np.split(
            overflow_rows, range(BATCH_SIZE, len(overflow_rows), BATCH_SIZE)
        ):
            links[targets[batch]] = self._diverse(
                targets[batch], candidates[batch], max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select the nearest candidates, skipping any that is closer to a selected neighbour than to the node."""
        candidates = _deduplicate_nodes(
            np.where(candidates == nodes[:, None], NO_NODE, candidates)
        )
        cosines = np.where(
            candidates == NO_NODE,
            -np.inf,
            self._cosines(self.vectors[nodes], candidates),
        )
        order = np.argsort(-cosines, kind="stable")
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        vectors = self.vectors.take(candidates, axis=0)
        occludes = vectors @ vectors.mT > cosines[:, None, :]
        selected = candidates != NO_NODE
        for rank in range(candidates.shape[1]):
            selected[:, rank + 1 :] &= ~(
                selected[:, rank, None] & occludes[:, rank, rank + 1 :]
            )
        slots = selected.cumsum(axis=1) - 1
        row, rank = np.nonzero(selected & (slots < max_degree))
        neighbours = np.full((len(nodes), max_degree), NO_NODE)
        neighbours[row, slots[row, rank]] = candidates[row, rank]
        return neighbours


def _deduplicate_nodes(nodes: np.ndarray) -> np.ndarray:
    """Remove duplicates within each row, moving the ``NO_NODE`` padding to the end."""
    nodes = np.sort(nodes)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = NO_NODE
    return np.sort(nodes)[:, ::-1]
