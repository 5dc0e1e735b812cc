"""A double-array trie (Aoe, 1989) over byte strings, with vectorised longest-prefix matching."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

NO_VALUE = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where node ``n`` has child ``c = base[n] + b`` for byte ``b`` if ``check[c] == n``. The root is node 0."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie mapping keys to non-negative values, using first-fit allocation for each node's children."""
        base, check, value = {}, {}, {}
        free_slots = ~1  # Bitset with one bit per slot, set while the slot is free.
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node] = entries[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            valid_bases = -1
            for byte in children:
                valid_bases &= free_slots >> byte
            base[node] = (valid_bases & -valid_bases).bit_length() - 1
            for byte, group in children.items():
                child = base[node] + byte
                free_slots ^= 1 << child
                check[child] = node
                queue.append((child, depth + 1, group))
        size = max(base.values()) + 256
        return cls(*(_to_dense_array(slots, size) for slots in (base, check, value)))

    def longest_matches(self, data: np.ndarray, max_lengths: np.ndarray) -> np.ndarray:
        """Return the value of the longest key starting at each position ``i``, up to ``max_lengths[i]`` bytes long."""
        matches = np.full(len(data), NO_VALUE)
        start = np.arange(len(data))
        node = np.zeros(len(data), np.intp)
        depth = 0
        while len(start):
            child = self.base[node] + data[start + depth]
            has_child = self.check[child] == node
            depth = depth + 1
            value = self.value[child]
            matched = np.flatnonzero(has_child & (value != NO_VALUE))
            matches[start[matched]] = value[matched]
            active = np.flatnonzero(has_child & (max_lengths[start] > depth))
            start, node = start[active], child[active]
        return matches


def _to_dense_array(slots: Mapping[int, int], size: int) -> np.ndarray:
    array = np.full(size, NO_VALUE)
    array[list(slots)] = list(slots.values())
    return array
