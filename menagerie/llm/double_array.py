"""A double-array trie (Aoe, 1989) with vectorised prefix search from all positions of a buffer."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from itertools import groupby

import numpy as np

_ROOT = 0
_NONE = -1
# Number of trailing slots to search for free space before extending the array.
_SEARCH_WINDOW = 512


class DoubleArrayTrie:
    """A trie that maps byte strings to integers.

    Slot ``base[node] + byte`` is a child of ``node`` if its ``check`` entry equals ``node``.
    """

    def __init__(self, mapping: Mapping[bytes, int]) -> None:
        bases, parents, terminal_values = {}, {}, {}
        occupied = bytearray([1])
        queue = deque([(_ROOT, 0, sorted(mapping))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                terminal_values[node] = mapping[keys.pop(0)]
            branches = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if branches:
                bases[node] = _allocate_base(occupied, list(branches))
            for byte, child_keys in branches.items():
                parents[bases[node] + byte] = node
                queue.append((bases[node] + byte, depth + 1, child_keys))

        def to_array(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied) + 256, default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        self.base = to_array(bases, 0)
        self.check = to_array(parents, _NONE)
        self.value = to_array(terminal_values, _NONE)

    def find_all(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the starts, ends and values of all keys that prefix each ``data[start:limit]``."""
        matches = [np.zeros((3, 0), np.int64)]
        nodes, ends = np.full(len(starts), _ROOT), starts
        while len(nodes):
            children = self.base[nodes] + data.take(ends, mode="clip")
            active = np.flatnonzero((self.check[children] == nodes) & (ends < limits))
            nodes = children[active]
            starts = starts[active]
            limits = limits[active]
            ends = ends[active] + 1
            values = self.value[nodes]
            matches.append(
                np.stack([starts, ends, values]).compress(values != _NONE, axis=1)
            )
        return np.concatenate(matches, axis=1)


def _allocate_base(occupied: bytearray, labels: list[int]) -> int:
    """Return the first base with a free slot for every label, and mark those slots occupied.

    ``labels`` must be in ascending order.
    """
    slot = max(labels[0], len(occupied) - _SEARCH_WINDOW)
    while True:
        free_slot = occupied.find(0, slot)
        slot = max(slot, len(occupied)) if free_slot < 0 else free_slot
        base = slot - labels[0]
        if not any(
            base + label < len(occupied) and occupied[base + label] for label in labels
        ):
            break
        slot += 1
    occupied.extend(bytes(max(0, base + labels[-1] + 1 - len(occupied))))
    for label in labels:
        occupied[base + label] = 1
    return base
