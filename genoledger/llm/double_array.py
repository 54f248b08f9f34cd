"""A double-array trie of byte strings (Aoe, 1989) with vectorized search across all start positions in a text."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np


class DoubleArrayTrie(NamedTuple):
    """A trie where node ``n`` transitions to ``base[n] + b`` on byte ``b`` if ``check[base[n] + b] == n``.

    Node 0 is the root. ``value`` holds the value of the key ending at each node, or -1 if there is none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie, giving each node the lowest base with free slots for its children. Keys must be non-empty."""
        base, check, value = {}, {}, {}
        occupied_mask, stack = 1, [(0, 0, sorted(values))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node], keys = values[keys[0]], keys[1:]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            conflict_mask = 0
            for byte in children:
                conflict_mask |= occupied_mask >> byte
            base[node] = (conflict_mask ^ (conflict_mask + 1)).bit_length() - 1
            for byte, child_keys in children.items():
                check[base[node] + byte] = node
                occupied_mask |= 1 << base[node] + byte
                stack.append((base[node] + byte, depth + 1, child_keys))
        arrays = np.full((3, occupied_mask.bit_length() + 256), -1, np.int32)
        for array, entries in zip(arrays, (base, check, value)):
            array[list(entries)] = list(entries.values())
        return cls(*arrays)

    def find_all(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key match in ``data``. A match at ``i`` must end by ``limits[i]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        matches = [(starts[:0], starts[:0], nodes[:0])]
        length = 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            has_transition = self.check[children] == nodes
            starts = starts[has_transition]
            nodes = children[has_transition]
            length = length + 1
            is_terminal = self.value[nodes] >= 0
            matches.append(
                (
                    starts[is_terminal],
                    starts[is_terminal] + length,
                    self.value[nodes[is_terminal]],
                )
            )
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return tuple(map(np.concatenate, zip(*matches)))
