"""A byte-level double-array trie (Aoe, 1989) with vectorized search over many start positions."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_ROOT = 0
_END = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where node ``n`` transitions on byte ``b`` to ``m = base[n] + b`` if ``check[m] == n``.

    ``value[m]`` is the value of the key ending at ``m``, or -1 if no key ends there.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie, giving each node the lowest base at which all child slots are free."""
        base, check, value = {}, {}, {}
        free_mask = -1 << 1
        stack = [(_ROOT, 0, sorted(key for key in entries if key))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node] = entries[keys.pop(0)]
            children = [
                (byte, list(group))
                for byte, group in groupby(keys, lambda key: key[depth])
            ]
            valid_base_mask = -1
            for byte, _ in children:
                valid_base_mask &= free_mask >> byte
            base[node] = (valid_base_mask & -valid_base_mask).bit_length() - 1
            for byte, child_keys in children:
                free_mask ^= 1 << (base[node] + byte)
                check[base[node] + byte] = node
                stack.append((base[node] + byte, depth + 1, child_keys))
        arrays = np.full((3, max(base.values()) + _END + 1), -1, dtype=np.int32)
        for array, mapping in zip(arrays, (base, check, value)):
            array[list(mapping)] = list(mapping.values())
        return cls(*arrays)

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return (start, end, value) arrays for all key matches in ``data``.

        Matches never cross a segment boundary in ``offsets``.
        """
        next_labels = np.append(data, _END).astype(np.int32)
        next_labels[offsets] = _END
        starts = np.arange(len(data))
        nodes = np.full(len(data), _ROOT)
        labels = data
        matches_by_depth = [(starts[:0], starts[:0], self.value[:0])]
        while len(starts):
            next_nodes = self.base.take(nodes) + labels
            active = np.flatnonzero(self.check.take(next_nodes) == nodes)
            starts, nodes = starts[active], next_nodes[active]
            ends = starts + len(matches_by_depth)
            values = self.value.take(nodes)
            terminal = np.flatnonzero(values >= 0)
            matches_by_depth.append(
                (starts[terminal], ends[terminal], values[terminal])
            )
            labels = next_labels[ends]
        return tuple(map(np.concatenate, zip(*matches_by_depth)))
