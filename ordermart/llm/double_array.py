"""A double-array trie (Aoe, "An efficient digital search algorithm by using a double-array structure").

The child of node ``n`` for byte ``b`` is ``base[n] + b``, provided its ``check`` entry is ``n``. Each
transition takes two array lookups, vectorized with NumPy across all start positions in a batch.
"""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np


class DoubleArrayTrie:
    """Maps non-empty byte strings to non-negative integers."""

    def __init__(self, entries: Mapping[bytes, int]):
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1" + bytes(512))
        first_free = 1
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, key=lambda key: key[depth])
            }
            if not children:
                continue
            # Single-child nodes fill the gaps. Nodes with more children rarely fit one, so search near the end.
            first_free = occupied.index(0, max(first_free, 256))
            slot = (
                first_free
                if len(children) == 1
                else max(first_free, len(occupied) - 768)
            )
            while any(occupied[slot + byte - min(children)] for byte in children):
                slot = occupied.index(0, slot + 1)
            base[node] = slot - min(children)
            occupied.extend(bytes(max(0, base[node] + 768 - len(occupied))))
            for byte, group in children.items():
                occupied[base[node] + byte], check[base[node] + byte] = 1, node
                queue.append((base[node] + byte, depth + 1, group))
        self._base, self._check, self._value = (
            np.array(
                [mapping.get(slot, default) for slot in range(len(occupied))], np.int32
            )
            for mapping, default in ((base, 0), (check, -1), (value, -1))
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, is_terminator: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and values of all keys matching at one of ``starts``, shortest keys first.

        Matches never include a byte flagged in ``is_terminator``. The last byte must be flagged.
        """
        nodes = np.zeros(len(starts), np.int32)
        ends = starts
        while len(starts):
            children = self._base[nodes] + data[ends]
            active = np.flatnonzero(
                (self._check[children] == nodes) & ~is_terminator[ends]
            )
            starts = starts[active]
            ends = ends[active] + 1
            nodes = children[active]
            values = self._value[nodes]
            matched = np.flatnonzero(values >= 0)
            yield starts[matched], ends[matched], values[matched]
