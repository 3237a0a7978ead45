"""Suffix array construction using merge sort with logarithmic-time comparisons.

Every prefix of a suffix has a polynomial hash, so a binary search on hashes finds the longest common
prefix (LCP) of two suffixes, and the next byte determines their order. Hashes can collide, so the
result is verified against the raw bytes and re-sorted with a different base if verification fails.
"""

import random
from collections.abc import Iterable

import numpy as np

from ordermart.llm.arrays import run_start_mask

_PRIME = (1 << 43) - 57


def build_suffix_array(
    suffixes: np.ndarray, group_ids: np.ndarray, bases: Iterable[int] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes within each group of contiguous rows. Each row is a suffix truncated to a fixed length.

    Returns the stably sorted row indices and each row's LCP length with its predecessor, or -1 for
    the first row of a group. Both are exact regardless of the hash ``bases``.
    """
    is_group_start = run_start_mask(group_ids)
    for base in bases or random.Random(0).sample(range(256, _PRIME), 16):
        hashed = _HashedSuffixes(suffixes, base)
        order = _merge_sort(hashed, is_group_start)
        previous = np.roll(order, 1)[~is_group_start]
        current = order[~is_group_start]
        lcp = np.full(len(order), -1)
        lcp[~is_group_start] = hashed.common_extension(previous, current)
        if _verify_order_and_lcp(
            suffixes[previous], suffixes[current], lcp[~is_group_start]
        ):
            return order, lcp
    raise ArithmeticError("hashes collided under every base")


class _HashedSuffixes:
    def __init__(self, suffixes: np.ndarray, base: int):
        self._depth = suffixes.shape[1]
        # Append a sentinel byte so that comparing equal suffixes needs no special case.
        self._bytes = np.pad(suffixes, ((0, 0), (0, 1)))
        powers = np.array(
            [pow(base, exponent, _PRIME) for exponent in range(self._depth)], np.uint64
        )
        self._prefix_hashes = np.zeros(self._bytes.shape, np.uint64)
        np.cumsum(suffixes * powers, axis=1, out=self._prefix_hashes[:, 1:])

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest prefix with matching hashes for each pair of rows."""
        length = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._depth.bit_length())):
            candidate_length = np.minimum(length + (1 << bit), self._depth)
            hash_matches = (
                self._prefix_hashes[left, candidate_length]
                == self._prefix_hashes[right, candidate_length]
            )
            length = np.where(hash_matches, candidate_length, length)
        return length

    def is_less(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length = self.common_extension(left, right)
        return self._bytes[left, length] < self._bytes[right, length]


def _merge_sort(suffixes: _HashedSuffixes, is_group_start: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort, vectorized across all groups."""
    order = indices = np.arange(len(is_group_start))
    bounds = np.flatnonzero(np.append(is_group_start, True))
    group_start, group_end = np.repeat(
        [bounds[:-1], bounds[1:]], np.diff(bounds), axis=1
    )
    width = 1
    while len(indices := indices[(group_end - group_start)[indices] > width]):
        start = indices - (indices - group_start[indices]) % (2 * width)
        middle = np.minimum(start + width, group_end[indices])
        # Skip the merge when two runs are already ordered at their boundary, as runs of duplicates are.
        midpoints = indices[indices == middle]
        needs_merge = np.zeros(len(order) + 1, bool)
        needs_merge[midpoints] = suffixes.is_less(
            order[midpoints], order[midpoints - 1]
        )
        order = _merge_runs(
            suffixes, order, *np.stack([indices, start, middle])[:, needs_merge[middle]]
        )
        width *= 2
    return order


def _merge_runs(
    suffixes: _HashedSuffixes,
    order: np.ndarray,
    indices: np.ndarray,
    start: np.ndarray,
    middle: np.ndarray,
) -> np.ndarray:
    """Place each right-run suffix by binary search, then fill the remaining positions from the left run."""
    is_right = indices >= middle
    right_rows = order[indices[is_right]]
    low = start[is_right]
    high = middle[is_right]
    while len(active := np.flatnonzero(low < high)):
        probe = (low[active] + high[active]) // 2
        is_less = suffixes.is_less(right_rows[active], order[probe])
        high[active[is_less]] = probe[is_less]
        low[active[~is_less]] = probe[~is_less] + 1
    # The running maximum keeps target positions unique even after a hash collision.
    targets = np.maximum.accumulate(low) + (indices - middle)[is_right]
    merged = order.copy()
    is_free = np.ones(len(order), bool)
    merged[targets], is_free[targets] = right_rows, False
    merged[indices[is_free[indices]]] = order[indices[~is_right]]
    return merged


def _verify_order_and_lcp(
    previous: np.ndarray, current: np.ndarray, lcp: np.ndarray
) -> bool:
    """Return whether every pair of adjacent suffixes is in order and has exactly the given LCP length."""
    previous = np.pad(previous, ((0, 0), (0, 1)))
    current = np.pad(current, ((0, 0), (0, 1)), constant_values=1)
    pairs = np.arange(len(lcp))
    return bool(
        (
            ((previous != current).argmax(axis=1) == lcp)
            & (previous[pairs, lcp] < current[pairs, lcp])
        ).all()
    )
