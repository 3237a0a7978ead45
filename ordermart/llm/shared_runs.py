"""An inverted index of word n-grams, used to find texts that overlap with a set of items.

Words are encoded as term ids, and n-grams containing a negative id are skipped. N-grams are compared by
hash, so collisions can cause overcounting but never undercounting.
"""

from collections.abc import Iterator

import numpy as np

from ordermart.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    parent_indices,
    concat_ranges,
    slice_bounds,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATCH_BATCH_SIZE = 1 << 20


class NgramIndex:
    """Inverted index from each n-gram hash to its start positions in the items."""

    def __init__(self, terms: np.ndarray, lengths: np.ndarray, ngram_size: int):
        self.run_words = ngram_size
        self._item_of = parent_indices(lengths)
        starts, hashes = self._runs(terms, lengths)
        self._starts = starts[np.argsort(hashes)]
        self._hashes, counts = np.unique(hashes, return_counts=True)
        self._offsets = lengths_to_offsets(counts)

    def search(
        self, terms: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of text-item pairs that share at least one n-gram.

        Each batch holds the text indices, the item indices, and each item's matched n-gram and word counts.
        """
        if not len(self._hashes):
            return
        starts, hashes = self._runs(terms, lengths)
        ngram_ids = np.searchsorted(self._hashes, hashes)
        is_indexed = self._hashes.take(ngram_ids, mode="clip") == hashes
        keys = np.unique(
            parent_indices(lengths)[starts[is_indexed]] * len(self._hashes)
            + ngram_ids[is_indexed]
        )
        text_ids, ngram_ids = np.divmod(keys, len(self._hashes))
        counts = self._offsets[ngram_ids + 1] - self._offsets[ngram_ids]
        text_offsets = np.searchsorted(text_ids, np.arange(len(lengths) + 1))
        for batch_start, batch_stop in slice_bounds(
            lengths_to_offsets(counts)[text_offsets], _MATCH_BATCH_SIZE
        ):
            batch = slice(text_offsets[batch_start], text_offsets[batch_stop])
            positions = self._starts[
                concat_ranges(self._offsets[ngram_ids[batch]], counts[batch])
            ]
            match_keys = np.sort(
                np.repeat(text_ids[batch], counts[batch]) * len(self._item_of)
                + positions
            )
            text_idx, positions = np.divmod(match_keys, len(self._item_of))
            pair_starts = np.flatnonzero(
                run_start_mask(text_idx, item_idx := self._item_of[positions])
            )
            new_words = np.minimum(
                np.diff(match_keys, prepend=-self.run_words), self.run_words
            )
            yield text_idx[pair_starts], item_idx[pair_starts], np.diff(
                pair_starts, append=len(match_keys)
            ), np.add.reduceat(new_words, pair_starts)

    def shared_starts(self, text: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Return the sorted start positions of the n-grams in ``text`` that also occur in ``item``."""
        starts, hashes = self._runs(text, np.array([len(text)]))
        return starts[np.isin(hashes, self._runs(item, np.array([len(item)]))[1])]

    def _runs(
        self, terms: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of each valid n-gram that does not cross a text boundary."""
        n_windows = max(0, len(terms) - self.run_words + 1)
        text_ids = parent_indices(lengths)
        is_valid = text_ids[:n_windows] == text_ids[self.run_words - 1 :]
        hashes = np.zeros(n_windows, np.uint64)
        for offset in range(self.run_words):
            is_valid &= terms[offset : offset + n_windows] >= 0
            hashes = hashes * _HASH_MULTIPLIER + terms[
                offset : offset + n_windows
            ].astype(np.uint64)
        return np.flatnonzero(is_valid), hashes[is_valid]
