"""A BM25 inverted index that uses block-max WAND to find all entries meeting a score threshold.

Each term's posting list is split into blocks by fixed ranges of entry ids, and each block stores its
maximum weight. Summing these maxima over a query's terms gives an upper bound on every score in the
block, so most blocks are pruned without being read. WAND searches the rest using the same maxima as
bounds (Ding and Suel, 2011; Dimopoulos, Nepomnyachiy and Suel, 2013). All queries in a batch advance
in lockstep, so each step takes only a few vectorized operations.
"""

from typing import NamedTuple

import numpy as np

from ordermart.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    parent_indices,
    concat_ranges,
)

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 4

# Block maxima of the most frequent terms are stored in a dense matrix and summed by matrix multiplication.
_DENSE_TERMS = 128
# Bounds are summed in single precision; this tolerance prevents false negatives from rounding errors.
_SCORE_TOLERANCE = 1e-4
_BOUND_BATCH_SIZE = 1 << 20
_CANDIDATE_BLOCK_BATCH_SIZE = 1 << 13

# Parallel arrays of query id, entry id and score, with one element per match.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class CollectionStats(NamedTuple):
    """Collection-level BM25 statistics. ``entries_with_term`` is the document frequency, indexed by term id."""

    n_entries: int
    mean_length: float
    entries_with_term: np.ndarray


class Bm25Index:
    """An inverted index over entries given as term ids, where lower ids are more frequent terms.

    Each BM25 score is normalized by the entry's score for a query containing all of its terms, so one
    threshold applies regardless of entry length or term rarity. An index over a subset of the entries
    produces the same scores as the full index when given the full collection's ``stats``.
    """

    def __init__(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        n_terms: int,
        stats: CollectionStats | None = None,
    ):
        self._n_terms = n_terms
        self._n_entries = len(lengths)
        self._n_blocks = -(-self._n_entries // BLOCK_ENTRIES)
        self._posting_keys, term_freq = np.unique(
            terms * self._n_entries + parent_indices(lengths), return_counts=True
        )
        term, self._entry = np.divmod(self._posting_keys, self._n_entries)

        stats = stats or CollectionStats(
            self._n_entries, lengths.mean(), np.bincount(term)
        )
        doc_freq = stats.entries_with_term[term]
        idf = np.log1p((stats.n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * lengths[self._entry] / stats.mean_length)
        weight = idf * term_freq * (K1 + 1) / (term_freq + length_norm)
        self._weight = weight / np.bincount(self._entry, weight)[self._entry]

        # A run is the postings of one term in one block.
        block = self._entry // BLOCK_ENTRIES
        run_starts = np.flatnonzero(run_start_mask(term, block))
        self._run_offsets = np.append(run_starts, len(term))
        self._run_term = term[run_starts]
        self._run_block = block[run_starts]
        self._run_max = np.maximum.reduceat(self._weight, run_starts)
        self._runs_by_term = lengths_to_offsets(
            np.bincount(self._run_term, minlength=n_terms)
        )
        self._runs_in_block_order = np.argsort(self._run_block, kind="stable")
        self._runs_by_block = lengths_to_offsets(
            np.bincount(self._run_block, minlength=self._n_blocks)
        )

        is_dense = self._run_term < _DENSE_TERMS
        self._dense_max = np.zeros((_DENSE_TERMS, self._n_blocks), np.float32)
        self._dense_max[self._run_term[is_dense], self._run_block[is_dense]] = (
            self._run_max[is_dense]
        )

    def search(
        self, terms: np.ndarray, lengths: np.ndarray, threshold: float
    ) -> Matches:
        """Return all entries scoring at least ``threshold`` for queries given as flat ``terms`` and ``lengths``.

        Duplicate terms in a query count once. Negative (out-of-vocabulary) term ids are ignored.
        """
        keys = np.sort((parent_indices(lengths) * self._n_terms + terms)[terms >= 0])
        keys = keys[run_start_mask(keys)]
        matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        batch_size = max(1, _BOUND_BATCH_SIZE // max(self._n_blocks, _DENSE_TERMS))
        for first_query in range(0, len(lengths), batch_size):
            n_queries = min(batch_size, len(lengths) - first_query)
            batch_keys = keys[
                slice(
                    *np.searchsorted(
                        keys,
                        [
                            first_query * self._n_terms,
                            (first_query + n_queries) * self._n_terms,
                        ],
                    )
                )
            ]
            query, term = np.divmod(
                batch_keys - first_query * self._n_terms, self._n_terms
            )
            candidates = np.argwhere(
                self._block_bounds(query, term, n_queries)
                >= threshold - _SCORE_TOLERANCE
            )
            for start in range(0, len(candidates), _CANDIDATE_BLOCK_BATCH_SIZE):
                query, block = candidates[start : start + _CANDIDATE_BLOCK_BATCH_SIZE].T
                matches += self._wand(batch_keys, first_query + query, block, threshold)
        return tuple(np.concatenate(arrays) for arrays in zip(*matches))

    def scores(self, query_terms: np.ndarray, entry_ids: np.ndarray) -> np.ndarray:
        """Score the given entries against a single query, without applying a threshold."""
        keys = (
            np.unique(query_terms[query_terms >= 0])[:, None] * self._n_entries
            + entry_ids
        )
        posting_idx = np.minimum(
            np.searchsorted(self._posting_keys, keys), len(self._weight) - 1
        )
        return (
            self._weight[posting_idx] * (self._posting_keys[posting_idx] == keys)
        ).sum(axis=0)

    def _block_bounds(
        self, query: np.ndarray, term: np.ndarray, n_queries: int
    ) -> np.ndarray:
        """Return an upper bound on entry scores for each (query, block) pair."""
        is_dense = term < _DENSE_TERMS
        has_term = np.zeros((n_queries, _DENSE_TERMS), np.float32)
        has_term[query[is_dense], term[is_dense]] = 1
        bounds = has_term @ self._dense_max
        query, term = query[~is_dense], term[~is_dense]
        n_runs = self._runs_by_term[term + 1] - self._runs_by_term[term]
        runs = concat_ranges(self._runs_by_term[term], n_runs)
        flat_idx = np.repeat(query * self._n_blocks, n_runs) + self._run_block[runs]
        return bounds + np.bincount(flat_idx, self._run_max[runs], bounds.size).reshape(
            bounds.shape
        )

    def _wand(
        self,
        query_keys: np.ndarray,
        query: np.ndarray,
        block: np.ndarray,
        threshold: float,
    ) -> list[Matches]:
        """Run vectorized WAND with one lane per (query, block) pair and one cursor per term they share."""
        n_runs = self._runs_by_block[block + 1] - self._runs_by_block[block]
        lane = parent_indices(n_runs)
        run = self._runs_in_block_order[
            concat_ranges(self._runs_by_block[block], n_runs)
        ]
        lookup_keys = query[lane] * self._n_terms + self._run_term[run]
        in_query = (
            np.append(query_keys, -1)[np.searchsorted(query_keys, lookup_keys)]
            == lookup_keys
        )
        lane, run = lane[in_query], run[in_query]
        cursor, matches = self._run_offsets[run], []
        while len(lane):
            # The pivot is the first entry at which the cursors' cumulative upper bound reaches the threshold.
            order = np.argsort(
                lane * BLOCK_ENTRIES + self._entry[cursor] % BLOCK_ENTRIES,
                kind="stable",
            )
            lane = lane[order]
            run = run[order]
            cursor = cursor[order]
            upper_bound = np.cumsum(self._run_max[run])
            upper_bound -= np.maximum.accumulate(
                np.where(run_start_mask(lane), upper_bound - self._run_max[run], 0)
            )
            pivot = np.full(len(query), self._n_entries)
            reaches_threshold = upper_bound >= threshold - _SCORE_TOLERANCE
            np.minimum.at(
                pivot, lane[reaches_threshold], self._entry[cursor[reaches_threshold]]
            )

            before_pivot = self._entry[cursor] < pivot[lane]
            seek_keys = (
                self._run_term[run[before_pivot]] * self._n_entries
                + pivot[lane[before_pivot]]
            )
            cursor[before_pivot] = np.searchsorted(self._posting_keys, seek_keys)
            run_end = self._run_offsets[run + 1]
            on_pivot = (cursor < run_end) & (
                self._entry.take(cursor, mode="clip") == pivot[lane]
            )
            score = np.bincount(
                lane[on_pivot], self._weight[cursor[on_pivot]], len(query)
            )
            is_match = score >= threshold
            matches.append((query[is_match], pivot[is_match], score[is_match]))

            cursor += on_pivot
            is_active = cursor < run_end
            lane = lane[is_active]
            run = run[is_active]
            cursor = cursor[is_active]
        return matches
