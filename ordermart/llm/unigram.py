"""Batch encoding and decoding with a unigram model (Kudo, "Subword regularization", 2018).

A trie finds all pieces starting at each character, and Viterbi selects the path with the highest
total log score. Each distinct word is segmented once, and the search is vectorized across words.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ordermart.llm.arrays import (
    to_binary_array,
    dictionary_encode_chunks,
    flatten_bytes,
    concat_selected_parts,
    lengths_to_offsets,
    concat_ranges,
)
from ordermart.llm.double_array import DoubleArrayTrie
from ordermart.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)

# Scores are summed in fixed point with this resolution, so that ties don't depend on rounding.
_SCORE_UNIT = 2.0**-24
# An unknown character's score penalty relative to the rarest piece, and the text it decodes to.
_UNKNOWN_PENALTY, _UNKNOWN_TEXT = 10.0, " ⁇ "


class UnigramTokenizer:
    """Encodes and decodes text using a model's piece vocabulary.

    An out-of-vocabulary character falls back to byte pieces or, if the model has none, to the unknown
    id, emitted once per run of such characters. Spaces in the text match the space marker in pieces. A
    literal marker in the text falls back to bytes, so that it survives a round trip. Ties between paths
    are broken in favor of the longer last piece.
    """

    def __init__(self, model: PieceModel):
        self._adds_prefix = model.adds_prefix
        self._normaliser = model.normaliser and SentencePieceProcessor(
            model_proto=model.normaliser
        )
        piece_types = np.array(model.kinds)
        scores = np.array(model.scores)
        surfaces = [
            _piece_to_bytes(piece, piece_type)
            for piece, piece_type in zip(model.pieces, model.kinds)
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._opens_word = np.array(
            [piece.startswith(SPACE_MARKER) for piece in model.pieces]
        )

        surface_to_id = {
            surfaces[piece_id]: piece_id
            for piece_id in np.flatnonzero(np.isin(piece_types, (NORMAL, USER_DEFINED)))
        }
        self._trie = DoubleArrayTrie(surface_to_id)
        self._keeps_words_apart = not any(
            b" " in surface.lstrip(b" ") for surface in surface_to_id
        )

        self._unknown = model.kinds.index(UNKNOWN)
        scores[self._unknown] = (
            scores[piece_types == NORMAL].min(initial=0) - _UNKNOWN_PENALTY
        )
        scores[piece_types == USER_DEFINED] = 0
        self._scores = np.round(scores / _SCORE_UNIT).astype(np.int64)
        self.is_fallback = np.isin(piece_types, (BYTE, UNKNOWN))
        byte_to_id = {
            surfaces[piece_id][0]: piece_id
            for piece_id in np.flatnonzero(piece_types == BYTE)
        }
        self._byte_ids = np.array(
            [byte_to_id.get(byte, self._unknown) for byte in range(256)], np.int32
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. Empty text produces no ids."""
        data, offsets = flatten_bytes(self._normalised(texts.fill_null("")))
        is_word_start = (
            (data == 0x20) & (np.roll(data, 1) != 0x20) & self._keeps_words_apart
        )
        words, word_offsets = dictionary_encode_chunks(data, offsets, is_word_start)
        ids, offsets = concat_selected_parts(
            self._segmented(words.dictionary), words.indices, word_offsets
        )
        ids, offsets = ids.view(np.int32), offsets // 4
        unknown_positions = np.flatnonzero(ids == self._unknown)
        repeated_unknowns = np.setdiff1d(
            unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
        )
        return np.delete(ids, repeated_unknowns), offsets - np.searchsorted(
            repeated_unknowns, offsets
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to bytes, skipping control ids and treating out-of-range ids as unknown."""
        ids = np.where((0 <= ids) & (ids < len(self._surfaces)), ids, self._unknown)
        data, id_offsets = flatten_bytes(self._surfaces.take(ids))
        offsets = id_offsets[offsets]
        starts = offsets[:-1][np.diff(offsets) > 0]
        first_ids = ids[np.searchsorted(id_offsets, starts, "right") - 1]
        prefix_positions = starts[self._opens_word[first_ids] & self._adds_prefix]
        return to_binary_array(
            np.delete(data, prefix_positions),
            offsets - np.searchsorted(prefix_positions, offsets),
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self._normaliser:
            normalised = pa.array(
                self._normaliser.normalize(texts.to_pylist()), pa.large_string()
            )
            return pc.replace_substring(normalised, SPACE_MARKER, " ")
        needs_prefix = pc.and_(pc.not_equal(texts, ""), self._adds_prefix)
        return pc.if_else(
            needs_prefix, pc.binary_replace_slice(texts, 0, 0, " "), texts
        )

    def _segmented(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word's best segmentation as raw int32 bytes."""
        data, offsets = flatten_bytes(words)
        # Append a sentinel byte to each word so that its end position differs from the next word's start.
        data = np.insert(data, offsets[1:], 0)
        sizes = np.diff(offsets) + 1
        bounds = lengths_to_offsets(sizes)
        depth = concat_ranges(0, sizes)
        start, end, piece_ids = self._lattice(data, depth)
        path = _viterbi_paths(start, end, self._scores[piece_ids], depth)
        start = start[path]
        end = end[path]
        piece_ids = piece_ids[path]

        is_unknown = piece_ids == self._unknown
        n_ids = np.where(is_unknown, end - start, 1)
        position = concat_ranges(start, n_ids)
        ids = np.repeat(piece_ids, n_ids)
        ids = np.where(
            ids == self._unknown, self._byte_ids[data[position]], ids
        ).astype(np.int32)
        return to_binary_array(
            ids.view(np.uint8), 4 * np.searchsorted(position, bounds)
        )

    def _lattice(self, data: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the lattice edges (start, end, id) for every matching piece and out-of-vocabulary character."""
        is_word_end = np.roll(depth, -1) == 0
        bounds = np.flatnonzero(((data & 0xC0) != 0x80) | (depth == 0))
        is_char_start = ~is_word_end[bounds]
        starts = bounds[is_char_start]
        ends = np.roll(bounds, -1)[is_char_start]
        edges = list(self._trie.matches(data, starts, is_word_end))

        shortest_end = np.zeros(len(data), np.int64)
        for start, end, _ in reversed(edges[:4]):
            shortest_end[start] = end
        is_unknown = shortest_end[starts] != ends
        unknown_edges = (
            starts[is_unknown],
            ends[is_unknown],
            np.full(is_unknown.sum(), self._unknown, np.int32),
        )
        return tuple(np.concatenate(column) for column in zip(unknown_edges, *edges))


def _viterbi_paths(
    start: np.ndarray, end: np.ndarray, score: np.ndarray, depth: np.ndarray
) -> np.ndarray:
    """Return the edge indices of each word's Viterbi path, left to right. Later edges win ties.

    ``depth`` is each position's byte offset within its word.
    """
    best_score = np.where(depth == 0, 0, np.iinfo(np.int64).min // 2)
    end_depth = depth[end].astype(np.min_scalar_type(depth.max(initial=0)))
    edges_by_depth = np.argsort(end_depth, kind="stable")
    for first, stop in pairwise(lengths_to_offsets(np.bincount(end_depth)).tolist()):
        edges = edges_by_depth[first:stop]
        np.maximum.at(best_score, end[edges], best_score[start[edges]] + score[edges])

    backpointers = np.full(len(depth), -1)
    optimal_edges = np.flatnonzero(best_score[start] + score == best_score[end])
    np.maximum.at(backpointers, end[optimal_edges], optimal_edges)
    on_path = np.zeros(len(depth), bool)
    position = np.flatnonzero(np.roll(depth, -1) == 0)
    while len(position := position[depth[position] > 0]):
        on_path[position] = True
        position = start[backpointers[position]]
    return backpointers[on_path]


def _piece_to_bytes(piece: str, piece_type: int) -> bytes:
    """Return the bytes that a piece decodes to. Byte pieces have the form ``<0x0A>``."""
    if piece_type == BYTE:
        return bytes.fromhex(piece[3:-1])
    return (
        {CONTROL: "", UNKNOWN: _UNKNOWN_TEXT}
        .get(piece_type, piece.replace(SPACE_MARKER, " "))
        .encode()
    )
