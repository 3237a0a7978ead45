"""Group the fixed-length sliding windows of a text by anchor and detect duplicate windows.

A window's anchor is its minimizer, the k-gram with the smallest hash (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Equal windows have the same anchor at the same offset. About thirty adjacent
windows share an anchor and are stored in one row, a *segment*. Two windows are equal if the suffixes
at their anchors, and the reversed prefixes before them, have long enough common prefixes (LCP). One
suffix array per direction answers this for all windows of all segments.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ordermart.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_start_mask,
)
from ordermart.llm.suffix_sort import build_suffix_array

# Sort key: anchor hash, window shard, document (id and text hash), and anchor offset in the document.
SEGMENT_ORDER = ("key", "shard", "doc", "text_hash", "anchor")
SEGMENT_SCHEMA = ", ".join(
    [*(f"{name} long" for name in (*SEGMENT_ORDER, "windows")), "context binary"]
)

_MASK_BITS = 64
_WINDOW_BATCH_SIZE = 1 << 16


class AnchoredWindows:
    """Sliding windows of ``length`` bytes, grouped into segments stored as rows of a structured array.

    A segment contains the window starting ``lead`` bytes before its anchor if ``windows[lead]`` is set.
    Its ``context`` holds the bytes of those windows, with the anchor always in the same column.
    """

    def __init__(self, length: int):
        if length < 1:
            raise ValueError("windows must be at least one byte long")
        self.length = length
        self._leads = min(_MASK_BITS, -(-2 * length // 3))
        self._anchor_bytes, self._anchor_column = (
            length - self._leads + 1,
            self._leads - 1,
        )
        self._context_bytes = self._anchor_column + length
        fields = [(name, np.int64) for name in SEGMENT_ORDER]
        self.dtype = np.dtype(
            [
                *fields,
                ("windows", bool, (_MASK_BITS,)),
                ("context", np.uint8, (self._context_bytes,)),
            ]
        )

    def anchors(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield runs of windows sharing an anchor as arrays of text index, anchor hash and offset, first and last start."""
        for batch_start in range(0, len(data) - self.length + 1, _WINDOW_BATCH_SIZE):
            minimizers = self._minimizers(
                data[batch_start : batch_start + _WINDOW_BATCH_SIZE + self.length - 1]
            )
            is_run_start = run_start_mask(minimizers)
            batch_end = batch_start + len(minimizers)
            is_run_start[
                offsets[(batch_start <= offsets) & (offsets < batch_end)] - batch_start
            ] = True
            first = batch_start + np.flatnonzero(is_run_start)
            text_idx = np.searchsorted(offsets, first, "right") - 1
            last = np.minimum(
                np.append(first[1:], batch_end) - 1, offsets[text_idx + 1] - self.length
            )
            text_idx, first, last = (
                text_idx[first <= last],
                first[first <= last],
                last[first <= last],
            )
            anchor = batch_start + minimizers[first - batch_start].astype(
                np.uint32
            ).astype(np.int64)
            yield text_idx, _hash_rows(
                sliding_window_view(data, self._anchor_bytes)[anchor]
            ), anchor, first, last

    def segments(
        self, data: np.ndarray, anchor: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Build segments from the runs yielded by ``anchors``. All fields except ``windows`` and ``context`` are zero."""
        segments = np.zeros(len(anchor), self.dtype)
        if len(anchor):
            leads = np.arange(_MASK_BITS)
            segments["windows"] = ((anchor - last)[:, None] <= leads) & (
                leads <= (anchor - first)[:, None]
            )
            padded = np.pad(
                data[first[0] : last[-1] + self.length], self._anchor_column
            )
            segments["context"] = sliding_window_view(padded, self._context_bytes)[
                anchor - first[0]
            ]
        return segments

    def split_repeats(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split the segments' windows into first occurrences and duplicates of earlier windows.

        Both results are segments sorted by ``SEGMENT_ORDER``. Windows at the same document offset are not duplicates.
        """
        segments = segments.take(
            np.lexsort([segments[name] for name in reversed(SEGMENT_ORDER)])
        )
        group_ids = np.cumsum(run_start_mask(segments["key"], segments["shard"]))
        candidate_idx = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
        candidates = segments.take(candidate_idx)
        group_ids = group_ids[candidate_idx]
        position_ids = np.cumsum(
            run_start_mask(*(candidates[name] for name in SEGMENT_ORDER))
        )
        suffix_order, suffix_lcp = build_suffix_array(
            candidates["context"][:, self._anchor_column :], group_ids
        )
        prefix_order, prefix_lcp = build_suffix_array(
            candidates["context"][:, : self._anchor_column][:, ::-1], group_ids
        )
        suffix_rank = np.argsort(suffix_order)
        prefix_rank = np.argsort(prefix_order)

        is_first, is_duplicate = np.zeros((2, _MASK_BITS, len(candidates)), bool)
        for lead, has_window in enumerate(candidates["windows"].T[: self._leads]):
            rows = np.flatnonzero(has_window)
            # Suffixes with a common prefix of a given length are contiguous in the suffix array.
            suffix_class = np.cumsum(suffix_lcp < self.length - lead)[suffix_rank[rows]]
            prefix_class = np.cumsum(prefix_lcp < lead)[prefix_rank[rows]]
            _, first_idx, window_ids = np.unique(
                suffix_class * len(candidates) + prefix_class,
                return_index=True,
                return_inverse=True,
            )
            is_first[lead, rows[first_idx]] = True
            is_duplicate[lead, rows] = (
                position_ids[rows] != position_ids[rows[first_idx]][window_ids]
            )
        segments["windows"][candidate_idx], candidates["windows"] = (
            is_first.T,
            is_duplicate.T,
        )
        return segments.compress(segments["windows"].any(axis=1)), candidates.compress(
            is_duplicate.any(axis=0)
        )

    def sharded(
        self, segments: np.ndarray, shard_counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Hash-partition each segment's windows by content into the given number of shards."""
        yield segments.compress(shard_counts == 1)
        skewed_idx = np.flatnonzero(shard_counts > 1)
        batch_size = _WINDOW_BATCH_SIZE // _MASK_BITS
        for batch_idx in (
            skewed_idx[start : start + batch_size]
            for start in range(0, len(skewed_idx), batch_size)
        ):
            row, lead = np.nonzero(segments["windows"][batch_idx])
            windows = sliding_window_view(
                segments["context"][batch_idx], self.length, axis=1
            )
            shard = (
                _hash_rows(windows[row, self._anchor_column - lead])
                % shard_counts[batch_idx][row]
            )
            shard_row_keys, output_row = np.unique(
                shard * batch_size + row, return_inverse=True
            )
            sharded_segments = segments.take(batch_idx[shard_row_keys % batch_size])
            sharded_segments["shard"], sharded_segments["windows"] = (
                shard_row_keys // batch_size,
                False,
            )
            sharded_segments["windows"][output_row, lead] = True
            yield sharded_segments

    def extents(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's byte range relative to its anchor. Its windows overlap, so the range is contiguous."""
        min_lead = segments["windows"].argmax(axis=1)
        max_lead = _MASK_BITS - 1 - segments["windows"][:, ::-1].argmax(axis=1)
        return -max_lead, self.length - min_lead

    def to_arrow(self, segments: np.ndarray, with_context: bool) -> pa.RecordBatch:
        """Serialize segments to ``SEGMENT_SCHEMA``, including the bytes their windows cover only if ``with_context``."""
        covered = self._covered(segments) & with_context
        context = to_binary_array(
            segments["context"][covered], lengths_to_offsets(covered.sum(axis=1))
        )
        masks = np.packbits(segments["windows"].ravel(), bitorder="little").view("<i8")
        key_columns = {name: segments[name].copy() for name in SEGMENT_ORDER}
        return pa.record_batch(
            key_columns | {"windows": masks, "context": context.cast(pa.binary())}
        )

    def from_arrow(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize a batch into segments with context and segments without."""
        segments = np.zeros(batch.num_rows, self.dtype)
        for name in SEGMENT_ORDER:
            segments[name] = batch[name]
        masks = batch["windows"].to_numpy().view(np.uint8)
        segments["windows"] = np.unpackbits(masks, bitorder="little").reshape(
            -1, _MASK_BITS
        )
        data, offsets = flatten_bytes(batch["context"])
        has_context = np.diff(offsets) > 0
        segments["context"][self._covered(segments) & has_context[:, None]] = data
        return segments.compress(has_context), segments.compress(~has_context)

    def _covered(self, segments: np.ndarray) -> np.ndarray:
        start, end = self.extents(segments)
        columns = np.arange(self._context_bytes) - self._anchor_column
        return (start[:, None] <= columns) & (columns < end[:, None])

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimizer, with its hash in the upper 32 bits and its offset in the lower 32."""
        hashes = data.astype(np.uint32)
        for step in _doubling_steps(self._anchor_bytes):
            hashes = (hashes[:-step] ^ (hashes[:-step] >> 15)) * np.uint32(
                0x9E3779B1
            ) + hashes[step:]
        minimizers = (hashes * np.uint32(0x85EBCA6B)).astype(
            np.int64
        ) << 32 | np.arange(len(hashes))
        for step in _doubling_steps(self._leads):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        return minimizers


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts needed to aggregate a sliding window of ``width`` values by repeated doubling."""
    for bit in range((width - 1).bit_length()):
        yield min(1 << bit, width - (1 << bit))


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for word in np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view("<u8").T:
        hashes = (hashes ^ word) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    return hashes.view(np.int64)
