"""Views of Arrow batches as flat NumPy arrays, for the work that runs inside tasks.

A ragged array is a pair of flat values and ``offsets``: item ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are some dozens of times the size of their text, so text is taken in small slices.
SLICE_BYTES = 1 << 21


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches to at most ``limit`` bytes or list items of a column. A longer row stands alone."""
    for batch in batches:
        measure = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(measure(batch[column]).fill_null(0).to_numpy())
        for start, stop in slice_bounds(offsets, limit):
            yield batch[start:stop]


def slice_bounds(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Runs of items of a ragged array with at most ``limit`` values. A longer item stands alone."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each flat value, the number of the item that it belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the row before in some column."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their offsets. A null has no bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``; nothing is copied."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def dictionary_encode_chunks(
    data: np.ndarray, offsets: np.ndarray, cut_before: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut texts before the marked bytes. Gives the chunks, and each text's offsets among them.

    The chunks are dictionary-encoded, so that work on a frequent word is done once.
    """
    is_bound = np.append(cut_before, True)
    is_bound[offsets] = True
    bounds = np.flatnonzero(is_bound)
    return to_binary_array(data, bounds).dictionary_encode(), np.searchsorted(
        bounds, offsets
    )


def concat_selected_parts(
    parts: pa.Array, chosen: np.ndarray | pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ``chosen`` binary ``parts`` of each item of a ragged array."""
    data, part_offsets = flatten_bytes(parts.take(chosen))
    return data, part_offsets[offsets]
