"""Fixed-width bit packing of unsigned integers, least significant bit first.

A group of eight values is byte-aligned, so a given position in every group starts at the same bit
offset within a byte. Packing and unpacking therefore take eight vectorized passes at any bit width.
"""

import numpy as np

MAX_BIT_WIDTH = 32
GROUP_SIZE = 8


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every id in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def packed_size(count: int, width: int) -> int:
    return -(-count * width // 8)


def pack(values: np.ndarray, width: int) -> bytes:
    if not 1 <= width <= MAX_BIT_WIDTH:
        raise ValueError(f"the width must be 1 to {MAX_BIT_WIDTH} bits")
    if len(values) and not 0 <= int(values.min()) <= int(values.max()) < 1 << width:
        raise ValueError(f"a value does not fit {width} bits")
    data = np.zeros(packed_size(len(values), width) + 8, np.uint8)
    for position in range(GROUP_SIZE):
        first_byte, shift = divmod(position * width, 8)
        shifted = (
            (values[position::GROUP_SIZE].astype("<u8") << shift)
            .view(np.uint8)
            .reshape(-1, 8)
        )
        for byte_idx in range(packed_size(1, shift + width)):
            data[first_byte + byte_idx :: width][: len(shifted)] |= shifted[:, byte_idx]
    return data[:-8].tobytes()


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` values as unsigned 32-bit integers."""
    padded = data + bytes(8)
    values = np.empty(count, "<u4")
    for position in range(min(GROUP_SIZE, count)):
        first_byte, shift = divmod(position * width, 8)
        words = np.ndarray(
            values[position::GROUP_SIZE].shape, "<u8", padded, first_byte, (width,)
        )
        values[position::GROUP_SIZE] = (words >> shift) & ((1 << width) - 1)
    return values
