"""Split a batch of texts into lowercase words without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermart.llm.arrays import to_binary_array, flatten_bytes

_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]+"
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as UTF-8 bytes and the per-text offsets into the word array.

    A word is a run of letters, combining marks and digits, or a single character of a script written
    without spaces. Null text produces no words.
    """
    case_folded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    delimited = pc.replace_substring_regex(
        case_folded,
        f"{_NON_ASCII_SEPARATOR_PATTERN}|{_UNSPACED_SCRIPT_PATTERN}",
        r" \1 ",
    )
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(delimited, *pa.array(["", " "], delimited.type))
    )
    in_word = _IS_WORD_BYTE[data]
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    bounds = np.flatnonzero(np.append(is_word_start[in_word], True))
    return to_binary_array(data[in_word], bounds), np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )
