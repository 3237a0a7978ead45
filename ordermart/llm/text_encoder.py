"""Encode texts as token ids using the ``tokenizers`` library."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from ordermart.llm.arrays import (
    to_binary_array,
    dictionary_encode_chunks,
    flatten_bytes,
    concat_selected_parts,
    lengths_to_offsets,
)

# About 40 MB per task.
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 64

# Added tokens matching this pattern, such as <|endoftext|>, contain no word boundaries.
_SPECIAL_TOKEN_PATTERN = re.compile(r"[<\[][\w|/]+[>\]]", re.ASCII)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&'()*,-.:;?"))


class TextEncoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation.

    Byte-level BPE never merges a word with the following space or punctuation, so each distinct word is
    encoded once and cached, which is several times faster. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._by_word = _keeps_words_apart(self._tokenizer)
        # A byte-level token string has one character per byte.
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Cache of encoded words and their token ids, with the ids stored as raw uint32 bytes.
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        if not self._by_word:
            return self._ask(texts.fill_null("").to_pylist())
        data, offsets = flatten_bytes(texts)
        words, word_offsets = dictionary_encode_chunks(
            data, offsets, _word_boundary_mask(data)
        )
        cache_indices = self._look_up(words.dictionary)
        ids, id_offsets = concat_selected_parts(
            self._known_ids.take(cache_indices), words.indices, word_offsets
        )
        return ids.view(np.uint32), id_offsets // 4

    def _look_up(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any misses."""
        # Frequent words tend to appear early, so evict the newest entries.
        cached_words = self._known_words[:_WORD_CACHE_SIZE]
        cached_ids = self._known_ids[:_WORD_CACHE_SIZE]
        matches = pc.index_in(cached_words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))

        # Combine several words into one tokenizer input, provided concatenation preserves their boundaries.
        data, bounds = flatten_bytes(new_words)
        is_chunk_start = ~np.append(_word_boundary_mask(data), False)[bounds]
        is_chunk_start[::_WORDS_PER_CALL] = True
        ids, _ = self._ask(
            to_binary_array(data, bounds[is_chunk_start])
            .cast(pa.large_string())
            .to_pylist()
        )
        id_bounds = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        self._known_words = pa.concat_arrays([cached_words, new_words])
        self._known_ids = pa.concat_arrays(
            [cached_ids, to_binary_array(ids.view(np.uint8), 4 * id_bounds)]
        )
        return cache_indices

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()


def _keeps_words_apart(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizers.ByteLevel.alphabet())
        and all(
            _SPECIAL_TOKEN_PATTERN.fullmatch(token.content)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark punctuation after an ASCII letter, and spaces and line feeds after a known non-whitespace character.

    In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    """
    is_boundary = (data == 0x20) | (data == 0x0A)
    is_boundary[1:] &= data[:-1] > 0x20
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
    is_boundary[punctuation + 1] = _IS_LETTER[data[punctuation]]
    return is_boundary
