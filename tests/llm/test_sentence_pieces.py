import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ordermart.llm.double_array import DoubleArrayTrie
from ordermart.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from ordermart.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from ordermart.llm.sentence_pieces import decode_documents, encode_documents
from ordermart.llm.unigram import UnigramTokenizer
from tests.compare import assert_same_rows
from tests.llm.corpus import edge_case_rows, table


@pytest.fixture(scope="module")
def model_file() -> bytes:
    return Path(resolve_tokenizer_path(PIECE_MODEL).removeprefix("file:")).read_bytes()


@pytest.fixture(scope="module")
def tokenizer(model_file) -> UnigramTokenizer:
    return UnigramTokenizer(PieceModel.parse(model_file))


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model_file)


def encode_texts(tokenizer: UnigramTokenizer, texts: list[str]) -> list[list[int]]:
    ids, offsets = tokenizer.encode(pa.array(texts))
    return [sequence.tolist() for sequence in np.split(ids, offsets[1:-1])]


def build_unigram_model(
    pieces: list[str], byte_fallback: bool, remove_extra_whitespaces: bool
) -> bytes:
    """Serialize a synthetic Unigram model whose scores sum without rounding error and often tie."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = random.Random(0)
    vocab = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    vocab += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    vocab += [(piece, -rng.randint(2, 12) / 2, NORMAL) for piece in pieces]
    serialized_pieces = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in vocab
    )
    trainer_spec = bytes([0x18, 1, 0x98, 2, byte_fallback])
    normalizer_spec = bytes([0x18, 1, 0x20, remove_extra_whitespaces])
    return (
        b"".join(serialized_pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


@given(
    st.lists(
        st.binary(min_size=1, max_size=3)
        | st.sampled_from([b"\0", b"\0\xff", b"\xff"]),
        unique=True,
    )
)
def test_trie_finds_all_matches_at_every_offset(keys):
    text = b"".join(keys) + b"end"
    trie = DoubleArrayTrie({key: key_id for key_id, key in enumerate(keys)})
    offsets = np.arange(len(text) + 1)
    matches = trie.matches(
        np.frombuffer(text + b"\0", np.uint8), offsets, offsets == len(text)
    )
    expected = {
        (start, start + len(key), n)
        for n, key in enumerate(keys)
        for start in offsets
        if text.startswith(key, start)
    }
    assert {match for columns in matches for match in zip(*columns)} == expected


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("squeezes_spaces", [True, False])
@pytest.mark.parametrize(
    "more_pieces", [[], ["a▁b", "b▁"]], ids=["within words", "across words"]
)
def test_token_ids_match_sentencepiece_on_unigram_models(
    byte_fallback, squeezes_spaces, more_pieces
):
    pieces = "▁ ▁▁ a b é ab ba aa aab ▁a ▁ab bé éé cd abab".split() + more_pieces
    model_proto = build_unigram_model(pieces, byte_fallback, squeezes_spaces)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaabb  écd🙂\n", k=rng.randrange(40))) for _ in range(500)
    ]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert (
        encode_texts(UnigramTokenizer(PieceModel.parse(model_proto)), texts) == expected
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁\nthe<s>"), min_size=1))
def test_text_round_trips_with_tokenizer_and_sentencepiece_decoders(
    tokenizer, library, texts
):
    assert tokenizer.decode(*tokenizer.encode(pa.array(texts))).to_pylist() == [
        text.encode() for text in texts
    ]
    assert [library.decode(ids) for ids in encode_texts(tokenizer, texts)] == texts


def test_documents_round_trip(spark, tokenizer):
    encoded_df = encode_documents(table(spark, edge_case_rows()), tokenizer)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids)
        for row in encoded_df.collect()
    )
    assert_same_rows(
        decode_documents(encoded_df, tokenizer),
        [(n, text or "") for n, text in edge_case_rows()],
    )


def test_decodes_edge_case_token_ids(spark, tokenizer, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (1, None),
        (2, [1, word_id, word_id, 2]),
        (3, [None, 10**6]),
        (4, [lead_byte_id]),
        (5, library.encode(" a  b\n")),
    ]
    decoded_df = decode_documents(
        table(spark, rows, "doc_id long, token_ids array<int>"), tokenizer
    )
    assert_same_rows(
        decoded_df,
        [(1, ""), (2, "word word"), (3, " ⁇  ⁇ "), (4, chr(0xFFFD)), (5, " a  b\n")],
    )
