import io
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermart.llm.bit_packing import pack, unpack, min_bit_width
from ordermart.llm.queries import BYTE_TOKENIZER, resolve_tokenizer_path
from ordermart.llm.text_encoder import TextEncoder
from ordermart.llm.token_files import read_token_files, write_token_files
from ordermart.llm.token_shard import ShardReader, ShardWriter
from tests.compare import sort_rows
from tests.llm.corpus import edge_case_rows, generate_text, table

WHITESPACE = [" ", "  ", "\n", "\t", "\xa0", chr(0x2003), chr(0x3000), "\x1c"]
FRAGMENTS = st.sampled_from(
    [*WHITESPACE, *"a The é 's ' ll 12 . , 漢 🙂 <|endoftext|> <| endoftext|>".split()]
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        resolve_tokenizer_path(BYTE_TOKENIZER).removeprefix("file:")
    )


@pytest.fixture(scope="module")
def encoder(library) -> TextEncoder:
    return TextEncoder(library.to_str())


def test_min_bit_width_returns_smallest_sufficient_width():
    assert [
        min_bit_width(size) for size in (1, 2, 3, 256, 257, 32_000, 50_257, 100_277)
    ] == [1, 1, 2, 8, 9, 15, 16, 17]


@pytest.mark.parametrize("width", range(1, 33))
def test_pack_matches_little_endian_integer_and_round_trips(width):
    for count in (0, 1, 7, 8, 61):
        values = np.random.default_rng(count).integers(1 << width, size=count)
        packed_int = sum(int(value) << width * i for i, value in enumerate(values))
        assert pack(values, width) == packed_int.to_bytes(
            (count * width + 7) // 8, "little"
        )
        assert unpack(pack(values, width), width, count).tolist() == values.tolist()


def test_pack_rejects_value_exceeding_bit_width():
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)


def test_shard_reader_reads_any_token_range():
    ids = np.random.default_rng(0).integers(1 << 11, size=75)
    stream = io.BytesIO()
    writer = ShardWriter(stream, width=11, block_ids=16)
    writer.add([None, 4], ids[:21], np.array([1, 20]))
    writer.add([9], ids[21:], np.array([54]))
    writer.finish()
    reader = ShardReader(pa.BufferReader(stream.getvalue()))
    assert reader.doc_ids.to_pylist() == [None, 4, 9]
    assert reader.document(1).tolist() == ids[1:21].tolist()
    assert all(
        (reader.read(start, stop) == ids[start:stop]).all()
        for stop in range(76)
        for start in range(stop + 1)
    )
    with pytest.raises(ValueError):
        ShardReader(pa.BufferReader(stream.getvalue()[:-3]))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(FRAGMENTS | st.text(max_size=2)).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(library, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("word_bpe_49k.json").removeprefix("file:")
    )
    ids, offsets = TextEncoder(tokenizer.to_str()).encode(
        pa.array(["Two  Words", None])
    )
    assert ids.tolist() == tokenizer.encode("Two  Words", add_special_tokens=False).ids
    assert offsets.tolist() == [0, len(ids), len(ids)]


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, library, as_if_large):
    rows = [(50 - i, generate_text(30, i)) for i in range(40)] + edge_case_rows()
    output_dir = tmp_path / "token ids"
    manifest = write_token_files(
        table(spark, rows),
        str(output_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
    )
    assert manifest.count() > 1
    # Simulate a partial shard left behind by a failed task.
    (output_dir / "shard-000001-lost.ids").write_bytes(b"cut off")

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = sort_rows(
        (doc_id, library.encode(text or "", add_special_tokens=False).ids + [2])
        for doc_id, text in rows
    )
    assert sort_rows((row.doc_id, row.token_ids) for row in actual) == expected
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in expected]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(
            table(spark, rows),
            str(output_dir),
            resolve_tokenizer_path(BYTE_TOKENIZER),
            end_id=2,
        )
