"""Binary file format for token shards. All numbers are little-endian.

    blocks     the concatenated, bit-packed token ids of all documents, ``block_ids`` per block
    int64[]    the byte offset of each block, plus the end offset of the last
    int64[]    the id of each document
    bool[]     whether the document id is non-null
    int64[]    the token offset of each document, plus the end offset of the last
    trailer    token count, document count, ``block_ids``, bit width, magic bytes

Any contiguous token range needs a single range read, so a trainer can sample without loading the file.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from ordermart.llm.arrays import lengths_to_offsets
from ordermart.llm.bit_packing import GROUP_SIZE, pack, unpack

TOKENS_PER_BLOCK = 4096

_MAGIC = b"PACKIDS1"
_TRAILER_FORMAT = "<qqII8s"


class ShardWriter:
    """Streaming shard writer. Only the index and any partial block are buffered until ``finish``."""

    def __init__(self, stream: BinaryIO, width: int, block_ids: int = TOKENS_PER_BLOCK):
        if block_ids % GROUP_SIZE:
            raise ValueError(f"block_ids must be a multiple of {GROUP_SIZE}")
        self._stream = stream
        self._width = width
        self._block_ids = block_ids
        self._unwritten = np.empty(0, np.uint32)
        self._block_starts: list[int] = []
        self._size = 0
        self._lengths: list[int] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(
        self, doc_ids: list[int | None], token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        self.doc_ids += doc_ids
        self._lengths += lengths.tolist()
        self.n_tokens += len(token_ids)
        self._unwritten = np.concatenate([self._unwritten, token_ids])
        self._write(len(self._unwritten) // self._block_ids * self._block_ids)

    def finish(self) -> None:
        self._write(len(self._unwritten))
        for section in (
            np.array([*self._block_starts, self._size], "<i8"),
            np.array([doc_id or 0 for doc_id in self.doc_ids], "<i8"),
            np.array([doc_id is not None for doc_id in self.doc_ids], bool),
            lengths_to_offsets(np.array(self._lengths, np.int64)).astype("<i8"),
        ):
            self._stream.write(section.tobytes())
        trailer_fields = (
            self.n_tokens,
            len(self.doc_ids),
            self._block_ids,
            self._width,
        )
        self._stream.write(struct.pack(_TRAILER_FORMAT, *trailer_fields, _MAGIC))

    def _write(self, count: int) -> None:
        data = pack(self._unwritten[:count], self._width)
        self._stream.write(data)
        self._block_starts += range(
            self._size, self._size + len(data), self._block_ids * self._width // 8
        )
        self._size += len(data)
        self._unwritten = self._unwritten[count:]


class ShardReader:
    """Random-access reader for one shard. ``offsets`` delimit the token ids of each document in ``doc_ids``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        index_end = file.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = file.read_at(struct.calcsize(_TRAILER_FORMAT), max(index_end, 0))
        if index_end < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete file of token ids")
        self.n_tokens, n_docs, self._block_ids, self.width, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        n_blocks = -(-self.n_tokens // self._block_ids)
        index_dtype = np.dtype(
            f"({n_blocks + 1},)<i8, ({n_docs},)<i8, ({n_docs},)?, ({n_docs + 1},)<i8"
        )
        (index,) = np.frombuffer(
            file.read_at(index_dtype.itemsize, index_end - index_dtype.itemsize),
            index_dtype,
        )
        self._block_starts, doc_ids, has_id, self.offsets = (
            section.copy() for section in index
        )
        self.doc_ids = pa.array(doc_ids, mask=~has_id)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"{start}:{stop} is not within the file's {self.n_tokens} token ids"
            )
        first_block, n_skipped = divmod(start, self._block_ids)
        byte_start, byte_end = self._block_starts[
            [first_block, -(-stop // self._block_ids)]
        ]
        return unpack(
            self._file.read_at(byte_end - byte_start, byte_start),
            self.width,
            n_skipped + stop - start,
        )[n_skipped:]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at position ``index`` in the shard."""
        return self.read(self.offsets[index], self.offsets[index + 1])
