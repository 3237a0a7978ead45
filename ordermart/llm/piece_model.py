"""Parse the pieces, scores and settings from a SentencePiece ``.model`` file."""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece types, matching the enum values in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
SPACE_MARKER = "▁"

# Protobuf field numbers for the model, piece, trainer and normaliser messages.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _MARKER_IS_SUFFIX = 3, 24
_CHARACTER_MAP, _ADDS_PREFIX, _SQUEEZES_SPACES = 2, 3, 4
_UNIGRAM_MODEL_TYPE = 1


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. A piece's id is its index, and ``scores`` are log probabilities.

    If ``adds_prefix`` is set, a space is prepended to the input text. ``normaliser`` holds the
    serialized model if it requires any other normalization, such as NFKC.
    """

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    adds_prefix: bool = True
    normaliser: bytes | None = None

    @classmethod
    def parse(cls, file_content: bytes) -> "PieceModel":
        """Parse the contents of a model file.

        BPE models store ranks, not probabilities, so their pieces are assigned Zipf probabilities (inversely
        proportional to rank). The resulting ids are valid and decode to the same text, but can differ from BPE output.
        """
        fields = list(_iter_protobuf_fields(file_content))
        entries = [
            dict(_iter_protobuf_fields(message))
            for field_number, message in fields
            if field_number == _PIECES
        ]
        trainer_spec, normaliser_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER)
        )
        kinds = tuple(entry.get(_KIND, NORMAL) for entry in entries)
        if UNKNOWN not in kinds or trainer_spec.get(_MARKER_IS_SUFFIX):
            raise ValueError(
                "not a SentencePiece model whose words begin with the space marker"
            )
        if trainer_spec.get(_MODEL_TYPE, _UNIGRAM_MODEL_TYPE) == _UNIGRAM_MODEL_TYPE:
            scores = tuple(
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            )
        else:
            scores = _zipf_scores(kinds)
        needs_normaliser = normaliser_spec.get(_CHARACTER_MAP) or normaliser_spec.get(
            _SQUEEZES_SPACES, True
        )
        return cls(
            pieces=tuple(entry[_TEXT].decode() for entry in entries),
            scores=scores,
            kinds=kinds,
            adds_prefix=bool(normaliser_spec.get(_ADDS_PREFIX, True)),
            normaliser=file_content if needs_normaliser else None,
        )


def _zipf_scores(kinds: tuple[int, ...]) -> tuple[float, ...]:
    ranks = range(1, kinds.count(NORMAL) + 1)
    harmonic_sum = sum(1 / rank for rank in ranks)
    rank_iter = iter(ranks)
    return tuple(
        -math.log(next(rank_iter) * harmonic_sum) if kind == NORMAL else 0.0
        for kind in kinds
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += size
            yield field_number, message[offset - size : offset]
