"""Split JSON into values while preserving their raw text.

Spark's parsers convert numbers to doubles when re-serialising, and reject valid JSON that is very
large, deeply nested or has duplicate keys. The raw log must store payloads verbatim, so ingestion
validates syntax with Python's scanner and keeps each value's original text.
"""

import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
_DELIMITER_PATTERN = re.compile(r"[ \t\n\r]*(.?)[ \t\n\r]*", re.DOTALL)

# A truncated non-string token fails to parse within this many characters of the end of the buffer.
_MAX_TOKEN_LENGTH = 16
_CHARS_AT_ONCE = 1 << 20


def parse_json_members(json_column: Column | str) -> Column:
    """Map an object's top-level keys to their raw JSON text, keeping the last value for duplicate keys.

    The map is empty for any other JSON value, and null unless the input is exactly one JSON value.
    """

    def parse_batch(texts: pa.Array) -> pa.Array:
        scanner = JsonScanner()
        return pa.array(
            [scanner.members(text or "") for text in texts.to_pylist()],
            pa.map_(pa.utf8(), pa.utf8()),
        )

    return F.arrow_udf(parse_batch, "map<string, string>")(
        F.try_validate_utf8(json_column)
    )


def json_value_to_text(json_expr: str) -> str:
    """Return SQL that converts a raw JSON value to text, unquoting strings and mapping JSON null to SQL null."""
    return f"coalesce(try_variant_get(try_parse_json({json_expr}), '$', 'string'), nullif({json_expr}, 'null'))"


class JsonScanner:
    """Finds JSON value boundaries. Its helpers raise ``json.JSONDecodeError`` on syntax errors."""

    def __init__(self):
        self._decoder = json.JSONDecoder(
            parse_float=len, parse_int=len, parse_constant=_reject_constant
        )

    def members(self, text: str) -> dict[bytes, str] | None:
        raw_values = {}
        pos = _WHITESPACE_PATTERN.match(text).end()
        try:
            if text.startswith("{", pos) and text.startswith(
                '"', key_pos := _DELIMITER_PATTERN.match(text).end()
            ):
                delimiter, pos = ",", key_pos
                while delimiter == ",":
                    key, start = self._key(text, pos)
                    end = self._value_end(text, start)
                    raw_values[key.encode(errors="replace")] = text[start:end]
                    delimiter, pos = _expect_delimiter(",}", text, end)
            else:
                pos = self._value_end(text, pos)
        except json.JSONDecodeError:
            return None
        return raw_values if _WHITESPACE_PATTERN.fullmatch(text, pos) else None

    def elements(self, chunks: Iterable[str]) -> Iterator[tuple[str, str | None, bool]]:
        """Incrementally split a chunked JSON array, buffering little more than one element at a time.

        Yields ``(separator, element, is_malformed)``: the text between elements, the next element if
        any, and whether the input was found not to be a single valid array. The last tuple has no
        element, and concatenating all yielded text reproduces the input.
        """
        chunks, text, pos, expected = iter(chunks), "", 0, "["
        while True:
            try:
                delimiter, start = _expect_delimiter(expected, text, pos)
                if delimiter == "]" or (
                    delimiter == "[" and text.startswith("]", start)
                ):
                    end, is_malformed = start + (delimiter == "["), False
                    break
                end = self._value_end(text, start)
                _expect_delimiter(",]", text, end)
            except json.JSONDecodeError as error:
                maybe_truncated = error.pos > len(
                    text
                ) - _MAX_TOKEN_LENGTH or error.msg.startswith("Unterminated")
                if not (
                    next_chunk := maybe_truncated
                    and _read_at_least(chunks, max(_CHARS_AT_ONCE, len(text) - pos))
                ):
                    end, is_malformed = pos, True
                    break
                text, pos = text[pos:] + next_chunk, 0
            else:
                yield text[pos:start], text[start:end], False
                pos, expected = end, ",]"
        yield text[pos:end], None, is_malformed
        for remainder in filter(
            None,
            chain(
                [text[end:]], iter(lambda: _read_at_least(chunks, _CHARS_AT_ONCE), "")
            ),
        ):
            yield remainder, None, is_malformed or not _WHITESPACE_PATTERN.fullmatch(
                remainder
            )

    def _key(self, text: str, pos: int) -> tuple[str, int]:
        """Return a member's key and the start offset of its value."""
        _expect_delimiter('"', text, pos)
        key, end = self._decoder.raw_decode(text, pos)
        return key, _expect_delimiter(":", text, end)[1]

    def _value_end(self, text: str, pos: int) -> int:
        try:
            return self._decoder.raw_decode(text, pos)[1]
        except RecursionError:
            return self._deep_value_end(text, pos)

    def _deep_value_end(self, text: str, pos: int) -> int:
        """Find a deeply nested value's end offset iteratively, passing only scalars to the decoder."""
        bracket_stack = []
        while True:
            if bracket_stack[-1:] == ["}"]:
                pos = self._key(text, pos)[1]
            if closing_bracket := {"[": "]", "{": "}"}.get(text[pos : pos + 1]):
                bracket_stack.append(closing_bracket)
                if not text.startswith(
                    closing_bracket, pos := _DELIMITER_PATTERN.match(text, pos).end()
                ):
                    continue
            else:
                pos = self._decoder.raw_decode(text, pos)[1]
            while bracket_stack and text.startswith(
                bracket_stack[-1], pos := _WHITESPACE_PATTERN.match(text, pos).end()
            ):
                pos += len(bracket_stack.pop())
            if not bracket_stack:
                return pos
            pos = _expect_delimiter(",", text, pos)[1]


def _expect_delimiter(expected: str, text: str, pos: int) -> tuple[str, int]:
    """Return the next non-whitespace character, which must be in ``expected``, and the following token's offset."""
    match = _DELIMITER_PATTERN.match(text, pos)
    if not match[1] or match[1] not in expected:
        raise json.JSONDecodeError(f"Expecting one of {expected}", "", match.start(1))
    return match[1], match.end()


def _reject_constant(constant: str) -> None:
    raise json.JSONDecodeError(f"{constant} is not JSON", "", 0)


def _read_at_least(chunks: Iterator[str], size: int) -> str:
    """Read at least ``size`` characters, or until ``chunks`` is exhausted."""
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if (size := size - len(chunk)) <= 0:
            break
    return "".join(buffer)
