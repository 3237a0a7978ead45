"""Tests for splitting JSON text into object members and array elements. Malformed inputs are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.functions.json_text import JsonScanner

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=8,
)
TOKENS = [
    "[",
    "]",
    "{",
    "}",
    ",",
    ":",
    " ",
    '"a"',
    '"a":',
    '"',
    "1",
    "-",
    ".5",
    "e3",
    "null",
    "NaN",
    "[1]",
    "{}",
]
TEXTS = st.lists(st.sampled_from(TOKENS), max_size=8).map("".join) | st.builds(
    json.dumps, st.lists(JSON_VALUES) | JSON_VALUES, indent=st.none() | st.just(1)
)
INVALID = object()


def parse_json_strict(text: str) -> object:
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return INVALID


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_members_match_strict_parser(text):
    members = JsonScanner().members(text)
    expected = parse_json_strict(text)
    assert (members is None) == (expected is INVALID)
    parsed = {
        key.decode(): json.loads(member) for key, member in (members or {}).items()
    }
    assert parsed == (expected if isinstance(expected, dict) else {})


@settings(max_examples=500, deadline=None)
@given(TEXTS, st.integers(1, 9))
def test_array_splitting_is_independent_of_chunk_size(text, chunk_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("ordermart.functions.json_text._CHARS_AT_ONCE", 1)
        segments = list(
            JsonScanner().elements(
                text[i : i + chunk_size] for i in range(0, len(text), chunk_size)
            )
        )
    assert "".join(prefix + (element or "") for prefix, element, _ in segments) == text
    is_array = isinstance(parse_json_strict(text), list)
    assert any(is_malformed for *_, is_malformed in segments) != is_array
    assert not is_array or [
        json.loads(element) for _, element, _ in segments if element
    ] == parse_json_strict(text)


@pytest.mark.parametrize(
    "core", ['1, {"b": [], "c": {} }', "", "1,", '{"b"}', "1 2", "}"]
)
def test_validation_is_independent_of_nesting_depth(core):
    nested_json = '{"a": [' * 30_000 + core + "] }" * 30_000
    assert (JsonScanner().members(nested_json) is None) == (
        parse_json_strict(f"[{core}]") is INVALID
    )
