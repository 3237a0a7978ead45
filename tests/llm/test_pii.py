"""Tests for PII detection and redaction. All addresses and numbers are synthetic or reserved for examples."""

import time

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm.deobfuscate import PII_PREFILTER_PATTERN
from ordermart.llm.pii import find_pii, find_spans, redact_pii, redact_text
from tests.compare import assert_same_rows
from tests.llm.corpus import edge_case_rows, table
from tests.llm.definitions import reference_spans

ZERO_WIDTH_SPACE = chr(0x200B)
YEARS = " ".join(map(str, range(1990, 2030)))
PLAIN_PII_FRAGMENTS = [
    "a",
    "b.c",
    "_",
    "@",
    ".",
    "+",
    "-",
    " ",
    "(",
    ")",
    "0",
    "1",
    "25",
    "256",
    "1.2.",
    "4111",
    "1111 1111",
]
OBFUSCATED_PII_FRAGMENTS = [
    " at ",
    " AT ",
    "[at]",
    " dot ",
    "(dot)",
    "com",
    "one",
    "Two ",
    "one.",
    "plus ",
    "７",
    ZERO_WIDTH_SPACE,
]


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.sampled_from(3 * PLAIN_PII_FRAGMENTS + OBFUSCATED_PII_FRAGMENTS), max_size=40
    ).map("".join)
)
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_spans(text)
    assert {span[:3] for span in spans if not span[3]} == reference_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)
    assert not spans or pc.match_substring_regex(text, PII_PREFILTER_PATTERN).as_py()


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jane [at] example [dot] com"),
        ("email", "jane dot doe at mail dot example dot org"),
        ("email", "jane AT example.com"),
        ("email", "jane(arroba)example punto es"),
        ("email", "jаnе＠ехаmрlе。com"),
        ("email", f"jane{ZERO_WIDTH_SPACE}@{ZERO_WIDTH_SPACE}example.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot Seven"),
        ("card", "four one one one 1111 １１１１ one-one-one-one"),
        ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
        ("phone", "plus one two oh two, five five five, zero one four two"),
        ("phone", "+49 drei null fünf fünf fünf 0142"),
    ],
)
def test_obfuscated_span_maps_to_original_offsets(kind, disguise):
    prefix = f"🙂 Seven{ZERO_WIDTH_SPACE} things (dot) first: "
    text = f"{prefix}{disguise}; then more."
    assert find_spans(text) == [(kind, len(prefix), len(prefix) + len(disguise), True)]
    assert pc.match_substring_regex(disguise, PII_PREFILTER_PATTERN).as_py()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("+1 (202) 555-0142 4111111111111111", "<PHONE> <CARD>"),
        ("+1 (202) 555-0142. 192.168.100.200", "<PHONE>. <IP>"),
        ("4111 1111 1111 1111 5555 5555 5555 4444", "<CARD> <CARD>"),
        ("4111111111111112 4111-1111-1111-1111 2029", "4111111111111112 <CARD> 2029"),
        (YEARS, YEARS),
    ],
)
def test_adjacent_numbers_are_redacted_separately(text, expected):
    assert redact_text(text) == expected
    assert {span[:3] for span in find_spans(text) if not span[3]} == reference_spans(
        text
    )


@pytest.mark.parametrize(
    "text",
    [
        "look at the dot on the map",
        "found at example.com",
        "one plus two is three",
        "4111 1111 1111 1112",
        "1.2.3.256",
    ],
)
def test_non_pii_text_has_no_spans(text):
    assert find_spans(text) == []


def test_overlapping_spans_merge_into_one_placeholder():
    assert (
        redact_text("a@b.c_x@d.e or x@192.0.2.1, +1 202 555 0142.")
        == "<EMAIL><EMAIL> or <EMAIL>, <PHONE>."
    )


@pytest.mark.parametrize(
    "unit", ["a", "7", "1.", "a at ", "one ", "+1 ", " ", "@a", "4111 "]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 5


def test_detects_and_redacts_pii_in_dataframe(spark):
    docs_df = table(
        spark,
        [*edge_case_rows(), (1, "é" * 90_000 + " jane [at] example.com, 192.0.2.1")],
    )
    actual_spans = [list(map(tuple, row.spans)) for row in find_pii(docs_df).collect()]
    assert actual_spans == [[]] * len(edge_case_rows()) + [
        [("email", 90_001, 90_022, True), ("ip", 90_024, 90_033, False)]
    ]
    assert redact_pii(docs_df).dtypes == docs_df.dtypes
    assert_same_rows(
        redact_pii(docs_df).select("doc_id", "text"),
        [*edge_case_rows(), (1, "é" * 90_000 + " <EMAIL>, <IP>")],
    )
