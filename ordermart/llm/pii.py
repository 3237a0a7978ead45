"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on both the original and the deobfuscated text, with spans from the latter mapped
back to source offsets. Rows are processed independently in linear time, so no shuffle is needed.
"""

import re
import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.deobfuscate import PII_PREFILTER_PATTERN, DeobfuscatedText

PII_KINDS = ("email", "ip", "card", "phone")

# (kind, start, end, disguised). Offsets are in code points and the end is exclusive. A disguised span
# is only detected after deobfuscation, or after splitting it from an adjacent number.
Span = tuple[str, int, int, bool]

_SPANS_SQL_TYPE = (
    "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)

_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Common formats, used to find the boundary between adjacent numbers. Space-separated groups must start
# with a card network prefix, otherwise any list of years would match.
_CARD_GROUPS_PATTERN = (
    "[0-9]{14,19}|[0-9]{4}(?:-[0-9]{4}){3}|[3-6][0-9]{3}(?: [0-9]{4}){3}"
)
_FALLBACK_PATTERNS = {
    "card": re.compile(f"(?<![0-9])(?<![0-9][.-])(?:{_CARD_GROUPS_PATTERN})(?![0-9])"),
    "phone": re.compile(r"\+[0-9](?:[ ().-]*+[0-9]){9,14}(?=[).]? )"),
}


def find_pii(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each input row.

    Spans are sorted by start, kind (in ``PII_KINDS`` order) and end, and different kinds may overlap.
    Null or empty text has no spans, and long text is scanned in full. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        F.col("doc_id").cast("long"), _pii_spans_column(F.col("text")).alias("spans")
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, keeping all rows and columns.

    Overlapping spans merge into one placeholder, using the kind of the earliest span. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = _may_contain_pii(texts)
        redacted = [redact_text(text.as_py()) for text in texts.filter(candidate_mask)]
        return pc.replace_with_mask(
            texts, candidate_mask, pa.array(redacted, texts.type)
        )

    return docs.withColumn("text", F.arrow_udf(redact_batch, "string")("text"))


def find_spans(text: str) -> list[Span]:
    """Return the sorted spans of all plain and obfuscated identifiers in ``text``."""
    disguised_by_span = {span[:3]: span[3] for span in _detect_identifiers(text)}
    deobfuscated = DeobfuscatedText(text)
    if deobfuscated.text != text:
        for kind, start, end, _ in _detect_identifiers(deobfuscated.text):
            disguised_by_span.setdefault(
                (kind, *deobfuscated.source_span(start, end)), True
            )
    spans = [
        (*span_key, is_disguised)
        for span_key, is_disguised in disguised_by_span.items()
    ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]))


def redact_text(text: str) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in find_spans(text):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _pii_spans_column(text: Column) -> Column:
    def find_batch_spans(texts: pa.Array) -> pa.Array:
        candidate_mask = _may_contain_pii(texts).to_pylist()
        spans = [
            find_spans(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask)
        ]
        return pa.array(spans, _SPANS_ARROW_TYPE)

    return F.arrow_udf(find_batch_spans, _SPANS_SQL_TYPE)(text)


def _may_contain_pii(texts: pa.Array) -> pa.BooleanArray:
    return pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).fill_null(False)


def _detect_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind that pass validation.

    An invalid match may contain several adjacent numbers. Any that are valid on their own are marked disguised.
    """
    yield from (("email", start, end, False) for start, end in _find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield kind, *match.span(), False
            elif kind in _FALLBACK_PATTERNS:
                submatches = _FALLBACK_PATTERNS[kind].finditer(text, *match.span())
                yield from (
                    (kind, *submatch.span(), True)
                    for submatch in submatches
                    if is_valid(submatch[0])
                )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Find emails by scanning back from each ``@``; matching the local part first is quadratic on long words."""
    last_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _EMAIL_LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in found.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(found: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15
