"""Rewrite rules that deobfuscate personal identifiers while tracking character offsets in the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from operator import itemgetter

# Cyrillic and Greek homoglyphs of Latin letters, plus dot and hyphen homoglyphs.
_CONFUSABLES = {
    "аеорсухіјѕһԁԛԝ": "aeopcyxijshdqw",
    "АВЕКМНОРСТУХІЈЅ": "ABEKMHOPCTYXIJS",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "。｡·−": "...-",
}
# The soft hyphen, zero-width characters and directional marks.
_INVISIBLE_CHAR_PATTERN = "[\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]"
# Excludes ASCII and accented Latin letters, which are never normalized.
_UNUSUAL_CHAR_PATTERN = "[^\\x00-\\x9fÀ-ɏ]"

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
# Common words that count as digits only when adjacent to another spelled-out digit.
_AMBIGUOUS_DIGITS = ("oh", "un")
# An unbracketed "at" is treated as an at sign only before a domain with one of these TLDs.
_TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|mil|info|biz|io|ai|app|dev|co|eu|uk|de|fr|es|nl|ch|ca|au|br|ru|cn|jp|ng"

_DIGIT_NAME_PATTERN = f"(?:{'|'.join(_DIGIT_BY_NAME)})"
_AT = "(?:at|arroba|arobase)"
_DOT = "(?:dot|punkt|punto)"


def _bracketed_pattern(inner_pattern: str) -> str:
    return rf" {{0,3}}[\[({{<] ?(?:{inner_pattern}) ?[\])}}>] {{0,3}}"


_BRACKETED_AT_PATTERN = _bracketed_pattern(f"{_AT}|@")
_DELIMITED_AT_PATTERN = f"(?: (?-i:AT) | @ |_{_AT}_)"
_OBFUSCATED_DOT_PATTERN = (
    f"(?:{_bracketed_pattern(_DOT + '|point|[.]')}|[ _-]{_DOT}[ _-])"
)
_DOMAIN_LABEL_PATTERN = "[a-z0-9-]{1,63}"
_LABEL_WITH_DOT_PATTERN = (
    f"(?:{_DOMAIN_LABEL_PATTERN}(?:[.]|{_OBFUSCATED_DOT_PATTERN}))"
)
_TLD_PATTERN = rf"(?:{_TOP_LEVEL_DOMAINS})\b"
# To avoid matching prose like "Found at example.com", a lowercase "at" also requires an obfuscated dot in the domain.
_OBFUSCATED_AT_PATTERN = (
    f"{_BRACKETED_AT_PATTERN}"
    f"|{_DELIMITED_AT_PATTERN}(?={_LABEL_WITH_DOT_PATTERN}{{1,5}}{_TLD_PATTERN})"
    f"|[ -]{_AT}[ -](?={_LABEL_WITH_DOT_PATTERN}{{0,3}}{_DOMAIN_LABEL_PATTERN}{_OBFUSCATED_DOT_PATTERN}{_LABEL_WITH_DOT_PATTERN}{{0,3}}{_TLD_PATTERN})"
)

# Matches any text that contains a digit or an at sign, or in which the rewrite rules could produce an identifier.
PII_PREFILTER_PATTERN = f"[0-9@]|{_UNUSUAL_CHAR_PATTERN}|(?i:{_BRACKETED_AT_PATTERN}|{_DELIMITED_AT_PATTERN}|{_OBFUSCATED_DOT_PATTERN}|{_DIGIT_NAME_PATTERN}[^a-z]+{_DIGIT_NAME_PATTERN})"

# Offsets of a rewritten span: (output start, output end, input start, input end).
Edit = tuple[int, int, int, int]


def _build_homoglyph_map() -> dict[int, str]:
    """Map width and style variants, digits, dashes and confusables to single ASCII characters."""
    table = {}
    for character in map(chr, range(0xA0, 0x20000)):
        category = unicodedata.category(character)
        normalized = unicodedata.normalize("NFKC", character)
        if category in ("Nd", "Pd"):
            table[ord(character)] = str(unicodedata.digit(character, "-"))
        elif len(normalized) == 1 and normalized.isascii():
            table[ord(character)] = normalized
    for homoglyphs, ascii_chars in _CONFUSABLES.items():
        table.update(zip(map(ord, homoglyphs), ascii_chars, strict=True))
    return table


_HOMOGLYPHS = _build_homoglyph_map()


def _words_to_digits(names: str) -> str:
    if names.lower() in _AMBIGUOUS_DIGITS:
        return names
    return "".join(
        _DIGIT_BY_NAME.get(name, name) for name in re.findall(r"\w+", names.casefold())
    )


# Applied in order. Each rule rewrites the spans its pattern matches and leaves the rest unchanged.
_REWRITE_RULES: tuple[tuple[re.Pattern, Callable[[str], str]], ...] = (
    (re.compile(f"{_UNUSUAL_CHAR_PATTERN}+"), lambda text: text.translate(_HOMOGLYPHS)),
    (re.compile(f"{_INVISIBLE_CHAR_PATTERN}+"), lambda _: ""),
    (
        re.compile(
            rf"\b{_DIGIT_NAME_PATTERN}\b(?:[ ,-]{{1,3}}{_DIGIT_NAME_PATTERN}\b)*+",
            re.IGNORECASE,
        ),
        _words_to_digits,
    ),
    (re.compile(r"\bplus ?(?=[0-9])", re.IGNORECASE), lambda _: "+"),
    (re.compile(_OBFUSCATED_AT_PATTERN, re.IGNORECASE), lambda _: "@"),
    (re.compile(_OBFUSCATED_DOT_PATTERN, re.IGNORECASE), lambda _: "."),
)


class DeobfuscatedText:
    """Deobfuscated ``text`` whose spans can be mapped back to the source."""

    def __init__(self, source: str):
        self.text = source
        self._passes: list[list[Edit]] = []
        for pattern, rewrite in _REWRITE_RULES:
            self.text, edits = _apply_rewrite(self.text, pattern, rewrite)
            self._passes.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that produced ``text[start:end]``, which must be non-empty."""
        for edits in reversed(self._passes):
            start = _origin(edits, start)[0]
            end = _origin(edits, end - 1)[1]
        return start, end


def _apply_rewrite(
    text: str, pattern: re.Pattern, rewrite: Callable[[str], str]
) -> tuple[str, list[Edit]]:
    """Rewrite all matches and return the new text along with the edits that shift later offsets."""
    edits: list[Edit] = []

    def replace_match(match: re.Match) -> str:
        replacement = rewrite(match[0])
        if len(replacement) != len(match[0]):
            _, last_end, _, last_source_end = edits[-1] if edits else (0, 0, 0, 0)
            start = last_end + match.start() - last_source_end
            edits.append((start, start + len(replacement), *match.span()))
        return replacement

    return pattern.sub(replace_match, text), edits


def _origin(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the span of a rule's input that produced the output character at ``position``."""
    n_preceding = bisect_right(edits, position, key=itemgetter(0))
    _, end, source_start, source_end = (
        edits[n_preceding - 1] if n_preceding else (0, 0, 0, 0)
    )
    if position < end:
        return source_start, source_end
    return source_end + position - end, source_end + position - end + 1
