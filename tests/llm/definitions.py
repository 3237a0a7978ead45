"""Brute-force reference implementations of SimHash, substring deduplication and PII detection."""

import re

from xxhash import xxh64_intdigest


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_removal(rows: list[tuple], min_length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (doc_id, len(data), len(data) - len(retained_bytes), spans, retained_bytes)
        )
    return results


def reference_spans(text: str) -> set[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        return (
            sum(
                sum(extract_digits(str(d * (1 + i % 2))))
                for i, d in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    return {
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    }
