"""Candidate span generation and feature extraction for the PII classifier."""

import ipaddress
from collections.abc import Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban")
CONTEXT_CHARS = 32
MAX_DIGIT_GROUPS = 7

# Every candidate contains a match for this pattern.
PREFILTER_PATTERN = r"[0-9@]|(?i:[\[(]at[\])])"

# Context keywords that precede each kind of PII, and keywords that precede or follow a non-PII number.
CUES = {
    "email": "email|e-mail|mail|contact|write",
    "ip": "ip|host|client|server|address",
    "card": "card|visa|mastercard|amex|credit",
    "phone": "phone|tel|call|mobile|fax|telefon|teléfono|téléphone",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|bank|transfer|account",
}
NON_PII_CUES = (
    "order|invoice|version|release|build|isbn|serial|tracking|part|total|section|ticket"
)
UNITS = "kg|km|ms|usd|eur|bytes|units|people"

# If a run fails to match, so does every suffix of it; (*SKIP) skips those retries to keep the search linear.
_BASE_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_AT = r"(?: ?[\[(](?i:at)[\])] ?| ?@ ?)"
_DOT = r"(?: ?[\[(](?i:dot)[\])] ?|\.)"
_LOOSE_PATTERNS = {
    "email": regex.compile(rf"[\w.%+-]++(*SKIP){_AT}[\w-]++(?:{_DOT}[\w-]++)++"),
    "ip": regex.compile(
        r"(?<![\w:])(?=[A-Fa-f:]{0,38}[0-9])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}"
    ),
    "iban": regex.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"),
}
# These prefilters are much cheaper to run than the full patterns they guard.
_KIND_PREFILTERS = {
    "email": regex.compile(r"@|[\])]"),
    "ip": regex.compile(":"),
    "iban": regex.compile("[0-9]"),
}
_DIGIT_RUN = regex.compile(r"[+(]?[0-9]++(?:(?:\) ?| ?\(|[ .-])[0-9]++)*+")
_DIGITS = regex.compile("[0-9]+")
_CUE_PATTERNS = {
    kind: regex.compile(rf"(?i)\b(?:{words})\b") for kind, words in CUES.items()
}
_NON_PII_BEFORE = regex.compile(rf"(?i)\b(?:{NON_PII_CUES})\b|[$€£#] ?$")
_NON_PII_AFTER = regex.compile(rf"(?i) ?(?:(?:{UNITS})\b|[%€])")
_SSN = regex.compile(r"(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}")
_DATE = regex.compile(
    r"(?:19|20)[0-9]{2}[.-][01][0-9][.-][0-3][0-9]|[0-3][0-9][.-][01][0-9][.-](?:19|20)[0-9]{2}"
)


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Candidate]:
    """Return the spans found by the strict patterns and their validation rules. No model is required."""
    return [
        Candidate(kind, *match.span())
        for kind, pattern in _BASE_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if kind == "email" or is_valid(kind, match[0])
    ]


def generate_candidates(text: str) -> Iterator[Candidate]:
    """Yield all spans that loosely match a PII format, checking every window of consecutive digit groups."""
    for kind, pattern in _LOOSE_PATTERNS.items():
        if _KIND_PREFILTERS[kind].search(text):
            yield from (
                Candidate(kind, *match.span()) for match in pattern.finditer(text)
            )
    for run in _DIGIT_RUN.finditer(text):
        groups = [group.span() for group in _DIGITS.finditer(text, *run.span())]
        for first_idx, (start, _) in enumerate(groups):
            n_digits = 0
            for n_groups, (group_start, end) in enumerate(
                groups[first_idx : first_idx + MAX_DIGIT_GROUPS], 1
            ):
                n_digits += end - group_start
                if n_groups == 4 and text.count(".", start, end) == 3:
                    yield Candidate("ip", start, end)
                if 13 <= n_digits <= 19:
                    yield Candidate("card", start, end)
                if 7 <= n_digits <= 15:
                    yield Candidate(
                        "phone", start - text.endswith(("+", "("), 0, start), end
                    )
                if n_digits == 9:
                    yield Candidate("ssn", start, end)


def extract_features(text: str, candidate: Candidate) -> list[float]:
    """Return the candidate's feature vector: one-hot encoded kind, format features and context features."""
    kind, start, end = candidate
    value = text[start:end]
    before = text[max(start - CONTEXT_CHARS, 0) : start]
    after = text[end : end + CONTEXT_CHARS]
    groups = _DIGITS.findall(value) or [""]
    lengths = [len(group) for group in groups]
    format_features = [
        is_valid(kind, value),
        sum(lengths),
        len(lengths),
        lengths[0],
        lengths[-1],
        min(lengths),
        max(lengths),
        int(groups[0][:1] or -1),
        value.count("(") != value.count(")"),
        _DATE.match(value) is not None,
        *(value.count(character) for character in "+(.- :"),
    ]
    context_features = [
        before[-1:].isalnum(),
        after[:1].isalnum(),
        before.rstrip(" ().-")[-1:].isdigit(),
        after.lstrip(" ().-")[:1].isdigit(),
        before[-1:] in ("", " ", "\n"),
        after[:1] in ("", " ", "\n"),
        _CUE_PATTERNS[kind].search(before) is not None,
        _NON_PII_BEFORE.search(before) is not None,
        _NON_PII_AFTER.match(after) is not None,
    ]
    return [
        *(kind == known_kind for known_kind in KINDS),
        *format_features,
        *context_features,
    ]


def is_valid(kind: str, value: str) -> bool:
    """Return whether a value passes the checksum or range validation for its kind."""
    digits = "".join(_DIGITS.findall(value))
    match kind:
        case "email":
            return value[-2:].isalpha() and not value.endswith((".png", ".jpg", ".js"))
        case "ip" if ":" in value:
            return _is_ipv6(value)
        case "ip":
            octets = [octet.lstrip("0") for octet in value.split(".")]
            return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
        case "card":
            return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
        case "phone":
            return 9 <= len(digits) <= 15
        case "ssn":
            return _SSN.fullmatch(digits) is not None
        case _:
            return iban_remainder(value.replace(" ", "")) == 1


def luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
