"""Secret scanning that links the parts of a credential: identifier, secret and endpoint.

Base patterns are reported on their own. Weak patterns, such as a username, a high-entropy token or a host, are
common in harmless text and are reported only near a part with a complementary role.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable
from functools import partial
from math import inf, log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import with_kernel_columns, unique_column_name
from ordermill.llm.spans import SPAN_FIELDS, replace_ranges, prefilter_texts

MAX_LINK_DISTANCE_CHARS = 200
MIN_ENTROPY_BITS = 3.5
PLACEHOLDER = "[SECRET]"
IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """A regex whose first group captures the value. Weak detectors require a nearby part with a role in ``needs``."""

    role: str
    pattern: str
    needs: tuple[str, ...] = ()
    accepts: Callable[[str], bool] = bool


class CredentialPart(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    scope: int


def _looks_random(value: str) -> bool:
    entropy = -sum(
        count / len(value) * log2(count / len(value))
        for count in Counter(value).values()
    )
    return entropy >= MIN_ENTROPY_BITS and all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )


# Config key names for each credential part, and the separator between a key and its value.
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_WEAK_SECRET_NAMES = (
    f"{_SECRET_NAMES}|pass|passphrase|pwd|pin|auth|(?:access|account|secret)_?key"
)
_IDENTIFIER_NAMES = (
    "user|username|login|uid|(?:user|client|app|key|account)[_ ]?s?id|account_?name"
)
_ENDPOINT_NAMES = "host|hostname|server|endpoint"
_ASSIGNMENT = r"""["']? *[:=] *["']?"""
_HOST = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+(?::[0-9]+)?"

DETECTORS = {
    "assign": Detector(
        SECRET,
        rf"(?i:{_SECRET_NAMES}){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        (),
        lambda value: len(value) >= 6,
    ),
    "access": Detector(IDENTIFIER, r"(AKIA[A-Z0-9]{16,})"),
    "hex": Detector(SECRET, r"([0-9a-f]{24,})"),
    "user": Detector(
        IDENTIFIER,
        rf"(?<![A-Za-z])(?i:{_IDENTIFIER_NAMES}){_ASSIGNMENT}([\w.@+-]{{2,}})",
        (SECRET,),
    ),
    "url_user": Detector(IDENTIFIER, r"(?<=://)([\w.%+-]++)(?=:[^\s/@]++@)", (SECRET,)),
    "passphrase": Detector(
        SECRET,
        rf"""(?<![A-Za-z])(?i:{_WEAK_SECRET_NAMES}){_ASSIGNMENT}(?![\[<{{$*])([^\s"',;]{{4,}})""",
        (IDENTIFIER, ENDPOINT),
    ),
    "url_password": Detector(
        SECRET,
        r"(?<=://)[\w.%+-]*+:(?![\[<{$*])([^\s/@]++)(?=@)",
        (IDENTIFIER, ENDPOINT),
    ),
    "opaque": Detector(
        SECRET, r"([A-Za-z0-9+/_-]{20,}=?=?)", (IDENTIFIER,), _looks_random
    ),
    "url_host": Detector(ENDPOINT, rf"(?<=://)(?:[^\s/@]*+@)?({_HOST})", (SECRET,)),
    "host": Detector(
        ENDPOINT,
        rf"(?<![A-Za-z])(?i:{_ENDPOINT_NAMES}){_ASSIGNMENT}({_HOST})(?!://)",
        (SECRET,),
    ),
}
BASE_KINDS = [kind for kind, detector in DETECTORS.items() if not detector.needs]

# Every finding includes a base part, an identifier or an endpoint, so its text always matches this pattern.
_PREFILTER_PATTERN = rf"(?i:{_SECRET_NAMES}|{_IDENTIFIER_NAMES}|{_ENDPOINT_NAMES}){_ASSIGNMENT}|://|AKIA|[0-9a-f]{{24}}"
# A scope ends before a blank line, a [section] header or a --- separator.
_SCOPE_END = r"\n(?=[ \t\r]*+(?:\[[^\]\n]*+\]|---+)?[ \t\r]*+\n)"
_SPANS_TYPE = pa.list_(
    pa.struct([*SPAN_FIELDS, ("role", pa.string()), ("credential", pa.int32())])
)


def scan_secrets(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE_CHARS, text_column: str = "text"
) -> DataFrame:
    """Add a ``secret_spans`` column to ``docs``, with spans sorted by start offset and then by ``DETECTORS`` order.

    Each span has ``kind``, ``start``, ``end``, ``base``, ``role`` and ``credential``. A base span covers the full
    match, and a weak span only the value. Parts are linked when they have complementary roles, share a scope and
    are at most ``reach`` characters apart. ``credential`` numbers each group of linked parts, and is null for an
    unlinked base span.

    Each row is scanned independently and in full, in linear time, so duplicate rows get identical results and empty
    input produces empty output. A null or empty text has no spans. Other columns pass through unchanged, including
    nulls; an existing ``secret_spans`` column is replaced.
    """
    return with_kernel_columns(
        docs,
        [text_column],
        lambda: partial(_scan, reach),
        {"secret_spans": _SPANS_TYPE},
    )


def redact_secrets(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE_CHARS, text_column: str = "text"
) -> DataFrame:
    """Replace the value of each reported secret and identifier with a placeholder, leaving the rest unchanged."""
    redacted_column = unique_column_name(docs, "redacted")

    def redact(texts: pa.Array) -> dict:
        redacted_texts = [None] * len(texts)
        for row_index, text in prefilter_texts(texts, _PREFILTER_PATTERN):
            sensitive_parts = [
                part
                for part, _ in _find_reportable_parts(text, reach)
                if DETECTORS[part.kind].role != ENDPOINT
            ]
            if sensitive_parts:
                ranges = [
                    (part.value_start, part.end, PLACEHOLDER)
                    for part in sensitive_parts
                ]
                redacted_texts[row_index] = replace_ranges(text, ranges)
        return {redacted_column: redacted_texts}

    redacted_df = with_kernel_columns(
        docs, [text_column], lambda: redact, {redacted_column: pa.string()}
    )
    return redacted_df.withColumn(
        text_column, F.coalesce(redacted_column, text_column)
    ).drop(redacted_column)


def _scan(reach: int, texts: pa.Array) -> dict:
    spans = [[] for _ in range(len(texts))]
    for row_index, text in prefilter_texts(texts, _PREFILTER_PATTERN):
        spans[row_index] = [
            (
                part.kind,
                part.start,
                part.end,
                part.kind in BASE_KINDS,
                DETECTORS[part.kind].role,
                credential_id,
            )
            for part, credential_id in _find_reportable_parts(text, reach)
        ]
    return {"secret_spans": spans}


def _find_reportable_parts(
    text: str, reach: int
) -> list[tuple[CredentialPart, int | None]]:
    """Return base parts and linked weak parts, each paired with its credential ID, or None if unlinked."""
    # The second pass drops endpoints that depended on a secret removed by the first pass.
    parts = _filter_supported_parts(
        _filter_supported_parts(_find_candidates(text), reach), reach
    )
    findings = []
    credential_id = -1
    group_end = (-1, 0)
    for part, roles in zip(parts, _find_nearby_roles(parts, reach)):
        is_linked = SECRET in roles and len(roles) > 1
        if is_linked:
            credential_id += (part.scope, part.start - reach) > group_end
            group_end = max(group_end, (part.scope, part.end))
        findings.append((part, credential_id if is_linked else None))
    return findings


def _filter_supported_parts(
    parts: list[CredentialPart], reach: int
) -> list[CredentialPart]:
    return [
        part
        for part, roles in zip(parts, _find_nearby_roles(parts, reach))
        if part.kind in BASE_KINDS or not roles.isdisjoint(DETECTORS[part.kind].needs)
    ]


def _find_candidates(text: str) -> list[CredentialPart]:
    """Return detector matches sorted by start offset, skipping weak matches fully covered by earlier detectors."""
    scope_ends = [match.start() for match in re.finditer(_SCOPE_END, text)]
    parts, covered = [], bytearray(len(text))
    for kind, detector in DETECTORS.items():
        for match in re.finditer(detector.pattern, text, re.ASCII):
            start, end = match.span(1 if detector.needs else 0)
            if detector.accepts(match[1]) and (
                not detector.needs or covered.find(0, start, end) >= 0
            ):
                parts.append(
                    CredentialPart(
                        kind,
                        start,
                        end,
                        match.start(1),
                        bisect_right(scope_ends, start),
                    )
                )
                covered[start:end] = b"\1" * (end - start)
    return sorted(parts, key=lambda part: part.start)


def _find_nearby_roles(parts: list[CredentialPart], reach: int) -> list[set[str]]:
    """Return the roles within ``reach`` of each part in the same scope, including the part's own role.

    This is an interval self-join, implemented as one sweep in each direction to avoid pairwise comparisons.
    """
    roles = [set() for _ in parts]
    forward_sweep = [
        (part, nearby_roles, part.start, part.end)
        for part, nearby_roles in zip(parts, roles)
    ]
    backward_sweep = [
        (part, nearby_roles, -part.end, -part.start)
        for part, nearby_roles in zip(parts[::-1], roles[::-1])
    ]
    for sweep in (forward_sweep, backward_sweep):
        max_ends = {}
        for part, nearby_roles, start, end in sweep:
            key = (part.scope, DETECTORS[part.kind].role)
            max_ends[key] = max(max_ends.get(key, -inf), end)
            for role in (IDENTIFIER, SECRET, ENDPOINT):
                if start - max_ends.get((part.scope, role), -inf) <= reach:
                    nearby_roles.add(role)
    return roles
