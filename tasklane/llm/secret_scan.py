"""Detect and redact credentials in text.

Three regexes match common credential formats. In addition, the scanner parses assignments, tracks
values as they propagate through variables, and scores each literal by the most sensitive name it
reaches. This catches `x = "..."` followed by `db_password = x`, which the regexes alone would miss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tasklane.llm.assignments import parse_assignments
from tasklane.llm.words import map_texts

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
KINDS = (*PATTERNS, "literal", "propagated")

# Confidence that a name with one of these suffixes holds a secret. The first match is used.
_SENSITIVE_SUFFIX_WEIGHTS = {
    r"pass(word|wd|phrase)|secret|(api|access|private|secret|signing|encryption|master)_?key": 1.0,
    r"(^|_)(pwd|pass|token|credentials?|authorization|bearer|(auth|account|license)_key)": 0.8,
    r"(^|_)(auth|salt|dsn|connection_string)": 0.6,
}
_WORD_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|[.-]")
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)^[$%<{]|^(.)\1*$|example|change_?me|placeholder|redacted|^your[_ -]|x{4}|\*{3}"
)
# Formatting to strip before scoring: PEM headers and footers, line breaks and indentation.
_PEM_FORMATTING_PATTERN = re.compile(r"-----(?:BEGIN|END)[A-Z ]++-----|[\r\n]\s*")
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_.]+")
_CHARACTER_CLASSES = [
    re.compile(pattern) for pattern in ("[a-z]", "[A-Z]", r"\d", r"[^\w\s]")
]
_MIN_LITERAL_CHARS = 6

_SPANS_TYPE = (
    "array<struct<kind: string, start: long, end: long, name: string, score: double>>"
)


class Secret(NamedTuple):
    """A detected secret. For a parsed literal, `name` is the sensitive variable it flows into."""

    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0


def scan_secrets(
    docs: DataFrame, min_score: float = 0.5, whole_matches: bool = False
) -> DataFrame:
    """Return `doc_id`, `secrets` (see `secret_spans`) and the `redacted` text for each row.

    Rows are scanned independently, so duplicate rows and null ids are preserved. Null text has no
    secrets and stays null. Other columns are ignored.
    """
    spans = secret_spans(col("text"), min_score, whole_matches)
    scanned_df = docs.select("doc_id", "text", spans.alias("secrets"))
    return scanned_df.select(
        "doc_id",
        "secrets",
        redact(scanned_df.text, scanned_df.secrets).alias("redacted"),
    )


def secret_spans(
    text: Column, min_score: float = 0.5, whole_matches: bool = False
) -> Column:
    """Return all secret spans, sorted by start and then `KINDS` order. Null text has no spans.

    Offsets are in code points, with exclusive ends. Each regex contributes its leftmost
    non-overlapping matches, excluding those below the minimum length. Parsed literals scoring at
    least `min_score` are added unless a regex matched the same value span. Their kind is
    `propagated` if the sensitive name differs from the one they were directly assigned to.

    An `assign` span covers only the value. With `whole_matches`, it starts at the keyword instead.
    """
    field_types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.float64()]
    spans_type = pa.list_(pa.struct(zip(Secret._fields, field_types)))

    def scan_texts(texts: pa.Array) -> pa.Array:
        secrets = [
            find_secrets(text or "", min_score, whole_matches)
            for text in texts.tolist()
        ]
        return pa.array(secrets, spans_type)

    return map_texts(scan_texts, _SPANS_TYPE, make_valid_utf8(text))


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each span in `text` with `mask`. Spans must be sorted by start and may overlap."""

    def mask_texts(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts.tolist(), starts.tolist(), ends.tolist())
        return pa.array([_mask_spans(*row, mask) for row in rows], pa.string())

    return arrow_udf(mask_texts, "string")(
        make_valid_utf8(text), spans["start"], spans["end"]
    )


def find_secrets(
    text: str, min_score: float = 0.5, whole_matches: bool = False
) -> list[Secret]:
    """Return the secrets in a single text. See `secret_spans` for the matching rules."""
    matches = [
        (kind, match.span(), match.span(match.lastindex))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    secrets = [
        Secret(kind, *(match_span if whole_matches else value_span))
        for kind, match_span, value_span in matches
    ]
    seen_spans = {value_span for _, _, value_span in matches}
    for secret in _score_literals(text):
        if secret.score >= min_score and (secret.start, secret.end) not in seen_spans:
            secrets.append(secret)
    return sorted(secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind)))


def _mask_spans(
    text: str | None, starts: list[int], ends: list[int], mask: str
) -> str | None:
    if not text or not starts:
        return text
    unmasked_parts, masked_end = [], 0
    for start, end in zip(starts, ends):
        if start >= masked_end:
            unmasked_parts.append(text[masked_end:start])
        masked_end = max(masked_end, end)
    return mask.join([*unmasked_parts, text[masked_end:]])


def _score_literals(text: str) -> Iterator[Secret]:
    """Score literals, visiting assignments in reverse so sensitivity propagates to each source."""
    assignments = parse_assignments(text)
    most_sensitive = [
        (_score_name_sensitivity(assignment.name), assignment.name)
        for assignment in assignments
    ]
    for index, assignment in reversed(list(enumerate(assignments))):
        sensitivity, name = most_sensitive[index]
        for source in assignment.sources:
            if sensitivity > most_sensitive[source][0]:
                most_sensitive[source] = most_sensitive[index]
        for start, end, quoted in assignment.literals if sensitivity else ():
            kind = "literal" if name == assignment.name else "propagated"
            yield Secret(
                kind,
                start,
                end,
                name,
                sensitivity * _score_secret_likelihood(text[start:end], quoted),
            )


def _score_name_sensitivity(name: str) -> float:
    normalized = _WORD_BOUNDARY_PATTERN.sub("_", name).lower().rstrip("_0123456789")
    suffix_weights = _SENSITIVE_SUFFIX_WEIGHTS.items()
    return next(
        (
            weight
            for suffix, weight in suffix_weights
            if re.search(f"(?:{suffix})$", normalized)
        ),
        0.0,
    )


def _score_secret_likelihood(value: str, quoted: bool) -> float:
    """Score how likely a value is to be a secret rather than a placeholder, variable or prose."""
    value = _PEM_FORMATTING_PATTERN.sub("", value)
    if len(value) < _MIN_LITERAL_CHARS or _PLACEHOLDER_PATTERN.search(value):
        return 0.0
    if not quoted and (
        _IDENTIFIER_PATTERN.fullmatch(value) or value.rstrip(".!?").isalpha()
    ):
        return 0.0
    n_classes = sum(bool(pattern.search(value)) for pattern in _CHARACTER_CLASSES)
    return min(0.3 + 0.2 * n_classes + 0.01 * len(set(value)), 1.0) / (
        1 + value.count(" ") / 4
    )
