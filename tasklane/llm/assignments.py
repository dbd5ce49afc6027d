"""Extract assignments from source code and configuration files, ignoring the surrounding syntax.

Supports `=`, `:=`, `=>` and `:` after a plain, quoted, subscripted or typed name, which covers
most languages, JSON, YAML, TOML, INI and shell. Also supports `#define` and XML elements.
Multiline values may use triple quotes, backticks or YAML block scalars.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

_TARGET_PATTERN = re.compile(
    r"""
      (?<!\w) (?<!\w[.-]) (?P<name>[A-Za-z_]\w*+ (?:[.-]\w++)*+) ["']? \]? [ \t]*+
      (?: :[ \t]*+ [\w&.\[\]]++ [ \t]++ = | := | => | =(?!=) | :(?!//|:) ) [ \t]*+
    | \#define [ \t]++ (?P<macro>\w++) [ \t]++
    | < (?P<element>[A-Za-z_][\w.-]*+) > (?=[^<\s]++</)
    """,
    re.VERBOSE | re.ASCII,
)
_TERM_PATTERN = re.compile(
    r"""
      [bfru]{0,2} (?P<fence>\"{3}|'{3}|`) (?P<fenced>(?s:\\.|(?!(?P=fence))[^\\])*+) (?P=fence)
    | [bfru]{0,2} (?P<quote>["']) (?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote)
    | (?P<bare> (?:\$\{[\w.-]++\} | [^\s"'`,;:=&<>(){}\[\]])++ ={0,2}+ ) (?![(\[])
    """,
    re.VERBOSE,
)
_BLOCK_HEADER_PATTERN = re.compile(r"[|>][+-]? *+\r?\n(?=(?P<indent> ++)\S)")
_BLOCK_BODY_PATTERN = re.compile(
    r"(?P<indent> ++)(?P<block>[^\r\n]++(?:[\r\n]++(?P=indent)[^\r\n]++)*+)"
)
_OPERATOR_PATTERN = re.compile(r"(?<!=)[ \t]*(?:\+|\|\||\?\?|or\b)[ \t]*")
_INTERPOLATION_PATTERN = re.compile(r"\$?\{([\w.-]+)\}|\$(\w+)|%\((\w+)\)s")


class Literal(NamedTuple):
    """The span of a literal value in the text, excluding its quotes."""

    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """A target name, its literal values, and the indices of earlier assignments it references."""

    name: str
    literals: list[Literal]
    sources: list[int]


def parse_assignments(text: str) -> list[Assignment]:
    """Parse the assignments in `text`, in order. Names resolve to their most recent assignment.

    Values are also scanned, because a connection string contains nested assignments.
    """
    if not any(marker in text for marker in ("=", ":", "</", "#define")):
        return []
    assignments: list[Assignment] = []
    index_by_name: dict[str, int] = {}
    for target in _TARGET_PATTERN.finditer(text):
        assignment = Assignment(target[target.lastgroup], [], [])
        for term in _iter_terms(text, target.end()):
            kind = term.lastgroup
            names = [
                match[match.lastindex]
                for match in _INTERPOLATION_PATTERN.finditer(term[kind])
            ]
            if kind == "bare":
                names.append(term[kind])
            source_indices = [
                index_by_name[name] for name in names if name in index_by_name
            ]
            assignment.sources.extend(source_indices)
            if not source_indices:
                assignment.literals.append(Literal(*term.span(kind), kind != "bare"))
        index_by_name[assignment.name] = len(assignments)
        assignments.append(assignment)
    return assignments


def _iter_terms(text: str, position: int) -> Iterator[re.Match[str]]:
    """Yield a value's strings and bare words, following concatenation and fallback operators."""
    if block_header := _BLOCK_HEADER_PATTERN.match(text, position):
        line = text[text.rfind("\n", 0, position) + 1 : position]
        if not line.startswith(block_header["indent"]):
            yield _BLOCK_BODY_PATTERN.match(text, block_header.end())
        return
    while term := _TERM_PATTERN.match(text, position):
        yield term
        if not (operator := _OPERATOR_PATTERN.match(text, term.end())):
            return
        position = operator.end()
