"""Candidate credential detection and feature extraction for the secret classifier."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Set
from itertools import pairwise
from typing import NamedTuple

# The name of a credential setting, with up to two suffixes as in PASSWORD_PROD.
_CREDENTIAL_NAME = (
    "(?i:pass(?:word|wd|phrase)|[_.-]pass|pwd|secret|token|credentials?"
    "|(?:api|access|auth|private|secret)[_-]?key)(?:[_-][A-Za-z0-9]{1,12}){0,2}"
)
_ASSIGNMENT_OPERATOR = r"""["']?[ \t]{0,8}(?:=>|:=|[:=])[ \t]{0,8}"""
_QUOTE = "[\"']?"
_PROVIDER_PREFIX = "gh[pousr]_|github_pat_|glpat-|[sr]k_live_|xox[abprs]-|AIza"
# Consume any path before a key; otherwise the two would match as a single opaque string.
_PATH = r"(?:[\w/-]{0,80}/)?\b"
# Printable ASCII except quotes, commas and semicolons, which terminate a value.
_BARE_VALUE = r"[!#-&(-+\--:<-~]{6,}"
# A PEM block has headers, full lines, then a short line and a checksum. JSON escapes the newlines.
_WHITESPACE = r"(?:\s|\\[nr])"
_PEM_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_PEM_BLOCK = (
    rf"-----BEGIN {_PEM_LABEL}(?:{_WHITESPACE}+[A-Za-z-]{{1,16}}: [ -\[\]-~]{{0,80}}[!-\[\]-~]){{0,2}}"
    rf"(?:{_WHITESPACE}+[A-Za-z0-9+/=]{{20,}})+"
    rf"(?:(?:{_WHITESPACE}+[A-Za-z0-9+/=]{{1,19}}){{0,2}}{_WHITESPACE}*-----END {_PEM_LABEL})?"
)
# (kind, pattern) pairs in priority order. Each pattern's only capture group is the value. Patterns
# must be compatible with both Python and RE2 so that Arrow can prefilter most texts.
_PATTERNS = [
    (
        "private_key",
        f"(?:{_CREDENTIAL_NAME}{_ASSIGNMENT_OPERATOR}{_QUOTE})?({_PEM_BLOCK})",
    ),
    (
        "provider_key",
        rf"{_PATH}((?:AKIA|ASIA)[A-Z0-9]{{16}}|(?:{_PROVIDER_PREFIX})[\w-]{{16,}})",
    ),
    ("web_token", _PATH + r"(eyJ[\w-]{17,}\.[\w-]{8,}\.[\w-]{8,})"),
    ("url_password", r"://[^\s:/@]{0,64}:([^\s/@]{4,128})@"),
    (
        "assignment",
        rf"(?i:authorization{_ASSIGNMENT_OPERATOR}{_QUOTE}(?:basic|bearer|token)) ([\w+/.~=-]{{8,}})",
    ),
    ("assignment", rf"[?&][\w.-]{{0,16}}{_CREDENTIAL_NAME}=([\w%+/.~=!$*@-]{{6,}})"),
    ("assignment", rf'{_CREDENTIAL_NAME}{_ASSIGNMENT_OPERATOR}"([^"\n]{{6,64}})"'),
    ("assignment", rf"{_CREDENTIAL_NAME}{_ASSIGNMENT_OPERATOR}'([^'\n]{{6,64}})'"),
    ("assignment", f"{_CREDENTIAL_NAME}{_ASSIGNMENT_OPERATOR}{_QUOTE}({_BARE_VALUE})"),
    ("assignment", f"{_CREDENTIAL_NAME}>([!-;=?-~]{{6,}})</"),
    ("assignment", f"--[a-z-]{{0,16}}{_CREDENTIAL_NAME} {_QUOTE}({_BARE_VALUE})"),
    ("opaque", r"([A-Za-z0-9+/_-]{20,}={0,2})"),
]
CANDIDATE_PATTERN = "|".join(pattern for _, pattern in _PATTERNS)
CONTEXT_CHARACTERS = 48
REDACTED = "[SECRET]"
# Word length bounds for the dictionary coverage feature.
SHORTEST_WORD, LONGEST_WORD = 4, 16

# Context keywords that indicate a credential, a harmless identifier or an example, respectively.
CREDENTIAL_WORDS = frozenset(
    """access api apikey auth authorization bearer credential credentials key login pass passphrase
    passwd password private pwd secret token""".split()
)
IDENTIFIER_WORDS = frozenset(
    "build checksum commit digest etag hash id image integrity md order revision sha uuid".split()
)
EXAMPLE_WORDS = frozenset(
    "changeme demo dummy example fake here insert placeholder replace sample test your".split()
)
# Path keywords that indicate live configuration, or examples and generated files, respectively.
SETTINGS_PATH_WORDS = frozenset(
    "config credentials deploy env prod secrets settings".split()
)
EXAMPLE_PATH_WORDS = frozenset(
    "docs examples fixtures lock readme test tests vendor".split()
)

_KEYWORD_SETS = (CREDENTIAL_WORDS, IDENTIFIER_WORDS, EXAMPLE_WORDS)
_CANDIDATE_REGEX = re.compile(CANDIDATE_PATTERN, re.ASCII)
_KIND_BY_GROUP = {group: kind for group, (kind, _) in enumerate(_PATTERNS, 1)}
_KINDS = sorted(set(_KIND_BY_GROUP.values()))
_URL_PREFIX_PATTERN = re.compile(r"""(?:/|www\.)[^\s"'<>]*\Z""")
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Candidate(NamedTuple):
    """A possible secret `value`, its `start` and `end` code point offsets, and same-line context."""

    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield non-overlapping candidates in order, skipping opaque matches that are words or numbers.

    The closing parenthesis of an enclosing call is stripped from the value.
    """
    for match in _CANDIDATE_REGEX.finditer(text):
        kind = _KIND_BY_GROUP[match.lastindex]
        value = match[match.lastindex]
        is_word = value.isalpha() and (value[1:].islower() or value.isupper())
        if value.startswith(REDACTED) or (
            kind == "opaque" and (is_word or value.isdigit())
        ):
            continue
        start, end = match.span(match.lastindex)
        before = text[max(start - CONTEXT_CHARACTERS, 0) : start].rpartition("\n")[2]
        if before.count("(") > before.count(")") and value.count(")") > value.count(
            "("
        ):
            value = value.removesuffix(")")
            end = start + len(value)
        after = text[end : end + CONTEXT_CHARACTERS].partition("\n")[0]
        yield Candidate(kind, start, end, value, before, after)


def extract_features(
    kind: str, value: str, before: str, after: str, path: str, dictionary: Set[str]
) -> list[float]:
    """Return a candidate's length, character, dictionary coverage, path and context features."""
    length = max(len(value), 1)
    classes = list(map(_character_class, value))
    code_point_deltas = [ord(b) - ord(a) for a, b in pairwise(value)]
    path_words = set(_words(path))
    preceding_words = _words(before)
    contexts = set(preceding_words[-1:]), {*preceding_words[-4:-1], *_words(after)[:2]}
    # A value that is part of a URL or data URI is public, unless the URL is a webhook.
    url_match = _URL_PREFIX_PATTERN.search(before)
    return [
        len(value),
        -sum(n / length * math.log2(n / length) for n in Counter(value).values()),
        *(classes.count(character_class) / length for character_class in "aA9_"),
        sum(a != b for a, b in pairwise(classes)) / length,
        value.count(" ") / length,
        code_point_deltas.count(0) / length,
        code_point_deltas.count(1) / length,
        _count_dictionary_chars(value.lower(), dictionary) / length,
        any(word in value.lower() for word in EXAMPLE_WORDS),
        *(
            bool(keywords & path_words)
            for keywords in (SETTINGS_PATH_WORDS, EXAMPLE_PATH_WORDS)
        ),
        *(
            bool(keywords & context)
            for keywords in _KEYWORD_SETS
            for context in contexts
        ),
        before.endswith(('"', "'")),
        bool(url_match),
        bool(url_match) and "hook" in url_match[0] + value[:CONTEXT_CHARACTERS],
        *(kind == known_kind for known_kind in _KINDS),
    ]


def _character_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "9" if character.isdigit() else "_"


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _count_dictionary_chars(value: str, dictionary: Set[str]) -> int:
    """Count the characters covered by dictionary words, using greedy longest match."""
    covered = offset = 0
    while offset + SHORTEST_WORD <= len(value):
        lengths = range(min(LONGEST_WORD, len(value) - offset), SHORTEST_WORD - 1, -1)
        length = next(
            (
                length
                for length in lengths
                if value[offset : offset + length] in dictionary
            ),
            0,
        )
        covered += length
        offset += length or 1
    return covered
