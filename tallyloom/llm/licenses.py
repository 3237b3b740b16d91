"""Fuzzy matching of short license notices, tolerant of typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, so at least one seed must match exactly. An
Aho-Corasick automaton finds all seeds in a single pass, and only those candidate positions are
verified with the regex library's fuzzy matching. Differences in case, punctuation and line breaks
do not count as edits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from tallyloom.llm.workers import text_udf, to_utf8_bytes

# Maps each notice to search for to its license label.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "spdx license identifier mit": "mit",
    "apache license version 2": "apache-2",
    "apache license 2": "apache-2",
    "spdx license identifier apache 2": "apache-2",
    "gnu general public license": "gpl",
    "under the gpl license": "gpl",
    "spdx license identifier gpl": "gpl",
    "gnu lesser general public license": "lgpl",
    "under the lgpl license": "lgpl",
    "spdx license identifier lgpl": "lgpl",
    "gnu affero general public license": "agpl",
    "under the agpl license": "agpl",
    "spdx license identifier agpl": "agpl",
    "mozilla public license": "mpl",
    "under the mpl license": "mpl",
    "spdx license identifier mpl": "mpl",
    "eclipse public license": "epl",
    "under the epl license": "epl",
    "spdx license identifier epl": "epl",
    "under the bsd license": "bsd",
    "spdx license identifier bsd": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "under the isc license": "isc",
    "spdx license identifier isc": "isc",
    "cc by 2": "cc-by",
    "cc by 3": "cc-by",
    "cc by 4": "cc-by",
    "creative commons attribution 3": "cc-by",
    "creative commons attribution 4": "cc-by",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc0 1": "public-domain",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
CHARACTERS_PER_EDIT = 10
# Fuzzy matching time grows steeply with the maximum edit distance.
MAX_EDITS = 3
# Two edits can turn a name of up to this length into an unrelated word: "MIT" into "site" or "city".
_SHORT_NAME_LENGTH = 4

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    b if _WORD_PATTERN.match(chr(b)) else ord(" ") for b in range(256)
).lower()
_SCAN_SCHEMA = """struct<n_words: bigint, matches: array<struct<
    label: string, notice: string, edits: int, score: double,
    first_word: bigint, start: bigint, end: bigint>>>"""


class _NoticeMatch(NamedTuple):
    """A matched notice and its span in the normalized text."""

    start: int
    end: int
    edits: int
    notice: str


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan each row's full text and return `doc_id`, `n_words` and `matches` ordered by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each match
    has a `label`, a `notice`, its edit distance (`edits`), a `score` of 1 minus the edits per
    character, the index of its `first_word`, and `start` and `end` code point offsets into the
    original text. One edit per `CHARACTERS_PER_EDIT` is allowed, but none in a version number and
    only one in a short name that also appears in the label, such as MIT. All exact matches are
    reported; a fuzzy match is dropped if it overlaps a match with fewer edits.

    Null or empty text has no words and no matches. Duplicate rows and null ids are preserved, empty
    input returns no rows, and other columns are ignored.
    """
    notice_labels = tuple(
        (_normalize_text(notice.encode()), label) for notice, label in notices.items()
    )
    if not notice_labels or not all(notice for notice, _ in notice_labels):
        raise ValueError("there must be notices, and each must have a word")
    scan_udf = text_udf(
        lambda text: _get_notice_matcher(notice_labels).scan(text), _SCAN_SCHEMA
    )
    return docs.select("doc_id", scan_udf(to_utf8_bytes("text")).alias("scan")).select(
        "doc_id", "scan.*"
    )


def allowed_edits(notice: str) -> int:
    return min(len(notice) // CHARACTERS_PER_EDIT, MAX_EDITS)


class NoticeMatcher:
    """Matches normalized notices by seed lookup followed by fuzzy regex verification."""

    def __init__(self, labels: Mapping[str, str]):
        self._labels = labels
        self._patterns: dict[str, list[regex.Pattern]] = {}
        notices_by_seed = defaultdict(list)
        for notice in labels:
            seed_count = allowed_edits(notice) + 1
            self._patterns[notice] = [
                regex.compile(
                    f"(?<= )(?=[^ ])(?:{regex.escape(notice)}){{e<={edits}}}(?<! )(?= )"
                )
                for edits in range(seed_count)
            ]
            boundaries = [len(notice) * i // seed_count for i in range(seed_count + 1)]
            for start, end in pairwise(boundaries):
                notices_by_seed[notice[start:end]].append((notice, end))
        self._seeds = ahocorasick.Automaton()
        for seed, notices in notices_by_seed.items():
            self._seeds.add_word(seed, notices)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and notice matches for UTF-8 text."""
        normalized = f" {_normalize_text(text)} "
        word_count = 0 if normalized == "  " else normalized.count(" ") - 1
        candidates = {
            (notice, last_index + 1 - seed_end)
            for last_index, notices in self._seeds.iter(normalized)
            for notice, seed_end in notices
        }
        matches = {
            match
            for candidate in candidates
            if (match := self._verify(normalized, *candidate))
        }
        return word_count, (
            list(
                self._located(
                    _resolve_overlapping_matches(sorted(matches)), normalized, text
                )
            )
            if matches
            else []
        )

    def _verify(self, normalized: str, notice: str, start: int) -> _NoticeMatch | None:
        """Return the best whole-word match near `start`, the offset implied by a seed, or None."""
        for edits, pattern in enumerate(self._patterns[notice]):
            margin = edits + 1
            if match := pattern.search(
                normalized, max(start - margin, 0), start + len(notice) + margin
            ):
                if _is_same_license(match[0], notice, self._labels[notice]):
                    return _NoticeMatch(*match.span(), sum(match.fuzzy_counts), notice)
        return None

    def _located(
        self, matches: list[_NoticeMatch], normalized: str, text: bytes
    ) -> Iterator[tuple]:
        spans = [
            word.span()
            for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
        ]
        first_word, prev_start = -1, 0
        for start, end, edits, notice in matches:
            first_word = first_word + normalized.count(" ", prev_start, start)
            prev_start = start
            last_word = first_word + normalized.count(" ", start, end)
            score = 1 - edits / len(notice)
            yield self._labels[notice], notice, edits, score, first_word, spans[
                first_word
            ][0], spans[last_word][1]


def _is_same_license(matched_text: str, notice: str, label: str) -> bool:
    """Check that a fuzzy match preserves the version and short name that identify the license."""
    notice_words = set(notice.split(" "))
    words = matched_text.split(" ")
    short_names = (
        name
        for name in notice_words.intersection(label.split("-"))
        if len(name) <= _SHORT_NAME_LENGTH
    )
    return all(word in words for word in notice_words if word.isdigit()) and all(
        name in matched_text
        or any(_is_single_edit_or_anagram(name, word) for word in words)
        for name in short_names
    )


def _is_single_edit_or_anagram(name: str, word: str) -> bool:
    """Return whether `word` is an anagram of `name` or within one edit of it."""
    single_edit_pattern = f"(?:{regex.escape(name)}){{e<=1}}"
    return sorted(name) == sorted(word) or bool(
        regex.fullmatch(single_edit_pattern, word)
    )


def _resolve_overlapping_matches(matches: list[_NoticeMatch]) -> list[_NoticeMatch]:
    """Resolve overlaps in sorted matches by lowest edit distance, keeping all exact matches."""
    resolved: list[_NoticeMatch] = []
    for match in matches:
        if (
            not resolved
            or resolved[-1].end <= match.start
            or match.edits == resolved[-1].edits == 0
        ):
            resolved.append(match)
        elif match.edits < resolved[-1].edits:
            resolved[-1] = match
    return resolved


def _normalize_text(text: bytes) -> str:
    return b" ".join(text.translate(_NORMALIZATION_TABLE).split()).decode(
        errors="replace"
    )


@lru_cache(maxsize=1)
def _get_notice_matcher(notice_labels: tuple[tuple[str, str], ...]) -> NoticeMatcher:
    return NoticeMatcher(dict(notice_labels))
