"""Text metrics used by the quality rules.

Words are delimited by ASCII whitespace, and lines by line feeds.
"""

from __future__ import annotations

from collections import Counter
from itertools import compress, count
from operator import eq
from typing import NamedTuple

import regex
from pyspark.sql import Column

from tallyloom.llm.workers import BoundedCache, text_udf, to_utf8_bytes

_SYMBOLS = b"#*$%&|<>"
# Letters not starting with two capitals, optionally joined by apostrophes or hyphens. Allows the
# usual prose punctuation: surrounding brackets or quotes and one terminal mark, such as a comma.
_PLAIN_WORD_PATTERN = regex.compile(
    r"""[\p{Ps}\p{Pi}"'¿¡]?(?!\p{Lu}{2})[\p{L}\p{M}]++(?:['’-][\p{L}\p{M}]++)*+"""
    r"""[\p{Pe}\p{Pf}"']?\p{Terminal_Punctuation}?[\p{Pe}\p{Pf}\p{Pi}"']?"""
)
_LETTER_PATTERN = regex.compile(r"[\p{L}\p{M}]")
_UPPERCASE_PATTERN = regex.compile(r"\p{Lu}")
_REPEATED_PUNCTUATION_PATTERN = regex.compile(r"([\p{P}\p{S}])\1")


class TextMetrics(NamedTuple):
    """Word, line and character counts for one text. All are 0 for null or blank text."""

    n_words: int
    n_lines: int  # non-blank lines
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words in trigrams that occur more than once
    n_stutters: int  # words equal to the previous word
    n_symbols: int
    word_chars: int  # code points in words
    n_letters: int
    n_capitals: int
    n_plain_words: int
    n_short_words: int  # plain words of up to three letters, a proxy for function words
    n_letterless_words: int
    n_marked_words: int  # words with a doubled punctuation mark or symbol


def text_metrics_column(text_column: str = "text") -> Column:
    """Return the `TextMetrics` of the full text as a struct of bigints."""
    fields = ", ".join(f"{name}: bigint" for name in TextMetrics._fields)
    return text_udf(compute_text_metrics, f"struct<{fields}>")(
        to_utf8_bytes(text_column)
    )


def compute_text_metrics(text: bytes) -> TextMetrics:
    """Compute the metrics for one UTF-8 text."""
    words = text.split()
    if not words:
        return TextMetrics(*[0] * len(TextMetrics._fields))
    lines = [line for line in text.split(b"\n") if line.strip()]
    shapes = Counter(text.translate(_BYTE_TO_SHAPE).split())
    totals_by_shape = (
        [n * value for value in _SHAPE_COUNTS_CACHE[shape]]
        for shape, n in shapes.items()
    )
    return TextMetrics(
        len(words),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_trigram_words(words),
        sum(map(eq, words, words[1:])),
        len(text) - len(text.translate(None, _SYMBOLS)),
        *map(sum, zip(*totals_by_shape)),
    )


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    repeated = {
        trigram for trigram, frequency in trigram_counts.items() if frequency > 1
    }
    starts = compress(count(), map(repeated.__contains__, trigrams))
    return len({start + offset for start in starts for offset in range(3)})


def _compute_shape_counts(shape: bytes) -> tuple[int, ...]:
    """Return one word's contribution to the `TextMetrics` fields from `word_chars` onward."""
    word = shape.decode(errors="replace")
    n_letters = len(_LETTER_PATTERN.findall(word))
    is_plain = bool(_PLAIN_WORD_PATTERN.fullmatch(word))
    n_capitals = len(_UPPERCASE_PATTERN.findall(word))
    has_repeated_punct = bool(_REPEATED_PUNCTUATION_PATTERN.search(word))
    return (
        len(word),
        n_letters,
        n_capitals,
        is_plain,
        is_plain and n_letters <= 3,
        not n_letters,
        has_repeated_punct,
    )


def _get_byte_shape(byte: bytes) -> bytes:
    return (
        b"a"
        if byte.islower()
        else b"A" if byte.isupper() else b"9" if byte.isdigit() else byte
    )


# Mapping ASCII letters and digits to a, A and 9 reduces millions of words to a few thousand shapes.
_BYTE_TO_SHAPE = b"".join(_get_byte_shape(bytes([byte])) for byte in range(256))
_SHAPE_COUNTS_CACHE = BoundedCache(_compute_shape_counts, capacity=200_000)
