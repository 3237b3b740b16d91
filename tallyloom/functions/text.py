"""Text normalization for fuzzy matching of names, emails and addresses."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Map decomposable lowercase Latin, Greek and Cyrillic letters to their unaccented base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, (*range(0xE0, 0x500), *range(0x1E00, 0x1F00)))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}
_ACCENTS_AND_APOSTROPHES = r"[\p{M}'’]"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def trim_and_lower(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase the text. Return null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Lowercase, strip accents and apostrophes, and single-space words. Return null if empty."""
    unaccented = F.translate(
        F.lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    cleaned = F.regexp_replace(unaccented, _ACCENTS_AND_APOSTROPHES, "")
    return F.nullif(
        F.trim(F.regexp_replace(cleaned, _WORD_SEPARATOR_PATTERN, " ")), F.lit("")
    )
