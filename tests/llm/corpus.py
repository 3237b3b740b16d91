"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Output and intermediate column names used by the operators, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    """_route _lookup_id a.b both component component_id content count document
    fingerprint found ids kept leads measured node own part place row rows scan score shard size
    slot""".split()
)

_FUNCTION_WORDS = "the of and to a in is it for on".split()
_SYLLABLES = "ter ing an re ly on sh ble wh ea".split()


def generate_text(
    seed: int, words: int = 120, syllables: list[str] = _SYLLABLES
) -> str:
    """Generate text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return rng.choice(_FUNCTION_WORDS) if rng.random() < 0.4 else synthetic_word

    sentences = (
        " ".join(generate_word() for _ in range(10)).capitalize()
        for _ in range(words // 10)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    "12 345 ... !!!",
    "İstanbul ΟΔΟΣ Straße e\u0301 \u0301x 中文 한글 😀𝒜 \u0558",
    "no\xa0break\u2028line\x85next\x1cfile\x00nul\u3000wide",
    "it's they'LL <|endoftext|>x<|startoftext|> <|end  \n\n  tail ",
    "same line\nsame line\r\nsame line\n \n \n#*$%&|<>",
    "a" * 20_001,
    "spam and eggs " * 400,
    generate_text(1),
    generate_text(1),
    generate_text(2, words=70_000),
]


def make_documents(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build documents from (id, text) or (id, text, lang, source), adding conflicting columns."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).coalesce(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def edge_case_document_rows() -> list[tuple]:
    """Return one row per edge-case text, plus a duplicate row and a row with a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (None, generate_text(3)),
    ]


def sort_nulls_first(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
