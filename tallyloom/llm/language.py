"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

An n-byte text is split into the longest phrases found in a language's m-byte reference. Given c
phrases, c log2(m) / n estimates the cross-entropy in bits per byte, which is comparable across
references of different sizes. The language with the lowest cross-entropy is predicted.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.suffix_automaton import CrossParser
from tallyloom.llm.workers import sliced_udf, sanitize_text
from tallyloom.storage.scratch import materialize, scratch_folder

UNDETERMINED = "und"
# With the default reference size an automaton takes about 4 MB, and 25 MB at most.
MAX_LANGUAGES = 128

_PASSAGE_PATTERN = r"(?s).{1,80}"
_PASSAGES_PER_LANGUAGE = 1000
# Phrases this short occur in almost any reference.
_BASELINE_PHRASE_BYTES = 2
# Treat ASCII digits, punctuation and whitespace as word separators.
_NORMALIZATION_TABLE = bytes(
    b if b >= 128 or chr(b).isalpha() else ord(" ") for b in range(256)
)
# This byte never occurs in valid UTF-8, so no phrase can span two texts.
_TEXT_SEPARATOR = b"\xff"
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, entropy: double>"


def fit_references(
    docs: DataFrame, documents_per_language: int = 1000, reference_bytes: int = 32_000
) -> dict[str, bytes]:
    """Build a reference text for each `lang` from a bounded sample of its documents.

    Up to `documents_per_language` distinct texts are sampled by hash, so duplicates, ids and row
    order do not affect the result. Passages sampled from across these texts fill up to
    `reference_bytes`. Rows with no language or no letters are skipped. Raises `ValueError` if
    there are more than `MAX_LANGUAGES` languages.
    """
    labelled = docs.filter((F.col("lang") != UNDETERMINED) & _has_letter())
    labelled = labelled.select("lang", sanitize_text("text").alias("text"))
    passage = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)).alias(
        "text"
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        sample = materialize(
            _sample_texts_by_language(labelled, documents_per_language), scratch_dir
        )
        passages = _sample_texts_by_language(
            sample.select("lang", passage), _PASSAGES_PER_LANGUAGE
        ).collect()
    texts_by_lang = defaultdict(list)
    for lang, _, text in sorted(passages):
        texts_by_lang[lang].append(text)
    normalized = _normalize_texts(
        pa.array(map(" ".join, texts_by_lang.values()), pa.string())
    )
    return {
        lang: text[:reference_bytes] for lang, text in zip(texts_by_lang, normalized)
    }


def identify_languages(docs: DataFrame, references: Mapping[str, bytes]) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, `score` and `entropy`, based only on its full text.

    `entropy` is the predicted language's bits per byte. `score`, from 0 to 1, is its relative
    margin over the runner-up, and is near 0 for mixed or unknown languages. Ties are broken by
    language name and score 0.

    Text that is null or has no letters is `UNDETERMINED` with a score of 0, as is all text if there
    are no references. Duplicate rows and null ids are preserved. Empty input gives empty output,
    and other columns are ignored.
    """
    return docs.select("doc_id", _predict_language(references).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_documents_by_language(
    docs: DataFrame,
    references: Mapping[str, bytes],
    languages: list[str] | None = None,
    min_score: float = 0.02,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` (default: any language in `references`).

    Rows that are undetermined or score below `min_score` are dropped. If there are no references
    and `languages` is None, every row whose text has a letter is kept. All columns are preserved.
    """
    if not references and languages is None:
        return docs.filter(_has_letter())
    prediction = _predict_language(references)
    is_target_language = prediction["lang_pred"].isin(
        list(references) if languages is None else languages
    )
    return docs.filter(is_target_language & (prediction["score"] >= min_score))


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_texts_by_language(texts: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` distinct texts per `lang`, taking the lowest hashes (`draw`).

    The cutoff comes from a histogram of a few hundred bins, which avoids shuffling a whole language
    into one task. The sample may therefore be slightly smaller than requested.
    """
    hashed_texts = texts.select(
        "lang", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw"), "text"
    )
    distinct_hashes = hashed_texts.select("lang", "draw").distinct()
    bins = distinct_hashes.groupBy("lang", F.floor(10 * F.log1p("draw"))).agg(
        F.count("*").alias("draws"),
        F.min("draw").alias("first"),
        F.max("draw").alias("last"),
    )
    within_limit = (
        F.sum("draws").over(Window.partitionBy("lang").orderBy("first")) <= sample_size
    )
    cutoff = F.greatest(F.min("first"), F.max("last_to_fit"))
    bins = bins.withColumn("last_to_fit", F.when(within_limit, F.col("last")))
    cutoff_rows = bins.groupBy("lang").agg(cutoff).limit(MAX_LANGUAGES + 1).collect()
    if len(cutoff_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not cutoff_rows:
        return hashed_texts.limit(0)
    cutoff_by_lang = F.create_map(
        *(F.lit(value) for row in cutoff_rows for value in row)
    )
    return hashed_texts.filter(
        F.col("draw") <= cutoff_by_lang[F.col("lang")]
    ).distinct()


def _predict_language(references: Mapping[str, bytes]) -> Column:
    undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
        _PREDICTION_SCHEMA
    )
    if not references:
        return undetermined
    languages = sorted(references)
    bits_per_phrase = np.array(
        [math.log2(len(references[lang]) + 256) for lang in languages]
    )
    parsers = [CrossParser(references[lang]) for lang in languages]
    broadcast_parsers = SparkSession.active().sparkContext.broadcast(parsers)

    def predict(texts: pa.Array) -> pa.Array:
        entropies = _phrases_per_byte(texts, broadcast_parsers.value) * bits_per_phrase
        min_entropy = entropies.min(axis=1)
        # Also compare against a chance baseline, since an unknown script only matches by chance.
        baseline = np.maximum(
            min_entropy, bits_per_phrase.min() / _BASELINE_PHRASE_BYTES
        )
        runner_up_entropy = np.sort(np.c_[entropies, baseline], axis=1)[:, 1]
        predicted_langs = pa.array(languages).take(entropies.argmin(axis=1))
        return pa.StructArray.from_arrays(
            [predicted_langs, 1 - min_entropy / runner_up_entropy, min_entropy],
            ["lang_pred", "score", "entropy"],
        )

    prediction = sliced_udf(predict, _PREDICTION_SCHEMA)(sanitize_text("text"))
    return F.when(_has_letter(), prediction).otherwise(undetermined)


def _phrases_per_byte(texts: pa.Array, parsers: list[CrossParser]) -> np.ndarray:
    """Return a (texts, languages) matrix of phrases per byte, parsing all texts as one stream."""
    normalized = _normalize_texts(texts)
    byte_lengths = np.fromiter(map(len, normalized), np.int64)
    stream = np.frombuffer(_TEXT_SEPARATOR.join(normalized) + _TEXT_SEPARATOR, np.uint8)
    end_offsets = np.cumsum(byte_lengths + 1)
    phrase_counts = [
        np.diff(
            np.flatnonzero(parser.phrase_starts(stream)).searchsorted(end_offsets),
            prepend=0,
        )
        - 1
        for parser in parsers
    ]
    return np.column_stack(phrase_counts) / byte_lengths[:, None]


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Convert each text to lowercase UTF-8 words, separated and surrounded by single spaces."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        b" %b " % b" ".join(text.translate(_NORMALIZATION_TABLE).split())
        for text in lowercased
    ]
