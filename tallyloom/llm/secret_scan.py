"""Credential detection and redaction, with a random forest to filter out false positives.

The regex patterns also match many placeholders, checksums, ids and long names. A random forest
trained on labeled findings classifies each candidate (following Saha et al., 2020). Scanning takes
a single pass with no shuffle, and secrets are never written to intermediate tables.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.forest import RandomForest, fit_forest
from tallyloom.llm.secret_candidates import (
    CANDIDATE_PATTERN,
    LONGEST_WORD,
    REDACTED,
    SHORTEST_WORD,
    extract_features,
    find_candidates,
)
from tallyloom.llm.secret_examples import BASELINE_WORDS, generate_synthetic_findings
from tallyloom.llm.workers import ddl_to_arrow_type, sliced_udf, text_udf, sanitize_text

_FEATURE_INPUT_COLUMNS = ("kind", "value", "before", "after", "path")
_CANDIDATES_SCHEMA = """array<struct<
    kind: string, start: bigint, end: bigint, value: string, before: string, after: string>>"""
_SCAN_SCHEMA = """struct<n_candidates: bigint,
    secrets: array<struct<kind: string, start: bigint, end: bigint, probability: double>>,
    redacted: string>"""
_CANDIDATE_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: RandomForest
    dictionary: frozenset[str]

    def scan(
        self, text: str, path: str, threshold: float
    ) -> tuple[int, list[tuple], str | None]:
        """Return the candidate count, detected secrets and redacted text (None if no secrets)."""
        candidate_count = 0
        secrets = []
        segments = []
        offset = 0
        for batch in batched(find_candidates(text), _CANDIDATE_BATCH_SIZE):
            candidate_count += len(batch)
            features = [
                extract_features(
                    candidate.kind,
                    candidate.value,
                    candidate.before,
                    candidate.after,
                    path,
                    self.dictionary,
                )
                for candidate in batch
            ]
            for candidate, probability in zip(
                batch, self.forest.probabilities(np.array(features)).tolist()
            ):
                if probability >= threshold:
                    secrets.append(
                        (candidate.kind, candidate.start, candidate.end, probability)
                    )
                    segments.append(text[offset : candidate.start])
                    offset = candidate.end
        return (
            candidate_count,
            secrets,
            REDACTED.join([*segments, text[offset:]]) if secrets else None,
        )


def extract_review_candidates(
    docs: DataFrame, path_column: str = "source"
) -> DataFrame:
    """Return every candidate with its context. Add an `is_secret` label to use them for training."""
    candidates_udf = text_udf(
        lambda text: list(find_candidates(text)), _CANDIDATES_SCHEMA
    )
    path = F.col(path_column).alias("path")
    return docs.select("doc_id", path, F.inline(candidates_udf(sanitize_text("text"))))


def find_common_words(docs: DataFrame, max_words: int = 20_000) -> frozenset[str]:
    """Return the top `max_words` ASCII-letter words by document frequency across the full corpus."""
    words = F.array_distinct(F.split(F.lower("text"), r"[\s.,;:!?()\"']+"))
    return frozenset(
        row.word
        for row in docs.select(F.explode(words).alias("word"))
        .filter(F.col("word").rlike(f"^[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}$"))
        .groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(max_words)
        .collect()
    )


def fit_secret_model(
    findings: DataFrame,
    dictionary: Iterable[str] = BASELINE_WORDS,
    max_findings: int = 100_000,
    num_trees: int = 40,
    max_depth: int = 10,
) -> SecretModel:
    """Train on findings with `kind`, `value`, `before`, `after`, `path` and `is_secret` columns.

    Uses at most `max_findings` distinct rows, sampled by hash. Unlabeled rows are dropped, and other
    nulls are treated as empty strings. Raises ValueError if no finding has a label.
    """
    dictionary = frozenset(dictionary)
    labeled = (
        findings.filter(F.isnotnull("is_secret"))
        .select(*_FEATURE_INPUT_COLUMNS, "is_secret")
        .distinct()
    )
    sample = labeled.orderBy(F.xxhash64(*labeled.columns)).limit(max_findings)
    features_udf = text_udf(
        lambda *row: list(map(float, extract_features(*row, dictionary))),
        "array<double>",
    )
    training_df = sample.select(
        features_udf(*map(sanitize_text, _FEATURE_INPUT_COLUMNS)).alias("features"),
        F.col("is_secret").cast("double").alias("label"),
    ).persist()
    try:
        if not training_df.count():
            raise ValueError("there are no labelled findings to learn from")
        return SecretModel(fit_forest(training_df, num_trees, max_depth), dictionary)
    finally:
        training_df.unpersist()


def fit_baseline_model(spark: SparkSession) -> SecretModel:
    """Train on `generate_synthetic_findings`, for use until a corpus has reviewed findings."""
    return fit_secret_model(generate_synthetic_findings(spark))


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id`, `n_candidates`, detected `secrets` and redacted `text`.

    Each secret has a `kind`, `start` and `end` code point offsets, and a `probability` greater than
    or equal to `threshold`. Text is never truncated. Null text stays null and has no candidates, and
    a null path is treated as empty. Duplicate rows and null ids are preserved, empty input returns
    no rows, and other columns are ignored.
    """
    scanned = docs.select(
        "doc_id",
        "text",
        _build_scan_column(docs, model, path_column, threshold).alias("scan"),
    )
    text = F.coalesce("scan.redacted", "text").alias("text")
    return scanned.select("doc_id", "scan.n_candidates", "scan.secrets", text)


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret that `scan_secrets` detects with `REDACTED`, keeping all rows and columns."""
    redacted = _build_scan_column(docs, model, path_column, threshold)["redacted"]
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def _build_scan_column(
    docs: DataFrame, model: SecretModel, path_column: str, threshold: float
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_type = ddl_to_arrow_type(_SCAN_SCHEMA)

    def scan_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
        match_mask = pc.match_substring_regex(texts, CANDIDATE_PATTERN).to_pylist()
        results = [
            (
                broadcast_model.value.scan(text.as_py(), path.as_py(), threshold)
                if has_match
                else (0, [], None)
            )
            for text, path, has_match in zip(texts, paths, match_mask)
        ]
        return pa.array(results, result_type)

    return sliced_udf(scan_batch, _SCAN_SCHEMA)(
        sanitize_text("text"), sanitize_text(path_column)
    )
