"""Quality filtering by weak supervision, using weighted votes from labeling rules.

A document flagged by one unreliable rule is kept if the other rules outweigh it. Weights are
estimated from agreement between rules across the corpus, so no labeled data is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import concat_matching_labels
from tallyloom.llm.label_model import BAD, LabelModel, fit_label_model, vote
from tallyloom.llm.text_measures import text_metrics_column
from tallyloom.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Maps a `TextMetrics` struct to vote columns keyed by rule name.
Rules = Callable[[Column], dict[str, Column]]


def prose_rules(measured: Column) -> dict[str, Column]:
    """Return labeling rules for prose in any language with space-delimited words."""

    def ratio(numerator: str, denominator: str = "n_words") -> Column:
        return F.try_divide(measured[numerator], measured[denominator])

    plain_ratio = ratio("n_plain_words")
    short_ratio = ratio("n_short_words")
    letter_ratio = ratio("n_letters", "word_chars")
    mean_word_length = ratio("word_chars")
    has_low_repetition = ratio("n_stutters") < 0.2
    return {
        "plain_words": vote(
            bad=plain_ratio < 0.65, good=(plain_ratio > 0.8) & has_low_repetition
        ),
        "short_words": vote(
            bad=short_ratio < 0.08,
            good=short_ratio.between(0.2, 0.7) & has_low_repetition,
        ),
        "letters": vote(bad=letter_ratio < 0.8, good=letter_ratio > 0.92),
        "word_length": vote(bad=~mean_word_length.between(3, 10)),
        "symbols": vote(bad=ratio("n_symbols") > 0.1),
        "letterless_words": vote(bad=ratio("n_letterless_words") > 0.2),
        "doubled_marks": vote(bad=ratio("n_marked_words") > 0.1),
        "capitals": vote(bad=ratio("n_capitals", "n_letters") > 0.3),
        "stutters": vote(bad=~has_low_repetition),
        "repeated_phrases": vote(bad=ratio("n_repeat_words") > 0.3),
        "repeated_lines": vote(bad=ratio("n_dup_lines", "n_lines") > 0.3),
    }


def fit_quality_model(docs: DataFrame, rules: Rules = prose_rules) -> LabelModel:
    """Estimate rule accuracies from their votes on all documents."""
    return fit_label_model(
        docs.select(text_metrics_column().alias("measured")), rules(F.col("measured"))
    )


def score_documents(
    docs: DataFrame, rules: Rules = prose_rules, threshold: float = 0.5
) -> DataFrame:
    """Fit a label model on all rows and score each one, reading the text only once.

    Returns `doc_id`, the `TextMetrics` fields, `base_failed` (fewer than `MIN_WORDS` words, or more
    than `MAX_REPEAT_PERCENT` of them in repeated phrases), `kept`, the posterior `quality` and
    `objections` (the rules that voted `BAD`). A row is kept unless it fails the base checks or its
    quality is below `threshold`.

    Null or blank text has no words and fails the base checks; long text is not truncated. Duplicate
    rows each contribute to the fit and get the same result, and null ids are preserved. Empty input
    returns no rows, and other columns are ignored.
    """
    metrics_df = materialize(
        docs.select("doc_id", text_metrics_column().alias("measured"))
    )
    votes = rules(F.col("measured"))
    base_failed = _fails_base_checks(F.col("measured"))
    quality = fit_label_model(metrics_df, votes).probability(votes)
    return metrics_df.select(
        "doc_id",
        "measured.*",
        base_failed.alias("base_failed"),
        (~base_failed & (quality >= threshold)).alias("kept"),
        quality.alias("quality"),
        concat_matching_labels(
            {rule: rule_vote == BAD for rule, rule_vote in votes.items()}
        ).alias("objections"),
    )


def filter_documents_by_quality(
    docs: DataFrame,
    model: LabelModel,
    rules: Rules = prose_rules,
    threshold: float = 0.5,
) -> DataFrame:
    """Filter by the `score_documents` criteria using `model`. Keeps all columns; does not shuffle."""
    metrics_df = docs.select(
        F.struct("*").alias("row"), text_metrics_column().alias("measured")
    )
    quality = model.probability(rules(F.col("measured")))
    return metrics_df.filter(
        ~_fails_base_checks(F.col("measured")) & (quality >= threshold)
    ).select("row.*")


def _fails_base_checks(measured: Column) -> Column:
    word_count = measured["n_words"]
    repeat_word_count = measured["n_repeat_words"]
    return (word_count < MIN_WORDS) | (
        100 * repeat_word_count > MAX_REPEAT_PERCENT * word_count
    )
