"""Test quality metrics against reference counts, and the label model against known accuracies."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.llm.label_model import estimate_parameters
from tallyloom.llm.quality import (
    fit_quality_model,
    filter_documents_by_quality,
    score_documents,
)
from tallyloom.llm.queries import document_quality
from tallyloom.llm.text_measures import compute_text_metrics
from tests.llm.corpus import make_documents, generate_text
from tests.support.running import values

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD = re.compile("[^\x20\x09-\x0d]+")


def reference_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(st.text("ab é#\n\r\xa0\x1c😀"))
def test_text_metrics_match_reference_counts(text):
    metrics = compute_text_metrics(text.encode())
    assert tuple(getattr(metrics, name) for name in BASE_COLUMNS) == reference_counts(
        text
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
def test_computes_metrics_for_all_rows_and_rejects_base_rule_failures(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    expected = []
    for doc_id, text in values(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text"
    ):
        n_words, *_, n_repeat_words = counts = reference_counts(text or "")
        expected.append(
            (doc_id, *counts, n_words < 50 or 2 * n_repeat_words > n_words, False)
        )
    result_df = document_quality(spark, folder)
    assert (
        values(
            result_df, "doc_id", *BASE_COLUMNS, "base_failed", "base_failed AND kept"
        )
        == expected
    )


def test_accuracies_are_recovered_from_votes_alone():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.6, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.4] = 0

    positive_prior, estimated_accuracies = estimate_parameters(
        *np.unique(votes, axis=0, return_counts=True)
    )

    assert positive_prior == pytest.approx(0.6, abs=0.02)
    assert estimated_accuracies == pytest.approx(accuracies, abs=0.02)


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labels_df = labels_df.selectExpr("doc_id", "quality = 1 AS good")
    predictions_df = (
        document_quality(spark, sample_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(values(predictions_df, "good", "kept"))
    assert confusion_matrix[True, True] >= 100 * confusion_matrix[True, False]
    assert confusion_matrix[False, False] > 20 * confusion_matrix[False, True]


def test_tolerates_single_negative_vote_but_drops_low_quality_documents(spark):
    repeated_lines_text = generate_text(1, 400) + "".join(
        "\nOh.\n" + generate_text(n, 10) for n in range(200, 240)
    )
    low_quality_texts = [
        generate_text(2).upper().replace(" ", "!! "),
        generate_text(3).replace(" ", " | "),
        generate_text(4).replace(" ", "### "),
        " ".join(map(str, range(1000, 1100))),
    ]
    clean_texts = [repeated_lines_text, *(generate_text(n) for n in range(10, 40))]
    docs = make_documents(
        spark, list(enumerate([*clean_texts, *low_quality_texts, None]))
    )

    scores_df = score_documents(docs)
    filtered_df = filter_documents_by_quality(docs, fit_quality_model(docs))

    assert values(scores_df.filter("doc_id = 0"), "objections", "kept") == [
        ("repeated_lines", True)
    ]
    assert values(scores_df.filter("kept"), "doc_id") == [
        (n,) for n in range(len(clean_texts))
    ]
    assert filtered_df.dtypes == docs.dtypes
    assert values(filtered_df, "doc_id") == values(scores_df.filter("kept"), "doc_id")


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = make_documents(
        spark, [(n, generate_text(n, 50 + 10 * n)) for n in range(60)]
    )
    assert score_documents(docs).filter("NOT kept").count() == 0
