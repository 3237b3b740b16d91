"""Test cross-parsing against naive substring search, and language prediction on held-out texts."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.language import (
    fit_references,
    identify_languages,
    filter_documents_by_language,
)
from tallyloom.llm.queries import document_languages
from tallyloom.llm.suffix_automaton import CrossParser
from tests.llm.corpus import (
    edge_case_document_rows,
    make_documents,
    sort_nulls_first,
    generate_text,
)
from tests.support.running import values

OTHER_SYLLABLES = "kü zo pf mu gä ix vo".split()


def reference_phrase_starts(reference, text):
    starts, position = [], 0
    while position < len(text):
        starts.append(position)
        position += 1
        while position < len(text) and text[starts[-1] : position + 1] in reference:
            position += 1
    return starts


def phrase_starts(reference, text):
    start_mask = CrossParser(reference).phrase_starts(np.frombuffer(text, np.uint8))
    return np.flatnonzero(start_mask).tolist()


@pytest.fixture(scope="module")
def training(spark):
    rows = [(n, generate_text(n), "first") for n in range(100, 130)]
    rows += [
        (n, generate_text(n, syllables=OTHER_SYLLABLES), "second")
        for n in range(130, 135)
    ]
    return [
        *rows,
        (1, None, "silent"),
        (2, "123", "silent"),
        (3, generate_text(3), None),
    ]


@pytest.fixture(scope="module")
def references(spark, training):
    return fit_references(make_documents(spark, training))


@settings(deadline=None)
@given(st.text("abc", max_size=40), st.text("abcd", max_size=60))
def test_phrases_are_the_longest_matches(reference, text):
    arguments = reference.encode(), text.encode()
    assert phrase_starts(*arguments) == reference_phrase_starts(*arguments)


def test_long_texts_parse_correctly_across_lane_boundaries():
    rng = random.Random(1)
    reference = bytes(rng.choices(b"abc", k=3000)) + b"xyz" * 7 + bytes(range(256))
    text = bytes(rng.choices(b"abc", k=5000)) + reference + b"xyz" * 2000
    assert phrase_starts(reference, text) == reference_phrase_starts(reference, text)


def test_references_ignore_ids_row_order_and_duplicates(spark, training, references):
    reordered_rows = [(None, *row[1:]) for row in training[::-1] + training[:1] * 40]
    assert references.keys() == {"first", "second"}
    assert fit_references(make_documents(spark, reordered_rows)) == references


def test_enforces_sample_size_reference_size_and_language_limits(
    spark, training, monkeypatch
):
    docs = make_documents(spark, training)
    assert len(fit_references(docs, documents_per_language=2)["first"]) < 2 * 900
    assert len(fit_references(docs, reference_bytes=500)["first"]) == 500
    monkeypatch.setattr("tallyloom.llm.language.MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_references(docs)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions = document_languages(spark, sample_dir).join(docs, "doc_id").collect()
    held_out_correct = [
        row.lang_pred == row.lang for row in predictions if row.held_out
    ]
    assert len(predictions) == docs.count() and np.mean(held_out_correct) >= 0.98
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )


def test_only_texts_without_letters_are_undetermined(awkward, references):
    result_df = identify_languages(awkward, references)
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")), True)
        for doc_id, text in edge_case_document_rows()
    ]
    actual = values(result_df, "doc_id", "lang_pred = 'und'", "score BETWEEN 0 AND 1")
    assert actual == sort_nulls_first(expected)


def test_prediction_uses_full_text_and_breaks_ties_alphabetically(spark, references):
    docs = make_documents(
        spark, [(1, generate_text(1, 2000) + generate_text(2, 9000, OTHER_SYLLABLES))]
    )
    assert values(identify_languages(docs, references), "lang_pred") == [("second",)]
    identical_references = dict.fromkeys(["b", "a"], references["first"])
    assert values(
        identify_languages(docs, identical_references), "lang_pred", "score"
    ) == [("a", 0.0)]


def test_filter_keeps_requested_languages_and_preserves_schema(spark, references):
    texts = [
        generate_text(1),
        generate_text(2, syllables=OTHER_SYLLABLES),
        "Совсем другой язык " * 9,
        "42",
        None,
    ]
    docs = make_documents(spark, list(enumerate(texts)))
    filtered_df = filter_documents_by_language(docs, references)
    assert filtered_df.dtypes == docs.dtypes and values(filtered_df, "doc_id") == [
        (0,),
        (1,),
    ]
    assert values(
        filter_documents_by_language(docs, references, ["second"]), "doc_id"
    ) == [(1,)]
    assert values(filter_documents_by_language(docs, {}), "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_unlabeled_or_empty_input_identifies_no_languages(
    spark, awkward_dir, empty_dir
):
    assert set(
        values(document_languages(spark, awkward_dir), "lang_pred", "score")
    ) == {("und", 0)}
    assert document_languages(spark, empty_dir).collect() == []
