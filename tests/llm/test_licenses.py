"""Tests for exact and fuzzy license notice matching. All typos are synthetic."""

import random
import re

import pytest

from tallyloom.llm.licenses import NOTICES, NoticeMatcher, allowed_edits, scan_licenses
from tallyloom.llm.queries import BASE_NOTICES, document_licenses
from tests.llm.corpus import (
    edge_case_document_rows,
    make_documents,
    sort_nulls_first,
    generate_text,
)
from tests.support.running import values

SEARCH = NoticeMatcher(NOTICES)
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def find_notice_matches(text):
    _, matches = SEARCH.scan(text.encode())
    return [
        (label, edits, text[start:end]) for label, _, edits, _, _, start, end in matches
    ]


def reference_base_metrics(doc_id, text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, NOTICES[notice])
        for start in range(len(words))
        for notice in BASE_NOTICES
        if words[start : start + notice.count(" ") + 1] == notice.split()
    ]
    first_last_starts = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        doc_id,
        len(words),
        len(matches),
        *first_last_starts,
        ",".join(sorted({label for _, label in matches})),
    )


def test_match_spans_index_into_original_text():
    text = "Çà 😀, under\nthe  MIT-Licence; (CC BY-NC 4.0) Apahce License, Version 2.0"
    assert find_notice_matches(text) == [
        ("mit", 1, "under\nthe  MIT-Licence"),
        ("cc-by-nc", 0, "CC BY-NC"),
        ("apache-2", 2, "Apahce License, Version 2"),
    ]


@pytest.mark.parametrize("notice", NOTICES)
def test_matches_notice_within_allowed_edit_distance(notice):
    rng = random.Random(1)
    matcher = NoticeMatcher({notice: "label"})
    wording, version = re.fullmatch(r"(.*?)( \d)?", notice).groups("")
    for _ in range(200):
        mutated = wording
        for _ in range(allowed_edits(notice)):
            position = rng.choice([i for i, char in enumerate(mutated) if char != " "])
            replacement = rng.choice(["", "é", "q" + mutated[position]])
            mutated = mutated[:position] + replacement + mutated[position + 1 :]
        if mutated == " ".join(mutated.split()):
            _, matches = matcher.scan(
                f"some words {mutated}{version} and more".encode()
            )
            assert len(matches) == 1, mutated


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Apache License, Version 1.1", []),
        ("apache license version 20", []),
        ("acc by nc, cc by ncx", []),
        ("under the same license", []),
        ("under the site license, or under the city license", []),
        (
            "under the M1T licence, under the MTI license, under theMIT license",
            ["mit"] * 3,
        ),
        ("under the MPL license", ["mpl"]),
        ("SPDX-License-Identifier: MPL-2.0", ["mpl"]),
        ("SPDX-License-Identifier: LGPL-2.1", ["lgpl"]),
        ("SPDX-License-Identifier: Zlib", []),
        ("Apache License 2.0 or CC0 1.0", ["apache-2", "public-domain"]),
        ("CC BY-ND", ["cc-by-nd"]),
        ("GNU Lesser General Public License", ["lgpl"]),
        ("under the BSD license", ["bsd"]),
        ("under the ISC license", ["isc"]),
        pytest.param(generate_text(1, 5000), [], id="prose"),
    ],
)
def test_distinguishes_similar_notices(text, labels):
    assert [label for label, _, _ in find_notice_matches(text)] == labels


def test_counts_all_exact_matches(spark, sample_dir, tmp_path):
    rng = random.Random(2)
    fragments = [
        *BASE_NOTICES,
        "CC_BY",
        "under the",
        "Under The MIT Licence",
        "nc",
        "é",
        "\xa0",
        "4",
    ]
    random_texts = [
        "".join(
            fragment + rng.choice(" ,\n-x") for fragment in rng.choices(fragments, k=12)
        )
    ]
    random_texts += [
        rng.choice([" ", "", "."]).join(rng.choices(fragments, k=12))
        for _ in range(300)
    ]
    sample_rows = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    rows = [*edge_case_document_rows(), *enumerate(random_texts, 5000), *sample_rows]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    result_df = document_licenses(spark, str(tmp_path))

    assert values(result_df, *BASE_COLUMNS) == sort_nulls_first(
        reference_base_metrics(*row) for row in rows
    )
    for base_labels, labels, score in values(
        result_df, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0.9 <= score <= 1 if labels else score == 0


def test_supports_custom_notices(spark):
    docs = make_documents(spark, [(1, "For interna1 use only!")])
    result_df = scan_licenses(docs, {"For Internal Use Only": "internal"})
    assert values(result_df, "matches.label", "matches.edits") == [(["internal"], [1])]


def test_empty_table_returns_no_rows(spark, empty_dir):
    assert document_licenses(spark, empty_dir).collect() == []
