"""Tests for the corpus pipeline. All texts and the embedded credential are synthetic."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyloom.llm.queries import WORD_TOKENIZER
from tallyloom.llm.tokens import get_tokenizer_path, unpack_ids
from tests.llm.corpus import edge_case_document_rows, make_documents, generate_text
from tests.support.running import values

STAGES = dict(corpus_pipeline.STAGES)
CYRILLIC = str.maketrans("abdefghilnorstwy", "абдефгхилнорствы")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(n, generate_text(n), "first") for n in range(20)]
    clean_rows += [
        (n, generate_text(n, syllables="kü zo pf mu gä".split()), "second")
        for n in range(20, 40)
    ]
    text_with_secret = (
        generate_text(50) + ' token = "9f2c41d07be85a36c1f04e7d2b98a5c3e6017f4b"'
    )
    rows = [
        *clean_rows,
        (50, text_with_secret, None),
        (60, generate_text(60).replace(" ", " | "), "first"),
        (61, generate_text(61).lower().translate(CYRILLIC), None),
        (62, generate_text(0).replace(" ", "  "), "first"),
    ]
    docs = make_documents(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    *stage_dfs, _ = (spark.read.parquet(f"{tmp_path}/out/{name}") for name in STAGES)
    doc_ids_by_stage = [
        [doc_id for (doc_id,) in values(stage_df, "doc_id")] for stage_df in stage_dfs
    ]
    assert doc_ids_by_stage == [
        [*range(40), 50, *extra_ids] for extra_ids in ([61, 62], [62], [], [])
    ]
    assert all(stage_df.dtypes == docs.dtypes for stage_df in stage_dfs)
    redacted = generate_text(50) + ' token = "[SECRET]"'
    assert values(stage_dfs[-1], "doc_id", "text", "n_chars")[-1] == (
        50,
        redacted,
        len(redacted),
    )
    token_ids = (
        Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER)).encode(redacted).ids
    )
    packed = b"".join(
        piece for _, piece in values(pieces.filter("doc_id = 50"), "start", "ids")
    )
    assert unpack_ids(packed) == [*token_ids, 1]
    assert values(pieces.filter("start = 0"), "doc_id") == values(
        stage_dfs[-1], "doc_id"
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_rules", [*range(12), 3]),
        ("language_id", [0, 1, 2, 5]),
        ("simhash_near_dedup", [1, 2, 3, 13]),
        ("secret_scans", []),
        ("packing", []),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, awkward, awkward_dir, name, dropped):
    result_df = STAGES[name](spark, awkward, awkward_dir)
    retained_df = result_df.filter("start = 0") if name == "packing" else result_df
    retained_ids = [doc_id for (doc_id,) in values(retained_df, "doc_id")]
    assert sorted([*retained_ids, *dropped], key=str) == sorted(
        (doc_id for doc_id, _ in edge_case_document_rows()), key=str
    )
    assert name == "packing" or result_df.dtypes == awkward.dtypes


def test_empty_corpus_passes_through_all_stages(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
