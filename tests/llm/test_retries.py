"""Test that task retries, such as after executor loss, do not change results."""

import pytest

from tallyloom.llm.embedding_dedup import embedding_components
from tallyloom.llm.language import fit_references, identify_languages
from tallyloom.llm.quality import score_documents
from tallyloom.llm.queries import pack_with_checksums, read_corpus_table
from tallyloom.llm.sharding import build_shard_index
from tallyloom.llm.simhash import drop_near_duplicates
from tests.support.running import fail_first_attempt, values

# Operators that carry state across Spark jobs, each paired with its input table.
OPERATORS = {
    "embeddings": (
        "embeddings",
        lambda vectors: embedding_components(vectors, 0.4, "label"),
    ),
    "languages": (
        "documents",
        lambda docs: identify_languages(docs, fit_references(docs)),
    ),
    "packing": ("documents", pack_with_checksums),
    "quality": ("documents", score_documents),
    "sharding": ("documents", lambda docs: build_shard_index(docs, 5)),
    "simhash": ("documents", drop_near_duplicates),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_produce_identical_rows(spark, sample_dir, name):
    table_name, operator = OPERATORS[name]
    input_df = read_corpus_table(spark, sample_dir, table_name)
    expected = values(operator(input_df))
    assert expected and values(operator(fail_first_attempt(input_df))) == expected
