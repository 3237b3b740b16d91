"""Corpus fixtures shared by the operator tests."""

import pytest

from tests.llm.corpus import edge_case_document_rows, make_documents


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Directory of edge-case documents with conflicting column names."""
    data_dir = tmp_path_factory.mktemp("awkward")
    make_documents(spark, edge_case_document_rows()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return spark.read.parquet(f"{awkward_dir}/documents.parquet")


@pytest.fixture(scope="session")
def empty_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Directory of empty corpus tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ("documents", "embeddings", "pages"):
        sample_df = spark.read.parquet(f"{sample_dir}/{table}.parquet")
        sample_df.limit(0).write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)
