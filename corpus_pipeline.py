"""Convert raw documents to training sequences in five stages, writing each stage to Parquet.

    python corpus_pipeline.py <folder with documents.parquet> <new output folder>

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages
except the last preserve their input columns, regardless of name. Empty input produces empty output,
and texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.language import fit_references, filter_documents_by_language
from tallyloom.llm.quality import fit_quality_model, filter_documents_by_quality
from tallyloom.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    pack_with_checksums,
    read_corpus_table,
)
from tallyloom.llm.secret_scan import redact_secrets, fit_baseline_model
from tallyloom.llm.simhash import drop_near_duplicates
from tallyloom.session import build_session
from tallyloom.storage.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including null, blank and very short texts.

    Duplicate rows are kept or dropped together. Nulls in other columns do not affect the result.
    """
    return filter_documents_by_quality(docs, fit_quality_model(docs))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters or match no language in the `lang` column.

    Rows are classified by text only, so a row's own `lang` may be null or wrong, and duplicate rows
    are kept or dropped together. Texts tied between two languages are dropped. If no row has a
    language label, all texts containing a letter are kept.
    """
    return filter_documents_by_language(docs, fit_references(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates, sorting null ids last.

    Exact duplicates are reduced to one row. All null and blank texts count as a single group.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and recompute `n_chars`, preserving all rows and null texts."""
    redacted = redact_secrets(docs, fit_baseline_model(spark))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, including duplicates, into sequence chunks. Null text yields only a separator."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", deduplicate),
    ("secret_scans", redact_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir` and return the packed chunks with their ids.

    Each stage is written to `<output_dir>/<stage>`, by default in the shared checkpoint directory.
    """
    output_dir = output_dir or new_scratch_path(spark)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{output_dir.rstrip('/')}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("input_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.input_dir, args.output_dir)


if __name__ == "__main__":
    main()
