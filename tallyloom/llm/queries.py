"""Queries that run each operator with its production settings on a full corpus table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.bpe import round_trip_documents
from tallyloom.llm.embedding_dedup import embedding_components
from tallyloom.llm.html_text import extract_main_text
from tallyloom.llm.language import fit_references, identify_languages
from tallyloom.llm.licenses import scan_licenses
from tallyloom.llm.packing import pack_documents
from tallyloom.llm.quality import score_documents
from tallyloom.llm.secret_scan import scan_secrets, fit_baseline_model
from tallyloom.llm.sharding import build_shard_index
from tallyloom.llm.simhash import simhash_components
from tallyloom.llm.tokens import token_count, get_tokenizer_path

MIN_COSINE = 0.93
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 1
SHARD_COUNT = 40
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# Notices whose exact matches are also counted separately.
BASE_NOTICES = ["under the mit license", "apache license version 2", "cc by nc"]


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edges and connected component within its label, and whether it is kept."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return embedding_components(vectors, MIN_COSINE, within="label")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate component."""
    components = simhash_components(
        read_corpus_table(spark, folder), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return components.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    return pack_with_checksums(read_corpus_table(spark, folder), tokenizer_dir).drop(
        "ids"
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `pack_documents` and add a CRC-32 of each piece's token ids."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(docs, tokenizer_path, SEPARATOR_ID, SEQUENCE_LENGTH)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One third is `held_out` from training for evaluation."""
    docs = read_corpus_table(spark, folder)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, fit_references(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "entropy"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected secrets with their spans, and a digest of its redacted text."""
    return scan_secrets(
        read_corpus_table(spark, folder), fit_baseline_model(spark)
    ).select(
        "doc_id",
        "n_candidates",
        F.size("secrets").cast("bigint").alias("n_secrets"),
        "secrets",
        F.sha2("text", 256).alias("redacted_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's key-based shard and slot, and its assignment after adding a shard."""
    index = build_shard_index(read_corpus_table(spark, folder), SHARD_COUNT)
    strategy = F.lit("key").alias("law")
    return index.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", "grown_shard"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels, best score and summary of exact `BASE_NOTICES` matches."""
    base_matches = F.filter(
        "matches",
        lambda match: match["notice"].isin(BASE_NOTICES) & (match["edits"] == 0),
    )
    return scan_licenses(read_corpus_table(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        _concat_distinct_labels(base_matches["label"]).alias("base_labels"),
        _concat_distinct_labels(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length."""
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, its quality probability, and whether it is kept."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scores = score_documents(read_corpus_table(spark, folder))
    return scores.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality", "objections"
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return round_trip_documents(
        read_corpus_table(spark, folder), tokenizer_path
    ).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _concat_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
