"""Stream deduplication with no limit on how late a duplicate can arrive.

No streaming state is needed. Rows are stored with a digest, and each micro-batch looks up its
digests in only the part of the stored table that could contain duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyloom.functions.columns import sha256_columns
from tallyloom.operators.joins import broadcast_if_small


def deduplicate_with_digest(batch_df: DataFrame) -> DataFrame:
    """Deduplicate rows and add `row_digest`. Each task drops its duplicates before the shuffle."""
    return batch_df.distinct().withColumn(
        "row_digest", sha256_columns(batch_df.columns)
    )


def filter_new_rows(
    batch_df: DataFrame, row_count: int, stored_df: DataFrame
) -> DataFrame:
    """Return rows whose digest is not in `stored_df`, which is not shuffled for small batches."""
    batch_digests = broadcast_if_small(batch_df.select("row_digest"), row_count)
    existing_digests = stored_df.select("row_digest").join(
        batch_digests, "row_digest", "left_semi"
    )
    return batch_df.join(
        broadcast_if_small(existing_digests, row_count), "row_digest", "left_anti"
    )
