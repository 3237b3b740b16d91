"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. Adding
shards moves only the rows needed to fill them, and never moves rows between existing shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.workers import array_udf, to_utf8_bytes
from tallyloom.operators.sequences import with_sequence_columns
from tallyloom.storage.scratch import materialize, scratch_folder

# Per-record overhead in bytes, for the id and length fields.
RECORD_OVERHEAD = 16
# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key, in about ln(`shard_count`) jumps per key."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _MULTIPLIER + np.uint64(1)
        targets = (shards[active_indices] + 1.0) * (
            2.0**31 / ((keys >> np.uint64(33)) + 1.0)
        )
        in_range = targets < shard_count
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shards[active_indices] = targets[in_range]
    return shards


def assign_shard(key_column: str, shard_count: int) -> Column:
    """Return a key's zero-based shard. Keys are hashed as strings, so type widening is safe."""
    if not 0 < shard_count < 2**31:
        raise ValueError("shard_count must be a positive 32-bit integer")

    def compute_shards(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy().view(np.uint64), shard_count))

    return array_udf(compute_shards, "int")(
        F.xxhash64(F.col(key_column).cast("string"))
    )


def build_shard_index(
    docs: DataFrame, shard_count: int, added_shards: int = 1
) -> DataFrame:
    """Map each document to its current shard and to its shard after adding `added_shards` more.

    Returns `doc_id`, `size` (text bytes plus `RECORD_OVERHEAD`), `text_crc32`, `shard`, `slot`
    (zero-based position in the shard, ordered by id) and `grown_shard`. Text is never shuffled, and
    each shard is numbered in parallel. Identical texts with different ids are sharded independently.

    Null text is treated as empty, and text length affects only `size`. Rows with the same id,
    including null, get adjacent slots in one shard. Empty input returns no rows, and other columns
    are ignored.
    """
    records = docs.select(
        "doc_id",
        (F.octet_length(to_utf8_bytes("text")).cast("bigint") + RECORD_OVERHEAD).alias(
            "size"
        ),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
    )
    with scratch_folder(docs.sparkSession) as scratch:
        sharded = materialize(records, scratch).withColumn(
            "shard", assign_shard("doc_id", shard_count)
        )
        numbered = with_sequence_columns(sharded, ["shard"], ["doc_id", "text_crc32"])
    return numbered.select(
        *sharded.columns,
        (F.col("place") - 1).alias("slot"),
        assign_shard("doc_id", shard_count + added_shards).alias("grown_shard"),
    )


def write_shards(docs: DataFrame, path: str, shard_count: int) -> None:
    """Write each row as a `document` struct to Parquet under `path`/shard=N. `path` must be new.

    Reading a shard's files in name order yields its rows in slot order.
    """
    shard = assign_shard("doc_id", shard_count).alias("shard")
    sharded = docs.select(F.struct("*").alias("document"), shard)
    sort_keys = [
        F.col("shard"),
        F.col("document.doc_id"),
        F.crc32(to_utf8_bytes("document.text")),
    ]
    sorted_docs = sharded.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_docs.write.parquet(path, partitionBy="shard")
