"""Bucket 64-bit fingerprints so that any two within a Hamming radius share a bucket.

If the bits are split into `radius` + 2 blocks, two such fingerprints match on at least two blocks
(Manku, Jain and Das Sarma, 2007), so each pair of blocks defines a bucket key. The same holds for
a bucket's unmasked bits, so oversized buckets are repeatedly split on those bits until none
remain, without losing any matching pair.
"""

from __future__ import annotations

import math
from functools import cache, partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.workers import array_udf
from tallyloom.operators.joins import broadcast_if_small, join_on_id, union_all
from tallyloom.storage.scratch import materialize, materialize_observed


def find_candidate_buckets(
    fingerprints: DataFrame, radius: int, shard_size: int, scratch: str
) -> DataFrame:
    """Return each distinct `fingerprint` with every non-singleton `bucket` it is in and its `size`.

    A bucket is oversized once each member would query more shards than the number of copies a split
    would create. This bounds the work per fingerprint, however many near-duplicates a text has.
    """
    # The second bound ensures that an oversized bucket has at least one unmasked bit per block.
    max_bucket_size = max(shard_size * math.comb(radius + 2, 2), 2 ** (radius + 2))
    is_oversized = F.col("size") > max_bucket_size
    refine_mask_udf = array_udf(partial(_refine_mask_batch, radius), "array<bigint>")
    distinct = fingerprints.select("fingerprint").distinct()
    entries = _explode_buckets(
        distinct.withColumn("masks", F.lit(refine_mask(0, radius)))
    )
    final_buckets = []
    while True:
        sizes = (
            entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
        )
        sizes, metrics = materialize_observed(
            sizes, {"crowded": F.count_if(is_oversized)}, scratch
        )
        final_buckets.append(
            join_on_id(entries.drop("mask"), sizes.filter(~is_oversized), "bucket")
        )
        if not metrics["crowded"]:
            return union_all(final_buckets)
        oversized_buckets = broadcast_if_small(
            sizes.filter(is_oversized), metrics["crowded"]
        )
        to_split = join_on_id(entries, oversized_buckets, "bucket").withColumn(
            "masks", refine_mask_udf("mask")
        )
        entries = materialize(_explode_buckets(to_split).distinct(), scratch)


@cache
def refine_mask(mask: int, radius: int) -> list[int]:
    """Return `mask` extended by each pair of blocks of unmasked bits, as signed 64-bit integers."""
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    bounds = [len(unmasked_bits) * block // (radius + 2) for block in range(radius + 3)]
    blocks = [sum(unmasked_bits[low:high]) for low, high in pairwise(bounds)]
    pair_masks = np.array([a | b for a, b in combinations(blocks, 2)], np.uint64)
    return (pair_masks.view(np.int64) | mask).tolist()


def _refine_mask_batch(radius: int, masks: pa.Array) -> pa.Array:
    encoded = masks.dictionary_encode()
    refined_masks = [
        refine_mask(mask, radius) for mask in encoded.dictionary.to_pylist()
    ]
    return pa.array(refined_masks, pa.list_(pa.int64())).take(encoded.indices)


def _explode_buckets(fingerprints: DataFrame) -> DataFrame:
    """Explode `masks` into one row per `fingerprint` and `mask`, and add the `bucket` hash."""
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    exploded = fingerprints.select("fingerprint", F.explode("masks").alias("mask"))
    return exploded.withColumn("bucket", bucket)
