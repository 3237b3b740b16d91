"""Distributed surrogate id generation.

Ids are deterministic: they depend only on the set of new keys, not on row order or partitioning.
A task retried after executor loss therefore assigns the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.sequences import with_sequence_columns

NUM_ID_BUCKETS = 16_384


def with_surrogate_ids(
    df: DataFrame, id_column: str, key: Sequence[str], last_id: int
) -> DataFrame:
    """Assign distinct ids above `last_id` to rows with a unique `key`, in one pass.

    Keys are hashed into buckets, and each bucket increments by `NUM_ID_BUCKETS` from its own
    offset. Bucket sizes vary slightly, so ids can have gaps, as with a database sequence.
    """
    bucketed = df.withColumn("_lane", F.pmod(F.xxhash64(*key), NUM_ID_BUCKETS))
    row_index = (
        F.row_number().over(Window.partitionBy("_lane").orderBy(*key)).cast("bigint")
        - 1
    )
    new_id = F.col("_lane") + row_index * NUM_ID_BUCKETS + (last_id + 1)
    return bucketed.withColumn(id_column, new_id).drop("_lane")


def with_consecutive_ids(
    df: DataFrame, id_column: str, key: Sequence[str], last_id: int
) -> DataFrame:
    """Assign consecutive ids from `last_id + 1` to rows with a unique `key`, in key order.

    Unlike `with_surrogate_ids`, this requires a distributed sort.
    """
    numbered = with_sequence_columns(df.withColumn("_all", F.lit(True)), ["_all"], key)
    return numbered.select(*df.columns, (F.col("place") + last_id).alias(id_column))
