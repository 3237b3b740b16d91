"""Partition sizing for stages whose shuffle size is a poor estimate of their memory usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Several sorts and hash tables of this many rows together take a few hundred megabytes.
ROWS_PER_TASK = 200_000
# A list of this many short rows takes a few megabytes.
ROWS_PER_LIST = 30_000
MAX_BUSY_IDS = 10_000


def estimate_num_partitions(row_count: int) -> int:
    """Return a partition count that scales with `row_count`, keeping rows per task bounded."""
    # With a single partition, Spark would lose the partitioning key and reshuffle for the next join.
    return max(row_count // ROWS_PER_TASK + 1, 2)


def build_hot_key_filter(df: DataFrame, id_column: str) -> Column | None:
    """Build a predicate that matches every id with too many rows to collect into one list.

    Returns None if there are no hot ids. If there are more than `MAX_BUSY_IDS`, all ids match.
    """
    hot_id_counts = df.groupBy(id_column).count().filter(F.col("count") > ROWS_PER_LIST)
    hot_ids = [
        row[id_column] for row in hot_id_counts.limit(MAX_BUSY_IDS + 1).collect()
    ]
    if not hot_ids:
        return None
    if len(hot_ids) > MAX_BUSY_IDS:
        return F.lit(True)
    is_hot_id = F.col(id_column).isin(
        [hot_id for hot_id in hot_ids if hot_id is not None]
    )
    return F.isnull(id_column) | is_hot_id
