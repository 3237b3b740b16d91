"""Row numbers and lag/lead values for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.storage.scratch import materialize


def with_sequence_columns(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the 1-based row number (`place`), lag (`previous`) and lead (`following`) per group.

    Lag and lead are structs of the `order_by` columns, which are sorted ascending and must be
    unique within a group. The `group_by` columns must not be null.

    A plain window would shuffle each group to one task. Instead, rows are range-partitioned evenly,
    windows run within each partition, and groups that span partitions are corrected at the
    boundaries. Range bounds are sampled, so the partitioned data is materialized before reuse.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by)
    chunked = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    chunk_key = [*group_by, "_range"]
    sort_key = F.struct(*order_by)

    # Only a partition's first and last groups can span partitions, so each adds at most two rows.
    boundaries = F.broadcast(_get_chunk_boundaries(chunked, group_by, sort_key))
    chunk_window = Window.partitionBy(*chunk_key).orderBy(*order_by)
    return chunked.join(boundaries, chunk_key, "left").select(
        *df.columns,
        (F.zeroifnull("_earlier") + F.row_number().over(chunk_window)).alias("place"),
        F.coalesce(F.lag(sort_key).over(chunk_window), "_before").alias("previous"),
        F.coalesce(F.lead(sort_key).over(chunk_window), "_after").alias("following"),
    )


def _get_chunk_boundaries(
    chunked: DataFrame, group_by: Sequence[str], sort_key: Column
) -> DataFrame:
    """Return the row offset and adjacent values for each chunk of a group that spans partitions."""
    chunk_stats = chunked.groupBy(*group_by, "_range").agg(
        F.count("*").alias("_size"),
        F.min(sort_key).alias("_first"),
        F.max(sort_key).alias("_last"),
    )
    group_window = Window.partitionBy(*group_by).orderBy("_range")
    return chunk_stats.select(
        *group_by,
        "_range",
        (F.sum("_size").over(group_window) - F.col("_size")).alias("_earlier"),
        F.lag("_last").over(group_window).alias("_before"),
        F.lead("_first").over(group_window).alias("_after"),
    ).filter(F.isnotnull("_before") | F.isnotnull("_after"))
