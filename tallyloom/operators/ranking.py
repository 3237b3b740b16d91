"""Select the maximum or top N rows per group without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of the `order_by` columns per group, with nulls lowest.

    The result is independent of row order. This is a plain `max`, so it is partially aggregated
    before the shuffle and also works on streaming DataFrames.
    """
    aggregated = df.groupBy(*group_by).agg(
        F.max(F.struct(*order_by)).alias("_greatest")
    )
    return aggregated.select(*group_by, "_greatest.*")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, with their row number in `place`.

    Spark recognises the limit on `row_number` and applies it in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
