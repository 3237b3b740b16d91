"""Exact percentiles of integer values, computed from a histogram.

Callers first aggregate to one row per group and value. Even a group of a billion orders then has
only as many rows as distinct values, such as days, and fits in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_positions(
    histogram: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    frequency_column: str,
) -> DataFrame:
    """Add the cumulative and total counts that `percentile` needs. Null values are not counted."""
    weight = F.when(F.isnull(value_column), 0).otherwise(F.col(frequency_column))
    window = Window.partitionBy(*group_by).orderBy(value_column)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "_before": F.sum(weight).over(running_window) - weight,
            "_values": F.sum(weight).over(full_window),
        }
    )


def percentile(value_column: str, percent: int, data_type: str) -> Column:
    """Aggregate the output of `with_cumulative_positions` to a linearly interpolated percentile.

    For n values, its zero-based position is percent / 100 * (n - 1). Positions are scaled by 100
    to avoid floating-point arithmetic. The result is null if the group has no non-null values.
    """
    target_position = (F.col("_values") - 1) * percent
    start_position = F.col("_before") * 100
    value = F.col(value_column).cast("bigint")
    lower = F.max(F.when(start_position <= target_position, value))
    upper = F.max(F.when(start_position < target_position + 100, value))
    scaled_result = lower * 100 + (upper - lower) * F.max(target_position % 100)
    return (scaled_result * Decimal("0.01")).cast(data_type)


def median(value_column: str) -> Column:
    """Aggregate the output of `with_cumulative_positions` to the median, which ends in .0 or .5."""
    return percentile(value_column, 50, "decimal(10,1)")
