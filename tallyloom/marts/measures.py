"""Measures shared by all monthly marts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.entities import DIMENSIONS, ORDER, Entity
from tallyloom.functions.columns import alias_columns, sum_columns
from tallyloom.functions.dates import format_year_month
from tallyloom.operators.percentiles import median, with_cumulative_positions
from tallyloom.sources.star import StarSchema

# Computed rows include these alongside the mart's columns, so a full build can derive its load
# date without a second scan of the orders.
LATEST_TIMESTAMP_COLUMNS = ("newest_order", "newest_dimension")


def order_metric_columns(
    owner: Entity, count_conditions: Mapping[str, Column]
) -> dict[str, Column]:
    """Return the per-order metric expressions that `rollup_aggregates` combines for each owner."""
    dimension_timestamps = [
        dimension.stamp for dimension in DIMENSIONS if dimension is not owner
    ]
    conditions = {"priced_orders": F.isnotnull("product_price"), **count_conditions}
    return {
        "count_order": F.lit(1),
        **{
            name: F.when(condition, 1).otherwise(0)
            for name, condition in conditions.items()
        },
        "turnover": F.col("product_price"),
        "id": F.col("order_id"),
        "newest_order": F.col(ORDER.stamp),
        "newest_dimension": F.greatest(*dimension_timestamps),
    }


def aggregate_order_totals(
    star: StarSchema,
    owner: Entity,
    count_conditions: Mapping[str, Column],
    *extra_grouping_sets: Sequence[str],
) -> DataFrame:
    """Aggregate each owner's orders by month and duration and by `extra_grouping_sets` in one scan.

    Rows flagged `by_duration` have `count_order`, `priced_orders`, `turnover` and an order count
    for each of the `count_conditions`; the extra grouping sets have only `count_order`. An owner's
    by-duration row count is bounded by the distinct months and durations, not by order volume.
    """
    grouping_sets = [("order_month", "diff_order_date"), *extra_grouping_sets]
    group_id = F.col("group")
    by_duration = F.col("group") == 0
    group_keys = {
        name: F.when(
            group_id.isin(
                [i for i, columns in enumerate(grouping_sets) if name in columns]
            ),
            F.col(name),
        )
        for name in chain(*grouping_sets)
    }
    measures = {
        name: value if name == "count_order" else F.when(by_duration, value)
        for name, value in order_metric_columns(owner, count_conditions).items()
    }
    return (
        star.stamped_by_day()
        .orders(without=owner)
        .withColumn("group", F.explode(F.lit(list(range(len(grouping_sets))))))
        .select(
            owner.id,
            group_id,
            by_duration.alias("by_duration"),
            *alias_columns(group_keys | measures),
        )
        .groupBy(owner.id, "group", "by_duration", *group_keys)
        .agg(*rollup_aggregates(count_conditions))
    )


def rollup_aggregates(count_columns: Iterable[str]) -> list[Column]:
    """Return aggregates that roll up `aggregate_order_totals` rows, keeping the column names."""
    return [
        *sum_columns("count_order", "priced_orders", *count_columns, "turnover"),
        F.min("id").alias("id"),
        *(F.max(name).alias(name) for name in LATEST_TIMESTAMP_COLUMNS),
    ]


def compute_monthly_metrics(
    duration_totals: DataFrame,
    star: StarSchema,
    owner: Entity,
    count_columns: Iterable[str],
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Roll up by-duration totals to one row per owner and `report_period`, with owner attributes.

    Each row has the totals, `median_time_order_completed` and the `passthrough_columns`, which must
    be constant within a month. The month's lowest order id is used as `id`, giving a unique key
    without a shuffle. If `duration_totals` is already partitioned by owner, it is not reshuffled.
    """
    month_keys = [owner.id, "order_month"]
    median_duration = median("diff_order_date").alias("median_time_order_completed")
    monthly_totals = (
        with_cumulative_positions(
            duration_totals, month_keys, "diff_order_date", "count_order"
        )
        .groupBy(*month_keys, *passthrough_columns)
        .agg(*rollup_aggregates(count_columns), median_duration)
    )
    return monthly_totals.join(
        star.stamped_by_day().dimension(owner), owner.id
    ).withColumns(
        {
            "report_period": format_year_month("order_month"),
            "newest_dimension": F.greatest("newest_dimension", owner.stamp),
        }
    )
