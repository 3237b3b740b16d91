"""Streaming jobs that maintain small monitoring tables for load activity and overdue orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.dates import date_literal
from tallyloom.functions.statuses import (
    STATUS_LIFECYCLE,
    is_done,
    is_open,
    status_rank,
    status_from_rank,
)
from tallyloom.operators.joins import union_all
from tallyloom.schemas import LOAD_ACTIVITY, OVERDUE_ORDERS, RECENT_OPEN_ORDERS
from tallyloom.storage.layer import Layer
from tallyloom.storage.scratch import materialize, observe_metrics, scratch_folder
from tallyloom.streaming.sink import Sink

_ORDER_COLUMNS = ["order_id", "customer_id", "order_created_date"]
_OPEN_ORDER_TABLES = (OVERDUE_ORDERS, RECENT_OPEN_ORDERS)
_CLOSED_RANK = len(STATUS_LIFECYCLE)


def track_load_activity(fact_df: DataFrame, sink: Sink) -> StreamingQuery:
    """Track orders loaded per day by status, with a rolling 7-day total. State is a row per day."""
    daily_df = fact_df.groupBy(F.to_date("load_dttm").alias("load_date")).agg(
        F.count("*").alias("count_order"),
        F.count_if(is_done()).alias("count_order_done"),
        F.count_if(~is_done()).alias("count_order_not_done"),
        F.min("order_created_date").alias("oldest_created_date"),
    )

    def process_batch(layer: Layer, batch_df: DataFrame) -> None:
        layer.overwrite(LOAD_ACTIVITY, _with_seven_day_orders(batch_df))

    return sink.start("load_activity", daily_df, process_batch, mode="complete")


def track_overdue_orders(
    states_df: DataFrame, sink: Sink, max_age_days: int = 30
) -> StreamingQuery:
    """Track a source's orders that are still open after `max_age_days`.

    Age is measured against the latest creation date seen, so replays are deterministic. Any state
    that is not explicitly open closes an order permanently: the stream stores each order's highest
    status rank, so a late-arriving older state does not reopen it.
    """
    rank = F.when(
        is_open() & F.isnull("order_completion_date"), status_rank()
    ).otherwise(_CLOSED_RANK)
    orders_df = states_df.groupBy(*_ORDER_COLUMNS).agg(F.max(rank).alias("reached"))

    def process_batch(layer: Layer, batch_df: DataFrame) -> None:
        layer.create_if_missing(*_OPEN_ORDER_TABLES)
        with scratch_folder(layer.spark) as scratch_dir:
            batch_df, observation = observe_metrics(
                batch_df, {"newest": F.max("order_created_date")}
            )
            open_df = _update_open_orders(
                layer, materialize(batch_df, scratch_dir, layer.spark)
            )
            as_of_date = date_literal(
                _advance_watermark(layer, observation.get["newest"])
            )
            with_age_df = open_df.withColumn(
                "age_days", F.datediff(as_of_date, "order_created_date")
            )
            for table in _OPEN_ORDER_TABLES:
                layer.clear(table)
            layer.append_split(
                with_age_df, F.col("age_days") > max_age_days, *_OPEN_ORDER_TABLES
            )

    return sink.start("overdue_orders", orders_df, process_batch, mode="update")


def _with_seven_day_orders(daily_df: DataFrame) -> DataFrame:
    """Add a rolling order count covering each load date and the six preceding days."""
    is_same_day = F.col("days_later") == 0
    metric_columns = [name for name in daily_df.columns if name != "load_date"]
    return (
        daily_df.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("load_date", "days_later").alias("load_date"))
        .agg(
            F.sum("count_order").alias("seven_day_orders"),
            *(
                F.max(F.when(is_same_day, F.col(name))).alias(name)
                for name in metric_columns
            ),
        )
        .filter(F.isnotnull("count_order"))
    )


def _update_open_orders(layer: Layer, updates_df: DataFrame) -> DataFrame:
    """Merge status updates into the stored open orders and return those still open."""
    unchanged_df = union_all(map(layer.read, _OPEN_ORDER_TABLES)).join(
        updates_df, _ORDER_COLUMNS, "left_anti"
    )
    status = status_from_rank(F.col("reached")).alias("order_status")
    return union_all(
        [
            unchanged_df,
            updates_df.filter(F.col("reached") < _CLOSED_RANK).select(
                *_ORDER_COLUMNS, status
            ),
        ]
    )


def _advance_watermark(layer: Layer, batch_max_date: date | None) -> date:
    previous = date.fromisoformat(
        layer.properties.get("newest_order_date", date.min.isoformat())
    )
    watermark = max(previous, batch_max_date or previous)
    layer.properties["newest_order_date"] = watermark.isoformat()
    return watermark
