"""Streaming ingestion of deduplicated source rows into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.joins import join_on_id, union_all
from tallyloom.schemas import (
    RECEIVED_CUSTOMERS,
    RECEIVED_ORDERS,
    STAGED_SOURCE_ROWS,
    STREAMED_NULL_KEY_ROWS,
    STREAMED_SOURCE_ROWS,
)
from tallyloom.sources.orders import EXTERNAL, has_complete_keys, with_null_key_names
from tallyloom.storage.clustering import build_data_skipping_filter
from tallyloom.storage.layer import Layer
from tallyloom.storage.months import repartition_by_month, collect_order_months
from tallyloom.storage.scratch import materialize_observed, scratch_folder
from tallyloom.streaming.deduplication import deduplicate_with_digest, filter_new_rows
from tallyloom.streaming.sink import Sink


def stage_source(rows: DataFrame, sink: Sink, source: str) -> StreamingQuery:
    """Append new 19-column rows to the staging table, quarantining those with a null key column.

    Duplicates share a creation date, so a batch reads only its own month partitions of both tables.
    """
    tables = (STREAMED_SOURCE_ROWS, STREAMED_NULL_KEY_ROWS)
    metrics = {"rows": F.count("*"), "months": collect_order_months(F.lit(True))}

    def process_batch(staging: Layer, batch_df: DataFrame) -> None:
        staging.create_if_missing(*tables)
        with scratch_folder(staging.spark) as scratch_dir:
            batch_df, stats = materialize_observed(
                deduplicate_with_digest(batch_df), metrics, scratch_dir, staging.spark
            )
            stored_df = union_all(
                staging.read(table, stats["months"]) for table in tables
            )
            new_df = repartition_by_month(
                filter_new_rows(batch_df, stats["rows"], stored_df),
                STREAMED_SOURCE_ROWS,
            )
            staging.append_split(
                with_null_key_names(new_df), has_complete_keys(), *tables
            )

    return sink.start(
        f"{source}_staging", rows.withColumn("source", F.lit(source)), process_batch
    )


def stage_external_orders(
    orders: DataFrame, customers: DataFrame, sink: Sink
) -> StreamingQuery:
    """Join orders to all matching customer rows and stage each pair once both have arrived.

    A stream-stream join would keep all orders of a wholesale customer in one state partition
    indefinitely. Instead, both sides are stored as tables and joined in batch, where skewed keys
    are split. New orders join to all customers and existing orders join to new customers, so each
    pair is emitted once. Both tables are sorted by customer, so a batch can skip unrelated data.
    """
    is_order = F.isnotnull("order_id")
    tables = (RECEIVED_ORDERS, RECEIVED_CUSTOMERS)
    metrics = {"rows": F.count("*")}

    def process_batch(staging: Layer, batch_df: DataFrame) -> None:
        staging.create_if_missing(*tables)
        with scratch_folder(staging.spark) as scratch_dir:
            batch_df, stats = materialize_observed(
                deduplicate_with_digest(batch_df), metrics, scratch_dir, staging.spark
            )
            customer_filter = build_data_skipping_filter(batch_df, "customer_id")
            stored_dfs = {
                table: staging.read(table).filter(customer_filter) for table in tables
            }
            new_df = filter_new_rows(
                batch_df, stats["rows"], union_all(stored_dfs.values())
            )
            write_result = staging.append_split(new_df, is_order, *tables)

        new_orders_df = (
            write_result.read().filter(is_order).select(*RECEIVED_ORDERS.columns)
        )
        joined_df = _join_customers(
            new_orders_df, staging.read(RECEIVED_CUSTOMERS).filter(customer_filter)
        )
        if write_result.row_counts[RECEIVED_CUSTOMERS]:
            new_customers_df = (
                write_result.read()
                .filter(~is_order)
                .select(*RECEIVED_CUSTOMERS.columns)
            )
            joined_df = union_all(
                [
                    joined_df,
                    _join_customers(stored_dfs[RECEIVED_ORDERS], new_customers_df),
                ]
            )
        staging.append(
            STAGED_SOURCE_ROWS, joined_df.withColumn("source", F.lit(EXTERNAL.name))
        )

    return sink.start("external_staging", union_all([orders, customers]), process_batch)


def _join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return join_on_id(
        orders.drop("row_digest"), customers.drop("row_digest"), "customer_id"
    )
