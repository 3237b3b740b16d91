"""Deduplicate dimension rows that earlier loads inserted under the same natural key."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.concurrency import run_in_parallel, parallel_map
from tallyloom.entities import CUSTOMER, DIMENSIONS, ENTITIES, ORDER, Entity
from tallyloom.functions.columns import all_not_null, any_of, stack_rows
from tallyloom.functions.dates import timestamp_ntz_literal
from tallyloom.operators.joins import (
    broadcast_if_small,
    join_on_key,
    join_on_id,
    union_all,
)
from tallyloom.schemas import MERGED_ACCOUNTS, REMOVED_DUPLICATES
from tallyloom.storage.layer import Layer, WriteResult
from tallyloom.storage.months import collect_order_months
from tallyloom.warehouse.upsert import adopt_initial_tables


def repair_duplicates(warehouse: Layer, run_time: datetime) -> DataFrame:
    """Keep the lowest id per natural key, delete the duplicates and reassign their orders.

    All four tables change in one commit. Reassigned orders get a new `load_dttm` and removed ids
    are logged, so the next mart refresh recomputes the kept people and drops the removed ones.
    Returns one row per removed id, with its previous order count and the kept id's new count.
    """
    duplicates_df = union_all(
        _find_duplicates(warehouse.read(entity.table), entity) for entity in DIMENSIONS
    )
    fact_before_df = warehouse.read(ORDER.table)
    log_result = merge_dimension_rows(warehouse, duplicates_df, run_time)
    if log_result.row_counts[REMOVED_DUPLICATES]:
        warehouse.commit()
    removed_df = _with_order_count(
        log_result.read(), "removed_id", fact_before_df, "orders_moved"
    )
    removed_df = _with_order_count(
        removed_df, "kept_id", warehouse.read(ORDER.table), "orders_after"
    )
    return removed_df.select(
        "table_name", "removed_id", "kept_id", "orders_moved", "orders_after"
    )


def merge_dimension_rows(
    warehouse: Layer, duplicates_df: DataFrame, run_time: datetime
) -> WriteResult:
    """Delete each `removed_id` from its `table_name` and reassign its orders to `kept_id`.

    Returns the write result for the new removal log entries. The caller must commit.
    """
    spark = warehouse.spark
    load_timestamp = timestamp_ntz_literal(run_time)
    count_metrics = {
        entity.name: F.count_if(_is_from_dimension(entity)) for entity in DIMENSIONS
    }
    log_result, _ = run_in_parallel(
        spark,
        lambda: warehouse.append(
            REMOVED_DUPLICATES,
            duplicates_df.withColumn("load_dttm", load_timestamp),
            count_metrics,
        ),
        lambda: adopt_initial_tables(warehouse, ENTITIES),
    )
    id_mappings = {
        dimension: broadcast_if_small(
            _get_id_mapping(log_result.read(), dimension), count
        )
        for dimension in DIMENSIONS
        if (count := log_result.metrics[dimension.name])
    }

    def rewrite_table(entity: Entity) -> None:
        if entity is ORDER:
            _repoint_orders(warehouse, id_mappings, load_timestamp)
        else:
            dimension_df = warehouse.read(entity.table)
            warehouse.overwrite(
                entity.table,
                dimension_df.join(id_mappings[entity], entity.id, "left_anti"),
            )

    if id_mappings:
        parallel_map(spark, rewrite_table, [*id_mappings, ORDER])
    if CUSTOMER in id_mappings and warehouse.holds(MERGED_ACCOUNTS):
        _repoint_merges(warehouse, id_mappings[CUSTOMER])
    return log_result


def _find_duplicates(df: DataFrame, dimension: Entity) -> DataFrame:
    candidates_df = df.filter(all_not_null(dimension.key)).withColumnRenamed(
        dimension.id, "removed_id"
    )
    key_stats_df = candidates_df.groupBy(*dimension.key).agg(
        F.min("removed_id").alias("kept_id"), F.count("*").alias("rows")
    )
    return (
        join_on_key(
            candidates_df, key_stats_df.filter(F.col("rows") > 1), dimension.key
        )
        .filter(F.col("removed_id") != F.col("kept_id"))
        .select(
            F.lit(dimension.table.name).alias("table_name"), "removed_id", "kept_id"
        )
    )


def _is_from_dimension(dimension: Entity) -> Column:
    return F.col("table_name") == dimension.table.name


def _kept_id_column(dimension: Entity) -> str:
    return f"kept_{dimension.id}"


def _get_id_mapping(removed_df: DataFrame, dimension: Entity) -> DataFrame:
    mapping_df = removed_df.filter(_is_from_dimension(dimension)).select(
        "removed_id", "kept_id"
    )
    return mapping_df.toDF(dimension.id, _kept_id_column(dimension))


def _repoint_orders(
    warehouse: Layer, id_mappings: dict[Entity, DataFrame], load_timestamp: Column
) -> None:
    def with_kept_ids(fact_df: DataFrame) -> DataFrame:
        for dimension, mapping_df in id_mappings.items():
            fact_df = join_on_id(fact_df, mapping_df, dimension.id, "left")
        return fact_df

    is_remapped = any_of(
        F.isnotnull(_kept_id_column(dimension)) for dimension in id_mappings
    )
    months = None
    if warehouse.holds(ORDER.table):
        months = (
            with_kept_ids(warehouse.read(ORDER.table))
            .agg(collect_order_months(is_remapped))
            .first()[0]
        )

    updates = {
        dimension.id: F.coalesce(_kept_id_column(dimension), dimension.id)
        for dimension in id_mappings
    }
    updates["load_dttm"] = F.when(is_remapped, load_timestamp).otherwise(
        F.col("load_dttm")
    )
    remapped_df = with_kept_ids(warehouse.read(ORDER.table, months)).withColumns(
        updates
    )
    warehouse.overwrite(ORDER.table, remapped_df.select(*ORDER.table.columns), months)


def _repoint_merges(warehouse: Layer, mapping_df: DataFrame) -> None:
    """Remap merged accounts whose merge target was removed to that target's replacement id."""
    merged_accounts_df = warehouse.read(MERGED_ACCOUNTS)
    joined_df = join_on_id(
        merged_accounts_df, mapping_df.toDF("kept_id", "new_id"), "kept_id", "left"
    )
    remapped_df = joined_df.withColumn("kept_id", F.coalesce("new_id", "kept_id"))
    warehouse.overwrite(MERGED_ACCOUNTS, remapped_df)


def _with_order_count(
    removed_df: DataFrame, id_column: str, fact_df: DataFrame, count_column: str
) -> DataFrame:
    join_key = ("table_name", id_column)
    foreign_keys = stack_rows(
        join_key, [(F.lit(entity.table.name), entity.id) for entity in DIMENSIONS]
    )
    counts_df = (
        fact_df.select(foreign_keys)
        .groupBy(*join_key)
        .agg(F.count("*").alias(count_column))
    )
    return join_on_key(removed_df, counts_df, join_key, "left").fillna(0, count_column)
