"""Upsert into a stored warehouse table and track its surrogate id high-water mark."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.entities import ORDER, Entity
from tallyloom.functions.columns import alias_columns, stack_rows
from tallyloom.operators.id_sets import build_id_set, exclude_ids
from tallyloom.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    join_on_id,
    union_all,
)
from tallyloom.operators.merge import merge, merge_by_range
from tallyloom.sources.tables import validate_table_schemas
from tallyloom.storage.layer import Layer
from tallyloom.storage.months import repartition_by_month, month_partition
from tallyloom.storage.scratch import materialize, observe_metrics, scratch_folder
from tallyloom.warehouse.exclusions import apply_exclusions

COUNTED_ACTIONS = ("inserted", "updated", "unchanged")


@dataclass(frozen=True)
class BatchExtent:
    """The month partitions of a staged order batch and an upper bound on its row count."""

    months: Collection[str]
    rows: int


@dataclass(frozen=True)
class UpsertResult:
    """The result of the most recent upsert into a table in `warehouse`."""

    entity: Entity
    counts: dict[str, int]
    last_id_before: int
    warehouse: Layer = field(repr=False)

    @property
    def prior_id(self) -> Column:
        """The row's id before the upsert, or null if the row was inserted."""
        row_id = F.col(self.entity.id)
        return F.when(row_id <= self.last_id_before, row_id)

    def read(self) -> DataFrame:
        """Return the full table with each row's `action`; 'kept' if `load_dttm` was not updated."""
        entity = self.entity
        matched_count = self.counts["updated"] + self.counts["unchanged"]
        actions_df = self.warehouse.read(entity.changes).select(entity.id, "action")
        df = self.warehouse.read(entity.table)
        df = join_on_id(
            df, broadcast_if_small(actions_df, matched_count), entity.id, "left"
        )
        default_action = F.when(self.prior_id.isNull(), "inserted").otherwise("kept")
        return df.withColumn("action", F.coalesce("action", default_action))

    def value_changes(self) -> DataFrame:
        """Return one row per changed value: table, row id, column, and old and new as strings."""
        previous = F.col("previous")
        current = F.col("current")
        values = [
            (F.lit(name), previous[name].cast("string"), current[name].cast("string"))
            for name in self.entity.attributes
        ]
        return (
            self.warehouse.read(self.entity.changes)
            .filter(F.col("action") == "updated")
            .select(
                F.lit(self.entity.table.name).alias("table_name"),
                F.col(self.entity.id).alias("row_id"),
                stack_rows(("column_name", "old_value", "new_value"), values),
            )
            .filter(~F.equal_null("old_value", "new_value"))
        )


def adopt_initial_tables(warehouse: Layer, entities: Sequence[Entity]) -> None:
    """Validate the initial tables' schemas and reserve their ids before the first write.

    Orphaned ids that only orders still reference are reserved too. Reusing one for a new customer
    would silently assign another customer's orders to them.
    """
    initial_entities = [
        entity for entity in entities if not warehouse.holds(entity.table)
    ]
    if not initial_entities:
        return
    tables = [entity.table for entity in initial_entities]
    validate_table_schemas(warehouse.spark, warehouse.initial, tables)

    if ORDER not in initial_entities and warehouse.exists(ORDER.table):
        tables.append(ORDER.table)
    combined_df = union_all(map(warehouse.read, tables))
    max_ids = combined_df.agg(
        *(F.max(entity.id) for entity in initial_entities)
    ).first()
    for entity, last_id in zip(initial_entities, max_ids):
        warehouse.reserve_ids(entity.table, last_id)


def upsert(
    warehouse: Layer,
    entity: Entity,
    source_df: DataFrame,
    run_time: datetime,
    changed_only: bool = False,
    extent: BatchExtent | None = None,
    sparse: bool = False,
) -> UpsertResult:
    """Merge `source_df`, one row per non-null key, into the table. The caller must commit.

    If the `extent` of an order batch is known, only its month partitions are read and rewritten,
    and a small batch is broadcast to avoid shuffling them. With `changed_only` or a `sparse`
    streaming batch, the rows to write are identified first and unaffected partitions are skipped.
    An initial table requires `adopt_initial_tables` and is copied in full on its first write.
    """
    table = entity.table
    has_stored_rows = warehouse.holds(table) and not warehouse.is_empty(table)
    months = extent.months if extent and has_stored_rows else None
    use_broadcast = months is not None and fits_broadcast(extent.rows)

    target_df = warehouse.read(table, months)
    last_id = warehouse.last_id(table)
    source_df = apply_exclusions(source_df, warehouse, entity)
    write_incrementally = has_stored_rows and (changed_only or sparse)
    merge_args = (target_df, source_df, entity, run_time, last_id, changed_only)
    if use_broadcast or not table.monthly:
        merged_df = merge(*merge_args, broadcast=use_broadcast)
    elif warehouse.is_empty(table):
        merged_df = repartition_by_month(merge(*merge_args), table)
    else:
        existing_df, inserted_df = merge_by_range(
            *merge_args, leading="order_created_date"
        )
        inserted_df = (
            inserted_df
            if write_incrementally
            else repartition_by_month(inserted_df, table)
        )
        merged_df = union_all([existing_df, inserted_df])
    is_refreshed = F.col("action").isin(
        ["updated"] if changed_only else ["updated", "unchanged"]
    )

    warehouse.clear(entity.changes)
    if write_incrementally:
        counts = _write_changed_rows(warehouse, entity, merged_df, is_refreshed)
    else:
        warehouse.clear(table, months)
        counts = _write_all_rows(warehouse, entity, merged_df, is_refreshed)
    return UpsertResult(entity, counts, last_id, warehouse)


def _write_all_rows(
    warehouse: Layer, entity: Entity, merged_df: DataFrame, is_refreshed: Column
) -> dict:
    """Write all rows to the table and copy refreshed rows to its change log in a single pass."""
    is_live = F.col("is_live")
    routing_flags = F.when(is_refreshed, F.lit([True, False])).otherwise(F.lit([True]))
    table_columns = {
        name: F.when(is_live, F.col(name)) for name in (*entity.values, "load_dttm")
    }
    log_columns = {
        name: F.when(~is_live, value) for name, value in _change_columns(entity).items()
    }
    combined_df = merged_df.withColumn("is_live", F.explode(routing_flags)).select(
        entity.id,
        is_live,
        F.when(is_live, F.col("action")).alias("did"),
        *alias_columns(table_columns | log_columns),
    )
    count_metrics = _action_counts("did")
    return warehouse.append_split(
        combined_df, is_live, entity.table, entity.changes, count_metrics
    ).metrics


def _write_changed_rows(
    warehouse: Layer, entity: Entity, merged_df: DataFrame, is_refreshed: Column
) -> dict:
    """Patch a dimension, or rewrite the monthly fact partitions with refreshed or inserted rows."""
    table = entity.table
    needs_write = is_refreshed | (F.col("action") == "inserted")
    metrics = {
        "due": F.count_if(needs_write),
        "months": F.collect_set(F.when(needs_write, month_partition(table))),
    }
    with scratch_folder(warehouse.spark) as scratch_dir:
        merged_df, observation = observe_metrics(
            merged_df, metrics | _action_counts("action")
        )
        changed_df = materialize(merged_df.filter(needs_write), scratch_dir)
        stats = observation.get
        if stats["due"]:
            warehouse.append(
                entity.changes,
                changed_df.filter(is_refreshed).withColumns(_change_columns(entity)),
            )
            if table.monthly:
                changed_ids = build_id_set(
                    changed_df.select(entity.id), entity.id, stats["due"]
                )
                retained_df = exclude_ids(
                    warehouse.read(table, stats["months"]), changed_ids, entity.id
                )
                warehouse.clear(table, stats["months"])
                warehouse.append(
                    table,
                    union_all([retained_df, repartition_by_month(changed_df, table)]),
                )
            else:
                warehouse.patch(table, changed_df)
    return {action: stats[action] for action in COUNTED_ACTIONS}


def _change_columns(entity: Entity) -> dict[str, Column]:
    current = F.when(F.col("action") == "updated", F.struct(*entity.attributes))
    return {
        "action": F.col("action"),
        "previous": F.col("previous"),
        "current": current,
    }


def _action_counts(action_column: str) -> dict[str, Column]:
    return {
        action: F.count_if(F.col(action_column) == action) for action in COUNTED_ACTIONS
    }
